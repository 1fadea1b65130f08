"""Operators: incremental sync, joins and set operations, nesting."""
