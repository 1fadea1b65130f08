"""Column rules: casts, time formats, approval flags and dispensing prices."""
