"""Folding child rows into nested documents and profiles.

Children become distinct arrays of structs per parent
(``collect_set`` runs as a partial aggregate on each task, so a parent with
many repeated children is reduced before the shuffle).  Arrays are sorted
so a document is the same whatever the input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def struct_of(fields: dict[str, str] | list[str]) -> Column:
    """A struct of columns; a dict maps source column -> field name."""
    if isinstance(fields, dict):
        return F.struct(*[F.col(src).alias(dst) for src, dst in fields.items()])
    return F.struct(*[F.col(c) for c in fields])


def distinct_set(value: Column) -> Column:
    """Sorted array of the distinct non-NULL values of ``value`` (``[]`` if none)."""
    return F.sort_array(F.collect_set(value))


def conditional_set(condition: Column, value: Column) -> Column:
    """Sorted distinct values of ``value`` over rows meeting ``condition``.

    Rows that fail the condition add nothing; no match gives ``[]``, never NULL.
    """
    return F.sort_array(F.collect_set(F.when(condition, value)))


def nest_distinct(df: DataFrame, keys: list[str], fields: dict[str, str] | list[str], name: str) -> DataFrame:
    """One row per ``keys`` with ``name`` = the distinct structs of ``fields``."""
    return df.groupBy(*keys).agg(distinct_set(struct_of(fields)).alias(name))


def nest_by_type(
    df: DataFrame,
    keys: list[str],
    type_column: str,
    fields: dict[str, str] | list[str],
    arrays: dict[str, str],
) -> DataFrame:
    """Split children into arrays by exact type: ``arrays`` maps type -> array name.

    Other types (other case, trailing blanks, NULL) go in no array.
    """
    value = struct_of(fields)
    aggs = [conditional_set(F.col(type_column) == F.lit(t), value).alias(name) for t, name in arrays.items()]
    return df.groupBy(*keys).agg(*aggs)


def first_struct(df: DataFrame, keys: list[str], order: list[str], fields: dict[str, str] | list[str], name: str) -> DataFrame:
    """One row per ``keys``: ``name`` = ``fields`` of the row smallest by ``order``.

    Fields are taken whole from one row.  Ties on ``order`` are broken by
    the struct itself, so the choice is deterministic.
    """
    value = struct_of(fields)
    ranked = F.struct(*[F.col(c) for c in order], value.alias("_v"))
    return df.groupBy(*keys).agg(F.min(ranked).getField("_v").alias(name))
