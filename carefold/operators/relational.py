"""Joins, filters and set operations over transaction and dimension tables.

Where an operation is one Spark call it is used directly in the plans; the
helpers here add what the plain call lacks:

* ``sized_broadcast`` broadcasts a dimension only after measuring its
  size, and otherwise leaves the join to a shuffle;
* ``anti_join_keep_nulls`` and ``left_join_skipping_nulls`` keep rows with a
  NULL key without sending them all to one shuffle partition;
* ``range_join`` matches codes to inclusive text ranges through equi-joins
  instead of a nested loop over every pair;
* ``priority_union`` keeps, per id, the rows of the best source holding it.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table, in bytes of its rows, that is broadcast to every task.  Master
# lists and code sets have a few megabytes; anything beyond this bound is joined
# with a shuffle instead.
BROADCAST_BYTE_LIMIT = 128 << 20


# Sizes of dimensions already measured, per DataFrame object: a dimension
# joined twice in one plan is measured once, and one read again (a new
# object) is measured again.
_measured: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def row_bytes(df: DataFrame) -> Column:
    """About what a row of ``df`` takes in memory: a few words, and what its texts and nested values hold."""
    wide = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.NumericType, T.DatetimeType, T.BooleanType))]
    held = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name in wide]
    return reduce(lambda a, b: a + b, held, F.lit(24 + 8 * len(df.columns))).cast("long")


def sized_broadcast(dim: DataFrame, limit: int | None = None) -> DataFrame:
    """``dim`` with a broadcast hint if its rows take at most ``limit`` bytes.

    ``limit`` defaults to ``BROADCAST_BYTE_LIMIT``, read at call time.
    The size is a distributed sum over the dimension as projected and filtered
    by the caller.  Larger inputs are returned unchanged, and the planner
    falls back to a sort-merge (or adaptive) join.
    """
    bound = BROADCAST_BYTE_LIMIT if limit is None else limit
    size = _measured.get(dim)
    if size is None:
        size = _measured[dim] = dim.agg(F.sum(row_bytes(dim))).first()[0] or 0
    return F.broadcast(dim) if size <= bound else dim


def _spread_nulls(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with one more join key, ``_spread``, that deals rows with a NULL key over all partitions.

    Such rows match nothing, but a shuffle on the keys alone would send them all
    to one task.  Here they carry a hash of their own values, other rows 0.
    """
    has_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    values = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    return df.withColumn("_spread", F.when(has_keys, F.lit(0).cast("long")).otherwise(F.xxhash64(*values)))


def _unspread(df: DataFrame, keys: list[str]) -> DataFrame:
    """The other side of a join with ``_spread_nulls``: ``_spread`` is always 0.

    It is computed, since the optimizer would take a literal out of the join keys.
    """
    return df.withColumn("_spread", F.xxhash64(*keys) % 1)


def anti_join_keep_nulls(df: DataFrame, excluded: DataFrame, key: str, excluded_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``excluded``'s keys.

    NULL keys match nothing and so are always kept; a large share of them is
    spread over all tasks.  The excluded side is reduced to its distinct
    non-NULL keys first.
    """
    ids = excluded.select(F.col(excluded_key or key).alias(key)).where(F.col(key).isNotNull())
    ids = _unspread(ids, [key]).distinct()
    return _spread_nulls(df, [key]).join(ids, [key, "_spread"], "left_anti").select(*df.columns)


def left_join_skipping_nulls(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on equal ``keys``; a large share of rows with a NULL key is spread over all tasks."""
    return _spread_nulls(df, keys).join(_unspread(other, keys), [*keys, "_spread"], "left").drop("_spread")


def keep_codes(df: DataFrame, column: str, codes) -> DataFrame:
    """Rows whose ``column`` equals one of ``codes`` exactly; NULL never passes.

    ``codes`` is a list of literals, or a one-column DataFrame of codes (a
    code listed twice does not repeat rows: the list is made distinct and
    the rows are kept with a semi-join).
    """
    if isinstance(codes, DataFrame):
        code_col = codes.columns[0]
        listed = codes.select(F.col(code_col).alias(column)).where(F.col(column).isNotNull()).distinct()
        return df.join(listed, column, "left_semi").select(*df.columns)
    return df.where(F.col(column).isin(list(dict.fromkeys(codes))))


def between_inclusive(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``; bounds are cast to the column's type."""
    dtype = df.schema[column].dataType
    return df.where(F.col(column).between(F.lit(lo).cast(dtype), F.lit(hi).cast(dtype)))


def _first_code_point(col: Column) -> Column:
    # ascii() yields the code point of the first character (0 for '').
    return F.ascii(col)


def range_join(
    df: DataFrame,
    code: str,
    ranges: DataFrame,
    start: str = "RangeStart",
    end: str = "RangeEnd",
) -> DataFrame:
    """Pair each row with every range such that ``start <= code <= end``.

    Comparison is binary text, so ``A09.1`` lies outside ``A00``-``A09``.
    Binary order of UTF-8 text follows code points, so a code can only fall
    in a range whose first characters bracket the code's first character.
    Each range is expanded to the code points it brackets (a few per range),
    the rows are equi-joined on the code's first code point, and the exact
    bounds are then checked.

    Ranges too many to broadcast are matched with the distinct codes only, and
    the rows then joined on the whole code: a shuffle of all rows on a few first
    characters would leave most tasks idle.
    """
    expanded = ranges.withColumn(
        "_cp",
        F.explode(F.sequence(_first_code_point(F.col(start)), _first_code_point(F.col(end)))),
    )

    def matched(rows: DataFrame, column: str, candidates: DataFrame) -> DataFrame:
        keyed = rows.where(F.col(column).isNotNull()).withColumn("_cp", _first_code_point(F.col(column)))
        return keyed.join(candidates, "_cp").where(F.col(column).between(F.col(start), F.col(end))).drop("_cp")

    small = sized_broadcast(expanded)
    if small is not expanded:
        return matched(df, code, small)
    codes = matched(df.select(F.col(code).alias("_code")).distinct(), "_code", expanded)
    return df.join(codes, F.col(code) == F.col("_code")).drop("_code")


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` without whole-row duplicates, for many rows that are nearly all different.

    The rows are shuffled first.  A plain ``distinct`` would collect them before the
    shuffle as well, in the tasks that read and join them: little drops out there,
    and each such task holds all its rows in memory.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column position and remove whole-row duplicates."""
    return distinct_rows(reduce(DataFrame.union, frames))


def priority_union(frames: list[DataFrame], key: str, distinct: bool = True, keys: list[DataFrame] | None = None) -> DataFrame:
    """Per ``key``, keep the rows of the first frame (in priority order) holding it.

    The frames after the first are stacked and anti-joined once, to the best frame of
    each key; NULL keys are always kept.  ``keys`` are the keys that each frame but
    the last holds, for callers who can get them without building the frames again.
    Whole-row duplicates are then removed (``distinct=False`` leaves that to a later
    grouping).  Precedence is decided on the frames as given, so filter the
    result, not the inputs.
    """
    held = [k.select(F.col(key).alias("_held"), F.lit(i).alias("_best")) for i, k in enumerate(keys or frames[:-1])]
    best = reduce(DataFrame.union, held).where("_held IS NOT NULL").groupBy("_held").agg(F.min("_best").alias("_best"))
    best = _unspread(best, ["_held"]).withColumnRenamed("_spread", "_none")
    later = _spread_nulls(reduce(DataFrame.union, [f.withColumn("_source", F.lit(i)) for i, f in enumerate(frames) if i]), [key])
    better = (later[key] == best["_held"]) & (later["_spread"] == best["_none"]) & (best["_best"] < later["_source"])
    # The ids are hashed and the rows stream past them; sorting would hold the rows in memory.
    stacked = frames[0].union(later.join(best.hint("shuffle_hash"), better, "left_anti").select(*frames[0].columns))
    return distinct_rows(stacked) if distinct else stacked


def left_lookup(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Attach ``columns`` (dimension name -> output name) by an optional lookup.

    Unmatched rows keep NULLs; several matches multiply the row.
    """
    picked = dim.select(F.col(dim_key).alias("_lk"), *[F.col(src).alias(dst) for src, dst in columns.items()])
    picked = sized_broadcast(picked.where(F.col("_lk").isNotNull()))
    return df.join(picked, df[left_key] == picked["_lk"], "left").drop("_lk")
