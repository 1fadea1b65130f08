"""Incremental extraction: offsets, deltas, batch landing and merge.

A *sync job* copies a source into a target in runs.  Each run

1. reads the job's stored offset (the largest tracking value committed so far)
   and fixes the batch's upper bound from the tracking column alone; with
   nothing above the offset the run ends here and touches no file;
2. reads the rows between the two bounds and writes them as the next batch;
3. commits the upper bound as the new offset, only after the data is written.

A failure between 2 and 3 leaves the old offset, so the rerun reads those
rows again and, being the same batch number, rewrites the same batch folder:
no row is lost or stored twice.  Rows that arrive while a run reads are above
its upper bound, or late, and never half in the batch.

Targets in ``append`` and ``merge`` mode are partitioned by ``batch_id``.
``merge`` reads keep, for each key, the rows of the newest batch holding
that key; ``append`` keeps all rows; ``replace`` overwrites the target with
each run's delta once that delta is complete.  ``compact`` folds the batches
into one, so that a run's cost does not grow with the runs before it.

The last two offsets are kept, so an offset is never overwritten in place.  Tracking values cross the driver only as
text and are cast back to the column's own type inside Spark, which keeps
timestamps exact to the microsecond in any session time zone.
Comparisons are strict: a row that ties the offset, or that arrives late
with a value at or below it, is not read again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefold.operators.relational import sized_broadcast
from carefold.sources.parquet import live_part, newest_note, note, read_copy, replace_copy, switch_part, write_batch_partition
from carefold.sources.workspace import has_data

logger = logging.getLogger(__name__)

MODES = ("replace", "append", "merge")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)


# --------------------------------------------------------------------------- #
# Tracking columns and predicates
# --------------------------------------------------------------------------- #


def tracking_type(schema: T.StructType, column: str) -> T.DataType:
    """The type of ``column``, checked to be usable as a tracking column.

    Names resolve case-insensitively.  Integral keys and timestamps (or dates)
    are accepted; anything else raises ``ValueError`` before any data is read.
    """
    for f in schema.fields:
        if f.name.lower() == column.lower():
            if isinstance(f.dataType, _INTEGRAL + _TEMPORAL):
                return f.dataType
            raise ValueError(f"tracking column {column!r} has unusable type {f.dataType.simpleString()}")
    raise ValueError(f"tracking column {column!r} is not in {schema.simpleString()}")


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, _TEMPORAL)


def mark_literal(mark: str, dtype: T.DataType) -> Column:
    """A stored mark as a literal of the tracking column's type."""
    return F.lit(mark).cast(dtype)


def rows_after(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    """Rows whose ``column`` is strictly above ``mark``; NULLs never pass.

    ``mark=None`` means no offset and so no lower bound.
    """
    dtype = tracking_type(df.schema, column)
    if mark is None:
        return df.where(F.col(column).isNotNull())
    return df.where(F.col(column) > mark_literal(mark, dtype))


def rows_between(df: DataFrame, column: str, lower: str | None, upper: str) -> DataFrame:
    """Rows in the half-open range ``(lower, upper]`` of ``column``."""
    dtype = tracking_type(df.schema, column)
    return rows_after(df, column, lower).where(F.col(column) <= mark_literal(upper, dtype))


def high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """One row: ``rows`` (non-NULL tracking values) and ``mark``, the largest value.

    This is the first value of a descending sort with NULLs last, computed as
    a single partial/final aggregate instead of a sort.
    """
    return df.agg(F.count(column).alias("rows"), F.max(column).alias("mark"))


def count_rows(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    """One row: ``rows`` above ``mark`` (NULLs excluded) and ``total`` rows."""
    dtype = tracking_type(df.schema, column)
    passes = F.col(column).isNotNull() if mark is None else F.col(column) > mark_literal(mark, dtype)
    return df.agg(
        F.count(F.when(passes, F.lit(1))).alias("rows"),
        F.count(F.lit(1)).alias("total"),
    )


# --------------------------------------------------------------------------- #
# Offsets
# --------------------------------------------------------------------------- #


@dataclass(frozen=True)
class Offset:
    """A committed offset: the batch that produced it and its mark as text."""

    batch_id: int
    mark: str | None
    rows: int


def read_offset(spark: SparkSession, path: str) -> Offset | None:
    """The newest committed offset at ``path``, or None when there is none."""
    stored = newest_note(spark, path)
    if stored is None:
        return None
    row = stored.select("batch_id", F.col("lastwindow").cast("string").alias("mark"), "rows").first()
    return Offset(int(row["batch_id"]), row["mark"], int(row["rows"]))


def read_offset_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored offset as a one-row table with column ``lastwindow``."""
    return newest_note(spark, path).select("lastwindow")


def commit_offset(spark: SparkSession, path: str, batch_id: int, mark: str, dtype: T.DataType, rows: int) -> None:
    """Store ``mark`` as the offset of ``batch_id``; doing so again changes nothing."""
    offset = spark.range(1).select(
        mark_literal(mark, dtype).alias("lastwindow"),
        F.lit(int(rows)).cast("long").alias("rows"),
        F.lit(int(batch_id)).alias("batch_id"),
    )
    note(offset, path, batch_id)


# --------------------------------------------------------------------------- #
# Sync jobs
# --------------------------------------------------------------------------- #


@dataclass(frozen=True)
class SyncJob:
    """One table sync: where its target and offsets live and how it writes.

    ``key`` is the row key used by ``merge``; ``dedupe`` keeps one row per key
    within a batch (the one with the largest tracking value), for sources
    whose key is unique but may be resent.  ``initial`` is the lower bound
    used while no offset is stored (None: no lower bound).  With
    ``compact_every=n`` a ``merge`` or ``append`` target is compacted after every
    n-th committed batch; leave it at 0 where a feed still reads single batches.
    """

    name: str
    tracking: str
    target: str
    offsets: str
    mode: str = "merge"
    key: tuple[str, ...] = ()
    dedupe: bool = False
    initial: str | None = None
    compact_every: int = 0

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.mode == "merge" and not self.key:
            raise ValueError("merge mode needs a row key")


@dataclass(frozen=True)
class PlannedBatch:
    """A run's batch: its number, its bounds and its row count."""

    batch_id: int
    lower: str | None
    upper: str | None
    rows: int
    dtype: T.DataType = field(compare=False)


@dataclass(frozen=True)
class SyncResult:
    job: str
    tracking: str
    rows: int
    mark: str | None
    temporal: bool
    batch_id: int | None
    wrote: bool


def plan_batch(spark: SparkSession, source: DataFrame, job: SyncJob) -> PlannedBatch:
    """Fix the run's bounds: the stored offset and the largest value above it."""
    dtype = tracking_type(source.schema, job.tracking)
    stored = read_offset(spark, job.offsets)
    lower = stored.mark if stored else job.initial
    stats = high_water_mark(rows_after(source, job.tracking, lower), job.tracking)
    row = stats.select("rows", F.col("mark").cast("string").alias("mark")).first()
    return PlannedBatch(
        batch_id=(stored.batch_id if stored else 0) + 1,
        lower=lower,
        upper=row["mark"],
        rows=int(row["rows"]),
        dtype=dtype,
    )


def delta_rows(source: DataFrame, job: SyncJob, batch: PlannedBatch) -> DataFrame:
    """The rows of the batch, ``(lower, upper]`` of the tracking column."""
    if batch.upper is None:
        return source.limit(0)
    rows = rows_between(source, job.tracking, batch.lower, batch.upper)
    if job.dedupe and job.key:
        rows = keep_one_per_key(rows, list(job.key), job.tracking)
    return rows


def keep_one_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """One row per key: the largest by ``order``, ties broken by the other columns.

    A grouping aggregate, so a key repeated many times is reduced map-side
    before the shuffle.
    """
    ranked = [] if order in key else [order]
    rest = [c for c in df.columns if c not in key and c != order]
    picked = df.groupBy(*key).agg(F.max(F.struct(*ranked, *rest)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in [*ranked, *rest]]).select(*df.columns)


def write_batch(spark: SparkSession, rows: DataFrame, job: SyncJob, batch_id: int) -> None:
    """Write the batch's rows to the job's target according to its mode."""
    if job.mode == "replace":
        replace_copy(rows, job.target)
    else:
        live = live_part(spark, job.target)
        if batch_id <= live.base:
            raise ValueError(f"batch {batch_id} of {job.name} is folded into the compacted copy; its offsets don't belong to {job.target}")
        write_batch_partition(rows, live.folder, batch_id)


def commit_batch(spark: SparkSession, job: SyncJob, batch: PlannedBatch) -> None:
    """Commit the batch's upper bound as the job's new offset."""
    commit_offset(spark, job.offsets, batch.batch_id, batch.upper, batch.dtype, batch.rows)


def sync_table(spark: SparkSession, source: DataFrame, job: SyncJob) -> SyncResult:
    """One run of ``job``: fix the bounds, read the rows between them once, write, then commit.

    With no new rows nothing is written: target and offset stay as they are, in every mode.
    """
    batch = plan_batch(spark, source, job)
    if batch.rows == 0:
        return SyncResult(job.name, job.tracking, 0, None, is_temporal(batch.dtype), None, False)
    write_batch(spark, delta_rows(source, job, batch), job, batch.batch_id)
    commit_batch(spark, job, batch)
    if job.mode != "replace" and job.compact_every > 0 and batch.batch_id % job.compact_every == 0:
        compact(spark, job, source.schema)
    return SyncResult(job.name, job.tracking, batch.rows, batch.upper, is_temporal(batch.dtype), batch.batch_id, True)


def read_batch(spark: SparkSession, job: SyncJob, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows that batch ``batch_id`` wrote; they are there until the target is compacted."""
    return spark.read.schema(schema).parquet(f"{live_part(spark, job.target).folder}/batch_id={int(batch_id)}")


def read_target(
    spark: SparkSession, job: SyncJob, schema: T.StructType, restrict: DataFrame | None = None
) -> DataFrame:
    """The job's target as readers see it; empty with ``schema`` before any write.

    ``restrict`` (a frame of values of some target columns) keeps only the
    rows matching one of its rows, applied before a merge: a reader that
    needs a few groups, such as the rows of the prescriptions a batch
    touched, then merges those rows only.  It must name columns whose
    value never differs between versions of a key.
    """
    if job.mode == "replace":
        return _restricted(read_copy(spark, job.target, schema), restrict)
    live = live_part(spark, job.target)
    if not has_data(spark, live.folder):
        return spark.createDataFrame([], schema)
    stored = _restricted(spark.read.parquet(live.folder), restrict)
    if job.mode == "append":
        return stored.select(*schema.names)
    if not live.base:
        return merged_view(stored, list(job.key)).select(*schema.names)
    return _merged_since(stored, live.base, list(job.key), schema)


def _restricted(df: DataFrame, restrict: DataFrame | None) -> DataFrame:
    if restrict is None:
        return df
    return df.join(sized_broadcast(restrict.distinct()), restrict.columns, "left_semi")


def merged_view(stored: DataFrame, key: list[str]) -> DataFrame:
    """Merge-on-read: for each key, the rows of the newest batch that holds it.

    The newest batch per key comes from a grouping aggregate (reduced
    map-side), and a semi-join on (key, batch) keeps the rows; Spark's
    adaptive skew handling splits a key that holds a large share of the rows.
    """
    newest = stored.groupBy(*key).agg(F.max("batch_id").alias("_newest"))
    cond = [stored[k].eqNullSafe(newest[k]) for k in key] + [stored["batch_id"] == newest["_newest"]]
    return stored.join(newest, cond, "left_semi")


# --------------------------------------------------------------------------- #
# Compaction
# --------------------------------------------------------------------------- #


def _merged_since(stored: DataFrame, since: int, key: list[str], schema: T.StructType) -> DataFrame:
    """The rows of batch ``since``, which is merged already, with the batches after it.

    Only the newer batches are grouped by key.  Older rows whose key reappears
    later are dropped by an anti-join against those keys, broadcast when their
    size allows, so the bulk of the copy is read without a shuffle.
    """
    base, recent = stored.where(F.col("batch_id") == since), stored.where(F.col("batch_id") > since)
    recent_keys = sized_broadcast(recent.select(*key).distinct())
    cond = [base[k].eqNullSafe(recent_keys[k]) for k in key]
    kept = base.join(recent_keys, cond, "left_anti")
    return kept.select(*schema.names).unionByName(merged_view(recent, key).select(*schema.names))


def compact(spark: SparkSession, job: SyncJob, schema: T.StructType) -> int | None:
    """Fold the batches of a ``merge`` or ``append`` target into one, without superseded rows.

    Readers see the same rows before, during and after it.  Returns the number
    of the last batch folded in, or None when there is nothing new to compact.
    """
    if job.mode == "replace":
        raise ValueError("a replaced target has no batches to compact")
    offset = read_offset(spark, job.offsets)
    if offset is None or live_part(spark, job.target).base >= offset.batch_id:
        return None
    switch_part(read_target(spark, job, schema), job.target, offset.batch_id)
    return offset.batch_id


def full_refresh(spark: SparkSession, frame: DataFrame, job: SyncJob) -> SyncResult:
    """Rebuild ``job.target`` from the whole of ``frame`` and record the mark.

    The tracking column is checked before anything is read.  The mark (the
    largest tracking value) and the row count are observed during the write
    itself, in the same pass, and committed after it.  The mark is recorded
    but never used as a filter.  Readers keep the old copy until the new one
    is complete, so a refresh that fails costs nothing but its own work.
    """
    dtype = tracking_type(frame.schema, job.tracking)
    stored = read_offset(spark, job.offsets)
    obs = Observation(f"refresh_{job.name}")
    observed = frame.observe(
        obs,
        F.max(job.tracking).cast("string").alias("mark"),
        F.count(F.lit(1)).alias("rows"),
    )
    replace_copy(observed, job.target)
    metrics = obs.get
    mark, rows = metrics.get("mark"), int(metrics.get("rows") or 0)
    batch_id = (stored.batch_id if stored else 0) + 1
    if mark is not None:
        commit_offset(spark, job.offsets, batch_id, mark, dtype, rows)
    return SyncResult(job.name, job.tracking, rows, mark, is_temporal(dtype), batch_id, True)


# --------------------------------------------------------------------------- #
# Summaries
# --------------------------------------------------------------------------- #

SUMMARY_SCHEMA = "job string, tracking string, rows bigint, mark string, temporal boolean"


def summary_frame(spark: SparkSession, results: list[SyncResult | tuple[str, str, Exception]]) -> DataFrame:
    """One row per job: ``job, tracking, rows, mark_ts, mark_key``.

    A failed job (given as ``(job, tracking, error)``) has NULL figures.
    """
    rows = []
    for r in results:
        if isinstance(r, SyncResult):
            rows.append((r.job, r.tracking, r.rows, r.mark, r.temporal))
        else:
            rows.append((r[0], r[1], None, None, None))
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    return df.select(
        "job",
        "tracking",
        "rows",
        F.when(F.col("temporal"), F.col("mark").cast("timestamp_ntz")).alias("mark_ts"),
        F.when(~F.col("temporal"), F.col("mark").cast("bigint")).alias("mark_key"),
    )


def run_independent(
    spark: SparkSession, tasks: list[tuple[str, str | None, Callable[[], SyncResult]]], parallelism: int = 4
) -> list:
    """Run independent jobs, up to ``parallelism`` at once; results in task order.

    Each task is ``(job name, tracking column, run)``.  Jobs that touch
    different targets and offsets share nothing, so they are submitted
    from a small thread pool and Spark runs their stages side by side.  A
    failing job is reported as ``(name, tracking, error)``; the others run on.
    """

    def attempt(task):
        name, tracking, run = task
        try:
            return run()
        except Exception as exc:  # reported in the summary, never fatal to the run
            logger.exception("job %s failed", name)
            return (name, tracking, exc)

    if parallelism <= 1 or len(tasks) <= 1:
        return [attempt(t) for t in tasks]
    # The wrapper gives each pool thread the caller's Spark local properties
    # (job group, scheduler pool, description) and session tags.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(inheritable_thread_target(spark)(attempt), tasks))

