"""Comparing a synced copy with its source, and bringing it in line.

An incremental sync never sees rows that arrive late, change without a new
tracking value, or are deleted.  A reconciliation finds them: both sides are summed
up by ranges of hashed keys, and only ranges whose sums differ are compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators.incremental import SyncJob, read_offset, read_target
from carefold.sources.parquet import overwrite_parquet, switch_part
from carefold.sources.workspace import run_folder

RANGES = 65_536  # of hashed keys; a difference costs the comparison of one range


def _range(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(RANGES)).alias("_range")


def range_digests(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per range of hashed keys, its number of rows and two sums over all columns, NULLs told apart by column."""
    columns = [c for name in sorted(rows.columns) for c in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).alias(f"_sum{seed}") for seed in (1, 2)]
    return rows.groupBy(_range(key)).agg(F.count(F.lit(1)).alias("_n"), *sums)


def differences(source: DataFrame, copy: DataFrame, key: list[str]) -> DataFrame:
    """The keys on which ``source`` and ``copy`` disagree, with ``Difference``.

    ``missing``: only the source has the key; ``deleted``: only the copy has it;
    ``changed``: both do, and any column differs (NULL equals NULL).  Both sides have
    the same columns and one row per key; NULL keys take no part.
    """
    names = [c for c in source.columns if c not in key]
    known = " AND ".join(f"`{k}` IS NOT NULL" for k in key)
    source, copy = source.where(known), copy.select(*source.columns).where(known)
    sums = ["_range", "_n", "_sum1", "_sum2"]
    ours, theirs = range_digests(source, key).select(*sums), range_digests(copy, key).select(*sums)
    # A range stands twice where its sums agree, once or with two values where they don't.
    differ = ours.unionByName(theirs).groupBy(*sums).count().where("count = 1").select("_range").distinct()

    def side(rows: DataFrame, name: str) -> DataFrame:
        in_range = rows.withColumn("_range", _range(key)).join(F.broadcast(differ), "_range", "left_semi")
        return in_range.select(*key, F.struct(F.lit(1).alias("_there"), *names).alias(name))

    both = side(source, "_ours").join(side(copy, "_theirs"), key, "full").where(~F.col("_ours").eqNullSafe(F.col("_theirs")))
    kind = F.when(F.col("_theirs").isNull(), "missing").when(F.col("_ours").isNull(), "deleted").otherwise("changed")
    return both.select(*key, kind.alias("Difference"))


def reconcile(spark: SparkSession, source: DataFrame, job: SyncJob) -> DataFrame:
    """Bring the merged copy of ``job`` in line with ``source`` and return the differences there were.

    The copy is compacted on the way and readers see the old one until the new one is
    complete.  The stored offset stays, so the next sync goes on as before.  A
    copy that was never synced is left alone, as there is nothing to repair.
    """
    key, offset = list(job.key), read_offset(spark, job.offsets)
    copy = read_target(spark, job, source.schema)
    path = run_folder(spark, "differences")
    overwrite_parquet(differences(source, copy, key), path)
    found = spark.read.parquet(path)
    if offset is not None and not found.isEmpty():
        right = copy.join(found, key, "left_anti").select(*source.columns)
        repaired = source.join(found.where("Difference != 'deleted'"), key, "left_semi").select(*source.columns)
        switch_part(right.unionByName(repaired), job.target, offset.batch_id)
    return found
