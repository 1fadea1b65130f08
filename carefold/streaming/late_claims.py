"""Claims handed on once each, marked late or set aside by how far they lie behind.

Claims arrive in the order of their ids, but some speak of days long past.  Each is
compared with the latest time seen on any claim before it.  All that a run needs to know
of earlier ones is that time, which is noted once a batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.operators.incremental import SyncJob, SyncResult, sync_table
from carefold.operators.relational import sized_broadcast
from carefold.sources.parquet import newest_note, note, read_parquet, write_batch_partition
from carefold.sources.tables import read_table
from carefold.sources.workspace import run_folder
from carefold.streaming.feeds import run_feed

LONGEST_DELAY_DAYS = 14
BLOCK = 100_000  # ids put in order by one task


def with_lateness(claims: DataFrame, mark: str | None = None) -> DataFrame:
    """``claims`` with the ``Mark`` each is compared with, and its ``Status``; resent copies once.

    ``mark`` is the latest time before these claims, as text.  Claims are ordered in blocks
    of ids, and each block starts from the latest time of the blocks before it, so no
    task orders more than ``BLOCK`` claims, and one orders a short row per block.
    A claim without a time is on time and marks nothing.
    """
    rows = claims.dropDuplicates(["ClaimActivityId"]).withColumn("_block", F.floor(F.col("ClaimActivityId") / BLOCK))
    latest = claims.groupBy(F.floor(F.col("ClaimActivityId") / BLOCK).alias("_block")).agg(F.max("TransactionDate").alias("_latest"))
    blocks_before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    known = F.lit(mark).cast("timestamp_ntz")
    starts = latest.select("_block", F.greatest(F.max("_latest").over(blocks_before), known).alias("_start"))
    claims_before = Window.partitionBy("_block").orderBy("ClaimActivityId").rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.join(sized_broadcast(starts), "_block").withColumn("Mark", F.greatest(F.max("TransactionDate").over(claims_before), "_start"))
    behind = F.col("TransactionDate") < F.col("Mark")
    expired = F.col("TransactionDate") < F.col("Mark") - F.expr(f"INTERVAL '{LONGEST_DELAY_DAYS}' DAY")
    status = F.when(expired, "expired").when(behind, "late").otherwise("on time")
    return marked.withColumn("Status", status).select(*claims.columns, "Mark", "Status")


def lateness_batches(spark: SparkSession, folder: str):
    """A handler that writes a batch's claims to ``accepted`` or ``expired`` in ``folder`` and then notes the latest time.

    A batch handled again after a failure starts from the note before it and replaces its own rows.
    """
    marks = f"{folder}/marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = newest_note(spark, marks)
        number, mark = (0, None) if before is None else before.select("number", "mark").first()
        if number >= batch_id:
            return
        claims = with_lateness(batch.drop("batch_id"), mark)
        write_batch_partition(claims.where("Status != 'expired'"), f"{folder}/accepted", batch_id)
        write_batch_partition(claims.where("Status = 'expired'"), f"{folder}/expired", batch_id)
        latest = F.greatest(F.max("TransactionDate"), F.lit(mark).cast("timestamp_ntz"))
        note(batch.agg(latest.cast("string").alias("mark")), marks, batch_id)

    return handle


def feed_claims(spark: SparkSession, claims: DataFrame, folder: str) -> SyncResult:
    """One run of the feed over the claims new since the last one, continuing where the state in ``folder`` ends."""
    landing = SyncJob(
        name="claims_in_order", tracking="ClaimActivityId", target=f"{folder}/landed", offsets=f"{folder}/offsets", mode="append"
    )
    result = sync_table(spark, claims, landing)
    run_feed(spark, landing, claims.schema, lateness_batches(spark, folder), f"{folder}/checkpoint")
    return result


def claims_with_status(spark: SparkSession, claims: DataFrame, folder: str) -> DataFrame:
    """All claims the feed in ``folder`` has seen, those set aside included, with every source column."""
    schema = with_lateness(claims.limit(0)).schema
    parts = [read_parquet(spark, f"{folder}/{part}", schema) for part in ("accepted", "expired")]
    return parts[0].unionByName(parts[1]).select(*schema.names)


def late_claims_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every claim activity, streamed once, with the time it is compared with and its status."""
    folder, claims = run_folder(spark, "late_claims_feed"), read_table(spark, root, "claim_activities")
    feed_claims(spark, claims, folder)
    return claims_with_status(spark, claims, folder).select("ClaimActivityId", "TransactionDate", "Mark", "Status")


LATE_CLAIMS_SQL = """
WITH c AS (SELECT DISTINCT ClaimActivityId, TransactionDate FROM claim_activities),
m AS (SELECT *, max(TransactionDate) OVER (ORDER BY ClaimActivityId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS Mark FROM c)
SELECT ClaimActivityId, TransactionDate, Mark,
       CASE WHEN TransactionDate < Mark - INTERVAL 14 DAY THEN 'expired' WHEN TransactionDate < Mark THEN 'late' ELSE 'on time' END AS Status
FROM m
"""
