"""Table syncs: lookup copies, landed feeds, offsets and the scheduled pass.

Every job here is a ``SyncJob`` run through ``sync_table`` (or
``full_refresh``), so they share one lifecycle: read the offset, write
the rows above it, then commit.  The functions of ``(spark, root)`` run a
first pass from empty state in a fresh folder under the session's shared
state folder and return what a reader of the result sees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators import incremental as inc
from carefold.operators.incremental import SyncJob, SyncResult, read_target, summary_frame, sync_table
from carefold.sources.documents import read_upsert_index, upsert_documents
from carefold.sources.tables import read_table
from carefold.sources.workspace import run_folder


@dataclass(frozen=True)
class SyncSpec:
    """A sync described as data: source table, tracking column, target and mode.

    ``key`` defaults to the source's first column for ``merge`` mode;
    ``compact_every`` compacts a merged copy after every n-th batch.
    """

    source: str
    tracking: str
    mode: str = "merge"
    key: tuple[str, ...] = ()
    dedupe: bool = True
    compact_every: int = 0

    def job(self, folder: str, key: tuple[str, ...]) -> SyncJob:
        return SyncJob(
            name=self.source, tracking=self.tracking, target=f"{folder}/profiles/{self.source}",
            offsets=f"{folder}/offsets/{self.source}", mode=self.mode, key=key,
            dedupe=self.dedupe and self.mode == "merge", compact_every=self.compact_every,
        )


# Independent syncs submitted at once by the multi-table jobs.
PARALLEL_SYNCS = 4


def run_spec(spark: SparkSession, root: str, spec: SyncSpec, folder: str) -> SyncResult:
    """One sync of ``spec`` with its target and offsets under ``folder``."""
    source = read_table(spark, root, spec.source)
    key = spec.key or ((source.columns[0],) if spec.mode == "merge" else ())
    return sync_table(spark, source, spec.job(folder, key))


def run_specs(spark: SparkSession, root: str, specs: list[SyncSpec], folder: str, parallelism: int = PARALLEL_SYNCS) -> list:
    """Run each spec as one sync, several at once; a failing job is reported and the others still run."""
    tasks = [(spec.source, spec.tracking, partial(run_spec, spark, root, spec, folder)) for spec in specs]
    return inc.run_independent(spark, tasks, parallelism)


# --------------------------------------------------------------------------- #
# Lookup tables and configured syncs
# --------------------------------------------------------------------------- #

# The static lookup tables and their tracking columns.
STATIC_SPECS = (
    SyncSpec("clinician_master", "LastEditDateTime"),
    SyncSpec("facility_master", "LastEditDateTime"),
    SyncSpec("drug_master", "LastEditedDatetime"),
    SyncSpec("icd_ranges", "Pkey"),
    SyncSpec("lookup_codes", "Pkey"),
)


def run_static_data_sync(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """One pass of the static lookup syncs; a summary row per job."""
    return summary_frame(spark, run_specs(spark, root, list(STATIC_SPECS), folder))


def static_data_sync(spark: SparkSession, root: str) -> DataFrame:
    """The first daily lookup sync from empty state."""
    return run_static_data_sync(spark, root, run_folder(spark, "static_data_sync"))


STATIC_DATA_SYNC_SQL = """
SELECT 'clinician_master' AS job, 'LastEditDateTime' AS tracking, count(LastEditDateTime) AS rows,
       max(LastEditDateTime) AS mark_ts, CAST(NULL AS BIGINT) AS mark_key FROM clinician_master
UNION ALL SELECT 'facility_master', 'LastEditDateTime', count(LastEditDateTime), max(LastEditDateTime), NULL
  FROM facility_master
UNION ALL SELECT 'drug_master', 'LastEditedDatetime', count(LastEditedDatetime), max(LastEditedDatetime), NULL
  FROM drug_master
UNION ALL SELECT 'icd_ranges', 'Pkey', count(Pkey), NULL, max(Pkey) FROM icd_ranges
UNION ALL SELECT 'lookup_codes', 'Pkey', count(Pkey), NULL, max(Pkey) FROM lookup_codes
"""

# Transaction feeds synced by their own keys or times, merged by row key.
CONFIGURED_SPECS = (
    SyncSpec("prior_requests", "CreatedOn", key=("PriorRequestId",)),
    SyncSpec("erx_requests", "RXId", key=("RXId",)),
    SyncSpec("erx_activities", "eRxAuthorizationActivityId", key=("ActivityId",)),
    SyncSpec("claim_activities", "ClaimActivityId", key=("ClaimActivityId",)),
)


def configured_sync(spark: SparkSession, root: str) -> DataFrame:
    """Run the configured feed syncs from a list of specs; a summary row per job."""
    results = run_specs(spark, root, list(CONFIGURED_SPECS), run_folder(spark, "configured_sync"))
    return summary_frame(spark, results)


CONFIGURED_SYNC_SQL = """
SELECT 'prior_requests' AS job, 'CreatedOn' AS tracking, count(CreatedOn) AS rows, max(CreatedOn) AS mark_ts,
       CAST(NULL AS BIGINT) AS mark_key FROM prior_requests
UNION ALL SELECT 'erx_requests', 'RXId', count(RXId), NULL, max(RXId) FROM erx_requests
UNION ALL SELECT 'erx_activities', 'eRxAuthorizationActivityId', count(eRxAuthorizationActivityId), NULL,
  max(eRxAuthorizationActivityId) FROM erx_activities
UNION ALL SELECT 'claim_activities', 'ClaimActivityId', count(ClaimActivityId), NULL, max(ClaimActivityId)
  FROM claim_activities
"""


# --------------------------------------------------------------------------- #
# Deltas and marks
# --------------------------------------------------------------------------- #

# Claim-feed offset used by the example delta jobs.
CLAIM_OFFSET = "2021-01-01 00:00:00"


def claims_after_offset(spark: SparkSession, root: str, mark: str | None = CLAIM_OFFSET) -> DataFrame:
    """Claim activities strictly later than the offset (no offset: all dated rows)."""
    return inc.rows_after(read_table(spark, root, "claim_activities"), "TransactionDate", mark)


CLAIMS_AFTER_OFFSET_SQL = """
SELECT * FROM claim_activities WHERE TransactionDate > TIMESTAMP '2021-01-01 00:00:00'
"""


def authorized_activities_after_key(spark: SparkSession, root: str, mark: str | None = None) -> DataFrame:
    """E-prescription activities with an authorization key strictly above the offset."""
    return inc.rows_after(read_table(spark, root, "erx_activities"), "eRxAuthorizationActivityId", mark)


AUTHORIZED_ACTIVITIES_AFTER_KEY_SQL = """
SELECT * FROM erx_activities WHERE eRxAuthorizationActivityId IS NOT NULL
"""


def claim_batch_size(spark: SparkSession, root: str, mark: str | None = CLAIM_OFFSET) -> DataFrame:
    """Rows of the claim feed above the offset, and the table's total rows."""
    return inc.count_rows(read_table(spark, root, "claim_activities"), "TransactionDate", mark)


CLAIM_BATCH_SIZE_SQL = """
SELECT count(*) FILTER (WHERE TransactionDate > TIMESTAMP '2021-01-01 00:00:00') AS rows, count(*) AS total
FROM claim_activities
"""


def feed_marks(spark: SparkSession, root: str) -> DataFrame:
    """The high-water marks of the claim and authorized-activity feeds."""
    claims = inc.high_water_mark(read_table(spark, root, "claim_activities"), "TransactionDate").select(
        F.lit("claim_activities").alias("table"), F.lit("TransactionDate").alias("column"),
        F.col("mark").alias("mark_ts"), F.lit(None).cast("bigint").alias("mark_key"),
    )
    acts = inc.high_water_mark(read_table(spark, root, "erx_activities"), "eRxAuthorizationActivityId").select(
        F.lit("erx_activities").alias("table"), F.lit("eRxAuthorizationActivityId").alias("column"),
        F.lit(None).cast(claims.schema["mark_ts"].dataType).alias("mark_ts"), F.col("mark").cast("bigint").alias("mark_key"),
    )
    marks = claims.unionByName(acts)
    return marks.where(F.col("mark_ts").isNotNull() | F.col("mark_key").isNotNull())


FEED_MARKS_SQL = """
SELECT * FROM (
  SELECT 'claim_activities' AS "table", 'TransactionDate' AS "column", max(TransactionDate) AS mark_ts,
         CAST(NULL AS BIGINT) AS mark_key FROM claim_activities
  UNION ALL
  SELECT 'erx_activities', 'eRxAuthorizationActivityId', NULL, max(eRxAuthorizationActivityId) FROM erx_activities
) WHERE mark_ts IS NOT NULL OR mark_key IS NOT NULL
"""


# --------------------------------------------------------------------------- #
# Landed feeds
# --------------------------------------------------------------------------- #


def claim_landing_job(folder: str) -> SyncJob:
    return SyncJob(
        name="claim_activities", tracking="ClaimActivityId", target=f"{folder}/landed/claim_activities",
        offsets=f"{folder}/offsets/claim_activities", mode="merge", key=("ClaimActivityId",), dedupe=True,
    )


def erx_activity_landing_job(folder: str) -> SyncJob:
    return SyncJob(
        name="erx_activities", tracking="eRxAuthorizationActivityId", target=f"{folder}/landed/erx_activities",
        offsets=f"{folder}/offsets/erx_activities", mode="merge", key=("ActivityId",), dedupe=True,
    )


def land_claim_activities(spark: SparkSession, root: str) -> DataFrame:
    """Land the claim feed by its key into a merged copy and return the copy."""
    source = read_table(spark, root, "claim_activities")
    job = claim_landing_job(run_folder(spark, "land_claim_activities"))
    sync_table(spark, source, job)
    return read_target(spark, job, source.schema)


LANDED_CLAIMS_SQL = "SELECT DISTINCT * FROM claim_activities"


def land_erx_activities(spark: SparkSession, root: str) -> DataFrame:
    """Land newly authorized activities by their authorization key, merged by activity."""
    source = read_table(spark, root, "erx_activities")
    job = erx_activity_landing_job(run_folder(spark, "land_erx_activities"))
    sync_table(spark, source, job)
    return read_target(spark, job, source.schema)


LANDED_AUTHORIZED_ACTIVITIES_SQL = "SELECT DISTINCT * FROM erx_activities WHERE eRxAuthorizationActivityId IS NOT NULL"


def stored_activity_offset(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the authorized activities, then read the stored offset back."""
    source = read_table(spark, root, "erx_activities")
    job = erx_activity_landing_job(run_folder(spark, "resume_from_offset"))
    sync_table(spark, source, job)
    return inc.read_offset_table(spark, job.offsets)


STORED_ACTIVITY_OFFSET_SQL = """
SELECT max(eRxAuthorizationActivityId) AS lastwindow FROM erx_activities
"""


def repeated_claim_sync(spark: SparkSession, root: str) -> DataFrame:
    """Sync the claim feed twice with nothing new in between: (run, rows, lastwindow)."""
    source = read_table(spark, root, "claim_activities")
    job = claim_landing_job(run_folder(spark, "empty_batch_guard"))
    runs = []
    for run in (1, 2):
        result = sync_table(spark, source, job)
        stored = inc.read_offset(spark, job.offsets)
        runs.append((run, result.rows, stored.mark if stored else None))
    return spark.createDataFrame(runs, "run int, rows bigint, lastwindow string").select(
        "run", "rows", F.col("lastwindow").cast("bigint").alias("lastwindow")
    )


REPEATED_CLAIM_SYNC_SQL = """
SELECT 1 AS run, count(ClaimActivityId) AS rows, max(ClaimActivityId) AS lastwindow FROM claim_activities
UNION ALL
SELECT 2, 0, max(ClaimActivityId) FROM claim_activities
"""


def repeated_facility_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the facility copy in full twice: (run, rows written, lastwindow)."""
    source = read_table(spark, root, "facility_master")
    folder = run_folder(spark, "full_refresh_with_mark")
    job = SyncJob(name="facility", tracking="LastEditDateTime", target=f"{folder}/profiles/facility",
                  offsets=f"{folder}/offsets/facility", mode="replace")
    runs = []
    for run in (1, 2):
        result = inc.full_refresh(spark, source, job)
        runs.append((run, result.rows, result.mark))
    out = spark.createDataFrame(runs, "run int, rows bigint, lastwindow string")
    return out.select("run", "rows", F.col("lastwindow").cast(source.schema["LastEditDateTime"].dataType).alias("lastwindow"))


REPEATED_FACILITY_REFRESH_SQL = """
SELECT 1 AS run, count(*) AS rows, max(LastEditDateTime) AS lastwindow FROM facility_master
UNION ALL
SELECT 2, count(*), max(LastEditDateTime) FROM facility_master
"""


# --------------------------------------------------------------------------- #
# Query to index
# --------------------------------------------------------------------------- #


def query_to_index_run(
    spark: SparkSession,
    source: DataFrame,
    index_path: str,
    offsets_path: str,
    tracking: str,
    id_column: str,
) -> SyncResult:
    """Send the source's new rows, unaggregated, to a keyed document index.

    The delta is the rows above the stored key offset; nothing is written or
    committed when it is empty; documents are upserted by ``id_column`` (the
    row with the largest tracking value wins) as the batch's own folder, and
    the offset is committed after the write.
    """
    job = SyncJob(name="query_to_index", tracking=tracking, target=index_path, offsets=offsets_path, mode="append")
    batch = inc.plan_batch(spark, source, job)
    if batch.rows == 0:
        return SyncResult(job.name, tracking, 0, None, inc.is_temporal(batch.dtype), None, False)
    upsert_documents(inc.delta_rows(source, job, batch), index_path, id_column, tracking, batch.batch_id)
    inc.commit_batch(spark, job, batch)
    return SyncResult(job.name, tracking, batch.rows, batch.upper, inc.is_temporal(batch.dtype), batch.batch_id, True)


def claims_to_index(spark: SparkSession, root: str) -> DataFrame:
    """Index the claim feed by ClaimActivityId and return the index's documents."""
    source = read_table(spark, root, "claim_activities")
    folder = run_folder(spark, "query_to_index")
    query_to_index_run(spark, source, f"{folder}/index", f"{folder}/offsets", "ClaimActivityId", "ClaimActivityId")
    return read_upsert_index(spark, f"{folder}/index", source.schema, "ClaimActivityId")


def stored_facility_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Sync the facility list, then open its stored copy as the facility dimension."""
    from carefold.plans import erx

    folder = run_folder(spark, "parquet_profile_scan")
    spec = STATIC_SPECS[1]
    source = read_table(spark, root, spec.source)
    job = spec.job(folder, (source.columns[0],))
    sync_table(spark, source, job)
    return erx.facility_dim(read_target(spark, job, source.schema))


STORED_FACILITY_DIMENSION_SQL = """
SELECT ProviderID AS FacilityProviderID, Pkey AS PkeyFacility, FacilityName, FacilityLicenseTypeKey, FacilityID,
       FacilityPhone, FacilityEmail, FacilityCategory, FacilitySpecialization, FacilityRegion,
       CreatedDateTime AS FacilityCreatedDateTime, LastEditDateTime AS FacilityLastEditDateTime
FROM facility_master WHERE LastEditDateTime IS NOT NULL
"""
