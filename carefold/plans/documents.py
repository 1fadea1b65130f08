"""Document feeds: incremental prior-request and e-prescription documents.

* The prior-request feed reads requests created after its offset, builds
  their documents and appends them to an index with generated ids.
* The e-prescription feed reads activities authorized after its key
  offset.  Since one prescription's activities may be authorized in
  different batches, it rebuilds the *whole* document of every
  prescription touched by the batch (a semi-join of all authorized
  activities to the changed ids) and upserts it by ``RXId``; a later
  document replaces the earlier one.

Both commit their offset only after the documents are written.  The
scheduled pass runs the lookup syncs and then both feeds, one job at a
time, with the eRx feed reading the lookup copies just written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators import incremental as inc
from carefold.operators.incremental import SyncJob, SyncResult, read_target
from carefold.operators.relational import sized_broadcast
from carefold.plans import erx, prior_requests, syncs
from carefold.sources.documents import append_documents, export_json_lines, read_json_lines, upsert_documents
from carefold.sources.tables import read_table
from carefold.sources.workspace import run_folder

logger = logging.getLogger(__name__)


def prior_request_document_job(folder: str) -> SyncJob:
    return SyncJob(
        name="prior_request_documents", tracking="CreatedOn", target=f"{folder}/indexes/prior_request_documents",
        offsets=f"{folder}/offsets/prior_request_documents", mode="append",
    )


def erx_document_job(folder: str) -> SyncJob:
    return SyncJob(
        name="erx_documents", tracking="eRxAuthorizationActivityId", target=f"{folder}/indexes/erx_documents",
        offsets=f"{folder}/offsets/erx_documents", mode="append",
    )


def run_prior_request_documents(
    spark: SparkSession, requests: DataFrame, sources: dict[str, DataFrame], job: SyncJob
) -> tuple[SyncResult, int | None]:
    """One run of the prior-request feed; returns the sync result and documents written."""
    batch = inc.plan_batch(spark, requests, job)
    if batch.rows == 0:
        return SyncResult(job.name, job.tracking, 0, None, True, None, False), 0
    delta = inc.delta_rows(requests, job, batch)
    docs = prior_requests.build_prior_request_documents(delta, **prior_requests.sources_for(delta, sources))
    written = append_documents(docs, job.target, batch_id=batch.batch_id)
    inc.commit_batch(spark, job, batch)
    return SyncResult(job.name, job.tracking, batch.rows, batch.upper, True, batch.batch_id, True), written


def run_erx_documents(
    spark: SparkSession,
    activities: DataFrame,
    requests: DataFrame,
    diagnoses: DataFrame,
    dims: dict[str, DataFrame],
    job: SyncJob,
) -> tuple[SyncResult, int | None]:
    """One run of the e-prescription feed; returns the sync result and documents written.

    Every prescription with an activity authorized in this batch is rebuilt
    whole (all its authorized activities, all its diagnoses) and upserted.
    """
    authorized = erx.authorized(activities)
    batch = inc.plan_batch(spark, authorized, job)
    if batch.rows == 0:
        return SyncResult(job.name, job.tracking, 0, None, False, None, False), 0
    # The prescriptions this batch touched; a run's work then follows them,
    # not the whole history of requests, activities and diagnoses.
    changed = sized_broadcast(inc.delta_rows(authorized, job, batch).select(F.col("ErxId").alias("RXId")).distinct())
    touched = requests.join(changed, "RXId", "left_semi")
    whole = authorized.join(changed.withColumnRenamed("RXId", "ErxId"), "ErxId", "left_semi")
    their_diagnoses = diagnoses.join(changed.withColumnRenamed("RXId", "RequestId"), "RequestId", "left_semi")
    docs = erx.build_erx_documents(touched, whole, their_diagnoses, dims)
    written = upsert_documents(docs, job.target, "RXId", "RXId", batch.batch_id)
    inc.commit_batch(spark, job, batch)
    return SyncResult(job.name, job.tracking, batch.rows, batch.upper, False, batch.batch_id, True), written


def prior_request_document_feed(spark: SparkSession, root: str, folder: str) -> tuple[SyncResult, int | None]:
    """The prior-request feed over the tables under ``root``."""
    return run_prior_request_documents(
        spark, read_table(spark, root, "prior_requests"), prior_requests.prior_request_sources(spark, root),
        prior_request_document_job(folder),
    )


# --------------------------------------------------------------------------- #
# Export and the scheduled pass
# --------------------------------------------------------------------------- #


def erx_documents_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the e-prescription documents as JSON lines and read them back.

    One row per document: ``RXId`` and ``json``, the document as one JSON
    object with NULL fields kept.
    """
    path = f"{run_folder(spark, 'document_json_export')}/erx_documents"
    export_json_lines(erx.erx_documents(spark, root), path)
    return read_json_lines(spark, path, "RXId")


SUMMARY_COLUMNS = "job string, rows bigint, documents bigint, mark string, temporal boolean"


def run_scheduled_jobs(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """One pass of the scheduled jobs, in order, with a summary row per job.

    The static lookup syncs run first; then the prior-request feed; then the
    e-prescription feed, whose dimensions are the lookup copies just
    written.  A failing job is reported with NULL figures and does not stop
    the jobs after it.
    """
    rows = []
    static_jobs = {}
    for spec in syncs.STATIC_SPECS:
        try:
            source = read_table(spark, root, spec.source)
            job = spec.job(folder, (source.columns[0],))
            static_jobs[spec.source] = (job, source.schema)
            r = inc.sync_table(spark, source, job)
            rows.append((r.job, r.rows, None, r.mark, r.temporal))
        except Exception:  # reported with NULL figures
            logger.exception("job %s failed", spec.source)
            rows.append((spec.source, None, None, None, None))
    try:
        r, written = prior_request_document_feed(spark, root, folder)
        rows.append((r.job, r.rows, written, r.mark, r.temporal))
    except Exception:  # reported with NULL figures
        logger.exception("job prior_request_documents failed")
        rows.append(("prior_request_documents", None, None, None, None))
    dims: dict[str, DataFrame] = {}
    try:
        # The copies are read merge-on-read; the dimensions built from them
        # are small and each is used twice (size check, then broadcast), so
        # they are cached for this job and released after it.
        copies = {name: read_target(spark, job, schema) for name, (job, schema) in static_jobs.items()}
        dims = {name: dim.persist() for name, dim in erx.dimensions_from(copies).items()}
        r, written = run_erx_documents(
            spark, read_table(spark, root, "erx_activities"), read_table(spark, root, "erx_requests"),
            read_table(spark, root, "request_diagnoses"), dims, erx_document_job(folder),
        )
        rows.append((r.job, r.rows, written, r.mark, r.temporal))
    except Exception:  # reported with NULL figures
        logger.exception("job erx_documents failed")
        rows.append(("erx_documents", None, None, None, None))
    finally:
        for dim in dims.values():
            dim.unpersist()
    out = spark.createDataFrame(rows, SUMMARY_COLUMNS)
    return out.select(
        "job", "rows", "documents",
        F.when(F.col("temporal"), F.col("mark").cast("timestamp_ntz")).alias("mark_ts"),
        F.when(~F.col("temporal"), F.col("mark").cast("bigint")).alias("mark_key"),
    )


def scheduled_jobs_once(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled pass from empty state (no offsets, copies or indexes)."""
    return run_scheduled_jobs(spark, root, run_folder(spark, "scheduled_jobs_once"))


SCHEDULED_JOBS_ONCE_SQL = (
    """
WITH
clin AS (SELECT * FROM clinician_master WHERE LastEditDateTime IS NOT NULL),
fac AS (SELECT * FROM facility_master WHERE LastEditDateTime IS NOT NULL),
drug AS (SELECT * FROM drug_master WHERE LastEditedDatetime IS NOT NULL),
erx_docs AS (
  SELECT count(DISTINCT r.RXId) AS n
  FROM erx_activities a
  JOIN erx_requests r ON a.ErxId = r.RXId
  JOIN request_diagnoses g ON g.Source = 'eRx' AND g.RequestId = r.RXId
  JOIN clin c ON r.Clinician = c.ClinicianID
  JOIN lookup_codes p ON p.Lookup = 'payer' AND r.PayerID = p.Code
  JOIN fac f ON r.SenderId = f.ProviderID
  JOIN drug d ON a.ActivityCode = d.DrugCode
  JOIN lookup_codes dr ON dr.Lookup = 'denial_reason' AND a.AuthDenialCode = dr.Code
  JOIN icd_ranges i ON g.DiagnosisCode >= i.RangeStart AND g.DiagnosisCode <= i.RangeEnd
  WHERE a.eRxAuthorizationActivityId IS NOT NULL),
pr_docs AS (SELECT count(*) AS n FROM ("""
    + prior_requests.PRIOR_REQUEST_DOCUMENTS_SQL
    + """))
SELECT 'clinician_master' AS job, count(LastEditDateTime) AS rows, CAST(NULL AS BIGINT) AS documents,
       max(LastEditDateTime) AS mark_ts, CAST(NULL AS BIGINT) AS mark_key FROM clinician_master
UNION ALL SELECT 'facility_master', count(LastEditDateTime), NULL, max(LastEditDateTime), NULL FROM facility_master
UNION ALL SELECT 'drug_master', count(LastEditedDatetime), NULL, max(LastEditedDatetime), NULL FROM drug_master
UNION ALL SELECT 'icd_ranges', count(Pkey), NULL, NULL, max(Pkey) FROM icd_ranges
UNION ALL SELECT 'lookup_codes', count(Pkey), NULL, NULL, max(Pkey) FROM lookup_codes
UNION ALL SELECT 'prior_request_documents', count(CreatedOn), (SELECT n FROM pr_docs), max(CreatedOn), NULL
  FROM prior_requests
UNION ALL SELECT 'erx_documents', count(eRxAuthorizationActivityId), (SELECT n FROM erx_docs), NULL,
  max(eRxAuthorizationActivityId) FROM erx_activities
"""
)
