"""Run a job against a tables folder, keeping its state in a folder of your choice.

    spark-submit --py-files carefold.zip -m carefold scheduled --tables /data/tables --state /shared/carefold
    python -m carefold report --tables /data/tables --output /shared/reports/drug_utilization

``scheduled``, ``static``, ``master`` and the two feeds are incremental: offsets, copies and
indexes live under ``--state``, so each run picks up where the last one
stopped.  ``report`` and ``erx-json`` write their result to ``--output``.
The summary of a sync is printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from carefold.operators.incremental import summary_frame
from carefold.plans import documents, erx, profiles, report, syncs
from carefold.sources.documents import export_json_lines
from carefold.sources.parquet import overwrite_parquet
from carefold.sources.tables import read_table
from carefold.streaming import feeds


def run_prior_request_feed(spark: SparkSession, tables: str, state: str) -> DataFrame:
    requests = read_table(spark, tables, "prior_requests")
    return summary_frame(spark, [feeds.feed_prior_request_documents(spark, tables, requests, state)])


def run_erx_feed(spark: SparkSession, tables: str, state: str) -> DataFrame:
    activities = read_table(spark, tables, "erx_activities")
    return summary_frame(spark, [feeds.feed_erx_documents(spark, tables, activities, state)])


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carefold", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["scheduled", "static", "master", "prior-request-feed", "erx-feed", "report", "erx-json"])
    parser.add_argument("--tables", required=True, help="folder with one <name>.parquet per source table")
    parser.add_argument("--state", help="shared folder for offsets, copies and indexes (sync jobs)")
    parser.add_argument("--output", help="where report and erx-json write their result")
    parser.add_argument("--drug-codes", nargs="+", help="the report's drugs (default: all)")
    parser.add_argument("--date-from", default=report.REPORT_FROM)
    parser.add_argument("--date-to", default=report.REPORT_TO)
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"carefold-{args.job}").getOrCreate()

    runs = {
        "scheduled": documents.run_scheduled_jobs,
        "static": syncs.run_static_data_sync,
        "master": profiles.run_master_data_sync,
        "prior-request-feed": run_prior_request_feed,
        "erx-feed": run_erx_feed,
    }
    if args.job in runs:
        if not args.state:
            parser.error("--state is required for sync jobs")
        runs[args.job](spark, args.tables, args.state).show(truncate=False)
    elif not args.output:
        parser.error("--output is required for report and erx-json")
    elif args.job == "report":
        merged = report.merged_sources(spark, args.tables, distinct=False)
        tables = [spark.read.parquet(f"{args.tables}/{n}.parquet") for n in ("drug_master", "lookup_codes", "facility_master", "clinician_master")]
        overwrite_parquet(report.build_drug_utilization_report(merged, *tables, args.date_from, args.date_to, args.drug_codes), args.output)
    else:
        export_json_lines(erx.erx_documents(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
