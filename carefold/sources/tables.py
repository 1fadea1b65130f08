"""Reading the source tables.

Every source table is one Parquet dataset named ``<name>.parquet`` under a
tables folder.  Reads are lazy: Catalyst prunes the columns a job selects
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def lookup(spark: SparkSession, root: str, code_set: str) -> DataFrame:
    """Rows of one code set of ``lookup_codes`` (payer, client, denial_reason, ...)."""
    from pyspark.sql import functions as F

    return read_table(spark, root, "lookup_codes").where(F.col("Lookup") == F.lit(code_set))
