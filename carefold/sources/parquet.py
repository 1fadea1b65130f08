"""Parquet datasets: stored profiles and flat copies.

``overwrite_parquet`` replaces a dataset with a batch of rows.  An empty
batch still leaves a readable dataset that keeps the batch's columns and
types, so readers of a dimension never fail on a quiet day.

``replace_copy`` does the same for copies that must outlive a failed run:
readers (``read_copy``) see the old rows until the new ones are complete.

Stores that grow by numbered batches live in one of two parts (``live_part``).
Compacting writes the other part and switches to it (``switch_part``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carefold.sources.workspace import path_exists


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` with the rows of ``df`` (flat or nested).

    The target must not be a source of ``df``: Spark clears the folder
    before the new files land.
    """
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored dataset; with ``schema`` one that is missing, or has no file yet, reads as empty."""
    if schema is None:
        return spark.read.parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------- #
# Notes: the newest of a numbered series of single rows
# --------------------------------------------------------------------------- #


def note(row: DataFrame, path: str, number: int) -> None:
    """Store ``row`` (one row) as note ``number`` at ``path``.

    Two folders take turns, so the note before stays readable until this one is
    complete, and however many are written, two are kept.
    """
    overwrite_parquet(row.withColumn("number", F.lit(int(number))), f"{path}/turn={number % 2}")


def newest_note(spark: SparkSession, path: str) -> DataFrame | None:
    """The note with the largest ``number`` among those complete at ``path``, as a one-row table."""
    complete = [turn for turn in (f"{path}/turn=0", f"{path}/turn=1") if path_exists(spark, f"{turn}/_SUCCESS")]
    return spark.read.parquet(*complete).orderBy(F.desc("number")).limit(1) if complete else None


# --------------------------------------------------------------------------- #
# Copies replaced as a whole
# --------------------------------------------------------------------------- #


def _version(spark: SparkSession, path: str) -> int:
    # Folders starting with "_" are hidden from readers of the dataset itself.
    newest = newest_note(spark, f"{path}/_versions")
    return 0 if newest is None else newest.first()["number"]


def _version_path(path: str, version: int) -> str:
    return f"{path}/_copy_{version % 2}"


def replace_copy(df: DataFrame, path: str) -> None:
    """Replace the copy at ``path`` with the rows of ``df``, all at once.

    Two folders take turns: the new rows go where the last copy but one was, and
    become the current copy when their version is noted.  A run that fails before
    that leaves the current copy alone, and ``df`` may read it.
    """
    version = _version(df.sparkSession, path) + 1
    overwrite_parquet(df, _version_path(path, version))
    note(df.sparkSession.range(1), f"{path}/_versions", version)


def read_copy(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current copy at ``path``; empty with ``schema`` before the first one is complete."""
    version = _version(spark, path)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(_version_path(path, version)).select(*schema.names)


# --------------------------------------------------------------------------- #
# Numbered batches
# --------------------------------------------------------------------------- #


@dataclass(frozen=True)
class LivePart:
    """Where the batches of a store are: the ``folder`` in use, and the batch that holds all up to ``base``."""

    generation: int
    base: int
    folder: str


def live_part(spark: SparkSession, path: str) -> LivePart:
    """The part of the store at ``path`` that readers and new batches use."""
    newest = newest_note(spark, f"{path}/_parts")
    generation, base = (0, 0) if newest is None else newest.select("number", "base").first()
    return LivePart(generation, base, f"{path}/part={generation % 2}")


def switch_part(df: DataFrame, path: str, base: int, fmt: str = "parquet") -> None:
    """Let the store at ``path`` go on from ``df``, which holds what its batches up to ``base`` come to.

    The rows go to the part not in use, in place of what it held, and that part comes
    into use when this is noted.  Until then readers see the old one, which stays on disk
    until the next switch; so a store holds two parts at most, and listing the live
    one does not depend on how many batches came before ``base``.
    """
    spark = df.sparkSession
    live = live_part(spark, path)
    rows = df.withColumn("batch_id", F.lit(int(base))).write.mode("overwrite").option("partitionOverwriteMode", "static")
    following = live.generation + 1
    rows.partitionBy("batch_id").format(fmt).options(**_format_options(fmt)).save(f"{path}/part={following % 2}")
    note(spark.range(1).select(F.lit(int(base)).alias("base")), f"{path}/_parts", following)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as folder ``batch_id=<n>`` of a dataset partitioned by batch.

    Only that one folder is replaced, so a rerun of a batch rewrites its own
    rows, also with none at all, and leaves every other batch alone.
    """
    (
        df.drop("batch_id")
        .write.mode("overwrite")
        .format(fmt)
        .options(**_format_options(fmt))
        .save(f"{path}/batch_id={int(batch_id)}")
    )


def _format_options(fmt: str) -> dict[str, str]:
    if fmt == "json":
        from carefold.sources.documents import JSON_OPTIONS

        return dict(JSON_OPTIONS)
    return {}
