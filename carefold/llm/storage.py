"""Intermediate tables on the shared file system."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefold.operators.relational import sized_broadcast
from carefold.sources.workspace import run_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df``, computed once and written to a new folder that every executor can read.

    Later steps read the table instead of repeating the work, also after an
    executor is lost, and the planner knows its size.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ids_are_keys(documents: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` of its own, an integer; reads that column only."""
    if documents.schema["doc_id"].dataType.typeName() not in ("byte", "short", "integer", "long"):
        return False
    counts = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where("doc_id IS NULL OR n_rows > 1").isEmpty()


def numbered(documents: DataFrame) -> DataFrame:
    """Every row as ``document`` with a ``row_key`` of its own, written so that the keys stay."""
    rows = documents.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("document"))
    return written(rows, "numbered-documents")


def report_per_row(documents: DataFrame, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``report`` says of every row of ``documents``, also where ids are missing or repeated.

    ``report`` gets ``doc_id`` and ``text`` and returns one row per ``doc_id``.
    """
    texts = documents.select("doc_id", "text")
    if ids_are_keys(documents):
        return report(texts)
    rows = numbered(texts)
    found = report(rows.select(F.col("row_key").alias("doc_id"), F.col("document.text").alias("text")))
    ids = rows.select("row_key", F.col("document.doc_id").alias("id"))
    others = [c for c in found.columns if c != "doc_id"]
    return found.join(ids, F.col("doc_id") == F.col("row_key")).select(F.col("id").alias("doc_id"), *others)


def without_found(documents: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents except those that ``find`` names, all columns as they were.

    ``find`` gets ``doc_id`` and ``text`` and returns the ``doc_id`` of the rows to
    drop.  Where ids are missing or repeated it gets row keys in their place, so a
    row never goes because of another one's text.
    """
    if ids_are_keys(documents):
        rows = documents.select(F.col("doc_id").alias("row_key"), F.struct("*").alias("document"))
    else:
        rows = numbered(documents)
    found = find(rows.select(F.col("row_key").alias("doc_id"), F.col("document.text").alias("text")))
    dropped = written(found.select(F.col("doc_id").alias("row_key")), "dropped-rows")
    return rows.join(sized_broadcast(dropped), "row_key", "left_anti").select("document.*")
