"""Removal of benchmark passages from training documents.

The benchmark's word windows form a small hash table that is broadcast to
every task; each document's windows are looked up in it while the documents
are scanned, so the documents themselves are never shuffled.  A hit is
confirmed on the words themselves before it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.expressions import (
    NOT_ALPHANUMERIC_ANY_CASE,
    covered_words,
    plain_words,
    same_words,
    window_text,
    word_windows,
)
from carefold.llm.storage import ids_are_keys, numbered, report_per_row, without_found
from carefold.operators.relational import sized_broadcast
from carefold.sources.tables import read_table

WINDOW = 10


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window of the items, with the ids of the items that hold it.

    An item of fewer than ``window`` words, but not none, is one window.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    whole = items.where(F.size("words") < window).select(
        "item_id",
        F.size("words").alias("length"),
        F.xxhash64("words").alias("window_hash"),
        F.concat(F.array_join("words", " "), F.lit(" ")).alias("window_words"),
    )
    long_items = word_windows(items, [window]).where("start >= 0").select(
        "item_id", "length", "window_hash", window_text().alias("window_words")
    )
    return (
        whole.unionByName(long_items)
        .groupBy("length", "window_hash", "window_words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The benchmark windows in each document: ``doc_id``, ``n_words``, ``spans`` and ``item_ids``.

    ``spans`` are the word spans (start, length) of the occurrences, ``item_ids``
    the sorted distinct ids of their items; both are empty for a clean document.
    A table of windows too large to broadcast is joined by shuffle instead, with
    the same result.  Documents that share an id are reported as one; items
    without an id count as hits but are not listed.
    """
    known = benchmark_windows(benchmark, window).withColumnsRenamed(
        {"length": "known_length", "window_hash": "known_hash"}
    )
    lengths = [r["known_length"] for r in known.select("known_length").distinct().collect()] or [window]
    windows = word_windows(documents.select("doc_id", plain_words(F.col("text")).alias("words")), lengths)
    same_window = (
        (F.col("length") == F.col("known_length"))
        & (F.col("window_hash") == F.col("known_hash"))
        & same_words("window_words")
    )
    hit = F.col("known_hash").isNotNull()
    return (
        windows.join(sized_broadcast(known), same_window, "left")
        .where(hit | (F.col("start") < 0))
        .select(
            "doc_id",
            F.when(~hit, F.size("words").cast("long")).alias("n_words"),
            F.when(hit, F.struct("start", "length")).alias("span"),
            "item_ids",
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats the benchmark, one row per document.

    A document without words, or NULL, has no hits; with an empty benchmark no document has.
    """

    def report(rows: DataFrame) -> DataFrame:
        return benchmark_hits(rows, benchmark, window).select(
            "doc_id",
            "n_words",
            covered_words(F.col("spans")).alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            (F.size("spans") > 0).alias("contaminated"),
        )

    return report_per_row(documents, report)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark, all columns as they were."""
    return without_found(documents, lambda rows: benchmark_hits(rows, benchmark, window).where(F.size("spans") > 0))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with the words inside benchmark windows cut from ``text``.

    What stands between words stays, so the rest of a text reads as before.
    """
    if ids_are_keys(documents):
        rows = documents.select(F.col("doc_id").alias("row_key"), F.struct("*").alias("document"))
    else:
        rows = numbered(documents)
    text = F.col("document.text")
    hits = benchmark_hits(rows.select(F.col("row_key").alias("doc_id"), text.alias("text")), benchmark, window)
    found = hits.where(F.size("spans") > 0).select(F.col("doc_id").alias("hit_id"), "spans")
    word = NOT_ALPHANUMERIC_ANY_CASE.replace("[", "[^", 1)
    gaps = F.split(text, word)
    words = F.regexp_extract_all(text, F.lit(word), F.lit(0))
    kept = F.transform(
        words,
        lambda w, i: F.when(
            F.exists("spans", lambda s: (s["start"] <= i) & (i < s["start"] + s["length"])), F.lit("")
        ).otherwise(w),
    )
    cut = F.array_join(F.zip_with(gaps, kept, lambda gap, w: F.concat(gap, F.coalesce(w, F.lit("")))), "")
    joined = rows.join(found, F.col("row_key") == F.col("hit_id"), "left")
    left = F.when(F.col("spans").isNull(), text).otherwise(cut)
    return joined.select(F.col("document").withField("text", left).alias("document")).select("document.*")


def documents_against_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The contamination of every document of ``tables`` by its benchmark items."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
