"""Removal of passages that an earlier document already holds.

Hashing every window of a corpus costs a row per word.  Difference covers cost
less: anchors are hashed only at places whose number, modulo a period, lies in
the cover, and since the cover's differences are all the residues, two copies of
a long enough passage have an anchor at the same place in both.  Only around
anchors that several documents share are the full windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.llm.storage import ids_are_keys, numbered, written
from carefold.llm.word_hashes import hashed_words, run_hashes
from carefold.sources.tables import read_table

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)  # every number below 7 is a difference of two of these, modulo 7
ANCHOR = WINDOW - PERIOD + 1

# Bounds of passages are broadcast up to this many numbers of 4 bytes, and joined by shuffle beyond.
BROADCAST_NUMBERS = 10_000_000


def _documents(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[list[dict]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows).to_pylist()


def _table(key, doc, start, shared) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(shared.astype(np.int32))],
        ["key", "doc_id", "start", "spread"],
    )


def _grouped(found: list[tuple[int, np.ndarray, np.ndarray]], all_shared: bool) -> Iterator[pa.RecordBatch]:
    """Rows for the keys of one task, after looking for copies within the task.

    A key that several of the task's documents hold is sent on for the smallest of
    them alone (``spread`` 0); the other rows are decided here and carry a ``spread``
    above 0 that deals them out evenly.  So a passage that half of a corpus holds
    becomes a row per task.  With ``all_shared`` the smallest document's rows are
    decided as well, next to the ones sent on.
    """
    if not found:
        return
    doc = np.repeat(np.array([d for d, _, _ in found], np.int64), [len(k) for _, k, _ in found])
    key, start = np.concatenate([k for _, k, _ in found]), np.concatenate([s for _, _, s in found])
    order = np.lexsort((doc, key))
    key, doc, start = key[order], doc[order], start[order]
    if not len(key):
        return
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[new, len(key)])
    smallest, largest = np.repeat(doc[new], sizes), np.repeat(doc[np.r_[new[1:], len(key)] - 1], sizes)
    spread = 1 + (doc + start) % 9973
    yield _table(key, doc, start, np.where(doc == smallest, 0, spread))
    if all_shared:
        again = (doc == smallest) & (doc != largest)
        yield _table(key[again], doc[again], start[again], spread[again])


def _places(rows: DataFrame, shared: Column, back: int, ahead: int) -> DataFrame:
    """What the decided rows reach, by document: ``place_id`` and ``bounds``.

    Each start reaches from ``back`` before it to ``ahead`` after it, end exclusive.
    ``bounds`` are the first and the end of every stretch that they reach together,
    two numbers for a passage of any length.
    """
    copies = Window.partitionBy("key", "spread")
    judged = rows.withColumns({"low": F.min("doc_id").over(copies), "high": F.max("doc_id").over(copies)})
    chosen = judged.where((F.col("spread") > 0) | shared)
    grouped = chosen.groupBy(F.col("doc_id").alias("place_id")).agg(F.collect_set("start").alias("starts"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = []
            for starts in batch["starts"]:
                at = np.sort(starts.values.to_numpy())
                new = np.flatnonzero(np.r_[True, np.diff(at) > back + ahead])
                ends = at[np.r_[new[1:], len(at)] - 1] + ahead
                bounds.append(np.column_stack([np.maximum(at[new] - back, 0), ends]).ravel())
            yield pa.RecordBatch.from_arrays([batch["place_id"], pa.array(bounds, pa.list_(pa.int32()))], ["place_id", "bounds"])

    return written(grouped.mapInArrow(merged, "place_id long, bounds array<int>"), "places")


def _reached(bounds: list[int] | None, size: int) -> np.ndarray:
    """Which of ``size`` places lie within the bounds."""
    inside = np.zeros(size, bool)
    for low, high in zip((bounds or [])[::2], (bounds or [])[1::2]):
        inside[low:high] = True
    return inside


def _with_places(documents: DataFrame, places: DataFrame, how: str) -> DataFrame:
    total = places.agg(F.coalesce(F.sum(F.size("bounds") + 8), F.lit(0))).first()[0]
    side = F.broadcast(places) if total <= BROADCAST_NUMBERS else places
    return documents.join(side, F.col("doc_id") == F.col("place_id"), how).select("doc_id", "text", "bounds")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Where windows start that a document with a smaller id holds too: ``place_id`` and the ``bounds`` of their words."""
    texts = documents.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _documents(batches):
            found = []
            for row in rows:
                words = (row["text"] or "").encode().split()
                if len(words) >= WINDOW:
                    keys = run_hashes(hashed_words(words), ANCHOR)
                    at = np.flatnonzero(np.isin(np.arange(len(keys)) % PERIOD, COVER))
                    found.append((row["doc_id"], keys[at], at))
            yield from _grouped(found, all_shared=True)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _documents(batches):
            found = []
            for row in rows:
                keys = run_hashes(hashed_words((row["text"] or "").encode().split()), WINDOW)
                at = np.flatnonzero(_reached(row["bounds"], len(keys)))
                found.append((row["doc_id"], keys[at], at))
            yield from _grouped(found, all_shared=False)

    schema = "key long, doc_id long, start int, spread int"
    # A window holds an anchor within its first PERIOD places.
    shared = _places(texts.mapInArrow(anchors, schema), F.col("low") < F.col("high"), PERIOD - 1, 1)
    near = _with_places(texts, shared, "inner")
    return _places(near.mapInArrow(windows, schema), F.col("low") < F.col("doc_id"), 0, WINDOW)


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document with the words left after removal: ``doc_id``, ``n_words``, ``n_removed``, ``kept``.

    A word goes if a window of ``WINDOW`` words over it also stands in a document with
    a smaller id; windows are judged on the texts as given.  The kept words are joined
    by one space.  A NULL text has no words.  Rows without an id come after all others,
    and rows that share an id are documents of their own, in the order of their texts.
    """
    if not ids_are_keys(documents):
        rows = numbered(documents.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_last(), "text"))
        found = without_repeats(rows.select(F.col("row_key").alias("doc_id"), "document.text"))
        ids = rows.select(F.col("row_key"), F.col("document.doc_id").alias("id"))
        return found.join(ids, F.col("doc_id") == F.col("row_key")).select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _documents(batches):
            out = []
            for row in rows:
                words = (row["text"] or "").encode().split()
                n = len(words)
                if row["bounds"]:
                    words = [words[i] for i in np.flatnonzero(~_reached(row["bounds"], n))]
                out.append((row["doc_id"], n, n - len(words), b" ".join(words).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    texts = documents.select("doc_id", "text")
    with_bounds = _with_places(texts, repeated_windows(documents), "left")
    return with_bounds.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``tables`` with what was removed and a digest of what is left."""
    cleaned = without_repeats(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
