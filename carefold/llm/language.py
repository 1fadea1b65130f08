"""The language of a text, by which language's byte model codes it in the fewest bits.

For each language a tree of the contexts (the last few bytes) seen in labelled texts
predicts the next byte.  A byte that a context has not seen costs an escape to the next
shorter one, down to all 256 bytes alike.  The counts are frozen after training, so the
code length of every byte in every context is known in advance and a text's is a sum of
table entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.llm.storage import written
from carefold.operators.relational import sized_broadcast
from carefold.sources.tables import read_table

DEPTH = 4  # bytes of context at most
CONTEXTS = 8192  # contexts kept per language, the most frequent; each takes 2 KB in a worker
TRAINING_TEXTS = 1000  # distinct texts learned from, per language
PIECE = 1 << 20  # bytes coded at a time
UNKNOWN = "und"
FOLDS = 5

Counts = dict[str, np.ndarray]  # order, context, symbol, n


def training_sample(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """``lang`` and ``text`` of up to ``texts`` distinct texts per language, picked by hash.

    Copies count once, so a text repeated in a third of the rows is no third of the sample.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    rows = rows.select("doc_id", "lang", "text", F.xxhash64("text").alias("picked_by"))
    distinct = rows.groupBy("lang", "picked_by").agg(F.min("doc_id").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("picked_by"))
    picked = distinct.withColumn("place", place).where(F.col("place") <= texts).drop("place")
    chosen = rows.join(F.broadcast(picked), ["doc_id", "lang", "picked_by"], "left_semi")
    return chosen.dropDuplicates(["lang", "picked_by"]).select("lang", "text")


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, ``DEPTH`` zeros before each; which of them are the texts' own; where each text's zeros start."""
    parts = [bytes(DEPTH) + text.encode() for text in texts]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    joined = np.frombuffer(b"".join(parts), np.uint8)
    own = np.ones(len(joined), bool)
    own[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return joined, own, starts


def byte_counts(sample: DataFrame) -> DataFrame:
    """How often each byte (``symbol``) follows each context of up to ``DEPTH`` bytes: ``lang``, ``order``, ``context``, ``symbol``, ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist())
            for lang in np.unique(langs):
                for rows in _in_pieces(np.flatnonzero(langs == lang), batch["text"]):
                    whole, own = _joined([batch["text"][i].as_py() for i in rows])[:2]
                    for at in range(DEPTH, len(whole), PIECE):
                        b = whole[at - DEPTH : at + PIECE].astype(np.int64)
                        key = sum(b[DEPTH - order : len(b) - order] << (8 * order) for order in range(DEPTH + 1))
                        keys, n = np.unique(key[own[at : at + PIECE]], return_counts=True)
                        for order in range(DEPTH, -1, -1):
                            keys, same = np.unique(keys & ((1 << (8 * order + 8)) - 1), return_inverse=True)
                            n = np.bincount(same, n, len(keys)).astype(np.int64)
                            yield pa.RecordBatch.from_arrays(
                                [pa.repeat(str(lang), len(keys)), pa.array(np.full(len(keys), order, np.int32)), pa.array(keys >> 8), pa.array((keys & 255).astype(np.int32)), pa.array(n)],
                                ["lang", "order", "context", "symbol", "n"],
                            )

    rows = sample.mapInArrow(counted, "lang string, order int, context long, symbol int, n long")
    return rows.groupBy("lang", "order", "context", "symbol").agg(F.sum("n").alias("n"))


def trained(labelled: DataFrame, texts: int = TRAINING_TEXTS, contexts: int = CONTEXTS) -> dict[str, Counts]:
    """The counts of each language in ``labelled`` (``doc_id``, ``lang``, ``text``), cut to its most frequent contexts.

    Rows without an id, text or language teach nothing; a language with nothing but
    empty texts isn't learned.  The model is bounded by ``contexts`` per language,
    whatever the size of the input.
    """
    counts = written(byte_counts(training_sample(labelled, texts)), "byte-counts")
    totals = counts.groupBy("lang", "order", "context").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "order", "context"))
    kept = totals.withColumn("place", place).where(F.col("place") <= contexts).drop("place", "total")
    table = counts.join(sized_broadcast(kept), ["lang", "order", "context"], "left_semi").toPandas()
    return {
        str(lang): {c: rows[c].to_numpy() for c in ("order", "context", "symbol", "n")}
        for lang, rows in table.sort_values(["order", "context", "symbol"]).groupby("lang")
    }


def coding_tables(counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """``children[node, byte]`` (the context one byte longer, 0 if none) and ``bits[node, byte]``; node 1 is the empty context.

    Contexts are numbered by length, so of the nodes on a path the largest number is
    the longest context.  What a shorter context gives to bytes already seen in a longer
    one is shared among the others, so the chances in every context sum to one.
    """
    order, context = counts["order"], counts["context"]
    new = np.r_[True, (order[1:] != order[:-1]) | (context[1:] != context[:-1])]
    node, order, context = np.cumsum(new), order[new], context[new]
    seen = np.zeros((len(order) + 1, 256))
    seen[node, counts["symbol"]] = counts["n"]
    children = np.zeros((len(order) + 1, 256), np.int32)
    chance = np.full((len(order) + 1, 256), 1 / 256)
    numbers: dict[tuple[int, int], int] = {(0, 0): 1}
    for length in range(int(order[-1]) + 1):
        nodes = np.flatnonzero(order == length) + 1
        parents = np.zeros(len(nodes), np.int64)
        if length:
            shift = 8 * (length - 1)
            for i, (number, c) in enumerate(zip(nodes.tolist(), context[nodes - 1].tolist())):
                parents[i] = numbers[length - 1, c & ((1 << shift) - 1)]
                children[parents[i], c >> shift] = numbers[length, c] = number
        n, shorter = seen[nodes], chance[parents]
        kinds = (n > 0).sum(1, keepdims=True)
        rest = np.where(n > 0, 0, shorter)
        left = rest.sum(1, keepdims=True)
        escape = np.where(left > 0, kinds, 0)
        chance[nodes] = (n + escape * rest / np.where(left > 0, left, 1)) / (n.sum(1, keepdims=True) + escape)
    return children, -np.log2(chance).astype(np.float32)


def code_lengths(texts: list[str], tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Bits that each language needs for each text: one row per text, one column per language."""
    joined, own, starts = _joined(texts)
    total = np.zeros((len(starts), len(tables)))
    for at in range(DEPTH, len(joined), PIECE):
        part = joined[at - DEPTH : at + PIECE].astype(np.int32)
        first = np.searchsorted(starts, at, "right") - 1
        within = np.r_[0, starts[first + 1 : np.searchsorted(starts, at + len(part) - DEPTH)] - at]
        for column, (children, bits) in enumerate(tables):
            here = longest = np.ones(len(part) - DEPTH, np.int32)
            for back in range(1, DEPTH + 1):
                here = children.ravel().take(here * 256 + part[DEPTH - back : len(part) - back])
                longest = np.maximum(longest, here)
            cost = bits.ravel().take(longest * 256 + part[DEPTH:]) * own[at : at + PIECE]
            total[first : first + len(within), column] += np.add.reduceat(cost.astype(np.float64), within)
    return total


def languages(documents: DataFrame, model: dict[str, Counts]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, one row per row, from its whole text alone.

    ``score`` is the chance of the language, were all learned ones alike beforehand.  A
    text that is NULL or has no letter is ``und`` with score 0, as is every text when no
    language was learned.
    """
    names = sorted(model)
    counts = documents.sparkSession.sparkContext.broadcast([model[name] for name in names])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [coding_tables(c) for c in counts.value]
        for batch in batches:
            lettered = np.flatnonzero(batch["lettered"].to_numpy(zero_copy_only=False).astype(bool)) if tables else []
            langs, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for rows in _in_pieces(lettered, batch["text"]):
                bits = code_lengths([batch["text"][i].as_py() for i in rows], tables)
                best = bits.argmin(1)
                chances = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, k, chance in zip(rows, best, chances):
                    langs[i], scores[i] = names[k], 1 / chance
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", lettered).mapInArrow(predicted, f"doc_id {id_type}, lang_pred string, score double")


def _in_pieces(rows: np.ndarray, texts: pa.Array) -> Iterator[list[int]]:
    """The rows in runs whose texts have about ``PIECE`` characters together."""
    run, size = [], 0
    for i in rows:
        run.append(int(i))
        size += len(texts[int(i)].as_buffer())
        if size >= PIECE:
            yield run
            run, size = [], 0
    if run:
        yield run


def documents_with_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document of ``tables``, learned from four fifths of the labelled ones.

    The other fifth, by a checksum of the id, is ``held_out`` to measure accuracy on.  A
    document without an id is neither held out nor learned from.
    """
    documents = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    found = languages(documents, trained(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
