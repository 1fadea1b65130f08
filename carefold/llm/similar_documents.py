"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Two documents that share four fifths of their shingles also share some of the
first fifth of each, in any fixed order.  So every document publishes such a
prefix, extended a little so that partners must share several of its shingles,
and most documents drop out at once.  What is left is indexed by single shingles
where these are rare, and by combinations of shingles where they are frequent,
so that a passage found in very many documents does not pair all of them.  With
these, each document is compared with one of a larger group at a time.  Then what
may still link two groups is searched in full, by the rarest shingles that groups
have in common.  Pairs are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.llm.storage import ids_are_keys, numbered, without_found, written
from carefold.llm.word_hashes import hashed_words, run_hashes
from carefold.operators.relational import sized_broadcast
from carefold.sources.tables import read_table

SHINGLE = 5
PERCENT = 80  # least share of the union that two documents have in common
RARE = 16  # documents with a shingle up to which it is indexed alone
STARS = 2  # rounds that compare each document with one of a larger group


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, no text none."""
    words = hashed_words((text or "").encode().lower().split())
    return np.unique(run_hashes(words, min(SHINGLE, max(1, len(words)))))


def parities(values: np.ndarray, longs: int) -> np.ndarray:
    """Whether the number of shingles is odd in each of ``64 * longs`` hash classes, as bits.

    Every difference between two sets changes one bit, so the bits that differ
    are never more than the differences.
    """
    odd = np.bincount(values % (64 * longs), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``bits``: parities of about four times as many classes as shingles.

    A tenth of a set's size, they tell most pairs apart that only share passages.
    """

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [parities(s.values.to_numpy(), 1 << max(3, (len(s) // 16).bit_length())) for s in batch["shingles"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_shingles"], _lists(bits)], ["doc_id", "n_shingles", "bits"])

    return sets.select("doc_id", "n_shingles", "shingles").mapInArrow(drawn, "doc_id long, n_shingles long, bits array<long>")


def differences(x: np.ndarray, y: np.ndarray) -> int:
    """The least number of differences between two sets that their ``bits`` show."""
    while len(x) != len(y):  # half as many classes: each pair of them together
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def shingle_sets(documents: DataFrame, whole: bool) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (equal for equal sets) and ``shingles``: all, or the extended prefix."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(text) for text in part["text"].to_pylist()]
                content = [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets]
                sizes = [len(s) for s in sets]
                if not whole:
                    sets = [s[: len(s) - -(-len(s) * PERCENT // 100) + len(s) // 20 + 1] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(content), _lists(sets)],
                    ["doc_id", "n_shingles", "content", "shingles"],
                )

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, n_shingles long, content string, shingles array<long>")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in several rows; the counts are combined in each task before the shuffle."""
    several = rows.groupBy(key).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return rows.join(several, key)


def _prefix_rows(sets: DataFrame) -> DataFrame:
    """One row per document and prefix shingle that another document has too: ``doc_id``, ``shingle``.

    Copies are looked for within each task first, and only one row for each of its
    shingles takes part in the comparison between tasks (``spread`` 0), so a shingle
    that half of the documents share is a row per task there.
    """

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["shingles"]
            key = lists.flatten().to_numpy()
            doc = np.repeat(batch["doc_id"].to_numpy(), lists.value_lengths().to_numpy())
            need = np.repeat(np.maximum(1, batch["n_shingles"].to_numpy() // 25), lists.value_lengths().to_numpy())
            order = np.argsort(key, kind="stable")
            key, doc, need = key[order], doc[order], need[order].astype(np.int32)
            first = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
            several = ~first | np.r_[~first[1:], False] if len(key) else first
            spread = (1 + doc % 9973).astype(np.int32)
            for rows, by in ((first, np.zeros(len(key), np.int32)), (several, spread)):
                columns = [pa.array(x[rows]) for x in (key, doc, need, by)]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "doc_id", "need", "spread"])

    rows = sets.select("doc_id", "n_shingles", "shingles").mapInArrow(grouped, "shingle long, doc_id long, need int, spread int")
    same = Window.partitionBy("shingle", "spread")
    found = rows.withColumn("met", (F.min("doc_id").over(same) < F.max("doc_id").over(same)) | (F.col("spread") > 0))
    return found.where("met").select("doc_id", "shingle", "need").distinct()


def _combinations(sets: DataFrame) -> DataFrame:
    """Signatures over whole sets, of which two similar documents always share one: ``doc_id``, ``signature``.

    The shingles are dealt by hash into more groups than similar sets can have
    differences, so one group at least is the same in both; its shingles together are
    the signature.  The number of groups follows the size class, and each document
    signs for its own class and the next, as its partners may be a class above or below.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signatures = [], []
            for doc_id, values in zip(batch["doc_id"].to_pylist(), batch["shingles"]):
                s = values.values.to_numpy().astype(np.uint64)
                size_class = int(np.floor(np.log(len(s)) / np.log(1.25)))
                for label in (size_class, size_class + 1):
                    groups = np.uint64(np.ceil(0.4 * 1.25 ** (label - 1)) + 1)
                    mixed = (s ^ (s >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                    group = (mixed >> np.uint64(20)) % groups
                    sums = np.zeros(int(groups), np.uint64)
                    np.add.at(sums, group.astype(np.int64), mixed ^ (mixed >> np.uint64(29)))
                    used = np.unique(group).astype(np.int64)
                    own = (sums[used] * np.uint64(31) + used.astype(np.uint64)) * np.uint64(1009) + np.uint64(label)
                    signatures.append((own >> np.uint64(1)).astype(np.int64))
                    ids.append(np.full(len(used), doc_id, np.int64))
                    if len(used) <= len(s) // 4:  # too few groups for the guarantee: every shingle signs as well
                        signatures.append((mixed >> np.uint64(1)).astype(np.int64))
                        ids.append(np.full(len(s), doc_id, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(signatures))], ["doc_id", "signature"]
                )

    return sets.select("doc_id", "shingles").mapInArrow(signed, "doc_id long, signature long")


def _compared(pairs: DataFrame, documents: DataFrame, column: str, similar: Callable[[np.ndarray, np.ndarray, int], bool]) -> DataFrame:
    """The pairs ``a``, ``b`` of near sizes whose lists in ``column`` are ``similar``; this gets the lists and the sum of the sizes."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["of_a"], batch["of_b"], batch["size"].to_pylist())
            linked = [similar(x.values.to_numpy(), y.values.to_numpy(), size) for x, y, size in both]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = {x: documents.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col(column).alias(f"of_{x}")) for x in "ab"}
    near_sizes = (F.col("n_a") * 100 >= F.col("n_b") * PERCENT) & (F.col("n_b") * 100 >= F.col("n_a") * PERCENT)
    partners = side["b"].join(sized_broadcast(pairs.select("b").distinct()), "b", "left_semi")
    both = side["a"].join(sized_broadcast(pairs), "a").join(partners, "b").where(near_sizes)
    return both.select("a", "b", "of_a", "of_b", (F.col("n_a") + F.col("n_b")).alias("size")).mapInArrow(kept, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, sketched: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are similar: by their sketches first, then on their full sets."""

    def may_be(x: np.ndarray, y: np.ndarray, size: int) -> bool:
        return (100 + PERCENT) * differences(x, y) <= (100 - PERCENT) * size

    def are(x: np.ndarray, y: np.ndarray, size: int) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= PERCENT * (size - both)

    likely = written(_compared(pairs, sketched, "bits", may_be), "likely-pairs")
    return _compared(likely, sets, "shingles", are)


def _labelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` after merging the groups that ``links`` connect, the smallest id as label.

    Works on the groups, not the documents: each takes the smallest label next to it,
    then its label's label, until nothing changes.
    """
    names = labels.select(F.col("doc_id").alias("a"), F.col("label").alias("from"))
    edges = links.join(names, "a").join(names.select(F.col("a").alias("b"), F.col("from").alias("to")), "b")
    edges = edges.where("from != to").select("from", "to")
    edges = written(edges.unionByName(edges.select(F.col("to").alias("from"), F.col("from").alias("to"))).distinct(), "edges")
    if edges.isEmpty():
        return labels
    roots = written(edges.groupBy("from").agg(F.least("from", F.min("to")).alias("root")), "roots")
    while True:
        of = roots.select(F.col("from").alias("to"), F.col("root").alias("next"))
        near = edges.join(of, "to").groupBy("from").agg(F.min("next").alias("near"))
        jump = roots.select(F.col("from").alias("root"), F.col("root").alias("further"))
        stepped = (
            roots.join(near, "from").join(jump, "root", "left")
            .select("from", F.least("root", "near", "further").alias("root"), F.col("root").alias("before"))
        )
        stepped = written(stepped, "roots")
        roots = stepped.select("from", "root")
        if stepped.where("root != before").isEmpty():
            break
    merged = labels.join(roots, F.col("label") == F.col("from"), "left")
    return written(merged.select("doc_id", F.coalesce("root", "label").alias("label")), "labels")


def _with_larger_group(signatures: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """A pair ``a``, ``b`` for each document that shares a signature with a larger group than its own.

    ``b`` is the document of such groups that it meets under most signatures.  On the
    first turn each signature offers the document that has most in common with all
    others, which is likely the original of its copies; later any of the largest group.
    """
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    labels = labels.join(sizes, "label")
    if turn == 0:
        labels = labels.join(signatures.groupBy("doc_id").agg(F.sum("holders").alias("order")), "doc_id")
    members = signatures.join(sized_broadcast(written(labels, "group-sizes")), "doc_id")
    if turn > 0:
        members = members.withColumn("order", F.xxhash64("doc_id", "signature", F.lit(turn)))
    offered = members.groupBy("signature").agg(F.max(F.struct("size", "order", "doc_id", "label")).alias("hub"))
    met = members.join(offered, "signature").where("label != hub.label").groupBy(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
    return met.count().groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")


def _between_groups(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of ``documents`` with different ``label`` that may be similar.

    Only shingles that several groups have count, the rarest first.  At the first one that
    two similar documents share, each must have as many ``left``, this one included, as
    they share in all.  So few of a document's shingles can be the first, and rare ones.
    """
    grouped = written(documents.select("doc_id", "label", "n_shingles"), "grouped-documents")
    rows = sets.select("doc_id", "shingles").join(sized_broadcast(grouped.select("doc_id", "label")), "doc_id")
    rows = rows.select("doc_id", "label", F.explode("shingles").alias("shingle"))
    holders = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"))
    common = rows.drop("label").join(holders.where("low < high").select("shingle", "holders"), "shingle")
    commonest_first = Window.partitionBy("doc_id").orderBy(F.desc("holders"), F.desc("shingle"))
    ranked = common.select("doc_id", "shingle", F.row_number().over(commonest_first).alias("left"))
    firsts = ranked.join(sized_broadcast(grouped), "doc_id").where(F.col("left") * 100 >= F.col("n_shingles") * PERCENT)
    firsts = written(firsts.select("shingle", "doc_id", "label", "n_shingles", "left"), "first-shingles")

    # The largest group of a shingle is compared with the others, not with itself.
    counts = firsts.groupBy("shingle", "label").count().groupBy("shingle")
    largest = counts.agg(F.max(F.struct("count", "label")).alias("of"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    members = firsts.join(largest.select("shingle", F.col("of.label").alias("largest")), "shingle")
    others = members.where("label != largest").toDF("shingle", "a", "label_a", "n_a", "left_a", "largest_a")
    members = members.toDF("shingle", "b", "label_b", "n_b", "left_b", "largest")
    enough = f"{100 + PERCENT} * least(left_a, left_b) >= {PERCENT} * (n_a + n_b)"
    possible = F.expr(f"label_a != label_b AND (label_b = largest OR a < b) AND {enough}")
    return others.join(members, "shingle").where(possible).select("a", "b").distinct()


def similar_groups(documents: DataFrame) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``n_shingles``, ``component_id``, one row per row.

    Documents are linked when the shingles they share are at least ``PERCENT`` of those
    either has; a group is all that links reach, named by its smallest id, NULL if none of
    its documents has one.  A document without words is alone.
    """
    if ids_are_keys(documents):
        return _groups_by_key(documents)
    rows = numbered(documents.select("doc_id", "text"))
    groups = _groups_by_key(rows.select(F.col("row_key").alias("doc_id"), F.col("document.text").alias("text")))
    ids = rows.select("row_key", F.col("document.doc_id").alias("id"))
    members = written(groups.withColumnRenamed("doc_id", "row_key").join(ids, "row_key"), "group-members")
    names = members.groupBy("component_id").agg(F.min("id").alias("name"))
    return members.join(names, "component_id").select(F.col("id").alias("doc_id"), "n_shingles", F.col("name").alias("component_id"))


def _groups_by_key(documents: DataFrame) -> DataFrame:
    """``similar_groups`` of documents whose ids are distinct integers."""
    everything = written(shingle_sets(documents, whole=False), "shingle-prefixes")
    filled = everything.where("n_shingles > 0")
    firsts = filled.groupBy("content").agg(F.min("doc_id").alias("first"))
    classes = written(filled.select("doc_id", "content").join(firsts, "content").select("doc_id", "first"), "equal-sets")
    copies = classes.where("doc_id != first").select("doc_id")
    distinct = filled.join(sized_broadcast(copies), "doc_id", "left_anti")

    met = written(_prefix_rows(distinct), "shared-shingles")
    enough = met.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("need").alias("need")).where("n >= need")
    texts = documents.select("doc_id", "text").join(sized_broadcast(written(enough.select("doc_id"), "candidates")), "doc_id", "left_semi")
    sets = written(shingle_sets(texts, whole=True).drop("content"), "shingle-sets")

    # A document with too many shingles of its own has no partner.
    own = sets.select("doc_id", F.explode("shingles").alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("owner"))
    own = written(own.where("n = 1").groupBy("owner").agg(F.count(F.lit(1)).alias("n_own")), "own-shingles")
    # The sets stay where they are: what later steps shuffle is a short row per document.
    sizes = sets.select("doc_id", "n_shingles").join(sized_broadcast(own), F.col("doc_id") == F.col("owner"), "left")
    sizes = sizes.where(F.coalesce("n_own", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - PERCENT))
    sizes = written(sizes.select("doc_id", "n_shingles"), "set-sizes")
    sketched = written(sketches(sets), "sketches")

    shared = _shared(met.join(sized_broadcast(sizes.select("doc_id")), "doc_id", "left_semi"), "shingle")
    rare = shared.where(F.col("holders") <= RARE).select("doc_id", F.col("shingle").alias("signature"))
    frequent = written(shared.where(F.col("holders") > RARE).select("doc_id").distinct(), "frequent-shingles")
    combined = _combinations(sets.join(sized_broadcast(frequent), "doc_id", "left_semi"))
    signatures = written(_shared(rare.unionByName(combined), "signature"), "signatures")

    labels = sizes.select("doc_id", F.col("doc_id").alias("label"))
    for turn in range(STARS):
        pairs = written(_with_larger_group(signatures, labels, turn), "pairs")
        labels = _labelled(labels, _verified(pairs, sets, sketched))

    pairs = written(_between_groups(sets, labels.join(sizes, "doc_id")), "pairs")
    labels = _labelled(labels, _verified(pairs, sets, sketched))

    by_document = classes.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select(
        F.col("doc_id").alias("member"), F.coalesce("label", "first").alias("component")
    )
    return everything.join(by_document, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with all but the first of each near-duplicate group removed, all columns as they were."""
    return without_found(documents, lambda rows: _groups_by_key(rows).where("doc_id != component_id"))


def documents_in_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document of ``tables``."""
    return similar_groups(read_table(spark, tables, "documents"))
