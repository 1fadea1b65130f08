"""Words that differ by one edit, and the usual form that rare spellings belong to.

Each word becomes a vector of letter counts.  One edit changes these by two at most in
sum, so near words lie close together: a k-d tree over the vectors leaves out whole
boxes of words that are too far, and only the few pairs left are compared letter by
letter.  A first, coarse tree deals the words to tasks; a word also visits the cells of
that tree which come as near as an edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefold.llm.storage import written

SIGNS = 32  # counts kept per word; code points share one when equal modulo this
LEAF = 8  # letter counts in a leaf of a tree
CELL = 20_000  # words in a task's part, about
CELL_SAMPLE = 100_000  # words, at most about, from which the coarse tree is drawn
AT_ONCE = 200_000  # comparisons per step, which bounds the memory


def code_points(words: list[str]) -> np.ndarray:
    """The code points of all words, one after the other."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each of ``SIGNS`` classes of code points stands in each word, 127 at most."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.bincount(row * SIGNS + code_points(words) % SIGNS, minlength=len(words) * SIGNS)
    return np.minimum(flat, 127).reshape(-1, SIGNS).astype(np.int8)


def gaps(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least L1 distance from each row of counts to the box beside it."""
    return np.maximum(0, np.maximum(low - counts, counts - high)).sum(-1, dtype=np.int32)


def cells(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Boxes (``low`` and ``high`` counts) that part all possible words, with about ``size`` of ``counts`` in each."""
    done = []
    todo = [(counts, np.zeros(SIGNS, np.int8), np.full(SIGNS, 127, np.int8))]
    while todo:
        part, low, high = todo.pop()
        sign = int(part.var(0).argmax()) if len(part) > size else 0
        if len(part) <= size or part[:, sign].min() == part[:, sign].max():
            done.append((low, high))
            continue
        bound = int(min(np.median(part[:, sign]), part[:, sign].max() - 1))
        less, more = high.copy(), low.copy()
        less[sign], more[sign] = bound, bound + 1
        below = part[:, sign] <= bound
        todo += [(part[below], low, less), (part[~below], more, high)]
    return np.array([low for low, _ in done]), np.array([high for _, high in done])


class Tree:
    """A k-d tree over distinct letter counts; each level holds the boxes around its nodes' rows."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.order = np.arange(len(counts))
        self.levels = []
        bounds = [(0, len(counts))]
        while True:
            parts = [self.counts[a:b] for a, b in bounds]
            self.levels.append((np.array([p.min(0) for p in parts]), np.array([p.max(0) for p in parts])))
            self.leaves = np.array(bounds)
            if max(b - a for a, b in bounds) <= LEAF:
                break
            halves = []
            for (a, b), part in zip(bounds, parts):  # children of node i are nodes 2i and 2i + 1
                middle = (b - a) // 2
                by = np.argpartition(part[:, part.var(0).argmax()], middle)
                self.counts[a:b], self.order[a:b] = part[by], self.order[a:b][by]
                halves += [(a, a + middle), (a + middle, b)]
            bounds = halves

    def within(self, points: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows ``i`` of ``points`` and ``j`` of the tree's counts that are ``most`` apart or less, in parts."""
        for at in range(0, len(points), 2000):
            i = np.arange(at, min(at + 2000, len(points)))
            node = np.zeros(len(i), np.int64)
            for level, (low, high) in enumerate(self.levels):
                if level:
                    i, node = np.r_[i, i], np.r_[2 * node, 2 * node + 1]
                near = np.concatenate([
                    gaps(points[i[k : k + AT_ONCE]], low[node[k : k + AT_ONCE]], high[node[k : k + AT_ONCE]]) <= most
                    for k in range(0, len(i), AT_ONCE)
                ])
                i, node = i[near], node[near]
                if not len(i):
                    break
            for k in range(0, len(i), AT_ONCE // LEAF):
                first, last = self.leaves[node[k : k + AT_ONCE // LEAF]].T
                a, b = joined(i[k : k + AT_ONCE // LEAF], first, last - first)
                near = gaps(points[a], self.counts[b], self.counts[b]) <= most
                yield a[near], self.order[b[near]]


def joined(i: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``i`` with every number from ``first`` on, as many as ``size`` says."""
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(i, size), np.repeat(first, size) + place


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one edit; those of ``b`` are as long, or one longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(1) == 1
    same_from_start = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(1)
    same_from_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_from_start + same_from_end >= length


class SameLength:
    """Words of one length: their code points, and the words by distinct letter counts."""

    def __init__(self, words: list[str], rows: np.ndarray):
        own = [words[i] for i in rows]
        self.points = code_points(own).reshape(len(own), -1)
        self.counts, which, self.size = np.unique(letter_counts(own), axis=0, return_inverse=True, return_counts=True)
        by = np.argsort(which, kind="stable")
        self.rows, self.points, self.first = rows[by], self.points[by], np.cumsum(self.size) - self.size


def near_words(words: list[str], home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows ``i`` of any word and ``j`` of a word at ``home`` that are one edit apart, in parts."""
    lengths = np.array([len(w) for w in words], np.int64)
    every = {int(n): SameLength(words, np.flatnonzero(lengths == n)) for n in np.unique(lengths)}
    for n in np.unique(lengths[home]):
        there = SameLength(words, np.flatnonzero((lengths == n) & home))
        tree = Tree(there.counts)
        for other, most in ((n - 1, 1), (n, 2), (n + 1, 1)):
            if other not in every:
                continue
            here = every[other]
            for a, b in tree.within(here.counts, most):
                pairs = here.size[a] * there.size[b]
                for part in np.split(np.arange(len(a)), np.searchsorted(np.cumsum(pairs), np.arange(AT_ONCE, pairs.sum(), AT_ONCE))):
                    i, k = joined(part, here.first[a[part]], here.size[a[part]])[::-1]
                    at, j = joined(np.arange(len(i)), there.first[b[k]], there.size[b[k]])
                    i = i[at]
                    shorter, longer = (here.points[i], there.points[j]) if other <= n else (there.points[j], here.points[i])
                    found = one_edit(shorter, longer)
                    yield here.rows[i[found]], there.rows[j[found]]


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair ``word``, ``near`` of the distinct words in ``vocabulary`` that are one edit apart.

    An edit inserts, deletes or replaces one code point.  Words of one letter count can't
    be parted, so a task holds all of these; other words are dealt evenly.
    """
    size = vocabulary.count()
    share = min(1.0, CELL_SAMPLE / max(size, 1))
    drawn = vocabulary.where(F.abs(F.xxhash64("word")) % 1_000_000 < F.lit(int(share * 1_000_000))).select("word")
    low, high = cells(letter_counts(drawn.toPandas()["word"].tolist()), max(1, int(CELL * share)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, AT_ONCE // len(low))):
                words = batch["word"].slice(at, max(1, AT_ONCE // len(low)))
                gap = gaps(letter_counts(words.to_pylist())[:, None], low, high)
                word, cell = np.nonzero(gap <= 2)
                columns = [pa.array(cell.astype(np.int32)), words.take(pa.array(word)), pa.array(gap[word, cell] == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "word", "home"])

    def searched(cell: pa.Table) -> pa.Table:
        words, home = cell["word"].to_pylist(), cell["home"].to_numpy()
        found = [(i, j) for i, j in near_words(words, home) if len(i)]
        i, j = (np.concatenate([np.zeros(0, np.int64), *[x[k] for x in found]]) for k in (0, 1))
        return pa.table({"word": cell["word"].take(pa.array(i)), "near": cell["word"].take(pa.array(j))})

    visits = vocabulary.select("word").mapInArrow(dealt, "cell int, word string, home boolean")
    return visits.groupBy("cell").applyInArrow(searched, "word string, near string")


def vocabulary_of(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and its number of rows ``n`` in ``words``, without the short and the rare ones."""
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word in ``words`` (a column ``word``, one row per occurrence).

    One row per distinct word of at least ``min_length`` code points and ``min_count``
    occurrences ``n``: ``n_near`` words are one edit away; ``form`` is the most frequent
    of them (of equals, the first in code-point order) if it is at least ``ratio`` times
    as frequent, with ``form_n`` occurrences; ``root`` is where following the forms ends,
    the word itself if it has none.  NULL words and an empty table give no rows.
    """
    known = written(vocabulary_of(words, min_length, min_count), "vocabulary")
    pairs = near_pairs(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.col("near_n") >= ratio * F.col("n")
    forms = written(
        known.join(best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow with every step, so chains are short; each turn follows twice as many forms.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
