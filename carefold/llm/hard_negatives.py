"""Hard negatives for contrastive training: for an anchor and a positive, rows of other labels that score nearly as high.

The anchors are the queries, in blocks small enough to send to every task, against all
rows where they lie.  A block's anchors hang in a tree of short edges.  By Cauchy and
Schwarz an anchor's score with a row differs from its parent's by no more than the
edge's length times the row's norm, so only rows whose bounds reach into the scores
wanted are scored again.  Edges too long to exclude anything are scored at once, as one
matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefold.llm.storage import written

BLOCK = 4096  # anchors sent to the tasks at a time
CELLS = 1 << 22  # scores held at a time in a task
NONE = -(2.0**62)

Wanted = tuple[np.ndarray, np.ndarray]  # lowest and highest score wanted, per anchor


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, components times ``scale`` rounded down, one row per id.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, are left
    out.  Of rows that share an id the least label and vector count.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = used.select("vec_id", "label", vector.alias("vector")).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one has zeros at its end."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree: the rows in an order that has parents first, each one's parent and edge length."""
    n = len(vectors)
    order, parent, edge = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.inf)
    squares, open_ = (vectors**2).sum(1), np.ones(n, bool)
    last = 0
    for k in range(n):
        order[k], open_[last] = last, False
        away = np.sqrt(np.maximum(0, squares + squares[last] - 2 * (vectors @ vectors[last])))
        nearer = open_ & (away < edge)
        parent[nearer], edge[nearer] = last, away[nearer]
        last = int(np.where(open_, edge, np.inf).argmin())
    edge[0] = np.inf
    return order, parent, edge


def wanted_scores(anchors: np.ndarray, tree: tuple, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of every anchor (rows of the result) with every row; those surely outside ``low`` to ``high`` may be NONE."""
    order, parent, edge = tree
    norms = np.sqrt((rows**2).sum(1)) * (1 + 1e-9) + 1e-6
    reach = np.sqrt((anchors**2).sum(1))
    far = edge >= reach  # such bounds hardly exclude anything
    scores = np.full((len(anchors), len(rows)), NONE)
    scores[far] = anchors[far] @ rows.T
    least, most = {}, {}  # bounds of anchors not scored in full
    for a in order[~far[order]]:
        p, slack = parent[a], edge[a] * norms
        lower, upper = least.get(p, scores[p]) - slack, most.get(p, scores[p]) + slack
        again = np.flatnonzero((upper >= low[a]) & (lower <= high[a]))
        scores[a, again] = lower[again] = upper[again] = rows[again] @ anchors[a]
        least[a], most[a] = lower, upper
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, NONE left out; of equal scores the smallest ids."""
    kept = scores > NONE
    if scores.shape[1] > k:
        kept &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero(kept)
    by = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[by], column[by]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


class Best:
    """The ``k`` best rows seen so far for each of ``n`` queries."""

    def __init__(self, n: int, k: int):
        self.k, self.ids, self.scores = k, np.zeros((n, k), np.int64), np.full((n, k), NONE)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        row, column = best_of(np.where(scores >= self.scores[:, -1:], scores, NONE), ids, self.k)
        new_ids, new = np.zeros_like(self.ids), np.full_like(self.scores, NONE)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        new_ids[row, place], new[row, place] = ids[column], scores[row, column]
        both_ids, both = np.hstack([self.ids, new_ids]), np.hstack([self.scores, new])
        by = np.lexsort((both_ids, -both))[:, : self.k]
        self.ids, self.scores = np.take_along_axis(both_ids, by, 1), np.take_along_axis(both, by, 1)


def _searched(rows: DataFrame, anchors: dict[str, np.ndarray], width: int, k: int, same_label: bool, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """For each anchor and each of its windows ``low`` to ``high``: the ``k`` best rows of the same or of other labels.

    Returns ``anchor``, ``window`` (numbers), ``vec_id``, ``score`` and ``place``.  Every task
    keeps its own best, ``k`` for a window, and only these meet.
    """
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, low, high = sent.value
        best = [Best(len(low), k) for _ in range(low.shape[1])]
        step = max(1, CELLS // len(low))
        tree = own["order"], own["parent"], own["edge"]
        seen = False
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part, seen = batch.slice(at, step), True
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                least = np.min([np.maximum(low[:, w], b.scores[:, -1]) for w, b in enumerate(best)], axis=0)
                scores = wanted_scores(own["vectors"], tree, matrix(part["vector"], width), least, high.max(1))
                fits = (own["labels"][:, None] == labels) == same_label
                fits &= own["ids"][:, None] != ids
                for w, b in enumerate(best):
                    b.add(np.where(fits & (scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, NONE), ids)
        if seen:
            for w, b in enumerate(best):
                a, place = np.nonzero(b.scores > NONE)
                columns = [a.astype(np.int32), np.full(len(a), w, np.int32), b.ids[a, place], b.scores[a, place].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "vec_id", "score"])

    found = rows.mapInArrow(searched, "anchor int, window int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def _trees(anchors: DataFrame, width: int) -> DataFrame:
    """Each block of anchors with its spanning tree."""

    def hung(block: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(matrix(block["vector"].combine_chunks(), width))
        for name, values in (("order", order), ("parent", parent), ("edge", edge)):
            block = block.append_column(name, pa.array(values))
        return block

    return anchors.groupBy("block").applyInArrow(hung, "block int, vec_id long, label long, vector array<double>, order long, parent long, edge double")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """The hardest allowed negatives for each anchor and each of its positives.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` says which rows are anchors.
    Scores are inner products of the components times ``scale``, rounded down; they are exact
    up to 2^53.  An anchor's positives are the ``positives`` other rows of its label that
    score highest, its negatives for one of them the ``negatives`` rows of other labels that score
    highest between ``least`` and ``most`` percent of the positive's score.  Of equal scores
    the smaller ``vec_id`` comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.  See ``whole_vectors`` for rows that take no part; an anchor without
    positives or allowed negatives has no rows.
    """
    spark = rows.sparkSession
    known = written(whole_vectors(rows, scale).withColumn("label", F.col("label").cast("long")), "vectors")
    anchors = known.where(is_anchor)
    width, n = known.agg(F.max(F.size("vector"))).first()[0] or 0, anchors.count()
    blocks = -(-n // BLOCK)
    dealt = anchors.select(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int").alias("block"), "vec_id", "label", "vector")
    hung = written(_trees(dealt, width), "anchor-trees")
    results = None
    for number in range(blocks):
        found = written(_mined(known, hung.where(F.col("block") == number), width, positives, negatives, least, most), "hard-negatives")
        results = found if results is None else results.unionByName(found)
    if results is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return results


def _mined(known: DataFrame, block: DataFrame, width: int, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """``hard_negatives`` of one block of anchors."""
    table = block.toArrow()
    anchors = {name: table[name].to_numpy() for name in ("order", "parent", "edge")}
    anchors |= {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(), "vectors": matrix(table["vector"].combine_chunks(), width)}
    n = len(anchors["ids"])
    top = _searched(known, anchors, width, positives, True, np.full((n, 1), NONE), np.full((n, 1), -NONE)).toArrow()
    a, place, score = top["anchor"].to_numpy(), top["place"].to_numpy() - 1, top["score"].to_numpy()
    low, high = np.full((n, positives), -NONE), np.full((n, positives), NONE)
    low[a, place], high[a, place] = -(-score * least // 100), score * most // 100
    found = _searched(known, anchors, width, negatives, False, low, high)
    chosen = pa.table({"anchor": top["anchor"], "window": pa.array(place.astype(np.int32)), "anchor_id": pa.array(anchors["ids"][a]), "positive_id": top["vec_id"], "positive_score": top["score"]})
    return found.join(F.broadcast(known.sparkSession.createDataFrame(chosen)), ["anchor", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
