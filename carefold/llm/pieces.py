"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a stretch of documents are put in one buffer and its
suffixes sorted.  A binary search per vocabulary piece then finds all places of
all pieces at once.  These places are the edges a segmentation may use; relaxing
them in the order of their scores, best merge first, gives the pieces that the
model's own encoder gives.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BUFFER_BYTES = 1 << 17  # words searched at a time
TEXT_BYTES = 4 << 20  # texts encoded at a time
LONG_WORD = 256  # bytes; longer words are relaxed one by one

# No piece holds a space after another character, a line end or a NUL.
WORDS = re.compile(rb" *[^ \n\x00]+|[\n\x00]| +")


class PieceModel:
    """Vocabulary of a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        ids = range(model.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes = [b""] * len(ids)
        texts = {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[piece.replace("▁", " ").encode()] = i
                self.bytes[i] = piece.replace("▁", " ").encode()
        self.pieces = np.array(sorted(texts))
        self.piece_ids = np.array([texts[p] for p in self.pieces.tolist()], np.int32)
        self.width = self.pieces.dtype.itemsize + 1
        self.lengths = np.char.str_len(self.pieces)
        self.bounds = np.array([p + b"\xff" for p in self.pieces.tolist()], f"S{self.width}")
        scores = np.array([model.get_score(i) for i in ids])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

    def edges(self, buffer: bytes) -> np.ndarray:
        """Piece by place and length in bytes, -1 for none."""
        n = len(buffer)
        suffixes = np.ndarray((n,), f"S{self.width}", buffer + bytes(self.width), strides=(1,))
        order = np.argsort(suffixes)
        low = np.searchsorted(suffixes, self.pieces.astype(suffixes.dtype), "left", order)
        counts = np.searchsorted(suffixes, self.bounds, "left", order) - low
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = order[np.repeat(low, counts) + within]
        table = np.full((n + 1, self.width), -1, np.int32)
        table[places, np.repeat(self.lengths, counts)] = np.repeat(self.piece_ids, counts)
        return table

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's begin."""
        buffer = b"\x00".join(words) + b"\x00"
        table, raw = self.edges(buffer), np.frombuffer(buffer, np.uint8)
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        word_of = np.repeat(np.arange(len(words)), sizes + 1)
        inside = np.ones(len(raw), bool)
        inside[begins + sizes] = False
        start = np.flatnonzero(inside & ((raw & 0xC0) != 0x80))
        ends = np.flatnonzero((raw & 0xC0) != 0x80)
        end = ends[np.searchsorted(ends, start) + 1]
        long = sizes > LONG_WORD
        done_start, done_end = [], []
        for w in np.flatnonzero(long):
            own = slice(*np.searchsorted(start, [begins[w], begins[w] + sizes[w]]))
            a, b = self._relax_one(start[own].tolist(), end[own].tolist(), table)
            done_start.append(a)
            done_end.append(b)
        rest = ~long[word_of[start]]
        start, end = start[rest], end[rest]
        while len(start):
            rank = self._ranks(table, start[:-1], end[1:], word_of[start[1:]] == word_of[start[:-1]])
            word = word_of[start]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            key = np.r_[rank, NEVER] * len(start) + np.arange(len(start))
            best = np.minimum.reduceat(key, first)
            merging = best < NEVER * len(start)
            left = best[merging] % len(start)
            finished = np.repeat(~merging, np.diff(np.r_[first, len(start)]))
            done_start.append(start[finished])
            done_end.append(end[finished])
            end[left] = end[left + 1]
            keep = ~finished
            keep[left + 1] = False
            start, end = start[keep], end[keep]
        start, end = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_start, done_end))
        order = np.argsort(start)
        start, end = start[order], end[order]
        size = end - start
        ids = np.where(size < self.width, table[start, np.minimum(size, self.width - 1)], -1)
        spelled = np.where(ids < 0, size, 1)  # a character without a piece is spelled in bytes
        at = np.repeat(start, spelled) + np.arange(spelled.sum()) - np.repeat(np.cumsum(spelled) - spelled, spelled)
        out = np.where(np.repeat(ids < 0, spelled), self.byte_ids[raw[at]], np.repeat(ids, spelled))
        counts = np.bincount(np.repeat(word_of[start], spelled), minlength=len(words))
        return out.astype(np.int32), np.r_[0, np.cumsum(counts)]

    def _ranks(self, table: np.ndarray, start: np.ndarray, end: np.ndarray, joined: np.ndarray) -> np.ndarray:
        size = end - start
        piece = table[start, np.minimum(size, self.width - 1)]
        return np.where(joined & (size < self.width) & (piece >= 0), self.rank[piece], NEVER)

    def _relax_one(self, start: list[int], end: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long word, with the open merges in a heap."""
        n = len(start)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                size = end[after[i]] - start[i]
                piece = table[start[i], size] if size < self.width else -1
                if piece >= 0:
                    heapq.heappush(heap, (int(self.rank[piece]), i, end[i], end[after[i]]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, middle, last = heapq.heappop(heap)
            if start[i] >= 0 and end[i] == middle and after[i] < n and end[after[i]] == last:
                gone = after[i]
                end[i], after[i], start[gone] = last, after[gone], -1
                if after[i] < n:
                    before[after[i]] = i
                offer(i)
                offer(before[i])
        kept = [i for i in range(n) if start[i] >= 0]
        return np.array([start[i] for i in kept]), np.array([end[i] for i in kept])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin."""
        index: dict[bytes, int] = {}
        words, sizes = [], []
        for text in texts:
            found = WORDS.findall(b" " + text.replace("▁", " ").encode()) if text else []
            words.append(np.fromiter((index.setdefault(w, len(index)) for w in found), np.int64, len(found)))
            sizes.append(len(found))
        ids, begins, held, size = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [], 0
        for word in [*index, None]:
            if held and (word is None or size > BUFFER_BYTES):
                some, offsets = self.segment(held)
                ids.append(some)
                begins.append(begins[-1][-1] + offsets[1:])
                held, size = [], 0
            if word is not None:
                held.append(word)
                size += len(word)
        vocabulary, begin = np.concatenate(ids), np.concatenate(begins)
        used = np.concatenate([np.zeros(0, np.int64), *words])
        counts = begin[used + 1] - begin[used]
        total = np.r_[0, np.cumsum(counts)]
        out = vocabulary[np.repeat(begin[used] - total[:-1], counts) + np.arange(total[-1])]
        return out, total[np.r_[0, np.cumsum(sizes, dtype=np.int64)]]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        return b"".join([self.bytes[i] for i in ids]).decode(errors="replace")[1:]


NEVER = 1 << 32


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names; every executor needs it there."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encoded(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``round_trip``: whether decoding gives the text again.

    A NULL or empty text has no ids.  The space symbol U+2581 in a text is encoded as a
    space, so such a text does not come back.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                texts = batch["text"].slice(low, high - low).to_pylist()
                ids, begin = pieces.encode(texts)
                same = [pieces.decode(ids[a:b].tolist()) == (t or "") for t, a, b in zip(texts, begin, begin[1:])]
                lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(low, high - low), lists, pa.array(same, pa.bool_())], ["doc_id", "ids", "round_trip"]
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, round_trip boolean")


def decoded(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents given as ``doc_id`` and ``ids``; NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, text string")


def documents_in_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``tables`` as piece ids."""
    found = encoded(read_table(spark, tables, "documents"), model_path())
    return found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "round_trip")
