"""Formatting conversations as training text with a loss mask.

A template says how a turn is marked, which roles the model learns to speak and
who may speak after whom.  A small state machine walks each conversation in
order, so a conversation of any length passes through in constant memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.  ``after`` maps a role to those that may follow; None is the start."""

    opening: tuple[str, str] = ("<turn ", ">")
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    after: dict = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def segments(self, role: str, text: str) -> list[dict]:
        """A turn as pieces of text, each with its loss flag."""
        return [
            {"text": self.opening[0] + escape(role) + self.opening[1], "learned": False},
            {"text": escape(text), "learned": role in self.learned},
            {"text": self.closing, "learned": False},
        ]

    def read(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """Role and text of the turns that ``formatted`` begins with, and the rest, which is no whole turn."""
        head, tail = map(re.escape, self.opening)
        held = r"((?:[^\\<>]|\\.)*+)"
        turn = re.compile(f"{head}{held}{tail}{held}{re.escape(self.closing)}", re.S)
        turns, at = [], 0
        while found := turn.match(formatted, at):
            turns.append((unescape(found[1]), unescape(found[2])))
            at = found.end()
        return turns, formatted[at:]


def escape(text: str) -> str:
    """No ``<`` or ``>`` of a text stays bare, so it can't be taken for a mark of the template."""
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` from 0, ``segments`` and ``in_order``.

    ``segments`` (text, learned) joined over all turns are the training text, and
    ``learned`` is the loss mask.  ``in_order`` tells whether the role may follow the
    one before; a turn out of order is written all the same and the walk goes on from
    it.  Turns are taken by number, equal numbers by role and text.  A NULL text or
    role is empty.
    """
    segment = pa.struct([("text", pa.string()), ("learned", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("segments", pa.list_(segment)), ("in_order", pa.bool_())])

    def walk(rows: Iterator[dict]) -> Iterator[dict]:
        current, position, before = object(), 0, None
        for row in rows:
            if row["conv_id"] != current:
                current, position, before = row["conv_id"], 0, None
            role = row["role"] or ""
            yield {
                "conv_id": current,
                "position": position,
                "segments": template.segments(role, row["text"] or ""),
                "in_order": role in template.after.get(before, ()),
            }
            position, before = position + 1, role

    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(
        lambda batches: _batches(walk(_rows(batches)), schema),
        "conv_id long, position long, segments array<struct<text: string, learned: boolean>>, in_order boolean",
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted turns say when read back, one row per conversation.

    The segments are joined into one stream again, and only the template's marks say where
    a turn begins and ends.  ``turns_sha256`` is taken over role, line end, text, line end
    of every turn, ``loss_chars`` and ``loss_sha256`` over all text under the loss mask.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
    )

    def read(rows: Iterator[dict]) -> Iterator[dict]:
        out = turns = loss = None
        rest = ""

        def digests() -> dict:
            if rest:
                raise ValueError(f"conversation {out['conv_id']} ends inside a turn: {rest[:80]!r}")
            return out | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

        for row in rows:
            if row["position"] == 0:
                if out:
                    yield digests()
                out = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for segment in row["segments"]:
                rest += segment["text"]
                out["formatted_chars"] += len(segment["text"])
                if segment["learned"]:
                    learned = unescape(segment["text"])
                    loss.update(learned.encode())
                    out["loss_chars"] += len(learned)
            found, rest = template.read(rest)
            for role, text in found:
                turns.update(f"{role}\n{text}\n".encode())
            out["n_turns"] += len(found)
            out["in_order"] &= row["in_order"]
        if out:
            yield digests()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(
        lambda batches: _batches(read(_rows(batches)), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
