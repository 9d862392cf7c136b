"""Conversations as training text, with the parts that count for the loss marked.

A declarative template says what surrounds a turn, and a finite-state machine over
roles says which turn may follow which. Control strings inside texts are escaped, so
the formatted text can always be read back into the very same turns.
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
class Template:
    """What a turn becomes: `before`, the role, `between`, the text and `after`.

    Control strings must start with `<|`. `follows` names the roles that may come
    after each role ("" is the start), and `learned` the roles whose texts count for
    the loss.
    """

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    learned: frozenset = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        "": {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})


CHAT = Template()


def escape(text: str) -> str:
    """Put a backslash into every `<|`, and one more into those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "<|line|>")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("<|line|>", "\n"))


_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format every turn as text segments with a loss flag each.

    `turns` has `conv_id`, `turn`, `role` and `text`; nulls count as empty. Turns are
    ordered by `turn` (null first), then role and text. Returns `conv_id`, `position`
    (from 0), `in_order` (whether the turn may follow the one before it) and
    `segments`. Turns out of order are formatted like all others, so that the caller
    decides about them. Rows come in order, with a conversation in one partition, and
    pass through one by one, however long a conversation is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, last = None, 0, ""
        for batch in batches:
            positions, in_order, segments = [], [], []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != conversation:
                    conversation, position, last = conv, 0, ""
                positions.append(position)
                in_order.append(role in template.follows.get(last, ()))
                segments.append([{"text": template.before + _escape_role(role) + template.between, "loss": False},
                                 {"text": escape(text), "loss": role in template.learned},
                                 {"text": template.after, "loss": False}])
                position, last = position + 1, role
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(positions, pa.int64()), pa.array(in_order), pa.array(segments, _SEGMENTS)],
                ["conv_id", "position", "in_order", "segments"])

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return (turns.select(F.col("conv_id").cast("long"), "turn", *text).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, position long, in_order boolean, segments array<struct<text string, loss boolean>>"))


class _Reader:
    """Reads one conversation back from its formatted text."""

    def __init__(self, template: Template):
        self.turn = re.compile(re.escape(template.before) + "(.*?)" + re.escape(template.between) + "(.*?)"
                               + re.escape(template.after), re.DOTALL)
        self.rest, self.turns, self.formatted, self.learned = "", 0, 0, 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()
        self.in_order = True

    def add(self, segments: list[dict], in_order: bool) -> None:
        for segment in segments:
            self.rest += segment["text"]
            self.formatted += len(segment["text"])
            if segment["loss"]:
                text = unescape(segment["text"])
                self.learned += len(text)
                self.loss_hash.update(text.encode())
        at = 0
        while found := self.turn.match(self.rest, at):
            self.turns += 1
            self.turn_hash.update(f"{_unescape_role(found[1])}\n{unescape(found[2])}\n".encode())
            at = found.end()
        self.rest = self.rest[at:]
        self.in_order &= in_order

    def row(self, conv: int | None) -> dict:
        if self.rest:
            raise ValueError(f"conversation {conv} can't be read back from its formatted text")
        return {"conv_id": conv, "n_turns": self.turns, "turns_sha256": self.turn_hash.hexdigest(),
                "loss_chars": self.learned, "loss_sha256": self.loss_hash.hexdigest(),
                "formatted_chars": self.formatted, "in_order": self.in_order}


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("in_order", pa.bool_())])


def read_back(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read format_conversations' output back and sum up each conversation.

    `turns_sha256` is of role, line feed, text and line feed of every turn, and
    `loss_sha256` of all text that counts for the loss. The input must be in the order
    and partitions in which format_conversations returns it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, conversation = None, None
        for batch in batches:
            rows = []
            for conv, in_order, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or conv != conversation:
                    if reader:
                        rows.append(reader.row(conversation))
                    reader, conversation = _Reader(template), conv
                reader.add(segments, in_order)
            yield pa.RecordBatch.from_pylist(rows, _DIGEST)
        if reader:
            yield pa.RecordBatch.from_pylist([reader.row(conversation)], _DIGEST)

    return formatted.select("conv_id", "in_order", "segments").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, in_order boolean")
