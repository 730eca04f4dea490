"""Format conversations for training, with a loss flag for each piece of text.

A template declares what goes before and after a turn of each role, which roles
are learned from, and which role may follow which. A state machine walks the
turns in order, checks them against those transitions and emits segments. Texts
may hold the template's own control strings; they are escaped reversibly, so
that the formatted text can always be read back.

Conversations are streamed in sorted order, so their length is not bounded by
memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

START = "<start>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of each role, the roles with loss, and the roles that may follow each state."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    #: For roles without marks of their own; the role stands between the first two.
    other: tuple[str, str, str] = ("<|role|>", "<|text|>", "<|end|>")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    final: frozenset[str] = frozenset({"assistant"})

    def controls(self) -> list[str]:
        return sorted({c for pair in self.marks.values() for c in pair} | set(self.other), key=len, reverse=True)

    def escape(self, text: str) -> str:
        """Double each backslash and put one after the first character of every control string."""
        inner = "|".join(re.escape(c) for c in self.controls())
        return re.sub(rf"(?:(?={inner})|(?=\\)).", lambda m: m[0] + "\\", text, flags=re.S)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\\\|\\", lambda m: "\\" if len(m[0]) == 2 else "", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """``(text, loss)`` pieces of one turn; only the text of a learned role carries loss."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Read ``(role, text)`` turns back from formatted text."""
        parts = re.split("(" + "|".join(re.escape(c) for c in self.controls()) + ")", formatted)
        opening = {before: role for role, (before, _) in self.marks.items()}
        at = 1
        while at < len(parts):
            if parts[at] == self.other[0]:
                yield self.unescape(parts[at + 1]), self.unescape(parts[at + 3])
                at += 6
            else:
                yield opening[parts[at]], self.unescape(parts[at + 1])
                at += 4


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _formatted(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[tuple]:
    """``(conv_id, position, text, loss, in order)`` for each segment."""
    for conv_id, turns in groupby(_turns(batches), key=lambda t: t[0]):
        state, position = START, 0
        for _, _, role, text in turns:
            allowed = (role or "") in template.follows.get(state, ())
            state = role or ""
            for piece, loss in template.segments(state, text or ""):
                yield conv_id, position, piece, loss, allowed
                position += 1


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _ordered(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr(
        "CAST(conv_id AS LONG) conv_id", "CAST(turn AS LONG) turn", "CAST(role AS STRING) role", "CAST(text AS STRING) text",
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation in ``conversations(conv_id, turn, role, text)``.

    Returns ``(conv_id, position, text, loss, in_order)``. Joined by position,
    the texts are the formatted conversation; ``in_order`` is false for turns
    that the template's transitions do not allow, which are formatted all the
    same. Turns that repeat a number follow each other by role and text. NULL
    roles and texts count as empty; rows with a NULL ``conv_id`` form one
    conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])
    return _ordered(conversations).mapInArrow(
        lambda b: _batched(_formatted(b, template), schema),
        "conv_id long, position long, text string, loss boolean, in_order boolean")


def _digests(segments: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, own in groupby(segments, key=lambda s: s[0]):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        valid, last, pending = True, START, ""
        for _, position, text, loss, allowed in own:
            pending += text
            chars += len(text)
            valid &= allowed
            if loss:
                plain = template.unescape(text)
                learned.update(plain.encode())
                loss_chars += len(plain)
            if position % 3 == 2:
                for last, said in template.parse(pending):
                    turns.update(f"{last}\n{said}\n".encode())
                    n_turns += 1
                pending = ""
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars, valid and last in template.final


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format each conversation, read it back from the formatted text, and sum up what was read.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (of role
    and text, each with a line feed), ``loss_chars`` and ``loss_sha256`` of the
    text under the loss mask, ``formatted_chars`` and ``valid``, whether all
    turns are in an order that the template allows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())])
    return _ordered(conversations).mapInArrow(
        lambda b: _batched(_digests(_formatted(b, template), template), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")
