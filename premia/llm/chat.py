"""Formatting conversations for training, checked by parsing the result.

The grammar of a formatted conversation, in which a text never holds a mark:

    conversation = turn*
    turn         = "[INST] " text " [/INST]"                  a user
                 | text "</s>"                                an assistant
                 | "[ROLE]" role "[TEXT]" text "[/ROLE]"      anyone else

A turn is rendered, parsed again and compared with its source.  Where they
differ, because a text holds something that reads as a mark or as an escape, its
escapes are raised by one backslash, and again until both are identical.  The
loss mask covers the assistants' texts without the mark that ends them.

Turns are rendered one by one, so a conversation may be of any length: its
formatted text is its segments in order.  Nulls: a null text or role is empty,
and turns with a null number come first.  Equal turn numbers follow role and
text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_START, USER_END, ASSISTANT_END = "[INST] ", " [/INST]", "</s>"
ROLE_START, TEXT_START, ROLE_END = "[ROLE]", "[TEXT]", "[/ROLE]"
_MARK = r"(?=/?INST\]|/?ROLE\]|TEXT\]|/s>)"
_RAISE = re.compile(r"([\[<]\\*)" + _MARK)
_LOWER = re.compile(r"([\[<]\\*)\\" + _MARK)
SEGMENTS = ("conv_id bigint, turn bigint, role string, text string, segment string, "
            "loss_start int, loss_end int")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")


def escaped(text: str) -> str:
    """One more backslash inside everything that reads as a mark, escaped or not."""
    return _RAISE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return _LOWER.sub(r"\1", text)


def render(role: str, text: str) -> str:
    if role == "user":
        return USER_START + text + USER_END
    if role == "assistant":
        return text + ASSISTANT_END
    return ROLE_START + role + TEXT_START + text + ROLE_END


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text; ValueError where it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith(USER_START, at):
            role, start, end = "user", at + len(USER_START), USER_END
        elif formatted.startswith(ROLE_START, at):
            start = formatted.index(TEXT_START, at)
            role = unescaped(formatted[at + len(ROLE_START):start])
            start, end = start + len(TEXT_START), ROLE_END
        else:
            role, start, end = "assistant", at, ASSISTANT_END
        stop = formatted.index(end, start)
        turns.append((role, unescaped(formatted[start:stop])))
        at = stop + len(end)
    return turns


def segment(role: str, text: str) -> str:
    """The turn's formatted text, escaped as far as parsing it back needs."""
    shown_role, shown_text = role, text
    while True:
        formatted = render(shown_role, shown_text)
        # Any mark left in a text could end or begin a turn elsewhere.
        if not _holds_mark(shown_role) and not _holds_mark(shown_text):
            try:
                if parse(formatted) == [(role, text)]:
                    return formatted
            except ValueError:
                pass
        if shown_role not in ("user", "assistant"):
            shown_role = escaped(shown_role)
        shown_text = escaped(shown_text)


def _holds_mark(text: str) -> bool:
    return any(mark in text for mark in ("[INST]", "[/INST]", ASSISTANT_END, ROLE_START,
                                         TEXT_START, ROLE_END))


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments, starts, ends = [], [], []
        for role, text in zip(batch.column("role"), batch.column("text")):
            role = role.as_py() or ""
            formatted = segment(role, text.as_py() or "")
            segments.append(formatted)
            own = role == "assistant"
            starts.append(0 if own else None)
            ends.append(len(formatted) - len(ASSISTANT_END) if own else None)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(segments, pa.string()), pa.array(starts, pa.int32()),
             pa.array(ends, pa.int32())],
            [*batch.schema.names, "segment", "loss_start", "loss_end"])


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its ``segment`` of the formatted conversation and, for an
    assistant's, the characters from loss_start to loss_end that the loss covers."""
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(_segment_batches, SEGMENTS)


class _Reader:
    """Reads one conversation's segments in order, keeping only running digests."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if start is not None:
            learned = unescaped(formatted[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    reader = None
    for batch in batches:
        done = []
        for conv_id, *rest in zip(*(batch.column(i) for i in range(4))):
            conv_id = conv_id.as_py()
            if reader is None or conv_id != reader.conv_id:
                if reader is not None:
                    done.append(reader.row())
                reader = _Reader(conv_id)
            reader.add(*(value.as_py() for value in rest))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if reader is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([value], pa.int64() if name == "conv_id" else None)
             for name, value in zip(names, reader.row())], names)


def read_back(turns: DataFrame) -> DataFrame:
    """One row per conversation, parsed from its segments: the number of turns, a
    digest of roles and texts, size and digest of the text the loss covers, and
    the length of the formatted conversation.

    A digest needs its conversation's turns in order, so they meet in one task;
    it holds a batch of them at a time, whatever the conversation's length."""
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "segment", "loss_start", "loss_end")
            .mapInArrow(_read_batches, DIGESTS))
