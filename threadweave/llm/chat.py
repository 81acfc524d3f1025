r"""Chat formatting with a grammar that reads back exactly.

A turn is written as

    ### role:
    text
    </turn>

and a conversation is the concatenation of its turns. Inside a text the control
strings ``### `` and ``</turn>`` would be read as structure, and a control
string after backslashes as an escaped one. So every turn is parsed back right
after it is written; if the parser does not return the source, each control
string of the text gets one more backslash and the turn is written again. Most
texts stay as they are. Role names are percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

HEAD = re.compile(r"### ([^:\n]*):\n")
CONTROL = re.compile(r"(?<!\\)(?:### |</turn>)")
WITH_BACKSLASHES = re.compile(r"(?<!\\)(\\*(?:### |</turn>))")
ESCAPED = re.compile(r"(?<!\\)\\(\\*(?:### |</turn>))")


def unescape(body: str) -> str:
    return ESCAPED.sub(r"\1", body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation or of any run of whole turns.

    Raises ``ValueError`` where the text does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        head = HEAD.match(formatted, at)
        end = head and CONTROL.search(formatted, head.end())
        if not end or end[0] != "</turn>" or end.start() == head.end() or formatted[end.start() - 1] != "\n":
            raise ValueError(f"no whole turn at character {at}")
        turns.append((unquote(head[1]), unescape(formatted[head.end():end.start() - 1])))
        at = end.end() + 1
        if formatted[at - 1:at] != "\n":
            raise ValueError(f"no line end after the turn before character {at}")
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and where its body begins and ends in it."""
    head = f"### {quote(role, safe='')}:\n"
    for body in (text, WITH_BACKSLASHES.sub(r"\\\1", text)):
        formatted = f"{head}{body}\n</turn>\n"
        try:
            if parse_turns(formatted) == [(role, text)]:
                return formatted, len(head), len(head) + len(body)
        except ValueError:
            continue
    raise ValueError(f"a turn of {len(text)} characters cannot be read back")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss_from, loss_to.

    Needs the columns conv_id, turn, role and text; others are ignored. A
    conversation's text is its ``formatted`` values joined in order of turn,
    null turns last, ties by the formatted text; repeated rows stay. A null role
    or text counts as empty. ``loss_from`` and ``loss_to`` (code points within
    ``formatted``) bound what a model should learn, the bodies of assistant
    turns; they are null for other roles. No shuffle is needed, however long a
    conversation is.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, turn, roles, texts = (batch.column(i) for i in range(4))
            made = [(role or "", *format_turn(role or "", text or ""))
                    for role, text in zip(roles.to_pylist(), texts.to_pylist())]
            learned = [role == LEARNED_ROLE for role, *_ in made]
            yield pa.RecordBatch.from_arrays([
                conv, turn, pa.array([x[1] for x in made], pa.string()),
                pa.array([x[2] if y else None for x, y in zip(made, learned)], pa.int64()),
                pa.array([x[3] if y else None for x, y in zip(made, learned)], pa.int64()),
            ], ["conv_id", "turn", "formatted", "loss_from", "loss_to"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(write, "conv_id long, turn long, formatted string, loss_from long, loss_to long")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted turns of :func:`format_conversations` hold, one row per conversation.

    conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each
    turn), loss_chars and loss_sha256 (over the unescaped text under the loss
    mask), formatted_chars. The rows of a conversation are sorted and then read
    one by one, so a conversation of any length needs the memory of one batch.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                            ("formatted_chars", pa.int64())])

        def row(state: list) -> dict:
            conv, n, turns, chars, loss, size = state
            return dict(zip(schema.names, (conv, n, turns.hexdigest(), chars, loss.hexdigest(), size)))

        state = None
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if state is None or state[0] != conv:
                    if state:
                        done.append(row(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([row(state)], schema)

    in_order = (formatted.repartition("conv_id")
                .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
                .select("conv_id", "formatted", "loss_from", "loss_to"))
    return in_order.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what a reader gets back from the result."""
    return read_back(format_conversations(conversations))
