"""Writing chats as training text that can be read back without loss.

A turn is an opening mark for its role, the text and a closing mark. After
writing a turn, the same grammar reads it again; if that does not give back the
very role and text, control strings inside the text are escaped with a
backslash. Turns are written one by one, so a chat of any length spreads over
tasks, and the chat's training text is its turns in a row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import ship_package

# Opening and closing mark of each role; other roles carry their name in the mark.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
CONTROL = r"\[/?(?:SYS|INST)\]|\[ROLE |\[/ROLE\]|</?s>"
OPENING = re.compile(r"\[(SYS|INST)\] |(<s>) |\[ROLE ([^\] ]*)\] ")
BARE = re.compile(rf"(?<!\\)(?:{CONTROL})")
ESCAPED = re.compile(rf"\\(\\*(?:{CONTROL}))")
ANY = re.compile(rf"(\\*(?:{CONTROL}))")
ROLE_OF = {"SYS": "system", "INST": "user", "<s>": "assistant"}


def marks(role: str) -> tuple[str, str]:
    return MARKS.get(role) or (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]")


def read_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and the text's start and end in ``formatted``, turn by turn.

    Raises ``ValueError`` where the grammar is broken."""
    at = 0
    while at < len(formatted):
        opening = OPENING.match(formatted, at)
        if not opening:
            raise ValueError(f"no turn starts at {at}")
        short, start = opening[1] or opening[2], opening.end()
        role = ROLE_OF[short] if short else unquote(opening[3])
        closing = marks(role)[1]
        control = BARE.search(formatted, start)
        end = control.start() - 1 if control else -1
        if end < start or not formatted.startswith(closing, end):
            raise ValueError(f"the turn at {at} is not closed")
        yield role, ESCAPED.sub(r"\1", formatted[start:end]), start, end
        at = end + len(closing)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its (escaped) text starts and ends."""
    opening, closing = marks(role)
    for body in (text, ANY.sub(r"\\\1", text)):
        formatted = opening + body + closing
        try:
            if [turn[:2] for turn in read_turns(formatted)] == [(role, text)]:
                return formatted, len(opening), len(opening) + len(body)
        except ValueError:
            pass
    raise ValueError("a turn cannot be written reversibly")


def _written_turns(role: pd.Series, text: pd.Series) -> pd.DataFrame:
    rows = []
    for r, t in zip(role, text):
        formatted, start, end = write_turn(r, t)
        rows.append((formatted, start, end) if r == "assistant" else (formatted, None, None))
    return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"]).astype(
        {"loss_start": "Int32", "loss_end": "Int32"})


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``turns`` with ``formatted``, ``loss_start`` and ``loss_end`` (replaced if present).

    The last two bound the characters of ``formatted`` that a model is trained to
    write: an assistant's text; they are null for other roles. A null role or text
    counts as empty. All rows and other columns stay.
    """
    ship_package(turns.sparkSession)
    write = F.pandas_udf(_written_turns, "formatted string, loss_start int, loss_end int")
    turn = write(F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    return turns.drop("formatted", "loss_start", "loss_end").withColumn("_turn", turn).select("*", "_turn.*").drop("_turn")


def chat_digests(formatted: DataFrame, chat_col: str, order: list[str]) -> DataFrame:
    """What each chat's training text holds, read back from ``format_turns``' output.

    Returns ``chat_col``, ``n_turns``, ``turns_sha256`` (of role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped
    text to be learned) and ``formatted_chars``. ``order`` sorts the turns of a
    chat. Rows stream past one at a time; null chat ids form one chat.
    """
    ship_package(formatted.sparkSession)
    schema = T.StructType([
        T.StructField(chat_col, formatted.schema[chat_col].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])

    def digest(batches):
        chat, state = None, None

        def row():
            n, turns, chars, loss, size = state
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                chat, n, turns.hexdigest(), chars, loss.hexdigest(), size)))], schema=arrow)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([batch.schema.field(0), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                        ("formatted_chars", pa.int64())])
            done = []
            for chat_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if state is None or chat_id != chat:
                    if state:
                        done.append(row())
                    chat, state = chat_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = ESCAPED.sub(r"\1", text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield from pa.Table.from_batches(done, arrow).combine_chunks().to_batches()
        if state:
            yield row()

    columns = [chat_col, "formatted", "loss_start", "loss_end", *[c for c in order if c != chat_col]]
    return formatted.select(*columns).repartition(chat_col).sortWithinPartitions(chat_col, *order) \
        .mapInArrow(digest, schema)
