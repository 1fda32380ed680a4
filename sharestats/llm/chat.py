"""Chat formatting: conversations as training text with a loss mask.

A turn becomes ``<|role|>`` newline text ``<|end|>`` newline.  Control strings
that occur inside a text are escaped by a backslash after their first
character, which ``read_turns`` takes out again, so a user can't fake a turn.
The loss mask covers the assistant texts as byte spans of the output.

The text of a whole batch is assembled at once: the lengths of all segments
give their offsets in the output, and each column of segments is copied into
one preallocated buffer by scatter indices.

Turns stand in the order of ``turn`` (null first), equal ones by role and
text.  Null roles and texts are empty.  Rows without conversation id form one
conversation without id.  A task holds a few conversations at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOSS_ROLE = "assistant"
# What chat templates use as control strings, after the first character.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"
END = "<|end|>\n"
SCHEMA = "conv_id {}, formatted string, loss array<struct<start:long,end:long>>"
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.S)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(escape(roles), r"\|(\\*)>", r"|\\\1>")


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"\|\\(\\*)>", r"|\1>", role))


def interleave(columns: list[pa.Array | bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the columns row by row; the bytes and the start of every segment (rows, columns + 1)."""
    rows = next(len(c) for c in columns if not isinstance(c, bytes))
    sources, lengths = [], []
    for column in columns:
        if isinstance(column, bytes):
            starts = np.zeros(rows, np.int64)
            sizes, data = np.full(rows, len(column)), np.frombuffer(column, np.uint8)
        else:
            column = pa.concat_arrays([column.cast(pa.large_binary())])
            edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
            starts, sizes = edges[:-1], np.diff(edges)
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        sources.append((data, starts))
        lengths.append(sizes)
    lengths = np.stack(lengths, axis=1)
    offsets = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(offsets[-1], np.uint8)
    places = offsets[:-1].reshape(lengths.shape)
    for c, (data, starts) in enumerate(sources):
        size = lengths[:, c]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(places[:, c], size) + within] = data[np.repeat(starts, size) + within]
    return out, np.column_stack([places, offsets[len(columns)::len(columns)]])


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", batch: int = 256) -> DataFrame:
    """One row per conversation: conv_id, the formatted text and the byte spans under the loss mask."""
    chats = turns.groupBy(F.col(conv).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, batch):
                few = whole.slice(first, batch)
                turns = few.column("turns")
                edges = np.concatenate([[0], np.cumsum(pc.list_value_length(turns).to_numpy())])
                flat = turns.flatten()
                roles, texts = (pc.struct_field(flat, name) for name in ("role", "text"))
                out, places = interleave([b"<|", _escape_role(roles), b"|>\n", escape(texts), END.encode()])
                starts = np.concatenate([places[:, 0], [len(out)]])[edges]
                learned = pc.equal(roles, LOSS_ROLE).to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[learned]
                spans = pa.StructArray.from_arrays(
                    [pa.array(places[learned, c] - starts[owner]) for c in (3, 4)], ["start", "end"])
                bounds = np.searchsorted(owner, np.arange(len(edges)))
                formatted = pa.Array.from_buffers(pa.large_string(), few.num_rows, [
                    None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays(
                    [few.column("conv_id"), formatted.cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
                    names=["conv_id", "formatted", "loss"])
    return chats.mapInArrow(assemble, SCHEMA.format(chats.schema["conv_id"].dataType.simpleString()))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of one formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read ``formatted`` back: add ``turns`` and ``learned``, the unescaped text under the loss mask."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns.append([{"role": r, "text": t} for r, t in read_turns(text)])
                data = text.encode()
                learned.append("".join(unescape(data[s["start"]:s["end"]].decode()) for s in loss))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, kind), pa.array(learned, pa.string())],
                                             names=["conv_id", "formatted", "loss", "turns", "learned"])
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(parse, SCHEMA.format(kind) + ", turns array<struct<role:string,text:string>>, "
                                "learned string")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what is read back from its text."""
    parts = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", parts), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
