"""Removal of byte strings that an earlier document already holds, by suffix sorting.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts in
a document with a smaller id.  Comparing all strings with all would need the
whole corpus in one place.  Instead each string names a meeting place: its
``GRAM`` bytes with the smallest hash.  Equal strings name the same one, and
neighbouring strings mostly share theirs, so the text travels in pieces of
about 70 bytes, each with the strings that start in it.

Every meeting place collects its pieces, sorts the suffixes that start there by
their first ``LENGTH`` bytes, and reads equal ones off neighbouring entries: the
suffix array with its common prefixes, cut at the length that matters.  Strings
that also start in a smaller document are marked, and each document's marks are
merged into removed spans.

Null texts are empty.  Equal ids are not smaller, so documents that share an id
don't clean each other; a null id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.llm.bytetext import Slice, byte_codes, mix, prefix_hashes, slices, sliding_min, span_hashes

LENGTH = 50
GRAM = 12
SLICE_BYTES = 12 << 20
HASHED_AT_ONCE = 1 << 18
CUT_BYTES = 4 << 20
SHARD_BYTES = 12 << 20
SORTED_AT_ONCE = 400_000
_LAST = np.iinfo(np.int64).max
# What describes the documents of a block and its pieces, besides the text.
_DOC = (("doc", np.int64), ("mark", np.int32), ("count", np.int32))
_PIECE = (("start", np.int32), ("strings", np.uint8), ("place", np.uint8))


def _pack(data: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=5).compress(np.ascontiguousarray(data), asbytes=True)


def _unpack(data: pa.BinaryScalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), size, "zstd"), np.uint8)


def _encode(columns: list[np.ndarray]) -> bytes:
    """Compress numbers byte by byte: all lowest bytes, then all second ones, and so on."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.ravel() for c in columns]
    return _pack(np.concatenate(planes))


def _decode(data: pa.BinaryScalar, rows: int, kinds: tuple) -> dict[str, np.ndarray]:
    """The columns that ``_encode`` packed, by the names in ``kinds``."""
    widths = [np.dtype(kind).itemsize for _, kind in kinds]
    planes = _unpack(data, rows * sum(widths)).reshape(-1, rows)
    return {name: np.ascontiguousarray(part.T).view(kind).ravel()
            for (name, kind), part in zip(kinds, np.split(planes, np.cumsum(widths)[:-1]))}


def _meeting_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its first string's start, its number of strings, and where its meeting place is."""
    at = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(prefix_hashes(byte_codes(data)), at, at + GRAM)
    shift = np.uint64(max(1, len(data).bit_length()))
    # The place in the low bits: of equal hashes the leftmost wins, wherever the string stands.
    least = sliding_min((hashes >> shift << shift) | at.astype(np.uint64), LENGTH - GRAM + 1)
    chosen = (least & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= ends
    string = np.flatnonzero(inside)
    chosen = chosen[string]
    new = np.ones(len(string), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (string[1:] != string[:-1] + 1)
    first = np.flatnonzero(new)
    return string[first], np.diff(np.append(first, len(string))), chosen[first]


def _all_meeting_places(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_meeting_places`` of a slice, a few documents at a time: hashing takes many times their bytes."""
    found, first = [(np.zeros(0, np.int64),) * 3], 0
    while first < len(part.sizes):
        last = int(np.searchsorted(part.starts, part.starts[first] + HASHED_AT_ONCE, "right")) - 1
        last = max(last, first + 1)
        a, b = part.starts[first], part.starts[last]
        if b - a >= LENGTH:
            start, strings, place = _meeting_places(part.data[a:b], part.starts[first:last + 1] - a)
            found.append((start + a, strings, place + a))
        first = last
    start, strings, place = map(np.concatenate, zip(*found))
    return start, strings, place


def _place_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the GRAM bytes at each place, the same in every slice."""
    hashes = np.zeros(len(places), np.uint64)
    for k in range(GRAM):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + byte_codes(data[places + k])
    return mix(hashes)


def _pieces(docs: DataFrame, shards: int) -> DataFrame:
    """One row per slice of documents and shard: the pieces of that slice that meet there."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                if len(part.data) < LENGTH:
                    continue
                start, strings, place = _all_meeting_places(part)
                shard = (_place_hashes(part.data, place) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                start, strings, place, shard = start[order], strings[order], place[order], shard[order]
                row = np.searchsorted(part.starts, start, "right") - 1
                ids, marks = (batch.column(c).slice(part.rows.start, len(part.sizes)).fill_null(null).to_numpy()
                              for c, null in (("doc", _LAST), ("mark", 0)))
                size = strings + LENGTH - 1
                edges = np.concatenate([[0], np.cumsum(size)])
                bounds = np.searchsorted(shard, np.arange(shards + 1))
                for s in np.flatnonzero(np.diff(bounds)):
                    a, b = bounds[s], bounds[s + 1]
                    local = edges[a:b + 1] - edges[a]
                    text = part.data[np.arange(local[-1]) + np.repeat(start[a:b] - local[:-1], size[a:b])]
                    own = row[a:b]
                    first = np.flatnonzero(np.diff(own, prepend=-1))
                    about = [np.diff(ids[own[first]], prepend=0), marks[own[first]],
                             np.diff(first, append=b - a).astype(np.int32)]
                    pieces = [(start[a:b] - part.starts[own]).astype(np.int32), strings[a:b].astype(np.uint8),
                              (place[a:b] - start[a:b]).astype(np.uint8)]
                    yield pa.RecordBatch.from_pylist([{
                        "shard": int(s), "n_docs": len(first), "n_pieces": int(b - a), "docs": _encode(about),
                        "pieces": _encode(pieces), "text": _pack(text)}], schema=block)
    block = pa.schema([("shard", pa.int64()), ("n_docs", pa.int64()), ("n_pieces", pa.int64()),
                       ("docs", pa.binary()), ("pieces", pa.binary()), ("text", pa.binary())])
    return docs.mapInArrow(cut, "shard long, n_docs long, n_pieces long, docs binary, pieces binary, text binary")


def repeated(data: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the strings at ``starts`` also start in a document with a smaller id."""
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts])
    suffixes = suffixes.view(f"S{LENGTH}").ravel()
    order = np.argsort(suffixes)
    ordered = suffixes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    least = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    out = np.empty(len(order), bool)
    out[order] = docs[order] > least[np.cumsum(new) - 1]
    return out


def _read_blocks(shard: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The text of all pieces back to back, and per piece its document, mark, start, strings and place."""
    texts, found = [], []
    for i in range(shard.num_rows):
        get = lambda name: shard.column(name)[i]
        docs = _decode(get("docs"), get("n_docs").as_py(), _DOC)
        pieces = _decode(get("pieces"), get("n_pieces").as_py(), _PIECE)
        pieces["doc"] = np.repeat(np.cumsum(docs["doc"]), docs["count"])
        pieces["mark"] = np.repeat(docs["mark"], docs["count"])
        size = int(pieces["strings"].sum(dtype=np.int64)) + (LENGTH - 1) * len(pieces["start"])
        texts.append(_unpack(get("text"), size))
        found.append(pieces)
    return np.concatenate(texts), {c: np.concatenate([f[c] for f in found]) for c in found[0]}


def _mark(shard: pa.Table) -> pa.Table:
    """Spans of removed bytes, for all pieces that met in one shard."""
    text, pieces = _read_blocks(shard)
    strings = pieces["strings"].astype(np.int64)
    size = strings + LENGTH - 1
    begin = np.cumsum(size) - size
    place = _place_hashes(text, begin + pieces["place"])
    order = np.argsort(place, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(place[order], prepend=~place[order[:1]])), len(order))
    users = np.diff(edges)
    # Only pieces whose meeting place others use too can hold a repeated string.
    keep = order[np.repeat(users > 1, users)]
    users = users[users > 1]
    # Pieces of one place are sorted together, and as many places at once as memory allows.
    before = np.concatenate([[0], np.cumsum(strings[keep])])[np.cumsum(users) - users]
    turn = np.repeat(before // SORTED_AT_ONCE, users)
    spans = [(np.zeros(0, np.int64),) * 3]
    for some in np.split(keep, np.flatnonzero(np.diff(turn)) + 1):
        count = strings[some]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        piece = np.repeat(some, count)
        if len(piece):
            hit = repeated(text, begin[piece] + within, pieces["doc"][piece])
            a = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (within > 0)))
            b = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (np.append(within[1:], 0) > 0)))
            spans.append((piece[a], within[a], within[b] + LENGTH))
    piece, first, end = map(np.concatenate, zip(*spans))
    start = pieces["start"][piece].astype(np.int64)
    return pa.table({"doc": pieces["doc"][piece], "mark": pieces["mark"][piece],
                     "start": start + first, "end": start + end})


def _pack_texts(docs: DataFrame) -> DataFrame:
    """The documents with their texts compressed, as all of them are shuffled to their marks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_buffer() for text in batch.column("text")]
            codec = pa.Codec("zstd", compression_level=3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("mark"), pa.array([text.size for text in texts], pa.int64()),
                 pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())],
                names=["doc", "mark", "n_bytes", "text"])
    return docs.mapInArrow(pack, "doc long, mark int, n_bytes long, text binary")


def _unpack_texts(batch: pa.RecordBatch) -> Iterator[Slice]:
    """The texts that ``_pack_texts`` compressed, about ``CUT_BYTES`` at a time."""
    sizes = batch.column("n_bytes").to_numpy()
    turn = np.cumsum(sizes) // CUT_BYTES
    edges = np.concatenate([[0], np.flatnonzero(np.diff(turn)) + 1, [len(sizes)]])
    for a, b in zip(edges[:-1], edges[1:]):
        texts = [_unpack(text, int(size)) for text, size in zip(batch.column("text").slice(a, b - a), sizes[a:b])]
        if texts:
            yield Slice(slice(a, b), np.concatenate(texts), np.append(0, np.cumsum(sizes[a:b])))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, the removed byte spans and the bytes that stay."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("mark"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = (_pieces(docs, total // SHARD_BYTES + 1).groupBy("shard")
             .applyInArrow(_mark, "doc long, mark int, start long, end long")
             .groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "end")).alias("marks"))
             .withColumnRenamed("doc", "of").withColumnRenamed("mark", "with"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _unpack_texts(batch):
                ids, spans = (batch.column(c).slice(part.rows.start, len(part.sizes)) for c in ("doc", "marks"))
                cover = np.zeros(len(part.data) + 1, np.int32)
                owner = np.repeat(part.starts[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                np.add.at(cover, owner + spans.flatten().field("start").to_numpy(), 1)
                np.add.at(cover, owner + spans.flatten().field("end").to_numpy(), -1)
                gone = np.cumsum(cover)[:-1] > 0
                # Where removal begins or ends; a document's first byte begins anew.
                before = np.append(False, gone[:-1])
                before[part.starts[:-1][part.sizes > 0]] = False
                after = np.append(gone[1:], False)
                after[part.starts[1:][part.sizes > 0] - 1] = False
                begin, end = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
                first = np.searchsorted(begin, part.starts)
                base = np.repeat(part.starts[:-1], np.diff(first))
                removed = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["start", "end"])
                left = np.append(0, np.cumsum(~gone))[part.starts]
                kept = pa.Array.from_buffers(pa.binary(), len(ids), [
                    None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(part.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(part.sizes), pa.ListArray.from_arrays(pa.array(first, pa.int32()), removed), kept],
                    names=["id", "n_bytes", "removed", "kept"])
    joined = _pack_texts(docs).join(marks, F.coalesce("doc", F.lit(int(_LAST))).eqNullSafe(F.col("of"))
                       & (F.col("mark") == F.col("with")), "left")
    return (joined.select("doc", "n_bytes", "text", "marks")
            .mapInArrow(cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))
