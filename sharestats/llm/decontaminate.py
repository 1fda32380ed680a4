"""Benchmark decontamination: find benchmark passages inside documents by winnowing.

Every text is cut into runs of ``GRAM`` consecutive words.  Of each ``window -
GRAM + 1`` neighbouring runs the one with the smallest hash is a fingerprint,
so two texts that share ``window`` consecutive words share a fingerprint,
wherever the passage stands.  Documents and benchmark items meet on equal
fingerprints, and each meeting is extended word by word along its alignment:
only shared runs of at least ``window`` words count.

An item shorter than the window must appear as a whole.  Its fingerprint is
the hash of all its words, and documents are searched for every run of that
length.

Words are letters, digits and non-ASCII characters with A-Z lower-cased;
everything else separates.  A null or empty text has no words and is never
contaminated; an item without words matches nothing; a null item_id is left
out of the item list but its words count as hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.llm.bytetext import Words, grams, slices, sliding_min, words
from sharestats.llm.tables import freeze

GRAM = 5
WINDOW = 10
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
# The item fingerprints also set bits in a map of fixed size, which lets tasks
# drop nearly all document fingerprints before the join.
MAP_BITS = 1 << 22


def _read(part) -> Words:
    return words(part, SEPARATORS, lower=True)


def _fingerprints(found: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed run hashes and their word positions in the slice, row by row."""
    hashes, firsts = grams(found, GRAM)
    span = window - GRAM + 1
    counts = np.diff(firsts)
    starts = np.arange(firsts[-1]) + np.repeat(found.firsts[:-1] - firsts[:-1], counts)
    if len(hashes) < span:
        return hashes, starts
    # The hash's upper bits with the position below: ties go to the leftmost run.
    shift = np.uint64(max(1, int(len(hashes)).bit_length()))
    ordered = (hashes >> shift << shift) | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_min(ordered, span)
    within = np.arange(len(least)) + span <= np.repeat(firsts[1:], counts)[:len(least)]
    chosen = (least[within] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    keep = np.zeros(len(hashes), bool)
    keep[chosen] = True
    return hashes[keep], starts[keep]


def item_fingerprints(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (item, print, place, length): length 0 for winnowed prints, else the whole item's."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = _read(part)
                prints, places = _fingerprints(found, window)
                row = np.searchsorted(found.firsts, places, "right") - 1
                long = found.counts[row] >= window
                prints, places, row = prints[long], places[long], row[long]
                parts = [(prints, places - found.firsts[row], row, np.zeros(len(row), np.int64))]
                for n in range(1, window):
                    short = np.flatnonzero(found.counts == n)
                    if len(short):
                        hashes, firsts = grams(found, n)
                        zero = np.zeros(len(short), np.int64)
                        parts.append((hashes[firsts[short]], zero, short, zero + n))
                prints, places, row, length = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").slice(part.rows.start).take(pa.array(row)),
                     pa.array(prints.view(np.int64)), pa.array(places), pa.array(length)],
                    names=["item", "print", "place", "length"])
    return items.mapInArrow(scan, "item long, print long, place long, length long")


def _bit_map(prints: DataFrame) -> np.ndarray:
    """The bits of all item fingerprints: at most MAP_BITS / 8 bytes, however many there are."""
    place = F.pmod("print", F.lit(MAP_BITS)) + 1  # Spark's bit buckets count from 1
    rows = (prints.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for row in rows:
        size = len(row.bits)
        out[(row.bucket - 1) * size:row.bucket * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _candidates(docs: DataFrame, known: np.ndarray, lengths: list[int], window: int) -> DataFrame:
    """Per document its word count, its possible hits, and its text if it has any."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = _read(part)
                sets = [(*_fingerprints(found, window), 0)]
                for n in lengths:
                    hashes, firsts = grams(found, n)
                    counts = np.diff(firsts)
                    starts = np.arange(len(hashes)) + np.repeat(
                        found.firsts[:-1] - firsts[:-1], counts)
                    sets.append((hashes, starts, n))
                prints, places, sizes = [], [], []
                for hashes, starts, n in sets:
                    bit = hashes & np.uint64(MAP_BITS - 1)
                    hit = known[(bit >> np.uint64(3)).astype(np.int64)] >> (
                        bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                    prints.append(hashes[hit])
                    places.append(starts[hit])
                    sizes.append(np.full(int(hit.sum()), n))
                prints, places, sizes = map(np.concatenate, (prints, places, sizes))
                order = np.argsort(places, kind="stable")
                prints, places, sizes = prints[order], places[order], sizes[order]
                bounds = np.searchsorted(places, found.firsts)
                row = np.repeat(np.arange(len(found.counts)), np.diff(bounds))
                hits = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(prints.view(np.int64)), pa.array(places - found.firsts[row]),
                     pa.array(sizes.astype(np.int64))], ["print", "at", "length"]))
                own = batch.slice(part.rows.start, len(found.counts))
                text = own.column("text").take(
                    pa.array(np.arange(len(found.counts)), mask=np.diff(bounds) == 0))
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), pa.array(found.counts), hits, text],
                    names=["id", "n_words", "hits", "text"])
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, n_words long, "
                           "hits array<struct<print:long,at:long,length:long>>, text string")


def _extend(doc: np.ndarray, item: np.ndarray, shift: int, window: int) -> list[tuple[int, int]]:
    """Runs of at least ``window`` equal words with the item laid at ``shift``; (start, end)."""
    first, last = max(0, shift), min(len(doc), shift + len(item))
    equal = np.zeros(last - first + 2, np.int8)
    equal[1:-1] = doc[first:last] == item[first - shift:last - shift]
    edges = np.diff(equal)
    return [(first + a, first + b) for a, b in zip(np.flatnonzero(edges > 0),
                                                   np.flatnonzero(edges < 0)) if b - a >= window]


def _confirm(meetings: DataFrame, window: int) -> DataFrame:
    """Extend each meeting of a text with items; rows with the hit spans and the items found."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("row", "text", "met")}
                texts = pa.array([row["text"], *(m["item_text"] for m in row["met"])])
                found = [_read(part).hashes for j in range(len(texts))
                         for part in slices(texts.slice(j, 1))]
                spans, items = set(), set()
                for met, item in zip(row["met"], found[1:]):
                    for shift in set(met["shifts"]):
                        runs = _extend(found[0], item, shift, min(window, len(item)))
                        spans.update(runs)
                        if runs and met["item_id"] is not None:
                            items.add(met["item_id"])
                cover = np.zeros(len(found[0]) + 2, np.int64)
                for start, end in spans:
                    cover[start + 1] += 1
                    cover[end + 1] -= 1
                edges = np.diff((np.cumsum(cover) > 0).astype(np.int8), append=0)
                merged = [{"start": int(a), "end": int(b)} for a, b in
                          zip(np.flatnonzero(edges > 0), np.flatnonzero(edges < 0))]
                yield pa.RecordBatch.from_pylist(
                    [{"row": row["row"], "spans": merged, "items": sorted(map(str, items))}],
                    schema=pa.schema([("row", pa.int64()), ("spans", pa.list_(pa.struct(
                        [("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string()))]))
    return meetings.mapInArrow(
        scan, "row long, spans array<struct<start:long,end:long>>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, n_words, hit word spans and the items they come from.

    Spans are maximal runs [start, end) in word positions.  Rows with repeated
    or null ids are judged each on their own text.
    """
    items = freeze(benchmark.select(F.col("item_id"), F.col("text"))
                   .withColumn("item", F.monotonically_increasing_id()))
    prints = freeze(item_fingerprints(items.select("item", "text"), window))
    lengths = [r.length for r in prints.where("length > 0").select("length").distinct().collect()]
    rows = freeze(_candidates(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                              _bit_map(prints), sorted(lengths), window)
                  .withColumn("row", F.monotonically_increasing_id()))
    met = (rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
           .join(prints, ["print", "length"])
           .groupBy("row", "item").agg(F.collect_set(F.col("at") - F.col("place")).alias("shifts"))
           .join(items.withColumnRenamed("text", "item_text"), "item")
           .groupBy("row").agg(F.collect_list(F.struct("item_id", "item_text", "shifts")).alias("met")))
    found = _confirm(rows.where(F.size("hits") > 0).select("row", "text").join(met, "row"), window)
    none = F.array()
    return (rows.select("row", F.col("id").alias(id_col), "n_words").join(found, "row", "left")
            .select(id_col, "n_words",
                    F.coalesce("spans", none.cast("array<struct<start:long,end:long>>")).alias("spans"),
                    F.coalesce("items", none.cast("array<string>")).alias("items")))
