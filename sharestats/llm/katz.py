"""Scoring texts by a bigram language model with Katz backoff.

A text is its words in lower case (A-Z only) and an end token.  The model
learns from the training documents and scores all of them:

    P(w | h) = d(r) * r / c(h)       if w followed h r > 0 times in training
    P(w | h) = a(h) * P(w)           otherwise

where r up to ``K`` is discounted by Good and Turing, a(h) makes P(. | h) sum
to exactly 1, and P(w) is the discounted unigram model, in which all unknown
words together are one more word.

The corpus is packed once into blocks of documents with their word lists.
Three times the blocks send what they know about keys to shards, which add it
up over all blocks and send the sums back: first the uses of each word, then
those of each word pair, and then, as both are known, what each first word has
to give to pairs never seen.  With these answers a block scores its documents.
The discounts come from all words and all pairs of the corpus.

Keys are 64-bit hashes and travel sorted, as compressed differences: a pair
takes about 6 bytes.  A pair's shard follows from both words, so the pairs of a
frequent first word are spread over all shards, and a key has one entry per
block however often it occurs.

A null text is empty: only the end token.  Documents are blocks' rows, so
repeated or null ids are scored one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharestats.llm.bytetext import mix, slices, words
from sharestats.llm.tables import store

K = 5
BLOCK_BYTES = 6 << 20
HASHED_BYTES = 1 << 20
SHARD_TOKENS = 1_200_000
START, END = np.uint64(2), np.uint64(1)


def _zip(array: np.ndarray) -> bytes:
    """Compress numbers byte by byte: all lowest bytes first, then all second ones, and so on."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unzip(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _zip_sorted(keys: np.ndarray) -> bytes:
    return _zip(np.diff(keys, prepend=np.uint64(0)))


def _unzip_sorted(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(_unzip(data, count, np.uint64), dtype=np.uint64)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 0 to K from the counts of all seen events; halved steps where they fail."""
    return factors(np.bincount(np.minimum(counts, K + 2), minlength=K + 3))


def factors(n: np.ndarray) -> np.ndarray:
    """``discounts`` from how many events were seen 0, 1, ... K + 1 times."""
    n = n.astype(float)
    r = np.arange(1, K + 1)
    with np.errstate(all="ignore"):
        rest = (K + 1) * n[K + 1] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
    good = np.isfinite(factor) & (factor > 0) & (factor < 1)
    return np.concatenate([[0.0], np.where(good, factor, (r - 0.5) / r)])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, and how many each text has; hashing takes many times the memory of its slice."""
    found = [words(part, lower=True) for part in slices(texts, HASHED_BYTES)]
    return (np.concatenate([np.insert(f.hashes, f.firsts[1:], END) for f in found]),
            np.concatenate([f.counts + 1 for f in found]))


def _pack(docs: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), BLOCK_BYTES):
                hashes, sizes = _tokens(batch.column("text").slice(part.rows.start, part.rows.stop - part.rows.start))
                vocabulary, codes = np.unique(hashes, return_inverse=True)
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [one(batch.column("id").slice(part.rows.start, len(sizes))),
                     one(batch.column("held_out").slice(part.rows.start, len(sizes))),
                     one(pa.array(sizes.astype(np.int64))), pa.array([len(vocabulary)]),
                     pa.array([_zip_sorted(vocabulary)], pa.binary()),
                     pa.array([_zip(codes.astype(np.int32))], pa.binary())],
                    names=["ids", "held", "sizes", "n_words", "words", "codes"])
    return docs.mapInArrow(pack, "ids array<long>, held array<boolean>, sizes array<long>, n_words long, words binary, "
                           "codes binary")


@dataclass
class Block:
    """A row of packed documents, with the answers that came back for it so far."""

    row: dict[str, pa.Scalar]
    shards: int

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.row["sizes"].values.to_numpy()

    @cached_property
    def codes(self) -> np.ndarray:
        """Each token's place among the block's words."""
        return _unzip(self.row["codes"].as_py(), int(self.sizes.sum()), np.int32)

    @cached_property
    def words(self) -> np.ndarray:
        """The block's different words, and the start of a text after them."""
        return np.append(_unzip_sorted(self.row["words"].as_py(), self.row["n_words"].as_py()), START)

    @cached_property
    def learned(self) -> np.ndarray:
        return np.repeat(~self.row["held"].values.to_numpy(zero_copy_only=False), self.sizes)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs as places of their words, and each token's pair."""
        before = np.roll(self.codes, 1).astype(np.int64)
        before[np.cumsum(self.sizes) - self.sizes] = len(self.words) - 1
        pairs, pair = np.unique(before * len(self.words) + self.codes, return_inverse=True)
        return pairs // len(self.words), pairs % len(self.words), pair

    @cached_property
    def pair_keys(self) -> np.ndarray:
        before, after, _ = self.pairs
        return _pair_keys(self.words[before], self.words[after])

    @cached_property
    def seen(self) -> np.ndarray:
        """How often training documents of this block use each pair."""
        before, _, pair = self.pairs
        return np.bincount(pair[self.learned], minlength=len(before))

    def answers(self, name: str, keys: np.ndarray, kinds: int = 1) -> np.ndarray:
        """What the shards answered for ``keys``, one row for each kind of value."""
        order, bounds = _by_shard(keys, self.shards)
        out = np.zeros((kinds, len(keys)))
        for part in self.row[name]:
            shard = part["shard"].as_py()
            own = order[bounds[shard]:bounds[shard + 1]]
            out[:, own] = _unzip(part["values"].as_py(), kinds * len(own), np.float64).reshape(kinds, -1)
        return out


def _pair_keys(h: np.ndarray, w: np.ndarray) -> np.ndarray:
    return mix(h + mix(w))


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by shard and value, and where each shard's keys begin."""
    order = np.argsort(keys)
    shard = (keys[order] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return order, np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))


def _shards(h: np.ndarray, w: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs by shard, and where each shard's pairs begin."""
    return _by_shard(_pair_keys(h, w), shards)


def _blocks(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Block({name: batch.column(name)[i] for name in batch.schema.names}, shards)


def _ask(blocks: DataFrame, shards: int, tell: Callable[[Block], tuple[np.ndarray, list[np.ndarray]]], kinds: int = 1,
         answer: Callable[..., tuple[np.ndarray, ...]] = lambda count: (count,)) -> DataFrame:
    """Add up over all blocks the ``kinds`` of values they ``tell`` about keys, and ``answer`` each block from the sums.

    Rows (block, shard, values, times); ``times``, in one row of each shard, says how many keys
    have the first sum 0, 1, ... K + 1 and more, and ends with the total.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shards):
            keys, values = tell(block)
            order, bounds = _by_shard(keys, shards)
            keys, values = keys[order], np.array(values, np.float64)[:, order]
            used = np.flatnonzero(np.diff(bounds))
            parts = [slice(bounds[s], bounds[s + 1]) for s in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([block.row["block"].as_py()] * len(used), pa.int64()),
                 pa.array(np.diff(bounds)[used]), pa.array([_zip_sorted(keys[p]) for p in parts], pa.binary()),
                 pa.array([_zip(values[:, p]) for p in parts], pa.binary())],
                names=["shard", "block", "size", "keys", "values"])

    def add(shard: pa.Table) -> pa.Table:
        sizes = shard.column("size").to_pylist()
        told = zip(sizes, shard.column("keys"), shard.column("values"))
        keys, values = zip(*((_unzip_sorted(k.as_py(), n), _unzip(v.as_py(), kinds * n, np.float64).reshape(kinds, n))
                             for n, k, v in told))
        names, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(at, v) for v in np.concatenate(values, axis=1)]
        answers, edges = np.array(answer(*sums)), np.cumsum([0, *sizes])
        times = np.bincount(np.minimum(sums[0], K + 2).astype(np.int64), minlength=K + 3)
        return pa.table({
            "block": shard.column("block"), "shard": shard.column("shard"),
            "values": pa.array([_zip(answers[:, at[a:b]]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            "times": pa.array([[*times.tolist(), int(sums[0].sum())], *[None] * (len(sizes) - 1)], pa.list_(pa.int64()))})

    return store(blocks.mapInArrow(send, "shard long, block long, size long, keys binary, values binary")
                 .groupBy("shard").applyInArrow(add, "block long, shard long, values binary, times array<long>"),
                 keep_shuffles=False)


def history_sums(h: np.ndarray, size: int, seen: np.ndarray, count: np.ndarray, unigram: np.ndarray,
                 factor: np.ndarray) -> list[np.ndarray]:
    """For each history 0 to ``size`` - 1: its uses, what discounts take from them, and P of the words that followed it.

    Of each distinct pair, ``seen`` of its ``count`` uses are here; these sums add up over all blocks.
    """
    cut = seen * (1 - np.append(factor, 1.0)[np.minimum(count, K + 1)])
    return [np.bincount(h, v, size) for v in (seen, cut, seen / np.maximum(count, 1) * unigram)]


def history_terms(total: np.ndarray, cut: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each history's divisor and a(h)."""
    # A history with nothing discounted keeps one count for what never followed it.
    total, cut = np.where(cut > 0, total, total + 1), np.where(cut > 0, cut, 1)
    return total, cut / total / (1 - lower)


def chances(count: np.ndarray, total: np.ndarray, backoff: np.ndarray, unigram: np.ndarray,
            factor: np.ndarray) -> np.ndarray:
    """log10 P(w | h) of pairs, from their counts and their histories' terms."""
    cut = np.append(factor, 1.0)[np.minimum(count, K + 1)] * count
    return np.log10(np.where(count > 0, cut / total, backoff * unigram))


def pair_scores(h: np.ndarray, w: np.ndarray, seen: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """log10 P(w | h) where all pairs of a corpus are at hand; equal pairs may come in several entries."""
    _, first, pair = np.unique(_pair_keys(h, w), return_index=True, return_inverse=True)
    count = np.bincount(pair, seen).astype(np.int64)
    factor = discounts(count[count > 0])
    names, at = np.unique(h[first], return_inverse=True)
    total, backoff = history_terms(*history_sums(at, len(names), count, count, unigram[first], factor))
    return chances(count, total[at], backoff[at], unigram[first], factor)[pair]


def _times(answers: DataFrame) -> np.ndarray:
    """How many keys were seen 0, 1, ... K + 1 and more times, and the total."""
    sums = answers.select(F.posexplode("times").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(K + 4, np.int64)
    for row in sums:
        out[row["at"]] = row["n"]
    return out


def _with_answers(blocks: DataFrame, **answers: DataFrame) -> DataFrame:
    for name, rows in answers.items():
        blocks = blocks.join(rows.groupBy("block").agg(F.collect_list(F.struct("shard", "values")).alias(name)), "block")
    return blocks


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10).

    ``held_out`` says which documents the model doesn't learn from.  ``base_score`` is an
    add-one-half unigram model, for comparison.
    """
    blocks = store(_pack(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                                     F.coalesce(held_out, F.lit(False)).alias("held_out")))
                   .withColumn("block", F.monotonically_increasing_id()), keep_shuffles=False)
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    shards = tokens // SHARD_TOKENS + 1

    word_counts = _ask(blocks, shards, lambda b: (
        b.words[:-1], [np.bincount(b.codes[b.learned], minlength=len(b.words) - 1)]))
    pair_counts = _ask(blocks, shards, lambda b: (b.pair_keys, [b.seen]))
    times = _times(word_counts)
    total_words, distinct = int(times[-1]), int(times[1:-1].sum())
    factor, pair_factor = np.append(factors(times), 1.0), factors(_times(pair_counts))
    cut = sum((1 - factor[r]) * r * times[r] for r in range(1, K + 1))
    scale = total_words if cut > 0 else total_words + 1

    def counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts and P(w) of the block's words, and counts of its pairs."""
        known = block.answers("word_counts", block.words[:-1])[0].astype(np.int64)
        chance = np.where(known > 0, factor[np.minimum(known, K + 1)] * known / scale, 1 - (total_words - cut) / scale)
        return known, chance, block.answers("pair_counts", block.pair_keys)[0].astype(np.int64)

    def tell_histories(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        (before, after, _), (_, chance, count) = block.pairs, counts(block)
        return block.words, history_sums(before, len(block.words), block.seen, count, chance[after], pair_factor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shards):
            (before, after, pair), (known, chance, count) = block.pairs, counts(block)
            total, backoff = block.answers("histories", block.words, 2)[:, before]
            scores = chances(count, total, backoff, chance[after], pair_factor)
            base = np.log10((known + 0.5) / (total_words + 0.5 * (distinct + 1)))
            doc = np.repeat(np.arange(len(block.sizes)), block.sizes)
            sums = [np.bincount(doc, v, len(block.sizes))
                    for v in (known[block.codes] > 0, base[block.codes], scores[pair])]
            yield pa.RecordBatch.from_arrays(
                [block.row["ids"].values, block.row["held"].values, pa.array(block.sizes),
                 pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    counted = _with_answers(blocks, word_counts=word_counts, pair_counts=pair_counts)
    histories = _ask(counted, shards, tell_histories, 3, history_terms)
    return (_with_answers(counted, histories=histories)
            .mapInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                    F.lit(total_words).cast("long").alias("train_tokens"), "base_score", "score"))
