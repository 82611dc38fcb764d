"""Scores texts with a two-word language model held in a log-frequency Bloom filter.

Counts of words and of pairs of words are gathered from the whole corpus. The
filter keeps each under its quantised logarithm: an entry of level q is put in
once for each level from 1 to q, and a reader asks for level 1, 2, 3 and so on
until one is missing. The filter grows with the corpus. It is broadcast in blocks
of bounded size; where there are several, each is looked up in a pass of its own.

A plain model of single words is scored beside it from exact counts: those of
frequent words are broadcast, those of all others joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import carried, map_texts
from hothouse.llm.bytewords import NOT_SPACE, mix, word_chunks
from hothouse.llm.languages import held_out
from hothouse.llm.storage import stored

END = mix(np.array([3], np.uint64))[0]
PROBES = 4
BITS_PER_ENTRY = 8
#: Bound of a broadcast block of the filter.
FILTER_BYTES = 256 << 20
FREQUENT = 1 << 20
SMOOTHING = 0.1
PAIR_WEIGHT = 2.0


def _tokens(words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, and where texts begin."""
    bounds = words.bounds + np.arange(len(words.bounds))
    out = np.full(bounds[-1], END)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = words.hashes
    return out, bounds


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the end stands before the first."""
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = END
    return mix(mix(before) + tokens)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each token's hash, followed by that of its pair."""
    return np.stack([tokens, _pairs(tokens, bounds)], axis=1).ravel()


def _segments(keys: np.ndarray, parts: int) -> np.ndarray:
    """The segment of each key, by its first bits; ``parts`` is a power of two above one."""
    return (keys >> np.uint64(64 - (parts.bit_length() - 1))).astype(np.int64)


class Filter(NamedTuple):
    """Bits of a block's segments; of every segment, its first bit and its size, 0 in other blocks."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Quantised log-count of each key: the highest level up to which all are present."""
        segment = _segments(keys, len(self.sizes))
        start, size = self.starts[segment], self.sizes[segment]
        found, open_ = np.zeros(len(keys), np.int8), np.flatnonzero(size > 0)
        while len(open_):
            own = found[open_[0]] + 1
            for at in _places(keys[open_], own, size[open_]):
                at = at + start[open_]
                present = self.bits[at >> np.uint64(3)] >> (~at & np.uint64(7)).astype(np.uint8) & 1
                found[open_] += present.astype(np.int8)
            full = found[open_] == own - 1 + PROBES
            found[open_] = own - 1 + full
            open_ = open_[full]
        return found


def _places(keys: np.ndarray, level: int, size) -> Iterator[np.ndarray]:
    spread = mix(keys + np.uint64(int(level) * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = mix(spread) | np.uint64(1)
    for _ in range(PROBES):
        yield (spread >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)
        spread = spread + step


def _segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter's part for these keys."""
    levels = np.floor(np.log2(counts)).astype(int) + 1 if len(counts) else counts
    size = -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, levels.max(initial=0) + 1):
        for at in _places(keys[levels >= level], level, size):
            bits[at] = True
    return np.packbits(bits).tobytes()


def _blocks(sizes: np.ndarray, most_bytes: int) -> np.ndarray:
    """The block of each segment. A block holds ``most_bytes`` or less, or one segment."""
    blocks, block, filled = np.zeros(len(sizes), np.int64), 0, 0
    for i, size in enumerate(sizes.tolist()):
        if filled and filled + size > most_bytes:
            block, filled = block + 1, 0
        blocks[i], filled = block, filled + size
    return blocks


class Model(NamedTuple):
    """Frequent words with their counts, and the block of each segment of the filter."""

    blocks: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    #: ``part`` and ``bits`` of each segment; stays on the driver.
    segments: DataFrame | None

    def block(self, number: int) -> Filter:
        own = np.flatnonzero(self.blocks == number)
        sizes, bits = np.zeros(len(self.blocks), np.uint64), []
        for row in self.segments.where(F.col("part").between(int(own[0]), int(own[-1]))).orderBy("part").toLocalIterator():
            sizes[row.part] = len(row.bits) * 8
            bits.append(np.frombuffer(row.bits, np.uint8))
        return Filter(np.concatenate(bits) if bits else np.zeros(0, np.uint8), np.cumsum(sizes) - sizes, sizes)


def learn(docs: DataFrame, text: str = "text", filter_bytes: int = FILTER_BYTES, frequent: int = FREQUENT) -> tuple[Model, DataFrame]:
    """The model to broadcast and a table of ``word`` (hash) and ``count`` of all words."""
    parts = 1 << min(15, max(6, (docs.count() // 1000).bit_length()))
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(t, _pairs(t, b)) for t, b in map(_tokens, word_chunks(batch.column(0), NOT_SPACE))]
            for kind, keys in enumerate(zip(*found, strict=True)):
                keys, n = _summed(np.concatenate(keys))
                cuts = np.searchsorted(keys >> shift, np.arange(parts + 1))
                n = n.astype(np.uint32)
                spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _, _ in spans], pa.int32()), "kind": pa.array([kind] * len(spans), pa.int32()),
                    "keys": [keys[a:b].tobytes() for _, a, b in spans], "n": [n[a:b].tobytes() for _, a, b in spans]})

    def merge(table: pa.Table) -> pa.Table:
        part, out, bits = table["part"][0].as_py(), {}, []
        for kind in (0, 1):
            own = table.filter(pc.equal(table["kind"], kind))
            out[kind] = _summed(np.frombuffer(b"".join(own["keys"].to_pylist()), np.uint64),
                                np.frombuffer(b"".join(own["n"].to_pylist()), np.uint32).astype(np.int64))
        words, n = out[0]
        bits = _segment(np.concatenate([words, out[1][0]]), np.concatenate([n, out[1][1]]))
        top = np.sort(np.argsort(-n, kind="stable")[: frequent // parts])
        return pa.table({"part": pa.array([part], pa.int32()), "words": [words.view(np.int64)], "n": [n], "bits": [bits],
                         "top": [words[top].tobytes()], "top_n": [n[top].tobytes()]})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "part int, kind int, keys binary, n binary")
    merged = stored(counted.groupBy("part").applyInArrow(
        merge, "part int, words array<long>, n array<long>, bits binary, top binary, top_n binary"), "counts")
    table = merged.select(F.explode(F.arrays_zip("words", "n")).alias("x")).select(F.col("x.words").alias("word"), F.col("x.n").alias("count"))
    total, distinct = merged.agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x)), F.sum(F.size("n"))).first()

    sizes, top, top_n = np.zeros(parts, np.int64), [], []
    for row in merged.select("part", F.length("bits").alias("size"), "top", "top_n").orderBy("part").toLocalIterator():
        sizes[row.part] = row.size
        top.append(np.frombuffer(row.top, np.uint64))
        top_n.append(np.frombuffer(row.top_n, np.int64))
    join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    return Model(_blocks(sizes, filter_bytes), join(top, np.uint64), join(top_n, np.int64), total or 0, distinct or 0,
                 merged.select("part", "bits")), table


def _block_levels(texts: pa.Array, blocks: np.ndarray, number: int, block: Filter) -> tuple[list]:
    """For each text, a byte for each of its keys in this block."""
    out = []
    for words in word_chunks(texts, NOT_SPACE):
        tokens, bounds = _tokens(words)
        keys = _keys(tokens, bounds)
        own = blocks[_segments(keys, len(blocks))] == number
        each, back = np.unique(keys[own], return_inverse=True)
        levels = block.level(each)[back]
        cuts = np.append(0, np.cumsum(own))[2 * bounds]
        out += [levels[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return (out,)


def _in_order(levels: list[bytes], blocks: np.ndarray, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The levels of all keys, from those of each text block by block."""
    of_block = blocks[_segments(_keys(tokens, bounds), len(blocks))]
    of_text = np.repeat(np.arange(len(levels)), 2 * np.diff(bounds))
    out = np.empty(len(of_block), np.int8)
    out[np.lexsort((of_block, of_text))] = np.frombuffer(b"".join(levels), np.int8)
    return out


def _score(texts: pa.Array, model: Model, block: Filter | None, looked_up: pa.Array | None = None) -> tuple[list, list, list, list, list]:
    """Tokens, those known among frequent words, their plain score, hashes of other words, and the model's score.

    Levels come from ``block`` if it is the whole filter, else from ``looked_up``.
    """
    whole = model.total + SMOOTHING * (model.distinct + 1)
    sizes, known, base, others, scores = [], [], [], [], []
    typical = np.append(0, 2.0 ** np.arange(64) * 1.4)  # of counts of a level
    typical[1] = 1
    for words in word_chunks(texts, NOT_SPACE):
        tokens, bounds = _tokens(words)
        each, back = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(model.words, each), max(0, len(model.words) - 1))
        exact = np.where(model.words[at] == each, model.counts[at], 0) if len(model.words) else np.zeros(len(each), np.int64)
        plain = np.where(exact > 0, np.log10((exact + SMOOTHING) / whole), 0)[back]
        if looked_up is None:
            rough, pair = typical[block.level(each)][back], typical[block.level(_pairs(tokens, bounds))]
        else:
            own = looked_up.slice(len(sizes), len(bounds) - 1).to_pylist()
            rough, pair = typical[_in_order(own, model.blocks, tokens, bounds)].reshape(-1, 2).T
        before = np.append(0, rough[:-1])
        before[bounds[:-1]] = rough[bounds[1:] - 1]  # the end
        pair = np.minimum(pair, np.minimum(before, rough))  # a pair is no more frequent than its words
        chance = (pair + PAIR_WEIGHT * (rough + SMOOTHING) / whole) / (before + PAIR_WEIGHT)
        starts = bounds[:-1]
        sizes += np.diff(bounds).tolist()
        known += np.add.reduceat((exact > 0)[back].astype(np.int64), starts).tolist()
        base += np.add.reduceat(plain, starts).tolist()
        scores += np.add.reduceat(np.log10(np.minimum(chance, 1)), starts).tolist()
        rare = (exact == 0)[back]
        cuts = np.append(0, np.cumsum(rare))[bounds]
        left = tokens[rare].view(np.int64)
        others += [left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return sizes, known, base, others, scores


def _looked_up(texts: DataFrame, model: Model) -> DataFrame:
    """``row`` and ``levels`` of ``texts``, from one pass for each block of the filter."""
    passes = []
    for number in range(int(model.blocks[-1]) + 1):
        shared = texts.sparkSession.sparkContext.broadcast((model.blocks, number, model.block(number)))

        def prepare(shared=shared):
            own = shared.value
            return lambda column: _block_levels(column, *own)

        found = map_texts(texts, prepare, "levels binary", keep=["row"])
        passes.append(stored(found.select("doc.row", F.lit(number).alias("block"), "levels"), "levels"))
        shared.destroy()
    return reduce(DataFrame.union, passes).groupBy("row").agg(F.aggregate(
        F.array_sort(F.collect_list(F.struct("block", "levels"))), F.lit(b""), lambda done, x: F.concat(done, x["levels"])).alias("levels"))


def score_texts(docs: DataFrame, learnt: tuple[Model, DataFrame], text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) to each row of ``docs``.

    Tokens are runs of anything but white space, A-Z as a-z, and one end. Null
    and empty texts consist of the end alone. A model learnt from nothing knows
    no token and gives every one the same probability.
    """
    model, table = learnt
    whole_filter = model.blocks[-1] == 0
    shared = docs.sparkSession.sparkContext.broadcast((model._replace(segments=None), model.block(0) if whole_filter else None))

    def prepare():
        own = shared.value
        return lambda texts, *levels: _score(texts, *own, *levels)

    results = "n_tokens long, known long, base double, others array<long>, score double"
    if whole_filter:
        scored = map_texts(docs, prepare, results, text, keep)
    else:
        texts = stored(carried(docs, text, keep).withColumn("row", F.monotonically_increasing_id()), "texts")
        scored = map_texts(texts.join(_looked_up(texts, model), "row"), prepare, results, keep=["doc"], beside=["levels"])
        scored = scored.withColumn("doc", F.col("doc.doc"))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    whole = model.total + SMOOTHING * (model.distinct + 1)
    count = F.coalesce("count", F.lit(0))
    rest = (scored.select("row", F.explode("others").alias("word")).join(table, "word", "left")
            .groupBy("row").agg(F.sum(F.log10((count + SMOOTHING) / whole)).alias("more"), F.count("count").alias("found")))
    return scored.join(rest, "row", "left").select(
        "doc", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of each of ``documents`` under models learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    learnt = learn(docs.where(~held_out("doc_id", 10, 0)))
    return score_texts(docs, learnt, keep=["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(learnt[0].total).cast("long").alias("train_tokens"), "base_score", "score")
