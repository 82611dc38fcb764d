"""Finds passages of benchmark items in documents: Wu-Manber multi-pattern search over words.

Every run of ten words of an item is a pattern; an item of fewer words is one
pattern. For the patterns of one length, a table tells from two neighbouring
words how far the search may move on without passing a pattern's end. Where it
may not move, the patterns that end in these two words are compared word by word.
Many places of many documents are searched at once, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import map_texts
from hothouse.llm.bytewords import ALPHANUMERIC, mix, word_chunks

TABLE_BITS = 18
STRETCH = 256
#: Benchmark text held by each task at a time; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 32 << 20
FOUND = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"


class Patterns:
    """The patterns of one length, with their shift table and suffix buckets."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.words, self.length = words, words.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.uint8)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._slot(self._key(words.T, end)), self.length - 1 - end)
        suffix = self._key(words.T, self.length - 1)
        order = np.argsort(suffix, kind="stable")
        self.words, self.items, self.suffix = words[order], items[order], suffix[order]

    def _key(self, words: np.ndarray, end) -> np.ndarray:
        """Hash of the block of words that ends at ``end``."""
        return words[end] if self.block == 1 else mix(words[end - 1] + mix(words[end]))

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and item of every occurrence in the rows that ``bounds`` delimits."""
        first, stop = bounds[:-1] + self.length - 1, bounds[1:]
        parts = np.maximum(0, -(-(stop - first) // STRETCH))
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(first, parts) + nth * STRETCH
        stop = np.minimum(np.repeat(stop, parts), at + STRETCH)
        ends, keys = [], []
        while len(at):
            key = self._key(words, at)
            step = self.shift[self._slot(key)]
            here = step == 0
            ends.append(at[here])
            keys.append(key[here])
            at = at + np.maximum(step, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        if not ends:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, keys = np.concatenate(ends), np.concatenate(keys)
        low, high = np.searchsorted(self.suffix, keys, "left"), np.searchsorted(self.suffix, keys, "right")
        size = high - low
        pattern = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        ends = np.repeat(ends, size)
        for back in range(self.length):
            same = words[ends - back] == self.words[pattern, self.length - 1 - back]
            ends, pattern = ends[same], pattern[same]
        return ends, self.items[pattern]


def patterns(texts: Sequence[str | None], window: int) -> list[Patterns]:
    """All patterns of the items, by length; an item is named by its place in ``texts``."""
    found: dict[int, list] = {}
    done = 0
    for words in word_chunks(pa.array(texts, pa.string()), ALPHANUMERIC):
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True), done):
            if b > a:
                runs = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], min(window, b - a))
                found.setdefault(runs.shape[1], []).append((runs, np.full(len(runs), i)))
        done += len(words.bounds) - 1
    return [Patterns(np.concatenate([r for r, _ in runs]), np.concatenate([i for _, i in runs]))
            for _, runs in sorted(found.items())]


def _search(texts: pa.Array, sought: list[Patterns], names: list[str]) -> tuple[list, list, list]:
    counts, hits, items = [], [], []
    for words in word_chunks(texts, ALPHANUMERIC):
        rows = len(words.bounds) - 1
        counts += np.diff(words.bounds).tolist()
        own_hits, own_items = [[] for _ in range(rows)], [[] for _ in range(rows)]
        found = [(p.length, *p.search(words.hashes, words.bounds)) for p in sought]
        ends = np.concatenate([e for _, e, _ in found]) if found else np.zeros(0, np.int64)
        if len(ends):
            lengths = np.concatenate([np.full(len(e), n) for n, e, _ in found])
            row = np.searchsorted(words.bounds, ends, "right") - 1
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edge, ends - lengths + 1, 1)
            np.add.at(edge, ends + 1, -1)
            hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
            change = hit[1:] != hit[:-1]
            change[words.bounds] |= (hit[1:] & hit[:-1])[words.bounds]
            cuts = np.flatnonzero(change)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if hit[a + 1]:
                    r = np.searchsorted(words.bounds, a, "right") - 1
                    own_hits[r].append({"first": a - words.bounds[r], "last": b - 1 - words.bounds[r]})
            pairs = np.unique(np.stack([row, np.concatenate([i for _, _, i in found])]), axis=1)
            for r, i in pairs.T:
                own_items[r].append(names[i])
        hits += own_hits
        items += own_items
    return counts, hits, items


def _blocks(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[tuple[list[str], list[str | None]]]:
    """Ids and texts of the items, in blocks of about ``most`` bytes."""
    table = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // most) or 1
    for k in range(parts):
        rows = table.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect()
        yield [r.item for r in rows], [r.text for r in rows]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  keep: Sequence[str] | None = None, item: str = "item_id", item_text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``n_words``, ``hits`` (runs of words that occur in an item, by index) and ``items`` to each document.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. Null and empty texts have no words and no hits; an item without words
    never occurs; an item id that repeats counts once. With an empty benchmark
    nothing is hit.
    """
    spark = docs.sparkSession
    passes = []
    for names, texts in _blocks(benchmark, item, item_text, block_bytes):
        shared = spark.sparkContext.broadcast((patterns(texts, window), names))

        def prepare(shared=shared):
            sought, ids = shared.value
            return lambda texts: _search(texts, sought, ids)

        passes.append(prepare)
    if len(passes) == 1:
        found = map_texts(docs, passes[0], FOUND, text, keep)
        return found.withColumn("items", F.array_sort(F.array_distinct("items")))
    names = docs.columns if keep is None else list(keep)
    frame = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("doc"), docs[f"`{text}`"].alias("text"),
                        F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for prepare in passes:
        frame = map_texts(frame, prepare, FOUND, "text").select(
            "doc.doc", "doc.text", "n_words", F.concat("doc.hits", "hits").alias("hits"),
            F.concat("doc.items", "items").alias("items"))
    return frame.select("doc", "n_words", merged(F.col("hits")).alias("hits"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def merged(hits):
    """Overlapping and touching runs as one each."""
    return F.aggregate(
        F.array_sort(hits), F.expr("cast(array() as array<struct<first:int,last:int>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["first"].alias("first"),
                F.greatest(F.try_element_at(done, F.lit(-1))["last"], x["last"]).alias("last")))),
        ).otherwise(F.concat(done, F.array(x))))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of ``benchmark``, and of how many items."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no passage of the benchmark occurs, with their own columns."""
    return find_passages(docs, benchmark).where(F.size("hits") == 0).select("doc.*")
