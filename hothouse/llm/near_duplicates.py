"""Near-duplicate documents by bottom-k sketches of one hash function.

The sketch of a document is the k smallest hashes of its word shingles. Inverted
lists of the hashes that sketches retain lead from a document to its likely
partners; the sketches of both bound how similar they can be; the whole shingle
sets decide.

Groups of thousands of copies never become all their pairs:

* documents with equal shingle sets are one class from the start;
* each inverted list first links its members to one of them, the one with the
  fewest shingles of its own;
* only members that are still apart, and whose counts of shared shingles allow
  the similarity, are compared with one another.

A pair at or above the threshold shares so many retained hashes that it is lost
with a probability under one in a million (five standard deviations).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import map_texts
from hothouse.llm.bytewords import NOT_SPACE, mix, shingles, word_chunks
from hothouse.llm.graph import components
from hothouse.llm.storage import stored

#: Hashes per document in the first search, over all documents, and in the second, over those it leaves.
FIRST, SECOND = 32, 256
#: Sets in each part of a large group of candidates.
PART = 128


def shingle_sets(n_words: int, most: int | None = None):
    """For each text: number of shingles, a 16-byte key of the whole set, and its (``most``) smallest hashes."""
    def compute(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        sizes, keys, kept = [], [], []
        for words in word_chunks(texts, NOT_SPACE):
            row, value = shingles(words, n_words)
            order = np.argsort(row, kind="stable")
            value, at = value[order], np.searchsorted(row[order], np.arange(len(words.bounds)))
            for a, b in zip(at[:-1], at[1:], strict=True):
                own = np.unique(value[a:b])
                sizes.append(len(own))
                keys.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes() if b > a else None)
                kept.append(own[:most].view(np.int64))
        at = np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int32)
        values = np.concatenate(kept) if kept else np.zeros(0, np.int64)
        return pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(at, values)

    return compute


class _Bounds:
    """What two documents of similarity ``t`` or more must share in sketches of ``k`` hashes."""

    def __init__(self, t: float, k: int):
        self.t, self.k = t, k
        self.least = math.floor(k * (t - 5 * math.sqrt(t * (1 - t) / k)))

    def needed(self, n: Column) -> Column:
        """Shared hashes that a document of ``n`` shingles needs, whatever the partner's size."""
        exact = F.ceil(n * self.t - 1e-9)
        return F.when(n <= self.t * self.k, exact).otherwise(F.least(exact, F.lit(self.least)))

    def possible(self, n: Column, shared: Column, other_n: Column, other_shared: Column) -> Column:
        """Whether two documents with so many shingles, so many of them found elsewhere too, can be similar."""
        both = F.least(shared, other_shared)
        whole = F.greatest(n, other_n) <= self.k
        return ((F.least(n, other_n) >= F.greatest(n, other_n) * self.t - 1e-9)
                & F.when(whole, both >= (n + other_n - both) * self.t - 1e-9).otherwise(both >= self.least))


def _shared_values(sketches: DataFrame) -> DataFrame:
    """``node, n, value, holders`` for each retained hash that more than one document holds."""
    values = sketches.select("node", "n", F.explode("sketch").alias("value"))
    holders = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    return values.join(holders, "value")


def _lists(sketches: DataFrame, bounds: _Bounds) -> DataFrame:
    """Inverted lists ``value, node, n, shared, rest``; ``rest``: shared hashes from this one on, the rarest first.

    A document stands in the lists of its rarest hashes only: as many that two
    similar documents cannot miss each other. Passages that many documents share
    thus make no lists, unless they are nearly all of a document.
    """
    found = _shared_values(sketches).groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("found"))
    size = F.least("n", F.lit(bounds.k))
    shared = F.size("found")
    listed = size - bounds.needed(F.col("n")) + 1 - (size - shared)  # hashes without a partner come first
    return (found.withColumn("shared", shared).withColumn("listed", listed.cast("int")).where("listed > 0")
            .select("node", "n", "shared", F.posexplode(F.slice("found", F.lit(1), F.col("listed"))).alias("at", "x"))
            .select("x.value", "node", "n", "shared", (F.col("shared") - F.col("at")).alias("rest")))


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole shingle sets reach the threshold."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("both"),
        (F.size("a_set") + F.size("b_set")).alias("sum"))
    return both.where(F.col("both") >= (F.col("sum") - F.col("both")) * threshold - 1e-9).select("a", "b")


def _similar_in_cells(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The same for many pairs among few sets.

    Sets that pairs connect are dealt into parts of about ``PART``, and two parts
    are compared in one task. So a set travels once for each part that it has
    partners in, not once for each partner.
    """
    groups = components(pairs)
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / PART).alias("parts"))
    placed = groups.join(sizes, "root").select("node", "root", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))
    a, b = (placed.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root"), F.col("part").alias(f"{x}_part")) for x in "ab")
    cell = ["root", "low", "high"]
    sought = stored(pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.col("a_root").alias("root"), F.least("a_part", "b_part").alias("low"), F.greatest("a_part", "b_part").alias("high")), "cells")
    needed = sought.select(*[F.col(c).alias(f"of_{c}") for c in cell], F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = needed.join(sets.select("node", "shingles"), "node")

    def compare(own: pa.Table, held: pa.Table) -> pa.Table:
        shingle = dict(zip(held["node"].to_pylist(), (np.sort(x.values.to_numpy()) for x in held["shingles"]), strict=True))
        own, found = own.select(["a", "b"]).sort_by("a"), []
        firsts, seconds = own["a"].to_pylist(), own["b"].to_pylist()
        at = 0
        while at < len(firsts):
            one, last = shingle[firsts[at]], at
            while last < len(firsts) and firsts[last] == firsts[at] and last - at < PART:
                last += 1
            others = [shingle[b] for b in seconds[at:last]]
            size = np.array([len(x) for x in others])
            joined = np.concatenate(others)
            same = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
            both = np.add.reduceat(same, np.cumsum(size) - size, dtype=np.int64)
            found.append(both >= (size + len(one) - both) * threshold - 1e-9)
            at = last
        return own.filter(pa.array(np.concatenate(found) if found else [], pa.bool_()))

    return sought.groupBy(*cell).cogroup(needed.groupBy(*[f"of_{c}" for c in cell])).applyInArrow(compare, "a binary, b binary")


def _grouped(docs: DataFrame, n_words: int, threshold: float, text: str, key: str) -> DataFrame:
    """``doc_id, digest, n, first`` for each row; ``first``: smallest id and text digest of the row's group, null without words.

    Rows are told apart by id and text, since ids may be missing or repeated.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    sketch = "n long, node binary, {} array<long>"
    rows = stored(map_texts(source, lambda: shingle_sets(n_words, FIRST), sketch.format("sketch"), keep=["doc_id", "digest"])
                  .select("doc.*", "n", "node", "sketch"), "sketches")

    sets_once = rows.where("node is not null").groupBy("node", "n")
    classes = sets_once.agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first"))
    alone = sets_once.agg(F.first("sketch").alias("sketch"))  # equal sets have equal sketches
    first = _Bounds(threshold, FIRST)
    shared = _shared_values(alone).groupBy("node", "n").agg(F.count("*").alias("shared"))
    likely = shared.where(F.col("shared") >= F.least(first.needed(F.col("n")), F.lit(first.least)))
    ids = likely.join(classes, ["node", "n"]).select("first", F.col("node").alias("likely"))
    texts = source.join(ids, (source.digest == ids["first"]["digest"]) & source.doc_id.eqNullSafe(ids["first"]["doc_id"])).select("likely", "text")
    sets = stored(map_texts(texts, lambda: shingle_sets(n_words), sketch.format("shingles"), keep=["likely"])
                 .where("node = doc.likely").select("node", "n", "shingles").dropDuplicates(["node"]), "sets")

    second = _Bounds(threshold, SECOND)
    lists = stored(_lists(sets.select("node", "n", F.slice("shingles", 1, SECOND).alias("sketch")), second), "lists")
    own = F.least("n", F.lit(SECOND)) - F.col("shared")
    heads = lists.groupBy("value").agg(F.min(F.struct(own.alias("own"), "node", "n", "shared")).alias("head"))
    stars = lists.join(heads, "value").where(
        (F.col("node") != F.col("head.node"))
        & second.possible(F.col("n"), F.col("shared"), F.col("head.n"), F.col("head.shared")))
    links = stored(_similar(stars.select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b"))
                           .distinct(), sets, threshold), "links")

    roots = components(links)
    placed = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.min("n").alias("least_n"), F.max("n").alias("most_n"),
                                        F.min(own).alias("least_own"),
                                        F.min(F.struct(own.alias("own"), "root")).alias("main")).where("low <> high")
    # With u shingles of its own, a document of n reaches at most (n - u) / (n + the partner's own). This holds only
    # where the sketches of all possible partners are whole: others lack shingles that both texts have.
    open_ = placed.join(apart, "value").where(
        ((F.col("n") > threshold * SECOND) & (F.col("most_n") > SECOND)) | (F.col("n") - own >= threshold * F.greatest(
            F.col("n") + F.col("least_own"), F.col("least_n") + own) - 1e-9))
    # Two documents meet only in the first list that they have in common. All that they share is still to come there,
    # so a pair that this rules out is not similar.
    ordered = open_.groupBy("node", "n", "root").agg(F.sort_array(F.collect_list(F.struct(
        F.negate("rest").alias("order"), "value", F.col("main.root").alias("main")))).alias("all"))
    met = ordered.select("*", F.posexplode("all").alias("at", "x")).select(
        "x.value", "node", "n", "root", "x.main", F.negate("x.order").alias("rest"),
        F.transform(F.slice("all", F.lit(1), F.col("at")), lambda x: x["value"]).alias("earlier"))
    x, y = met.where("root <> main").alias("x"), met.alias("y")
    rest = x.join(y, "value").where(
        (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
        & second.possible(F.col("x.n"), F.col("x.rest"), F.col("y.n"), F.col("y.rest"))
        & ~F.arrays_overlap("x.earlier", "y.earlier"))
    pairs = stored(rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")), "pairs")
    more = _similar_in_cells(pairs, sets, threshold)

    roots = components(links.union(more))
    named = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first").alias("first"))
    members = named.select("node", "root").join(names, "root").select("node", "first")
    return rows.join(members, "node", "left").select("doc_id", "digest", "n", "first")


def near_duplicates(docs: DataFrame, n_words: int = 5, threshold: float = 0.8, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest id that links reach; the row of that id is
    kept. Words are runs of anything but white space, A-Z count as a-z; a text of
    fewer than ``n_words`` words has all of them as its one shingle. Null and
    empty texts are linked with nothing and kept. Repeated rows share a set and
    so a component. Rows without an id take part, but never name a component
    that has an id.
    """
    named = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _grouped(docs, n_words, threshold, text, key).select(
        "doc_id", F.col("n").alias("n_shingles"), named.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` whose four-word shingles agree by four fifths or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), n_words=4)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with their own columns, less all but one of each group of near duplicates.

    Different texts stay even if they share an id or have none. Rows that agree in id and text are one document.
    """
    rows = _grouped(docs, 5, 0.8, "text", "doc_id")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    kept = rows.where(F.col("first").isNull() | is_first).select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_text")).distinct()
    chosen = docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(docs.text) == kept.kept_text), "left_semi")
    return chosen.withColumn("_digest", F.xxhash64("text")).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
