"""Clusters vectors around centroids, comparing again only those that may have moved.

For each vector, the gap between its nearest and its second nearest centroid says
how far centroids can drift before another one may be nearer. Each cluster keeps
its vectors in a heap by gap. Drift is added up for the cluster, not taken off
each gap, so that a round looks at the top of each heap, takes out the vectors
whose gap is used up, and compares only these with all centroids.

Vectors are integers and all sums exact, so that the result does not depend on how
rows are spread over tasks. They lie in blocks with their heaps; each round writes
the blocks anew.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.storage import stored

BLOCK = 4096
#: Part of a distance that rounding can't reach: gaps are taken smaller by it.
SLACK = 1e-9
BLOCKS = "ids array<{}>, vectors binary, width int, gaps binary, members binary, sizes array<int>, change array<long>"


class Round(NamedTuple):
    """Centroids as rows, and how much gap each cluster has used up so far."""

    centroids: np.ndarray
    drift: np.ndarray


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors from all centroids."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (vectors, centroids))
    if 4 * vectors.shape[1] * largest ** 2 < 1 << 53:  # whole numbers of this size are exact in floating point
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Vectors and, for each cluster, a heap of (gap, vector number)."""

    def __init__(self, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors, self.heaps = vectors, heaps

    def reassign(self, now: Round) -> np.ndarray:
        """Moves vectors to their nearest centroids; for each cluster, the change of its sum and, last, of its count."""
        k, dims = now.centroids.shape
        change = np.zeros((k, dims + 1), np.int64)
        held = sum(map(len, self.heaps))
        due, before = (list(range(len(self.vectors))), None) if held < len(self.vectors) else ([], [])
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= now.drift[cluster]:
                due.append(heapq.heappop(heap)[1])
                before.append(cluster)
        if not due:
            return change
        own = self.vectors[due].astype(np.int64)
        distance = squared_distances(own, now.centroids)
        nearest = distance.argmin(axis=1)  # the first of equals
        least = np.sqrt(distance.min(axis=1))
        distance[np.arange(len(due)), nearest] = np.iinfo(np.int64).max
        second = np.sqrt(distance.min(axis=1)) if k > 1 else np.full(len(due), np.inf)
        gaps = second * (1 - SLACK) - least + now.drift[nearest]
        for gap, vector, cluster in zip(gaps.tolist(), due, nearest.tolist(), strict=True):
            heapq.heappush(self.heaps[cluster], (gap, vector))
        counted = np.column_stack([own, np.ones(len(own), np.int64)])
        np.add.at(change, nearest, counted)
        if before is not None:
            np.subtract.at(change, before, counted)
        return change


def _pack(ids: pa.Array, block: Block, change: np.ndarray) -> list[pa.Array]:
    gaps, members = ([x[i] for heap in block.heaps for x in heap] for i in (0, 1))
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return [one(ids), pa.array([block.vectors.tobytes()], pa.binary()), pa.array([block.vectors.itemsize], pa.int32()),
            pa.array([np.array(gaps, np.float64).tobytes()], pa.binary()), pa.array([np.array(members, np.int32).tobytes()], pa.binary()),
            one(pa.array([len(h) for h in block.heaps], pa.int32())), one(pa.array(change.ravel()))]


def _unpack(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.Array, Block]]:
    for i in range(len(batch)):
        data, width, gaps, members = (batch[c][i].as_py() for c in ("vectors", "width", "gaps", "members"))
        pairs = list(zip(np.frombuffer(gaps).tolist(), np.frombuffer(members, np.int32).tolist(), strict=True))
        ends = np.cumsum(batch["sizes"][i].as_py()).tolist()
        heaps = [pairs[a:b] for a, b in zip([0, *ends], ends, strict=False)]  # still in heap order
        yield batch["ids"][i].values, Block(np.frombuffer(data, f"i{width}").reshape(-1, dims), heaps)


def _smallest(vectors: np.ndarray) -> np.ndarray:
    """The same integers in the narrowest type that holds them."""
    return vectors.astype(np.promote_types(np.min_scalar_type(int(vectors.min())), np.min_scalar_type(int(-vectors.max() - 1))))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2,
                    key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` (squared) for each usable row, and the final centroids.

    Components count as floor(``scale`` * x), and as the nearest bound beyond what
    64-bit distances can hold (about 134 million for 64 components). Vectors of
    other lengths, or with null or non-finite components, are left out; repeated
    rows stay. First centroids are the ``k`` rows whose keys have the smallest
    digests, fewer if there are fewer rows. Each round assigns and averages,
    rounding down; then all are assigned once more. Ties go to the lower number,
    and a cluster without vectors keeps its centroid.
    """
    spark, bound = vectors.sparkSession, math.isqrt((1 << 62) // dims) // 2
    whole = lambda x: F.least(F.greatest(F.floor(x * scale), F.lit(-bound)), F.lit(bound)).cast("long")
    usable = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("x")).where(
        (F.size("x") == dims) & F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    usable = usable.select("id", F.transform("x", whole).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(digest, "vector").limit(k).collect()
    kind = usable.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long"), np.zeros((0, dims), np.int64)
    now = Round(np.array([r.vector for r in first], np.int64), np.zeros(len(first)))
    k, names = len(first), [c.split()[0] for c in BLOCKS.split(", ")]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                block = Block(_smallest(part["vector"].flatten().to_numpy().reshape(-1, dims)), [[] for _ in range(k)])
                change = block.reassign(shared.value)
                yield pa.RecordBatch.from_arrays(_pack(part["id"], block, change), names=names)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _unpack(batch, dims):
                change = block.reassign(shared.value)
                yield pa.RecordBatch.from_arrays(_pack(ids, block, change), names=names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _unpack(batch, dims):
                block.reassign(shared.value)
                cluster = np.zeros(len(ids), np.int32)
                for c, heap in enumerate(block.heaps):
                    cluster[[vector for _, vector in heap]] = c
                distance = ((block.vectors - shared.value.centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], names=["id", "cluster", "distance"])

    blocks, totals = usable, np.zeros((k, dims + 1), np.int64)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(now)
        blocks = stored(blocks.mapInArrow(again if turn else start, BLOCKS.format(kind)), "blocks")
        changes = blocks.select(F.posexplode("change").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
        for row in changes:  # one for each component of each centroid
            totals.flat[row["at"]] += row["x"]
        now = moved(now, totals)
    shared = spark.sparkContext.broadcast(now)
    return blocks.mapInArrow(finish, f"id {kind}, cluster int, distance long"), now.centroids


def moved(now: Round, totals: np.ndarray) -> Round:
    """Centroids at the means of their clusters; gaps shrink by a cluster's own drift and the largest of the others'."""
    sums, counts = totals[:, :-1], totals[:, -1:]
    centroids = np.where(counts > 0, sums // np.maximum(counts, 1), now.centroids)
    drift = np.sqrt(((centroids - now.centroids).astype(np.float64) ** 2).sum(axis=1))
    others = np.array([np.delete(drift, i).max(initial=0) for i in range(len(drift))])
    return Round(centroids, now.drift + drift + others)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of ``embeddings``, with the summed squared distances of each cluster and of all (null if beyond 64 bits)."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found = stored(found, "clusters")
    sums = dict(found.groupBy("cluster").agg(F.try_sum("distance")).collect())  # a row for each centroid
    whole = sum(sums.values()) if None not in sums.values() else None
    rows = [(c, x, whole if whole is None or whole < 1 << 63 else None,
             hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, x in sums.items()]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
