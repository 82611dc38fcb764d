"""Near-duplicate embeddings: small-world graphs for parts of the vectors, all searched for every vector."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.graph import components
from hothouse.llm.small_world import SmallWorld
from hothouse.llm.storage import stored

#: Most vectors in a graph, and fewest graphs.
SHARD, SHARDS = 100_000, 4
#: Most queries of one task. Each block of queries reads every graph, so small tables alone are cut finer, for more tasks.
BLOCK, FINE_BLOCK, FINE_BLOCKS = 100_000, 8_192, 8
BEAM = 32
#: Queries of each task that are also compared with every vector, and the share of its links that each must find on average.
AUDIT, RECALL = 64, 0.995


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes; null for those that have none."""
    for batch in batches:
        out = []
        for x in batch.column(1):
            own = x.values.to_numpy(zero_copy_only=False).astype(float) if x.is_valid else np.zeros(0)
            size = np.abs(own).max(initial=0)
            own = own / size if 0 < size < np.inf else own * np.nan
            out.append((own / np.linalg.norm(own)).tobytes() if len(own) and np.isfinite(own).all() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "unit"])


def _vectors(table: pa.Table) -> np.ndarray:
    units = table["unit"].to_pylist()
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as hold together what the links from a to b hold together."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]


class _Part:
    """The vectors of one graph, and the links that queries have with them."""

    def __init__(self, whole: bytes, least: float):
        self.vectors, self.nodes, self.copies, layers = pickle.loads(whole)
        self.graph, self.least = SmallWorld(self.vectors, layers), least

    def linked(self, sought: np.ndarray, names: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of links of each query, and pairs of nodes that hold together what the links do."""
        query, point, left = self.graph.within(sought, self.least - 1e-5, beam)
        cosine = np.concatenate([np.einsum("xd,xd->x", sought[query[a: a + 65536]], self.vectors[point[a: a + 65536]])
                                 for a in range(0, len(query), 65536)] or [np.zeros(0)])
        true = (cosine >= self.least) & (names[query] != self.nodes[point])
        query, point = query[true], point[true]
        links = np.bincount(query, self.copies[point], len(sought)).astype(np.int64)
        links[left], a, b = self.compared(sought[left], names[left])
        return links, *_forest(np.concatenate([names[query], a]), np.concatenate([self.nodes[point], b]))

    def compared(self, sought: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``linked``, by comparison with every vector; the links of large groups are counted, never listed."""
        links, first = np.zeros(len(sought), np.int64), np.full(len(sought), -1)
        root = np.arange(len(self.nodes))
        step = max(1, (1 << 23) // len(self.nodes))
        for a in range(0, len(sought), step):
            near = sought[a: a + step] @ self.vectors.T >= self.least
            near &= names[a: a + step, None] != self.nodes
            links[a: a + step] = near.astype(float) @ self.copies
            for i in np.flatnonzero(links[a: a + step]):
                points = np.flatnonzero(near[i])
                first[a + i], roots = points[0], root[points]
                if roots.min() != roots.max():
                    joined = np.zeros(len(root), bool)
                    joined[roots] = True
                    root[joined[root]] = roots.min()
        some, moved = first >= 0, root != np.arange(len(root))
        return links, np.concatenate([names[some], self.nodes[moved]]), self.nodes[root[np.concatenate([first[some], np.flatnonzero(moved)])]]

    def sufficient_beam(self, sought: np.ndarray, names: np.ndarray) -> int:
        """A beam wide enough for some of the queries to find their links, each counting alike however many it has."""
        audit = np.linspace(0, len(sought) - 1, min(AUDIT, len(sought))).astype(int)
        sought, names, beam = sought[audit], names[audit], BEAM
        wanted = self.compared(sought, names)[0]
        some = wanted > 0
        while beam < len(self.nodes) and some.any() and (self.linked(sought, names, beam)[0][some] / wanted[some]).mean() < RECALL:
            beam *= 2
        return beam


def near_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Rows are linked if the cosine of their vectors, in double precision, is
    ``least`` or more. Vectors that are null, empty or zero or hold nulls or
    non-finite numbers have no links, nor do vectors of different lengths with
    each other. Equal vectors are searched for once. Rows without an id never
    name a component that has one.
    """
    rows = stored(vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>"))
                  .mapInArrow(_unit, "vec_id long, unit binary"), "units")
    classes = rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes.select(F.monotonically_increasing_id().alias("node"), "*", F.octet_length("unit").alias("size")), "classes")
    count = classes.count()
    shards = max(SHARDS, -(-count // SHARD))
    blocks = max(1, -(-count // BLOCK), min(FINE_BLOCKS, -(-count // FINE_BLOCK)))
    placed = classes.select("node", "unit", "copies", "size", F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"),
                            F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks)).alias("block"))

    def build(table: pa.Table) -> pa.Table:
        own = _vectors(table)
        graph = SmallWorld(own)
        whole = pickle.dumps((own, table["node"].to_numpy(), table["copies"].to_numpy(), graph.layers))
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "graph": pa.array([whole], pa.binary())})

    def search(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        if not len(queries) or not len(graphs):
            return pa.table({k: pa.array([], pa.int64()) for k in ("node", "other", "links")})
        part, sought, names = _Part(graphs["graph"][0].as_py(), least), _vectors(queries), queries["node"].to_numpy()
        links, a, b = part.linked(sought, names, part.sufficient_beam(sought, names))
        some = links > 0
        return pa.table({"node": np.concatenate([names[some], a]), "other": np.concatenate([names[some], b]),
                         "links": np.concatenate([links[some], np.zeros(len(a), np.int64)])})

    graphs = stored(placed.groupBy("size", "shard").applyInArrow(build, "size int, shard long, graph binary"), "graphs")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    queries = placed.drop("shard", "copies").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    keys = "size", "shard", "block"
    found = stored(queries.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInArrow(search, "node long, other long, links long"), "links")

    roots = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = named.join(names, "root").select("unit", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.join(members, "unit", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(F.col("unit").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``embeddings`` that point nearly the same way."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
