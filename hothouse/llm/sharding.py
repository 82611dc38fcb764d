"""Shards documents along a Hilbert curve through several of their properties.

Documents that are alike in all properties come to lie in the same or
neighbouring shards, so that the smallest and largest values kept with each file
let a reader skip most files whichever property it filters on. ``document_shards``
returns its rows in such runs: however they are written, each file holds one run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hothouse.llm.offsets import with_offsets
from hothouse.llm.storage import stored

BITS = 4
SALTS = 1024
#: Text in one file of a shard.
RUN_BYTES = 128 << 20


def _curve(n: int) -> tuple[list[int], list[int]]:
    """For each state of the curve in ``n`` dimensions and each corner: the corner's rank and the next state."""
    size = 1 << n

    def turn(x: int, by: int) -> int:
        by %= n
        return (x << by | x >> (n - by)) & (size - 1)

    def ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    gray = {x ^ x >> 1: x for x in range(size)}
    ranks, states = [], []
    for state in range(size * n):
        entry, axis = divmod(state, n)
        for corner in range(size):
            rank = gray[turn(corner ^ entry, -(axis + 1))]
            start = (rank - 1) // 2 * 2 if rank else 0
            step = 0 if not rank else ones(rank if rank % 2 else rank - 1)
            ranks.append(rank)
            states.append((entry ^ turn(start ^ start >> 1, axis + 1)) * n + (axis + step + 1) % n)
    return ranks, states


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Index along the Hilbert curve of a cell whose coordinates have ``bits`` bits each."""
    n = len(cells)
    ranks, states = (F.array(*map(F.lit, x)) for x in _curve(n))
    corners = [sum((F.getbit(c.cast("int"), F.lit(i)).cast("int") * (1 << j) for j, c in enumerate(cells)), F.lit(0))
               for i in reversed(range(bits))]

    def step(done: Column, corner: Column) -> Column:
        at = done["state"] * (1 << n) + corner
        return F.struct(F.get(states, at).alias("state"), (done["at"] * (1 << n) + F.get(ranks, at)).alias("at"))

    return F.aggregate(F.array(*corners), F.struct(F.lit(0).alias("state"), F.lit(0).alias("at")), step,
                       lambda done: done["at"])


def text_limits(docs: DataFrame, properties: Mapping[str, Column], ranges: int) -> dict[str, list[tuple[str, int]]]:
    """For each text property the last value of each of ``ranges`` ranges of about as many rows.

    Values count whole. One that fills several ranges is listed once, with their
    number. At most ``ranges`` - 1 values of each property reach the driver.
    """
    limits: dict[str, list[tuple[str, int]]] = {n: [] for n in properties}
    if not properties:
        return limits
    each = F.array(*[F.struct(F.lit(n).alias("property"), c.cast("string").alias("value")) for n, c in properties.items()])
    values = docs.select(F.inline(each)).where("value is not null").groupBy("property", "value").agg(F.count("*").alias("rows"))
    runs = stored(values.orderBy("property", "value").withColumn("run", F.spark_partition_id()), "values")
    sums = runs.groupBy("property").agg(F.sum("rows").alias("all_rows"))
    placed = with_offsets(runs, ["property", "run"], ["value"], "rows", within=1).join(sums, "property")
    last = F.least(F.expr(f"(before + rows) * {ranges} div all_rows"), F.lit(ranges - 1))
    full = placed.select("property", "value", (last - F.expr(f"before * {ranges} div all_rows")).alias("ranges")).where("ranges > 0")
    for row in full.collect():
        limits[row.property].append((row.value, row.ranges))
    return limits


def hilbert_shards(docs: DataFrame, properties: Mapping[str, Column], shards: int = 16, bits: int = BITS,
                   key: str = "doc_id") -> DataFrame:
    """``doc`` (the row), ``curve``, ``shard``, ``slot`` and ``total`` (number of all rows) for each row of ``docs``.

    Each property is cut into at most 2 ** ``bits`` ranges of about as many rows.
    Row counts of shards differ by one at most. Nulls count as the smallest
    value; rows in the same cell are ordered by a hash of their id, repeated ids
    by a hash of the row.
    """
    names = [f"p{i}" for i in range(len(properties))]
    values = dict(zip(names, properties.values(), strict=True))
    kinds = docs.select(*[c.alias(n) for n, c in values.items()]).schema
    numbers = {n: c.cast("double") for n, c in values.items() if isinstance(kinds[n].dataType, NumericType)}
    texts = {n: c.cast("string") for n, c in values.items() if n not in numbers}
    limits = text_limits(docs, texts, 1 << bits)
    if numbers:
        cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
        found = docs.agg(*[F.percentile_approx(x, cuts, 10_000).alias(n) for n, x in numbers.items()]).first()
        limits |= {n: [(x, 1) for x in found[n] or []] for n in numbers}
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(F.col(key).cast("string")).alias("tie"),
                       F.xxhash64(*columns).alias("row_tie"), *[x.alias(n) for n, x in (numbers | texts).items()])
    cells = [sum(((F.col(n) > x).cast("int") * k for x, k in limits[n]), F.lit(0)) for n in names]
    rows = rows.select("doc", "tie", "row_tie", F.array(*[F.coalesce(c, F.lit(0)) for c in cells]).alias("cells"))
    rows = rows.select("doc", "tie", "row_tie", F.pmod("tie", F.lit(SALTS)).alias("salt"),
                       hilbert_index([F.col("cells")[i] for i in range(len(names))], bits).alias("curve"))
    placed = with_offsets(rows, ["curve", "salt"], ["tie", "row_tie"])
    few = F.expr(f"total div {shards}")
    larger = F.expr(f"total % {shards}")
    longer = larger * (few + 1)
    at = F.col("position")
    shard = F.when(at < longer, F.floor(at / (few + 1))).otherwise(
        larger + F.floor((at - longer) / F.greatest(few, F.lit(1))))
    start = F.col("shard") * few + F.least("shard", larger)
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", at - start)
            .select("doc", "curve", "shard", "slot", "total"))


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The documents' own columns with ``shard`` and ``slot``, ordered by language, source and size of text.

    Each partition holds one run of a shard's slots in order, of about ``RUN_BYTES`` of text.
    """
    size = F.octet_length("text")
    placed = hilbert_shards(docs, {"lang": F.col("lang"), "source": F.col("source"), "size": size}, shards)
    runs = max(1, -(-(docs.agg(F.sum(size.cast("long"))).first()[0] or 0) // (shards * RUN_BYTES)))
    run = F.expr(f"cast(shard * {runs} + slot * {runs} div (total div {shards} + 1) as int)")
    return placed.repartitionById(shards * runs, run).sortWithinPartitions("shard", "slot").select("doc.*", "shard", "slot")


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place in it of each of ``documents``, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "properties")
    placed = hilbert_shards(docs, {c: F.col(c) for c in ("lang", "source", "size")})
    return placed.select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
