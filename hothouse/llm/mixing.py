"""Mixes sources to target weights, in blocks of a fixed number of words.

The documents of each source are packed one after another into blocks. A source's
share of the mix is a number of slots, dealt to the output shards by draws (so
the counts of each shard are multinomial, given the totals). A pseudorandom
permutation of the source's block numbers turns slots into blocks; every block is
used once before any is used again. Slots and blocks are then joined by number.
The last slot of a source is cut, so that its words meet the target exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hothouse.llm.offsets import with_offsets
from hothouse.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
SALTS = 1024
ROUNDS = 24


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: float = 3) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in order of their names, null last, have the weights in turn and
    share the sum of all sizes by them. No target exceeds ``repeats`` times its
    source's size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    most = F.col("source_size") * F.lit(float(repeats))
    # In order of the level at which sources reach their limits, the shared level is the highest that any row gives.
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(most, F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 (swap-or-not shuffle)."""
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(turn, F.lit("pivot"), *keys) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), turn, *keys) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = 16, seed: int = 0) -> DataFrame:
    """``source, slot, block, pass, take, shard``: the block that each slot of the mix holds and how many words of it.

    Full blocks are permuted anew in each pass; a source's last, shorter block
    comes last in each.
    """
    size, want = F.col("source_size"), F.round("target").cast("long")
    passes = F.explode(F.sequence(F.lit(0), F.floor((want - 1) / size).cast("int")))
    runs = (targets.where((size > 0) & (want > 0)).withColumn("pass", passes)
            .withColumn("words", F.least(size, want - F.col("pass") * size)))
    # Long runs are spread in stretches before they become slots.
    stretch = 1 << 14
    slots = F.ceil(F.col("words") / block_words)
    runs = (runs.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1, F.lit(stretch).cast("long"))))
            .repartition("source", "pass", "first")
            .withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + stretch, slots) - 1))))
    full = F.expr(f"source_size div {block_words}")
    keys = F.col("source"), F.col("pass"), F.lit(seed)
    block = F.when(F.col("slot") < full, permuted(F.col("slot"), F.greatest(full, F.lit(1)), *keys)).otherwise(F.col("slot"))
    return runs.select("source", "slot", block.alias("block"), "pass",
                       F.least(F.lit(block_words), F.col("words") - F.col("slot") * block_words).alias("take"),
                       F.pmod(F.xxhash64("slot", *keys), F.lit(shards)).cast("int").alias("shard"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3,
                block_words: int = BLOCK_WORDS, shards: int = 16, seed: int = 0, text: str = "text",
                source: str = "source", key: str = "doc_id", keep: Sequence[str] | None = None) -> DataFrame:
    """What the mix takes of each row of ``docs``.

    Returns ``doc`` (the columns of ``keep``), ``size`` in words, ``source``,
    ``source_size``, ``target`` and ``pieces``: a list of pass, output shard,
    slot, first word and number of words. Null and empty texts have no words and
    no pieces. Equal input gives equal output, in whatever order rows come.
    """
    names = docs.columns if keep is None else list(keep)
    count = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")
    tie = F.xxhash64(F.col(f"`{key}`").cast("string"))
    sized = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("doc"), docs[f"`{source}`"].alias("source"),
                        count.alias("size"), tie.alias("tie"), F.crc32(F.coalesce(docs[f"`{text}`"], F.lit(""))).alias("crc"))
    sized = stored(sized.withColumn("salt", F.pmod("tie", F.lit(SALTS))), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    packed = with_offsets(sized, ["source", "salt"], ["tie", "crc", "size"], "size", within=1)

    start, end = F.col("before"), F.col("before") + F.col("size")
    first = F.expr(f"before div {block_words}")
    last = F.greatest(first, F.expr(f"(before + size - 1) div {block_words}"))
    parts = packed.where("size > 0").select("source", "position", "before", "size", F.explode(F.sequence(first, last)).alias("block"))
    slots = mix_slots(targets, block_words, shards, seed).select(
        F.col("source").alias("of"), F.col("block").alias("at"), "pass", "take", "shard", "slot")
    low = F.greatest(start, F.col("block") * block_words)
    high = F.least(end, F.col("block") * block_words + F.col("take"))
    piece = F.struct("pass", "shard", "slot", (low - start).alias("first"), (high - low).alias("words"))
    pieces = (parts.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).where(high > low)
              .groupBy(F.col("source").alias("of"), F.col("position").alias("at"))
              .agg(F.sort_array(F.collect_list(piece)).alias("pieces")))
    joined = packed.join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")), "left")
    shares = targets.withColumnRenamed("source", "of_source")
    none = F.expr("cast(array() as array<struct<pass:int,shard:int,slot:bigint,first:bigint,words:bigint>>)")
    return joined.join(shares, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc", "source", "size", "source_size", "target", F.coalesce("pieces", none).alias("pieces"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources of ``documents`` takes from each document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with their own columns: one row for each pass that takes words from a document.

    A document taken whole keeps its text as it is; else the words taken remain,
    with the white space before each of them.
    """
    # Texts are moved once: the mix is planned on checksums of rows, equal rows being numbered.
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    nth = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    plan = mix_sources(docs.withColumn("row_", row), keep=["row_"], **options).select(
        F.col("doc.row_").alias("row"), "size", "pieces").withColumn("copy", nth).alias("plan")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("row")).withColumn("copy", nth)
    mixed = whole.alias("whole").join(plan, (F.col("whole.row") == F.col("plan.row"))
                                      & (F.abs(F.col("whole.copy") - F.col("plan.copy")) < 1))
    runs = mixed.select("doc", "size", F.explode(F.array_distinct(F.transform("pieces", lambda x: x["pass"]))).alias("run"),
                        "pieces")
    own = F.filter("pieces", lambda x: x["pass"] == F.col("run"))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    total = F.aggregate("own", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    cut = F.array_join(F.flatten(F.transform(F.array_sort("own", lambda a, b: (a["first"] - b["first"]).cast("int")), lambda x: F.slice(
        words, (x["first"] + 1).cast("int"), x["words"].cast("int")))), "")
    text = F.when(total == F.col("size"), F.col("doc.text")).otherwise(cut)
    return runs.withColumn("own", own).select(
        *[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
