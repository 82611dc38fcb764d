"""Stored summaries of landed lines, from which any period is answered without reading old lines again.

Each new file adds a quantile sketch of temperatures per sensor and day, and
sketches of the sensors seen per hour. Sketches merge: a week's or month's answer
comes from those of its days. Both tables keep one partition for each micro-batch,
so a batch that runs again replaces its own rows.

Errors: percentiles are off by well under 1 % in rank (``QUANTILE_SIZE``), numbers
of sensors by under 1 % in the typical case, and exact while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.functions.measures import parse_measure
from hothouse.functions.timecols import epoch_to_date
from hothouse.streaming.common import read_batches, start, write_batch
from hothouse.streaming.ledger import file_summary, read_ledger, record_files, unseen_lines

#: Size parameter of the quantile sketches: up to about this many values they are exact.
QUANTILE_SIZE = 2000
#: Logarithms of the number of registers and of hashes that the sketches of sensors keep.
DISTINCT_SIZE, SET_SIZE = 14, 14
#: Lines stamped longer than this after their file was written come from a broken clock.
AHEAD_SECONDS = 3600

TEMPERATURES = "sensor_number BIGINT, reading_date DATE, value_count BIGINT, temperatures BINARY"
SENSORS_SEEN = "reading_date DATE, hour INT, line_count BIGINT, sensors BINARY, sensor_set BINARY"
PERIODS = ("day", "week", "month")


def sound_lines(lines: DataFrame) -> DataFrame:
    """Lines of a known sensor and time."""
    late_enough = F.col("timestamp") <= F.unix_seconds("written_at") + AHEAD_SECONDS
    return lines.where(F.col("sensor_number").isNotNull() & (F.col("timestamp") != 0) & late_enough)


def temperature_summaries(lines: DataFrame) -> DataFrame:
    typed = sound_lines(lines).select("sensor_number", epoch_to_date("timestamp").alias("reading_date"),
                                      parse_measure("ambient_temperature").alias("temperature"))
    return typed.where("temperature is not null").groupBy("sensor_number", "reading_date").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("temperature", QUANTILE_SIZE).alias("temperatures"))


def sensor_summaries(lines: DataFrame) -> DataFrame:
    hour = F.floor(F.pmod(F.col("timestamp"), F.lit(86_400)) / 3600).cast("int")
    seen = sound_lines(lines).select(epoch_to_date("timestamp").alias("reading_date"), hour.alias("hour"), "sensor_number")
    return seen.groupBy("reading_date", "hour").agg(
        F.count(F.lit(1)).alias("line_count"), F.hll_sketch_agg("sensor_number", DISTINCT_SIZE).alias("sensors"),
        F.theta_sketch_agg("sensor_number", SET_SIZE).alias("sensor_set"))


def summarise_batch(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Add the lines of files that no other batch has brought; files are recorded last."""
    fresh = unseen_lines(batch, read_ledger(batch.sparkSession, f"{state_dir}/ledger"), "summaries", str(batch_id)).persist()
    try:
        write_batch(temperature_summaries(fresh), f"{state_dir}/temperatures", batch_id)
        write_batch(sensor_summaries(fresh), f"{state_dir}/sensors", batch_id)
        record_files(file_summary(fresh), f"{state_dir}/ledger", "summaries", str(batch_id))
    finally:
        fresh.unpersist()


def keep_summaries(lines: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True):
    """Keep the summaries under ``state_dir`` current as landed files stream in."""
    return start(lines.writeStream.foreachBatch(lambda batch, i: summarise_batch(batch, state_dir, i)), checkpoint, available_now)


def in_periods(summaries: DataFrame) -> DataFrame:
    """Each row once for each kind of period, with the period's first day; weeks begin on Monday."""
    starts = [F.struct(F.lit(kind).alias("period_kind"), (F.col("reading_date") if kind == "day" else F.trunc("reading_date", kind))
                       .alias("period_start")) for kind in PERIODS]
    return summaries.select("*", F.inline(F.array(*starts)))


def sensor_percentiles(spark: SparkSession, state_dir: str, ranks: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Temperature percentiles of each sensor in each period; every value is one that was measured."""
    days = read_batches(spark, f"{state_dir}/temperatures", TEMPERATURES)
    merged = in_periods(days).groupBy("sensor_number", "period_kind", "period_start").agg(
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("temperatures", QUANTILE_SIZE).alias("sketch"))
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(r)).alias(f"p{round(100 * r):02d}") for r in ranks]
    return merged.select("sensor_number", "period_kind", "period_start", "value_count", *at)


def active_sensors(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines and estimated number of sensors in each period, of those that it gained on the period before, and of those it lost."""
    hours = read_batches(spark, f"{state_dir}/sensors", SENSORS_SEEN)
    periods = in_periods(hours).groupBy("period_kind", "period_start").agg(
        F.sum("line_count").alias("line_count"), F.hll_sketch_estimate(F.hll_union_agg("sensors")).cast("double").alias("active"),
        F.theta_union_agg("sensor_set", SET_SIZE).alias("now"))
    following = (F.when(F.col("period_kind") == "day", F.date_add("period_start", 1))
                 .when(F.col("period_kind") == "week", F.date_add("period_start", 7)).otherwise(F.add_months("period_start", 1)))
    earlier = periods.select("period_kind", following.alias("period_start"), F.col("now").alias("before"))
    both = periods.join(earlier, ["period_kind", "period_start"], "left")
    return both.select("period_kind", "period_start", "line_count", "active", _only_in("now", "before").alias("gained"),
                       _only_in("before", "now").alias("lost"))


def _only_in(one: str, other: str) -> Column:
    """Estimated members of one set that the other lacks; a missing set is empty."""
    only = F.when(F.col(other).isNull(), F.col(one)).otherwise(F.theta_difference(one, other))
    return F.coalesce(F.theta_sketch_estimate(only).cast("double"), F.lit(0.0))
