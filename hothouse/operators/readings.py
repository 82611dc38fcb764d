"""Typed readings and the daily per-sensor averages.

The daily averages are the flagship result: for every (sensor_number,
reading_date) the mean temperature, humidity and light level.  They are computed
as exact decimal sums and non-NULL counts so that partial results from
different tasks, batches or runs merge into the same answer as one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hothouse.functions.measures import (
    MEASURE_COLUMNS, mean_from_parts, parse_measure, parse_measure_strict, parse_measure_units,
    total, truncate_utf8,
)
from hothouse.functions.timecols import epoch_to_date

# Output name of each measure's daily mean.
AVG_NAMES = {"ambient_temperature": "avg_temp", "humidity": "avg_humidity", "photosensor": "avg_light_level"}
# Short names of the stored partial sums.
PART_NAMES = {"ambient_temperature": "temp", "humidity": "humidity", "photosensor": "light"}


def staging_events(readings: DataFrame, strict: bool = False, max_bytes: int = 256) -> DataFrame:
    """The typed readings staging table: one row per landed line, repeats included.

    Measures become DOUBLE (lenient: junk gives NULL; strict: junk fails the
    load) and reading_id is cut to ``max_bytes`` UTF-8 bytes like the
    warehouse's default string column.
    """
    parse = parse_measure_strict if strict else parse_measure
    return readings.select(
        *[parse(m).alias(m) for m in MEASURE_COLUMNS],
        F.col("timestamp").cast("bigint").alias("timestamp"),
        F.col("sensor_number").cast("bigint").alias("sensor_number"),
        truncate_utf8("reading_id", max_bytes).alias("reading_id"),
    )


def daily_partials(readings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact decimal sums and non-NULL counts per (sensor_number, reading_date[, extra_keys]).

    Lines with NULL sensor_number or timestamp form groups with NULL keys.  The
    aggregation is partial-then-final, so a hot sensor is combined map-side
    before the shuffle.
    """
    cols = [F.col("sensor_number"), epoch_to_date("timestamp").alias("reading_date"),
            *[F.col(k) for k in extra_keys]]
    cols += [parse_measure_units(m).alias(PART_NAMES[m]) for m in MEASURE_COLUMNS]
    aggs = []
    for m in MEASURE_COLUMNS:
        p = PART_NAMES[m]
        aggs += [total(p).alias(f"sum_{p}"), F.count(p).alias(f"n_{p}")]
    aggs.append(F.count(F.lit(1)).alias("line_count"))
    return (readings.select(*cols)
            .groupBy("sensor_number", "reading_date", *extra_keys)
            .agg(*aggs))


def averages_from_partials(partials: DataFrame, keys=("sensor_number", "reading_date")) -> DataFrame:
    """Merge partial sums (possibly several rows per key) into daily means; keys whose lines were all taken back are left out."""
    aggs = [F.sum("line_count").alias("line_count")]
    for m in MEASURE_COLUMNS:
        p = PART_NAMES[m]
        aggs += [total(f"sum_{p}").alias(f"sum_{p}"), F.sum(f"n_{p}").alias(f"n_{p}")]
    merged = partials.groupBy(*keys).agg(*aggs).where("line_count > 0")
    return merged.select(*keys, *[mean_from_parts(f"sum_{PART_NAMES[m]}", f"n_{PART_NAMES[m]}")
                                  .alias(AVG_NAMES[m]) for m in MEASURE_COLUMNS])


def daily_averages(readings: DataFrame) -> DataFrame:
    """Mean temperature, humidity and light per (sensor_number, reading_date)."""
    p = daily_partials(readings)
    return p.select("sensor_number", "reading_date",
                    *[mean_from_parts(f"sum_{PART_NAMES[m]}", f"n_{PART_NAMES[m]}").alias(AVG_NAMES[m])
                      for m in MEASURE_COLUMNS])


def order_daily(df: DataFrame) -> DataFrame:
    """Global ascending order by sensor, then date (a range-partitioned sort)."""
    return df.orderBy(F.col("sensor_number").asc_nulls_first(), F.col("reading_date").asc_nulls_first())
