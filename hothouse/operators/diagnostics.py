"""Data-quality diagnostics over landed readings, the sensor report and the CRM files.

Questions of the form "which lines repeat", "which ids collide" or "which
files hold what" are answered with two-level aggregations: first group by the
full line content (NULLs compare equal as grouping keys), then by the coarser
key.  Both levels combine map-side, so repeated hot lines never travel alone
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hothouse.functions.measures import MEASURE_COLUMNS, is_plain_decimal, parse_measure
from hothouse.operators.filters import where_computed
from hothouse.functions.timecols import epoch_to_date, epoch_to_timestamp, ts_date, ts_hour

LINE_CONTENT = ("reading_id", "sensor_number", "timestamp", "ambient_temperature", "humidity", "photosensor")
READING_CONTENT = ("sensor_number", "timestamp", "ambient_temperature", "humidity", "photosensor")

# Physically possible limits (inclusive) of each measure.
MEASURE_LIMITS = {"ambient_temperature": (-20.0, 60.0), "humidity": (0.0, 100.0), "photosensor": (0.0, 1500.0)}


def file_landing_stats(readings: DataFrame) -> DataFrame:
    """Per landed file: lines, repeated lines, sensors and event-time span."""
    # Two aggregations rather than one shuffle by file: a single file (or a burst of
    # copies) may hold a large share of all lines, and grouping by the full line
    # first spreads it over tasks and combines copies map-side.
    per_line = readings.groupBy("file_path", *LINE_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.max("written_at").alias("written_at"))
    g = per_line.groupBy("file_path").agg(
        F.max("written_at").alias("written_at"), F.sum("copies").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"), F.count_distinct("sensor_number").alias("sensor_count"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))
    return g.select("file_path", "written_at", "line_count",
                    (F.col("line_count") - F.col("distinct_lines")).alias("repeated_lines"),
                    "sensor_count", "min_timestamp", "max_timestamp")


def ingest_volume_hourly(readings: DataFrame) -> DataFrame:
    """Files, lines and sensors per UTC hour of write time."""
    return (readings.select(ts_hour("written_at").alias("written_hour"), "file_path", "sensor_number")
            .groupBy("written_hour")
            .agg(F.count_distinct("file_path").alias("file_count"), F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("sensor_number").alias("sensor_count")))


def late_readings_daily(readings: DataFrame, late_after: int = 3600) -> DataFrame:
    """Per UTC write date: lines, lines without time, late and early lines, largest lateness."""
    lateness = F.unix_seconds("written_at") - F.col("timestamp")
    t = readings.select(ts_date("written_at").alias("written_date"), "timestamp", lateness.alias("lateness"))
    return t.groupBy("written_date").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(F.col("timestamp").isNull()).alias("null_time_count"),
        F.count_if(F.col("lateness") > late_after).alias("late_count"),
        F.count_if(F.col("lateness") < 0).alias("early_count"), F.max("lateness").alias("max_lateness"))


def duplicate_lines(readings: DataFrame) -> DataFrame:
    """Lines (six content columns) that occur more than once, with copies and files.

    Most lines occur once. Only those whose hash repeats are grouped by their whole content.
    """
    lines = readings.select(*LINE_CONTENT, "file_path", F.xxhash64(*LINE_CONTENT).alias("digest"))
    repeated = lines.groupBy("digest").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("digest")
    return (lines.join(repeated, "digest", "left_semi").groupBy(*LINE_CONTENT)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("file_count"))
            .where(F.col("copies") > 1))


def reading_id_collisions(readings: DataFrame) -> DataFrame:
    """Reading ids carried by at least two different readings."""
    # Grouping by the whole reading first spreads a heavily reused id over tasks;
    # the second aggregation then combines partially before its shuffle.
    per_reading = readings.groupBy("reading_id", *READING_CONTENT).agg(F.count(F.lit(1)).alias("lines"))
    return (per_reading.groupBy("reading_id")
            .agg(F.count(F.lit(1)).alias("distinct_readings"), F.sum("lines").alias("line_count"),
                 F.count_distinct("sensor_number").alias("sensor_count"))
            .where(F.col("distinct_readings") >= 2))


def _measures_long(readings: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per (line, measure): measure name and raw text."""
    return readings.unpivot(list(keep), list(MEASURE_COLUMNS), "measure", "raw_value")


def out_of_range_readings(readings: DataFrame, limits: dict = MEASURE_LIMITS) -> DataFrame:
    """One row per (line, measure) whose parsed value lies outside its physical limits."""
    long = _measures_long(readings.select("file_path", "reading_id", "sensor_number", "timestamp",
                                          *MEASURE_COLUMNS),
                          ("file_path", "reading_id", "sensor_number", "timestamp"))
    v = long.withColumn("value", parse_measure("raw_value"))
    lo = F.col("measure")
    low = F.lit(None).cast("double")
    high = F.lit(None).cast("double")
    for m, (a, b) in limits.items():
        low = F.when(lo == m, F.lit(a)).otherwise(low)
        high = F.when(lo == m, F.lit(b)).otherwise(high)
    v = v.select("file_path", "reading_id", "sensor_number", "timestamp", "measure", "value",
                 low.alias("low"), high.alias("high"))
    out = where_computed(v, (F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    return out.select("file_path", "reading_id", "sensor_number", "timestamp", "measure", "value")


def unparseable_measures(readings: DataFrame) -> DataFrame:
    """Non-NULL measure texts that are not plain decimal numerals, by column and exact spelling."""
    long = _measures_long(readings.select("sensor_number", *MEASURE_COLUMNS), ("sensor_number",))
    bad = long.where(F.col("raw_value").isNotNull() & ~is_plain_decimal("raw_value"))
    return bad.groupBy("measure", "raw_value").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("sensor_number").alias("sensor_count"))


def sensor_match_flags(report: DataFrame, crm: DataFrame) -> DataFrame:
    """Per report sensor: whether any of its report lines names a customer found in the CRM."""
    lines = report.select("sensor_number", "customer_id")
    known = crm.select("customer_id").distinct().withColumn("known", F.lit(True))
    j = lines.join(known, "customer_id", "left")
    return j.groupBy("sensor_number").agg(F.max(F.coalesce("known", F.lit(False))).alias("has_customer"))


def unmatched_readings_summary(readings: DataFrame, report: DataFrame, crm: DataFrame) -> DataFrame:
    """Why landed lines do or do not reach the fact, counted by the first reason that applies."""
    flags = sensor_match_flags(report, crm)
    j = readings.select("sensor_number", "timestamp").join(flags, "sensor_number", "left")
    reason = (F.when(F.col("sensor_number").isNull(), "null_sensor_number")
              .when(F.col("has_customer").isNull(), "no_sensor")
              .when(~F.col("has_customer"), "no_customer")
              .when(F.col("timestamp").isNull(), "null_timestamp")
              .otherwise("loaded"))
    return (j.select(reason.alias("reason"), "sensor_number").groupBy("reason")
            .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("sensor_number").alias("sensor_count")))


def reporting_sensors(readings: DataFrame) -> DataFrame:
    """Distinct non-NULL sensor numbers that sent at least one landed line."""
    return readings.where(F.col("sensor_number").isNotNull()).select("sensor_number").distinct()


def silent_sensors(report: DataFrame, readings: DataFrame) -> DataFrame:
    """Report sensors that never sent a landed line."""
    r = report.join(reporting_sensors(readings), "sensor_number", "left_anti")
    return r.groupBy("sensor_number").agg(F.min("report_date").alias("first_report_date"),
                                          F.count_distinct("customer_id").alias("customer_count"))


def unknown_sensor_readings(readings: DataFrame, report: DataFrame) -> DataFrame:
    """Sensors that send lines but appear in no report line, with volume and time span."""
    per = (readings.where(F.col("sensor_number").isNotNull()).groupBy("sensor_number")
           .agg(F.count(F.lit(1)).alias("line_count"), F.min("timestamp").alias("lo"),
                F.max("timestamp").alias("hi")))
    unknown = per.join(report.select("sensor_number").distinct(), "sensor_number", "left_anti")
    return unknown.select("sensor_number", "line_count", epoch_to_timestamp("lo").alias("first_seen"),
                          epoch_to_timestamp("hi").alias("last_seen"))


def sensors_missing_humidity(readings: DataFrame) -> DataFrame:
    """Sensors none of whose lines carries a usable humidity value."""
    return (readings.where(F.col("sensor_number").isNotNull())
            .groupBy("sensor_number")
            .agg(F.count(F.lit(1)).alias("line_count"), F.max(is_plain_decimal("humidity")).alias("usable"))
            .where(~F.col("usable")).drop("usable"))


def report_customers_missing_from_crm(report: DataFrame, crm: DataFrame) -> DataFrame:
    """Report customer ids that no CRM file holds (exact text)."""
    r = report.where(F.col("customer_id").isNotNull()).join(
        crm.select("customer_id").distinct(), "customer_id", "left_anti")
    return r.groupBy("customer_id").agg(F.count_distinct("sensor_number").alias("sensor_count"),
                                        F.count(F.lit(1)).alias("line_count"))


def crm_duplicate_customers(crm: DataFrame) -> DataFrame:
    """Customer ids held by several CRM files, with their distinct company names sorted by code point.

    Names are made distinct by a grouping first, so the list gathered per id
    holds each name once (``collect_list`` skips the NULL name).
    """
    per_name = crm.groupBy("customer_id", "company").agg(F.count(F.lit(1)).alias("files"))
    return (per_name.groupBy("customer_id")
            .agg(F.sum("files").alias("file_count"),
                 F.sort_array(F.collect_list("company")).alias("companies"))
            .where(F.col("file_count") > 1))


def customer_sensor_inventory(crm: DataFrame, report: DataFrame, readings: DataFrame) -> DataFrame:
    """Per CRM customer: sensors sold, locations equipped and sensors actually reporting."""
    reporting = reporting_sensors(readings).withColumn("reporting", F.lit(True))
    lines = report.select("customer_id", "sensor_number", "location_id").join(reporting, "sensor_number", "left")
    per = lines.groupBy("customer_id").agg(
        F.count_distinct("sensor_number").alias("sensor_count"),
        F.count_distinct("location_id").alias("location_count"),
        F.count_distinct(F.when(F.col("reporting"), F.col("sensor_number"))).alias("reporting_sensors"))
    ids = crm.select("customer_id").distinct()
    j = ids.join(per, "customer_id", "left")
    return j.select("customer_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                     for c in ("sensor_count", "location_count", "reporting_sensors")])


def heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors with at least ``min_share`` of all lines with a sensor number.

    Counts per sensor come from one partially aggregated pass; the total is a
    scalar subquery over those counts, so nothing is collected to the driver.
    """
    counts = readings.where(F.col("sensor_number").isNotNull()).groupBy("sensor_number").agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    share = (F.col("n") / total).alias("share")
    return counts.select("sensor_number", share).where(F.col("share") >= min_share)


def approx_active_sensors_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per UTC day, with the exact line count."""
    t = readings.where(F.col("sensor_number").isNotNull() & F.col("timestamp").isNotNull())
    return (t.select(epoch_to_date("timestamp").alias("reading_date"), "sensor_number")
            .groupBy("reading_date")
            .agg(F.approx_count_distinct("sensor_number", rsd).cast("double").alias("estimated_sensors"),
                 F.count(F.lit(1)).alias("line_count")))


def approx_temperature_quantiles(readings: DataFrame, placements: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per (location, UTC day).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
    merges summaries across tasks; rank error is at most 1/accuracy.
    """
    t = (readings.where(F.col("timestamp").isNotNull())
         .select("sensor_number", epoch_to_date("timestamp").alias("reading_date"),
                 parse_measure("ambient_temperature").alias("temp")))
    j = t.join(placements, "sensor_number", "inner")
    g = j.groupBy("location_id", "reading_date").agg(
        F.count("temp").alias("value_count"),
        F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return g.where(F.col("value_count") > 0).select("location_id", "reading_date", "value_count", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
