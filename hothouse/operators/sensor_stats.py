"""Per-sensor statistics over landed readings.

Grouped statistics are hash aggregations with map-side partial aggregation, so
a sensor holding a large share of all lines is pre-combined in every task.
Order-dependent statistics (rolling windows, gaps, sessions) first collapse
lines to one row per (sensor, event second) and then run windows partitioned
by (sensor, UTC day) -- a partition never holds more than two days of distinct
seconds, however hot the sensor -- with a small per-(sensor, day) summary to
carry state across day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hothouse.functions.measures import as_units, exact_mean, mean_from_parts, parse_measure, parse_measure_units, total
from hothouse.functions.timecols import (
    SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_day, epoch_hour_of_day, epoch_to_date, epoch_to_timestamp,
)


def timed_lines(readings: DataFrame) -> DataFrame:
    """Lines with non-NULL sensor_number and timestamp."""
    return readings.where(F.col("sensor_number").isNotNull() & F.col("timestamp").isNotNull())


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Min and max temperature per sensor and UTC day, and the earliest time of the maximum.

    ``max(struct(temp, -timestamp))`` picks the maximum and, among ties, the
    earliest second in the same single aggregation.
    """
    t = (timed_lines(readings)
         .select("sensor_number", "timestamp", epoch_to_date("timestamp").alias("reading_date"),
                 parse_measure("ambient_temperature").alias("temp")))
    # NULL temperatures sort below every value inside the struct and are ignored by
    # min(); days without any temperature are dropped after the aggregation, so the
    # measure is parsed once (a filter before it would be pushed into the scan).
    g = t.groupBy("sensor_number", "reading_date").agg(
        F.count("temp").alias("n"), F.min("temp").alias("min_temp"),
        F.max(F.struct(F.col("temp"), (-F.col("timestamp")).alias("neg_ts"))).alias("mx"))
    return g.where(F.col("n") > 0).select("sensor_number", "reading_date", "min_temp", F.col("mx.temp").alias("max_temp"),
                    (F.col("mx.temp") - F.col("min_temp")).alias("temp_range"),
                    epoch_to_timestamp(-F.col("mx.neg_ts")).alias("max_temp_at"))


def daily_median_temperature(readings: DataFrame) -> DataFrame:
    """Exact median temperature per sensor and UTC day.

    Spark's exact percentile keeps a count per distinct value, so a group's
    buffer is bounded by the number of distinct temperatures, not by its lines.
    """
    t = (timed_lines(readings)
         .select("sensor_number", epoch_to_date("timestamp").alias("reading_date"),
                 parse_measure("ambient_temperature").alias("temp")))
    g = t.groupBy("sensor_number", "reading_date").agg(
        F.count("temp").alias("value_count"), F.median("temp").alias("median_temp"))
    return g.where(F.col("value_count") > 0)


def anomaly_readings(readings: DataFrame, z_limit: float = 4.0, min_count: int = 10) -> DataFrame:
    """Lines whose temperature lies more than ``z_limit`` population deviations from the sensor's daily mean.

    Group statistics are aggregated first and joined back on (sensor, day), so
    no task ever holds a whole group of lines.
    """
    t = (timed_lines(readings)
         .select("sensor_number", "timestamp", "reading_id", "file_path",
                 epoch_to_date("timestamp").alias("reading_date"),
                 parse_measure("ambient_temperature").alias("temp")))
    # Aggregates skip NULL temperatures and the final comparison is NULL for them.
    stats = (t.groupBy("sensor_number", "reading_date")
             .agg(F.count("temp").alias("n"), exact_mean(as_units("temp")).alias("day_mean"),
                  F.stddev_pop("temp").alias("day_std"))
             .where((F.col("n") >= min_count) & (F.col("day_std") > 0)))
    j = t.join(stats, ["sensor_number", "reading_date"], "inner")
    flagged = j.where(F.abs(F.col("temp") - F.col("day_mean")) > z_limit * F.col("day_std"))
    return flagged.select("sensor_number", "timestamp", "reading_id", "file_path", "temp", "day_mean",
                          "day_std", ((F.col("temp") - F.col("day_mean")) / F.col("day_std")).alias("z"))


def coverage(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: hours with data, lines and distinct seconds.

    Lines are counted by second first: each then stands for one distinct second
    and sets its hour's bit, so that no line is held once for each distinct count.
    """
    seconds = timed_lines(readings).groupBy("sensor_number", "timestamp").agg(F.count(F.lit(1)).alias("lines"))
    hour = F.call_function("shiftleft", F.lit(1), epoch_hour_of_day("timestamp"))
    return seconds.groupBy("sensor_number", epoch_to_date("timestamp").alias("reading_date")).agg(
        F.bit_count(F.bit_or(hour)).cast("int").alias("hours_with_data"),
        F.sum("lines").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_seconds"))


def lifecycle(readings: DataFrame) -> DataFrame:
    """Per sensor: lines, first and last reading, and active UTC days."""
    t = readings.where(F.col("sensor_number").isNotNull()).select(
        "sensor_number", "timestamp", epoch_day("timestamp").alias("day"))
    g = t.groupBy("sensor_number").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
        F.count_distinct("day").alias("active_days"))
    return g.select("sensor_number", "line_count", epoch_to_timestamp("lo").alias("first_seen"),
                    epoch_to_timestamp("hi").alias("last_seen"), "active_days")


def event_seconds(readings: DataFrame, with_temp: bool = False) -> DataFrame:
    """One row per (sensor_number, timestamp) with its line count (and temperature sums)."""
    cols = [F.col("sensor_number"), F.col("timestamp")]
    aggs = [F.count(F.lit(1)).alias("lines")]
    if with_temp:
        cols.append(parse_measure_units("ambient_temperature").alias("temp"))
        aggs += [total("temp").alias("temp_sum"), F.count("temp").alias("temp_n")]
    return (timed_lines(readings).select(*cols).groupBy("sensor_number", "timestamp").agg(*aggs)
            .withColumn("day", epoch_day("timestamp")))


def rolling_temperature(readings: DataFrame, seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Trailing ``seconds``-long mean temperature per sensor at each second it reported.

    The window (t - seconds, t] spans at most two UTC days when ``seconds`` is
    at most one day, so every per-second row is also copied into the next day's
    partition as context; each partition (sensor, day) then holds at most two
    days of seconds and only its own day's rows are emitted.
    """
    if seconds > SECONDS_PER_DAY:
        raise ValueError("window longer than one day")
    s = event_seconds(readings, with_temp=True)
    copies = F.explode(F.array(
        F.struct(F.col("day").alias("bucket"), F.lit(True).alias("own")),
        F.struct((F.col("day") + 1).alias("bucket"), F.lit(False).alias("own"))))
    both = s.select("sensor_number", "timestamp", "temp_n", "temp_sum", copies.alias("c")).select(
        "sensor_number", "timestamp", "temp_n", "temp_sum", "c.bucket", "c.own")
    # (t - seconds, t] as the difference of two growing frames: both are computed
    # incrementally, where a sliding range frame would be re-aggregated per row.
    upto = Window.partitionBy("sensor_number", "bucket").orderBy("timestamp")
    now = upto.rangeBetween(Window.unboundedPreceding, 0)
    before = upto.rangeBetween(Window.unboundedPreceding, -seconds)
    r = both.select("sensor_number", "timestamp", "own",
                    (F.sum("temp_n").over(now) - F.coalesce(F.sum("temp_n").over(before), F.lit(0)))
                    .alias("window_count"),
                    F.struct(*[(F.sum(f"temp_sum.{part}").over(now) - F.coalesce(F.sum(f"temp_sum.{part}").over(before), F.lit(0)))
                               .alias(part) for part in ("exact", "rest")]).alias("window_sum"))
    return r.where("own").select(
        "sensor_number", "timestamp", "window_count",
        mean_from_parts("window_sum", "window_count").alias("rolling_avg_temp"))


def seconds_from_counts(counts: DataFrame) -> DataFrame:
    """Per-(sensor, second) line counts (possibly several rows per key) merged, with their UTC day."""
    return (counts.groupBy("sensor_number", "timestamp").agg(F.sum("lines").alias("lines"))
            .withColumn("day", epoch_day("timestamp")))


def _consecutive_seconds(seconds: DataFrame) -> DataFrame:
    """Each distinct (sensor, second) with the previous distinct second of that sensor (``prev``).

    Within a day the previous second comes from a window over the (sensor, day)
    partition; the first second of a day takes the last second of the sensor's
    previous active day from a per-(sensor, day) summary.
    """
    s = seconds
    within = s.withColumn("prev_in_day", F.lag("timestamp").over(
        Window.partitionBy("sensor_number", "day").orderBy("timestamp")))
    days = s.groupBy("sensor_number", "day").agg(F.max("timestamp").alias("last_ts"))
    days = days.withColumn("prev_day_last", F.lag("last_ts").over(
        Window.partitionBy("sensor_number").orderBy("day"))).select("sensor_number", "day", "prev_day_last")
    j = within.join(days, ["sensor_number", "day"], "inner")
    return j.withColumn("prev", F.coalesce("prev_in_day", "prev_day_last")).drop("prev_in_day", "prev_day_last")


def reading_gaps(readings: DataFrame, min_gap: int = SECONDS_PER_HOUR) -> DataFrame:
    """Pairs of consecutive distinct event seconds of a sensor more than ``min_gap`` seconds apart."""
    c = _consecutive_seconds(event_seconds(readings))
    g = c.where(F.col("prev").isNotNull() & ((F.col("timestamp") - F.col("prev")) > min_gap))
    return g.select("sensor_number", F.col("prev").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    (F.col("timestamp") - F.col("prev")).alias("gap_seconds"))


def sessions(readings: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions of reporting per sensor over landed lines; see ``sessions_from_seconds``."""
    return sessions_from_seconds(event_seconds(readings), gap)


def sessions_from_seconds(seconds: DataFrame, gap: int = 1800) -> DataFrame:
    """Runs of reporting per sensor split where the sensor is silent for ``gap`` seconds or more.

    A second starts a session when it has no predecessor or its predecessor is
    at least ``gap`` earlier.  Each second belongs to the latest start at or
    before it: a running maximum within its (sensor, day) partition, or else the
    last start of an earlier day, carried by a window over day summaries.
    """
    c = _consecutive_seconds(seconds)
    c = c.withColumn("start_mark", F.when(F.col("prev").isNull() | ((F.col("timestamp") - F.col("prev")) >= gap),
                                          F.col("timestamp")))
    w_day = Window.partitionBy("sensor_number", "day").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("local_start", F.max("start_mark").over(w_day))
    day_starts = c.groupBy("sensor_number", "day").agg(F.max("start_mark").alias("day_last_start"))
    w_prev = Window.partitionBy("sensor_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("carried", F.max("day_last_start").over(w_prev)).select(
        "sensor_number", "day", "carried")
    j = c.join(day_starts, ["sensor_number", "day"], "inner")
    j = j.withColumn("session_start", F.coalesce("local_start", "carried"))
    g = j.groupBy("sensor_number", "session_start").agg(
        F.max("timestamp").alias("last_ts"), F.sum("lines").alias("line_count"))
    return g.select("sensor_number", epoch_to_timestamp("session_start").alias("session_start"),
                    epoch_to_timestamp(F.col("last_ts") + gap).alias("session_end"), "line_count")


def top_by_day(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sensors with the highest daily mean temperature per day (ties: smaller sensor first).

    ``row_number() <= k`` lets Spark insert a partial window group limit before
    the shuffle, so each task forwards at most k rows per day.
    """
    d = daily.where(F.col("sensor_number").isNotNull() & F.col("reading_date").isNotNull()
                    & F.col("avg_temp").isNotNull())
    w = Window.partitionBy("reading_date").orderBy(F.col("avg_temp").desc(), F.col("sensor_number").asc())
    return (d.select("reading_date", "sensor_number", "avg_temp", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("reading_date", F.col("rank").cast("int").alias("rank"), "sensor_number", "avg_temp"))


def peer_deviation(daily: DataFrame, placements: DataFrame, min_peers: int = 3) -> DataFrame:
    """Each sensor's daily mean against the median of its location's sensors that day.

    ``placements`` holds distinct (sensor_number, location_id) pairs.  The
    median per (location, day) is an aggregation joined back to the members.
    """
    d = daily.where(F.col("sensor_number").isNotNull() & F.col("avg_temp").isNotNull()).select(
        "sensor_number", "reading_date", "avg_temp")
    m = d.join(placements, "sensor_number", "inner")
    med = (m.groupBy("location_id", "reading_date")
           .agg(F.count(F.lit(1)).alias("n"), F.median("avg_temp").alias("location_median"))
           .where(F.col("n") >= min_peers).drop("n"))
    med = med.withColumnsRenamed({"location_id": "at", "reading_date": "day"})
    j = m.join(med, (F.col("location_id") == F.col("at")) & F.col("reading_date").eqNullSafe(F.col("day")))
    return j.select("location_id", "sensor_number", "reading_date", "avg_temp", "location_median",
                    (F.col("avg_temp") - F.col("location_median")).alias("deviation"))


def temperature_trend(daily: DataFrame, origin: str = "2025-05-01", min_days: int = 7) -> DataFrame:
    """Least-squares line of daily mean temperature against days since ``origin``, per sensor."""
    d = daily.where(F.col("sensor_number").isNotNull() & F.col("avg_temp").isNotNull()
                    & F.col("reading_date").isNotNull())
    d = d.select("sensor_number", F.col("avg_temp").alias("y"),
                 F.datediff("reading_date", F.lit(origin).cast("date")).cast("double").alias("x"))
    g = d.groupBy("sensor_number").agg(
        F.count(F.lit(1)).alias("day_count"), F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_intercept("y", "x").alias("intercept"))
    return g.where(F.col("day_count") >= min_days)


def sensor_placements(report: DataFrame) -> DataFrame:
    """Distinct (sensor_number, location_id) pairs of report lines with a location."""
    return report.where(F.col("location_id").isNotNull()).select("sensor_number", "location_id").distinct()
