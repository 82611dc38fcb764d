"""Readings that need more than one table or one arrival to settle: clean readings, late lines, early readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hothouse.functions.measures import MEASURE_COLUMNS, mean_from_parts, parse_measure, parse_measure_units, total
from hothouse.functions.timecols import epoch_day, epoch_to_date, epoch_to_timestamp, ts_date
from hothouse.operators.diagnostics import MEASURE_LIMITS
from hothouse.operators.readings import AVG_NAMES, PART_NAMES
from hothouse.operators.sensor_stats import timed_lines
from hothouse.operators.star import typed_reading_lines

#: Quarantine reason of readings that are fine.
ACCEPTED = "none"


def distinct_readings(readings: DataFrame, max_ahead_seconds: int = 3600) -> DataFrame:
    """Each reading once, with ``reason``: why it belongs in quarantine, or ``none``.

    Lines that agree in id, sensor, time and measure texts are one reading. A
    clock is not credible at 0, or when it is further ahead of the first file
    that holds the reading than ``max_ahead_seconds``.
    """
    once = readings.groupBy("reading_id", "sensor_number", "timestamp", *MEASURE_COLUMNS).agg(
        F.min("written_at").alias("written_at"))
    ahead = F.col("timestamp") - max_ahead_seconds > F.unix_seconds("written_at")
    return once.withColumn("reason", F.when(F.col("sensor_number").isNull(), "no_sensor")
                           .when(F.col("timestamp").isNull() | (F.col("timestamp") == 0), "no_time")
                           .when(ahead, "clock_ahead").otherwise(ACCEPTED))


def placement_periods(report: DataFrame) -> DataFrame:
    """``sensor_number, since, until, customer_id, location_id, placement``: where each report edition puts a sensor.

    An edition holds from its date until the sensor's next one; the first also
    holds for all time before it. Editions that name several customers or
    locations place the sensor nowhere.
    """
    pairs = report.select("sensor_number", "report_date", "customer_id", "location_id").distinct()
    editions = pairs.groupBy("sensor_number", "report_date").agg(
        F.count(F.lit(1)).alias("pairs"), F.min(F.struct("customer_id", "location_id")).alias("pair"))
    by_date = Window.partitionBy("sensor_number").orderBy("report_date")
    one = F.col("pairs") == 1
    return editions.select(
        "sensor_number",
        F.when(F.row_number().over(by_date) > 1, F.col("report_date")).alias("since"),
        F.lead("report_date").over(by_date).alias("until"),
        F.when(one, F.col("pair.customer_id")).alias("customer_id"),
        F.when(one, F.col("pair.location_id")).alias("location_id"),
        F.when(one, "placed").otherwise("ambiguous").alias("placement"))


def placed_readings(once: DataFrame, report: DataFrame) -> DataFrame:
    """Distinct readings with measures within their limits and the placement in force at their time."""
    def within(name: str) -> F.Column:
        low, high = MEASURE_LIMITS[name]
        return F.when(parse_measure(name).between(low, high), parse_measure(name))

    periods = placement_periods(report).withColumnRenamed("sensor_number", "of_sensor")
    date = epoch_to_date("timestamp")
    in_force = ((F.col("sensor_number") == F.col("of_sensor"))
                & (F.col("since").isNull() | (date >= F.col("since")))
                & (F.col("until").isNull() | (date < F.col("until"))))
    return once.join(periods, in_force, "left").select(
        "reading_id", epoch_to_timestamp("timestamp").alias("timestamp"), "sensor_number",
        within("ambient_temperature").alias("ambient_temperature"), within("humidity").alias("humidity"),
        within("photosensor").alias("light_level"), "customer_id", "location_id",
        F.coalesce("placement", F.lit("unlisted")).alias("placement"), "reason")


def daily_revisions(readings: DataFrame, publish_hour: int = 7) -> DataFrame:
    """Daily means as first published, ``publish_hour`` UTC on the next day, beside those with all late lines.

    One row for each sensor and day that had late lines. Both means come from
    one aggregation that is combined before the shuffle.
    """
    published = (epoch_day("timestamp") + 1) * 86_400 + publish_hour * 3_600
    lines = timed_lines(readings).select(
        "sensor_number", epoch_to_date("timestamp").alias("reading_date"),
        (F.unix_seconds("written_at") < published).alias("first"),
        *[parse_measure_units(m).alias(PART_NAMES[m]) for m in MEASURE_COLUMNS])
    sums = []
    for m in PART_NAMES.values():
        for prefix, value in (("first", F.when(F.col("first"), F.col(m))), ("all", F.col(m))):
            sums += [total(value).alias(f"{prefix}_sum_{m}"), F.count(value).alias(f"{prefix}_n_{m}")]
    days = lines.groupBy("sensor_number", "reading_date").agg(
        F.count_if("first").alias("first_lines"), F.count_if(~F.col("first")).alias("late_lines"), *sums)
    means = [mean_from_parts(f"{prefix}_sum_{PART_NAMES[m]}", f"{prefix}_n_{PART_NAMES[m]}").alias(name + AVG_NAMES[m])
             for m in MEASURE_COLUMNS for prefix, name in (("first", "first_"), ("all", ""))]
    return days.where("late_lines > 0").select("sensor_number", "reading_date", "first_lines", "late_lines", *means)


def dated_links(report: DataFrame, crm: DataFrame) -> DataFrame:
    """Report lines joined to the CRM rows of their customer, with the date of the edition."""
    return (report.select("sensor_number", "customer_id", "location_id", "report_date")
            .join(crm.select("customer_id"), "customer_id"))


def listed_readings(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Fact rows of lines whose sensor was listed, with a known customer, by the day they landed."""
    lines = typed_reading_lines(readings, keep=("written_at",)).where(F.col("epoch").isNotNull())
    return lines.join(links, "sensor_number").where(F.col("report_date") <= ts_date("written_at")).select(
        "reading_id", epoch_to_timestamp("epoch").alias("timestamp"), "sensor_number", "customer_id", "location_id",
        "ambient_temperature", "humidity", "light_level")


def readings_to_hold(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Lines with a timestamp whose sensor no edition had listed, with a known customer, when they landed."""
    listed = links.groupBy(F.col("sensor_number").alias("of_sensor")).agg(F.min("report_date").alias("listed_on"))
    lines = typed_reading_lines(readings, keep=("written_at",)).where(F.col("epoch").isNotNull())
    return (lines.join(listed, F.col("sensor_number") == F.col("of_sensor"), "left")
            .where(F.col("listed_on").isNull() | (F.col("listed_on") > ts_date("written_at")))
            .drop("of_sensor", "listed_on"))


def release_held(held: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows with ``loaded_on``, lines that stay on hold): each line enters with the first edition that lists its sensor."""
    first = links.groupBy("sensor_number").agg(F.min("report_date").alias("report_date"))
    entering = links.join(first, ["sensor_number", "report_date"])
    facts = held.join(entering, "sensor_number").select(
        "reading_id", epoch_to_timestamp("epoch").alias("timestamp"), "sensor_number", "customer_id", "location_id",
        "ambient_temperature", "humidity", "light_level", F.col("report_date").alias("loaded_on"))
    return facts, held.join(first, "sensor_number", "left_anti")
