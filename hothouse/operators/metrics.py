"""Analyst metrics over the loaded fact: by device, customer, location and period.

No metric is finer than an hour.  So the readings are first added up per sensor
and UTC hour, a hot sensor's in each task before the shuffle, and only these
totals are joined to the sensor's report lines and customers: ``fact_hours``.
Adding up the joined totals gives what the joined readings would.  Means come
from exact decimal sums over non-NULL values (NULL when there are none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hothouse.functions.measures import MEASURE_COLUMNS, mean_from_parts, parse_measure_units, total
from hothouse.functions.timecols import (
    SECONDS_PER_HOUR, epoch_hour_of_day, epoch_to_date, epoch_to_timestamp, truncate_epoch,
)
from hothouse.operators.readings import AVG_NAMES, PART_NAMES
from hothouse.operators.star import sensor_customer_links


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Lines, exact sums, non-NULL counts, first and last second per (sensor_number, ``hour`` in epoch seconds).

    Lines without a sensor or a timestamp are left out, as the fact has none.
    """
    sums = [f(PART_NAMES[m]).alias(f"{name}_{PART_NAMES[m]}")
            for m in MEASURE_COLUMNS for f, name in ((total, "sum"), (F.count, "n"))]
    return (readings.where(F.col("sensor_number").isNotNull() & F.col("timestamp").isNotNull())
            .select("sensor_number", truncate_epoch("timestamp", SECONDS_PER_HOUR).alias("hour"), "timestamp",
                    *[parse_measure_units(m).alias(PART_NAMES[m]) for m in MEASURE_COLUMNS])
            .groupBy("sensor_number", "hour")
            .agg(F.count(F.lit(1)).alias("line_count"), F.min("timestamp").alias("first_epoch"),
                 F.max("timestamp").alias("last_epoch"), *sums))


def fact_hours(readings: DataFrame, report: DataFrame, crm: DataFrame, crm_columns: tuple[str, ...] = ()) -> DataFrame:
    """Hourly totals of the fact: one row per sensor, hour, report line and CRM row."""
    return hourly_totals(readings).join(sensor_customer_links(report, crm, crm_columns), "sensor_number")


def fact_means(measures: tuple[str, ...] = MEASURE_COLUMNS) -> list[Column]:
    return [mean_from_parts(total(f"sum_{PART_NAMES[m]}"), F.sum(f"n_{PART_NAMES[m]}")).alias(AVG_NAMES[m])
            for m in measures]


def reading_count() -> Column:
    return F.sum("line_count").alias("reading_count")


def sensor_count() -> Column:
    return F.count_distinct("sensor_number").alias("sensor_count")


def metrics_by_device(hours: DataFrame) -> DataFrame:
    """Reading count, mean measures, first and last reading per sensor."""
    return hours.groupBy("sensor_number").agg(
        reading_count(), *fact_means(), epoch_to_timestamp(F.min("first_epoch")).alias("first_reading"),
        epoch_to_timestamp(F.max("last_epoch")).alias("last_reading"))


def metrics_by_customer_location(hours: DataFrame) -> DataFrame:
    """Sensor count, reading count and mean measures per (customer_id, location_id)."""
    return hours.groupBy("customer_id", "location_id").agg(sensor_count(), reading_count(), *fact_means())


def metrics_by_period(hours: DataFrame, length: int = 1) -> DataFrame:
    """Reading count, sensor count and mean measures per period of ``length`` hours (default: UTC hour)."""
    period = epoch_to_timestamp(truncate_epoch("hour", length * SECONDS_PER_HOUR)).alias("period_start")
    return hours.groupBy(period).agg(reading_count(), sensor_count(), *fact_means())


def daily_metrics(hours: DataFrame, key: str) -> DataFrame:
    """Per (key, UTC date): sensor count, reading count and mean measures."""
    return hours.groupBy(key, epoch_to_date("hour").alias("reading_date")).agg(
        sensor_count(), reading_count(), *fact_means())


def hourly_profile(hours: DataFrame, key: str = "location_id") -> DataFrame:
    """Typical day: reading count and mean measures per (key, UTC hour of day)."""
    return hours.groupBy(key, epoch_hour_of_day("hour").alias("hour_of_day")).agg(reading_count(), *fact_means())


def weekday_profile(hours: DataFrame, key: str = "customer_id") -> DataFrame:
    """Reading count and mean measures per (key, weekday), Sunday = 0."""
    weekday = (F.dayofweek(epoch_to_timestamp("hour")) - 1).cast("int").alias("weekday")
    return hours.groupBy(key, weekday).agg(reading_count(), *fact_means())


def monthly_state_summary(hours: DataFrame, state_col: str = "crm_state") -> DataFrame:
    """Per (normalised customer state, year, month): readings, customers and mean temperature."""
    time = epoch_to_timestamp("hour")
    return (hours.groupBy(F.upper(F.trim(state_col)).alias("state"), F.year(time).alias("year"), F.month(time).alias("month"))
            .agg(reading_count(), F.count_distinct("customer_id").alias("customer_count"),
                 *fact_means(("ambient_temperature",))))
