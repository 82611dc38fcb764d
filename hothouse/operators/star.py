"""The star schema: one fact (sensorreadings) and four dimensions.

The fact joins every landed reading with a timestamp to every report line of
its sensor and every CRM row of that line's customer (exact key equality), so
repeated lines or keys multiply rows exactly like the warehouse's inner joins.
The small sides are joined first (report x CRM), so the large readings table is
shuffled or broadcast-joined exactly once; adaptive execution decides between a
broadcast of the link table and a sort-merge join with skew splitting from the
runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hothouse.functions.measures import parse_measure, truncate_utf8
from hothouse.functions.timecols import calendar_parts, epoch_to_date, epoch_to_timestamp

FACT_COLUMNS = ("reading_id", "timestamp", "sensor_number", "customer_id", "location_id",
                "ambient_temperature", "humidity", "light_level")


def sensor_customer_links(report: DataFrame, crm: DataFrame, crm_columns: tuple[str, ...] = ()) -> DataFrame:
    """Report lines joined to the CRM rows of their customer: (sensor_number, customer_id, location_id, ...)."""
    r = report.select("sensor_number", "customer_id", "location_id")
    c = crm.select("customer_id", *[F.col(x).alias(f"crm_{x}") for x in crm_columns])
    return r.join(c, "customer_id", "inner")


def typed_reading_lines(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reading lines with parsed measures (light_level from photosensor)."""
    return readings.select(
        "reading_id", "sensor_number", F.col("timestamp").alias("epoch"),
        parse_measure("ambient_temperature").alias("ambient_temperature"),
        parse_measure("humidity").alias("humidity"),
        parse_measure("photosensor").alias("light_level"),
        *keep,
    )


def fact_with_epoch(readings: DataFrame, report: DataFrame, crm: DataFrame,
                    crm_columns: tuple[str, ...] = (), keep_null_time: bool = False) -> DataFrame:
    """Fact rows plus ``epoch`` (the reading's epoch seconds) and optional ``crm_*`` columns."""
    lines = typed_reading_lines(readings)
    if not keep_null_time:
        lines = lines.where(F.col("epoch").isNotNull())
    links = sensor_customer_links(report, crm, crm_columns)
    j = lines.join(links, "sensor_number", "inner")
    return j.select(
        "reading_id", epoch_to_timestamp("epoch").alias("timestamp"), "sensor_number", "customer_id",
        "location_id", "ambient_temperature", "humidity", "light_level", "epoch",
        *[f"crm_{x}" for x in crm_columns],
    )


def fact_readings(readings: DataFrame, report: DataFrame, crm: DataFrame) -> DataFrame:
    """The sensorreadings fact (readings with NULL timestamp excluded)."""
    return fact_with_epoch(readings, report, crm).select(*FACT_COLUMNS)


def time_dimension(fact: DataFrame) -> DataFrame:
    """Each distinct non-NULL fact timestamp with its calendar parts (weekday: Sunday = 0)."""
    t = fact.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    parts = calendar_parts("timestamp")
    return t.select("timestamp", *[v.cast("int").alias(k) for k, v in parts.items()])


def new_time_rows(fact: DataFrame, existing_time: DataFrame) -> DataFrame:
    """Time rows for fact seconds not yet in the time dimension."""
    t = fact.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    t = t.join(existing_time.select("timestamp"), "timestamp", "left_anti")
    parts = calendar_parts("timestamp")
    return t.select("timestamp", *[v.cast("int").alias(k) for k, v in parts.items()])


def location_rows(report: DataFrame) -> DataFrame:
    """Distinct (location_id, description, latitude, longitude) placements, NULL ids kept."""
    return (report.select("location_id", F.col("location_description").alias("description"),
                          "latitude", "longitude")
            .distinct())


def locations_dimension(report: DataFrame) -> DataFrame:
    """Distinct placements of the report with a non-NULL location id."""
    return location_rows(report).where(F.col("location_id").isNotNull())


def sensor_rows(report: DataFrame) -> DataFrame:
    return report.select("sensor_number", "sensor_name", "description", "customer_id", "sku")


def insert_new_keys(staged: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``staged`` whose key is absent from ``existing`` (insert-only dimension load).

    Staged rows are not de-duplicated: every entering line enters.
    """
    return staged.join(existing.select(key).distinct(), key, "left_anti")


def sensors_dimension(report: DataFrame, load_dates: list | None = None) -> DataFrame:
    """The insert-only sensor dimension after loading report editions in turn.

    The dimension starts empty; each load takes every line (repeats included)
    whose sensor is absent before that load, and a present sensor is never
    updated.  Loading editions in date order therefore keeps, for each sensor,
    all lines of the first load that lists it.  ``load_dates`` are the cut-off
    dates of successive loads (load k takes all lines dated up to load_dates[k],
    and a last load takes the rest);
    by default every report_date is its own load.  The first load of each
    sensor is an aggregation joined back on (sensor, load), so a sensor with
    very many lines is never gathered into one task.
    """
    lines = report.where(F.col("sensor_number").isNotNull())
    if load_dates:
        bounds = sorted(load_dates)
        load = F.lit("9999-12-31").cast("date")  # lines after the last cut-off: one final load
        for b in reversed(bounds):
            load = F.when(F.col("report_date") <= F.lit(b).cast("date"), F.lit(b).cast("date")).otherwise(load)
        lines = lines.withColumn("_load", load)
    else:
        lines = lines.withColumn("_load", F.col("report_date"))
    first = lines.groupBy("sensor_number").agg(F.min("_load").alias("_load"))
    entering = lines.join(first, ["sensor_number", "_load"], "left_semi")
    return sensor_rows(entering)


def customers_dimension(crm: DataFrame, max_bytes: int = 256) -> DataFrame:
    """The customer dimension loaded once from the CRM files, without de-duplication.

    String values are cut to ``max_bytes`` UTF-8 bytes on whole characters.
    """
    return crm.select(*[truncate_utf8(c, max_bytes).alias(c)
                        for c in ("customer_id", "company", "city", "state")])


def sensor_day_placement(fact_epoch: DataFrame) -> DataFrame:
    """Distinct (sensor_number, reading_date, location_id) from the fact."""
    return (fact_epoch.select("sensor_number", epoch_to_date("epoch").alias("reading_date"), "location_id")
            .distinct())
