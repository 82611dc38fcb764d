"""Dimension maintenance: slowly changing sensor history, customer upserts, report comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("sensor_number", "sensor_name", "customer_id", "location_id")


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def edition_combinations(lines: DataFrame) -> DataFrame:
    """Distinct tracked (sensor_number, sensor_name, customer_id, location_id) of one edition."""
    return lines.select(*TRACKED).distinct()


def merge_sensor_edition(history: DataFrame, edition_lines: DataFrame, edition_date) -> DataFrame:
    """Merge one report edition (later than every edition merged before) into the sensor history.

    For every sensor the edition lists: open versions whose combination the
    edition no longer lists are closed with valid_to = the edition's date;
    combinations without an open version start a new version.  Sensors the
    edition does not list keep their versions untouched.
    """
    e_date = F.lit(edition_date).cast("date")
    combos = edition_combinations(edition_lines).alias("c")
    listed = combos.select("sensor_number").distinct().withColumn("_listed", F.lit(True))
    h = history.alias("h")
    current = h.where(F.col("valid_to").isNull())
    closed_before = h.where(F.col("valid_to").isNotNull())
    marks = combos.withColumn("_present", F.lit(True)).alias("m")
    cur = current.join(marks, _null_safe_on(current, marks, TRACKED), "left").select(
        *[current[c] for c in current.columns], F.col("m._present").alias("_present"))
    cur = cur.join(listed, "sensor_number", "left")
    close = F.coalesce("_listed", F.lit(False)) & F.col("_present").isNull()
    cur = cur.select(*TRACKED, "valid_from",
                     F.when(close, e_date).otherwise(F.col("valid_to")).alias("valid_to"))
    new = combos.join(current, _null_safe_on(combos, current, TRACKED), "left_anti").select(
        *TRACKED, e_date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    out = closed_before.select(*TRACKED, "valid_from", "valid_to").unionByName(cur).unionByName(new)
    return out.withColumn("is_current", F.col("valid_to").isNull())


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "sensor_number bigint, sensor_name string, customer_id string, location_id bigint, "
            "valid_from date, valid_to date, is_current boolean")


def sensor_history(report: DataFrame) -> DataFrame:
    """The whole sensor history in one pass, equal to merging every edition in date order.

    A sensor's listings are numbered 1..n by edition date; the listings that
    hold a combination form runs of consecutive numbers, and each run is one
    version: valid from its first listing to the listing after its last one.
    All windows are per sensor over its editions or per (sensor, combination).
    """
    combos = report.select(*TRACKED, "report_date").distinct()
    listings = report.select("sensor_number", "report_date").distinct()
    listings = listings.withColumn("k", F.row_number().over(
        Window.partitionBy("sensor_number").orderBy("report_date")))
    c = combos.join(listings, ["sensor_number", "report_date"], "inner")
    c = c.withColumn("run", F.col("k") - F.row_number().over(
        Window.partitionBy(*TRACKED).orderBy("k")))
    v = c.groupBy(*TRACKED, "run").agg(F.min("report_date").alias("valid_from"), F.max("k").alias("last_k"))
    nxt = listings.select("sensor_number", (F.col("k") - 1).alias("last_k"), F.col("report_date").alias("valid_to"))
    v = v.join(nxt, ["sensor_number", "last_k"], "left")
    return v.select(*TRACKED, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def report_changes(report: DataFrame, old_edition: str, new_edition: str) -> DataFrame:
    """Old/new (sensor_name, location_id) pairs of the same sensor that differ between two editions."""
    def pairs(edition, tag):
        return (report.where(F.col("report_date") == F.lit(edition).cast("date"))
                .select("sensor_number", F.col("sensor_name").alias(f"{tag}_name"),
                        F.col("location_id").alias(f"{tag}_location_id")).distinct())
    j = pairs(old_edition, "old").join(pairs(new_edition, "new"), "sensor_number", "inner")
    name_changed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    loc_changed = ~F.col("old_location_id").eqNullSafe(F.col("new_location_id"))
    return (j.select("sensor_number", "old_name", "new_name", "old_location_id", "new_location_id",
                     name_changed.alias("name_changed"), loc_changed.alias("location_changed"))
            .where(F.col("name_changed") | F.col("location_changed")))


CUSTOMER_COLUMNS = ("customer_id", "company", "city", "state")


def split_customer_snapshot(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(unambiguous rows, ambiguous rows): ids held by exactly one CRM row versus several."""
    n = snapshot.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    single = n.where(F.col("_n") == 1).select("customer_id")
    several = n.where(F.col("_n") > 1).select("customer_id")
    return (snapshot.join(single, "customer_id", "left_semi").select(*CUSTOMER_COLUMNS),
            snapshot.join(several, "customer_id", "left_semi"))


def upsert_customers(dimension: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a CRM snapshot into the customer dimension; returns (new dimension, quarantine).

    Unambiguous ids are inserted or replace their dimension row; ambiguous ids
    are not written (an existing row for them stays) and go to quarantine with
    all their rows.  Merging the same snapshot twice gives the same dimension.
    """
    good, ambiguous = split_customer_snapshot(snapshot)
    kept = dimension.select(*CUSTOMER_COLUMNS).join(good.select("customer_id"), "customer_id", "left_anti")
    return kept.unionByName(good), ambiguous
