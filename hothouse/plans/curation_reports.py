"""Reports and loads for readings that arrive late, early, repeated or with a broken clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.operators import curation as C
from hothouse.plans import warehouse as W
from hothouse.plans.catalog import bucket_count
from hothouse.plans.reference_sql import day, mean, num, ts
from hothouse.session import new_work_dir
from hothouse.sources.tables import crm_customers, landed_readings, sensor_report


def curated_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings, written as a table beside those in quarantine (one folder for each reason)."""
    out = f"{new_work_dir(spark, 'curated')}/readings"
    once = C.distinct_readings(landed_readings(spark, root))
    C.placed_readings(once, sensor_report(spark, root)).write.partitionBy("reason").parquet(out)
    return spark.read.parquet(out).where(f"reason = '{C.ACCEPTED}'").drop("reason")


def _within(column: str, low: int, high: int) -> str:
    return f"CASE WHEN {num(column)} BETWEEN {low} AND {high} THEN {num(column)} END"


CURATED_READINGS_SQL = f"""WITH once AS (
  SELECT reading_id, sensor_number, "timestamp" AS epoch, ambient_temperature, humidity, photosensor,
         min(written_at) AS written_at
  FROM landed_readings GROUP BY ALL),
good AS (
  SELECT *, row_number() OVER () AS n FROM once
  WHERE sensor_number IS NOT NULL AND epoch <> 0 AND epoch * 1000000 <= epoch_us(written_at) + 3600000000),
edition AS (
  SELECT g.n, coalesce(max(s.report_date) FILTER (s.report_date <= {day('g.epoch')}), min(s.report_date)) AS report_date
  FROM good g JOIN sensor_report s USING (sensor_number) GROUP BY 1),
pairs AS (
  SELECT DISTINCT e.n, s.customer_id, s.location_id
  FROM edition e JOIN good g USING (n)
  JOIN sensor_report s ON s.sensor_number = g.sensor_number AND s.report_date = e.report_date),
place AS (
  SELECT n, count(*) AS pairs, any_value(customer_id) AS customer_id, any_value(location_id) AS location_id
  FROM pairs GROUP BY 1)
SELECT reading_id, {ts('epoch')} AS "timestamp", sensor_number,
       {_within('ambient_temperature', -20, 60)} AS ambient_temperature, {_within('humidity', 0, 100)} AS humidity,
       {_within('photosensor', 0, 1500)} AS light_level,
       CASE WHEN pairs = 1 THEN customer_id END AS customer_id, CASE WHEN pairs = 1 THEN location_id END AS location_id,
       CASE WHEN pairs = 1 THEN 'placed' WHEN pairs > 1 THEN 'ambiguous' ELSE 'unlisted' END AS placement
FROM good LEFT JOIN place USING (n)"""


def daily_average_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far late lines moved each sensor's daily means after their first publication."""
    return C.daily_revisions(landed_readings(spark, root))


DAILY_AVERAGE_REVISIONS_SQL = f"""WITH l AS (
  SELECT sensor_number, {day('"timestamp"')} AS reading_date,
         written_at < timezone('UTC', {day('"timestamp"')} + INTERVAL 31 HOUR) AS first,
         {num('ambient_temperature')} AS t, {num('humidity')} AS h, {num('photosensor')} AS p
  FROM landed_readings WHERE sensor_number IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT sensor_number, reading_date, count_if(first) AS first_lines, count_if(NOT first) AS late_lines,
       {mean('CASE WHEN first THEN t END')} AS first_avg_temp, {mean('t')} AS avg_temp,
       {mean('CASE WHEN first THEN h END')} AS first_avg_humidity, {mean('h')} AS avg_humidity,
       {mean('CASE WHEN first THEN p END')} AS first_avg_light_level, {mean('p')} AS avg_light_level
FROM l GROUP BY 1, 2 HAVING count_if(NOT first) > 0"""


#: Batches of the fact that an edition of the report added are named for its date.
EDITION = "edition_"


def load_early_readings(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of readings that landed before the sales report listed their sensor.

    The fact is loaded with the readings whose sensor was listed when they
    landed. All others go to a table of their own; as editions of the report
    arrive, each moves the readings of the sensors that it lists to the fact.
    """
    work = new_work_dir(spark, "early")
    links = C.dated_links(sensor_report(spark, root), crm_customers(spark, root))
    readings, buckets = landed_readings(spark, root), bucket_count(spark, work, create=True)
    W.write_batch_partition(C.listed_readings(readings, links), work, "sensorreadings", "on_time", buckets)
    C.readings_to_hold(readings, links).write.parquet(f"{work}/held/at_first")
    held = spark.read.parquet(f"{work}/held/at_first")
    for edition in sorted(r.report_date for r in links.select("report_date").distinct().collect()):
        facts, waiting = C.release_held(held, links.where(F.col("report_date") == F.lit(edition)))
        W.write_batch_partition(facts.drop("loaded_on"), work, "sensorreadings", f"{EDITION}{edition}", buckets)
        waiting.write.parquet(f"{work}/held/after_{edition}")
        held = spark.read.parquet(f"{work}/held/after_{edition}")
    early = W.read_star_table(spark, work, "sensorreadings").where(F.col("batch_id").startswith(EDITION))
    return early.withColumn("loaded_on", F.to_date(F.replace("batch_id", F.lit(EDITION), F.lit("")))).drop("batch_id")


LOAD_EARLY_READINGS_SQL = f"""WITH links AS (
  SELECT s.sensor_number, s.customer_id, s.location_id, s.report_date,
         min(s.report_date) OVER (PARTITION BY s.sensor_number) AS first_date
  FROM sensor_report s JOIN crm_customers c ON s.customer_id = c.customer_id)
SELECT r.reading_id, {ts('r."timestamp"')} AS "timestamp", r.sensor_number, l.customer_id, l.location_id,
       {num('r.ambient_temperature')} AS ambient_temperature, {num('r.humidity')} AS humidity,
       {num('r.photosensor')} AS light_level, l.report_date AS loaded_on
FROM landed_readings r JOIN links l ON r.sensor_number = l.sensor_number AND l.report_date = l.first_date
WHERE r."timestamp" IS NOT NULL AND l.report_date > CAST(timezone('UTC', r.written_at) AS DATE)"""
