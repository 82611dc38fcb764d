"""Data-quality reports: file landing, lateness, repeats, collisions, junk and unmatched keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hothouse.operators import diagnostics as D
from hothouse.operators.sensor_stats import sensor_placements
from hothouse.plans.reference_sql import num
from hothouse.sources.tables import crm_customers, landed_readings, sensor_report

CONTENT = 'reading_id, sensor_number, "timestamp", ambient_temperature, humidity, photosensor'


def file_landing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, repeated lines, sensors and event-time span."""
    return D.file_landing_stats(landed_readings(spark, root))


FILE_LANDING_STATS_SQL = f"""WITH per_line AS (
  SELECT file_path, {CONTENT}, count(*) AS copies, max(written_at) AS written_at
  FROM landed_readings GROUP BY ALL)
SELECT file_path, max(written_at) AS written_at, sum(copies) AS line_count,
       sum(copies) - count(*) AS repeated_lines, count(DISTINCT sensor_number) AS sensor_count,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM per_line GROUP BY file_path"""


def ingest_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines and sensors landed per UTC hour of write time."""
    return D.ingest_volume_hourly(landed_readings(spark, root))


INGEST_VOLUME_HOURLY_SQL = """SELECT date_trunc('hour', written_at) AS written_hour,
       count(DISTINCT file_path) AS file_count, count(*) AS line_count,
       count(DISTINCT sensor_number) AS sensor_count
FROM landed_readings GROUP BY 1"""


def late_readings_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC write date: lines, lines without time, late and early lines, largest lateness."""
    return D.late_readings_daily(landed_readings(spark, root))


LATE_READINGS_DAILY_SQL = """WITH t AS (
  SELECT CAST(written_at AS DATE) AS written_date, "timestamp",
         CAST(epoch(written_at) AS BIGINT) - "timestamp" AS lateness FROM landed_readings)
SELECT written_date, count(*) AS line_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_time_count,
       count(*) FILTER (WHERE lateness > 3600) AS late_count, count(*) FILTER (WHERE lateness < 0) AS early_count,
       max(lateness) AS max_lateness
FROM t GROUP BY 1"""


def duplicate_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    """Reading lines occurring more than once, with copies and files holding them."""
    return D.duplicate_lines(landed_readings(spark, root))


DUPLICATE_READING_LINES_SQL = f"""SELECT {CONTENT}, count(*) AS copies, count(DISTINCT file_path) AS file_count
FROM landed_readings GROUP BY ALL HAVING count(*) > 1"""


def reading_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Reading ids carried by different readings, with line and sensor counts."""
    return D.reading_id_collisions(landed_readings(spark, root))


READING_ID_COLLISIONS_SQL = f"""WITH r AS (SELECT {CONTENT}, count(*) AS lines FROM landed_readings GROUP BY ALL)
SELECT reading_id, count(*) AS distinct_readings, sum(lines) AS line_count,
       count(DISTINCT sensor_number) AS sensor_count
FROM r GROUP BY reading_id HAVING count(*) >= 2"""


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per (line, measure) outside its physical limits."""
    return D.out_of_range_readings(landed_readings(spark, root))


OUT_OF_RANGE_READINGS_SQL = f"""WITH l AS (
  SELECT file_path, reading_id, sensor_number, "timestamp", 'ambient_temperature' AS measure,
         {num('ambient_temperature')} AS value, -20.0 AS lo, 60.0 AS hi FROM landed_readings
  UNION ALL
  SELECT file_path, reading_id, sensor_number, "timestamp", 'humidity', {num('humidity')}, 0.0, 100.0
  FROM landed_readings
  UNION ALL
  SELECT file_path, reading_id, sensor_number, "timestamp", 'photosensor', {num('photosensor')}, 0.0, 1500.0
  FROM landed_readings)
SELECT file_path, reading_id, sensor_number, "timestamp", measure, value FROM l WHERE value < lo OR value > hi"""


def unparseable_measures(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric measure texts by column and exact spelling, with lines and sensors."""
    return D.unparseable_measures(landed_readings(spark, root))


UNPARSEABLE_MEASURES_SQL = """WITH l AS (
  SELECT 'ambient_temperature' AS measure, ambient_temperature AS raw_value, sensor_number FROM landed_readings
  UNION ALL SELECT 'humidity', humidity, sensor_number FROM landed_readings
  UNION ALL SELECT 'photosensor', photosensor, sensor_number FROM landed_readings)
SELECT measure, raw_value, count(*) AS line_count, count(DISTINCT sensor_number) AS sensor_count
FROM l WHERE raw_value IS NOT NULL AND NOT regexp_full_match(trim(raw_value), '[+-]?[0-9]+(\\.[0-9]+)?')
GROUP BY 1, 2"""


def unmatched_readings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines counted by why they do or do not reach the fact."""
    return D.unmatched_readings_summary(landed_readings(spark, root), sensor_report(spark, root),
                                        crm_customers(spark, root))


UNMATCHED_READINGS_SUMMARY_SQL = """WITH flags AS (
  SELECT s.sensor_number, bool_or(c.customer_id IS NOT NULL) AS has_customer
  FROM sensor_report s LEFT JOIN (SELECT DISTINCT customer_id FROM crm_customers) c
       ON s.customer_id = c.customer_id
  GROUP BY 1),
r AS (
  SELECT l.sensor_number,
         CASE WHEN l.sensor_number IS NULL THEN 'null_sensor_number'
              WHEN f.has_customer IS NULL THEN 'no_sensor'
              WHEN NOT f.has_customer THEN 'no_customer'
              WHEN l."timestamp" IS NULL THEN 'null_timestamp'
              ELSE 'loaded' END AS reason
  FROM landed_readings l LEFT JOIN flags f ON l.sensor_number = f.sensor_number)
SELECT reason, count(*) AS line_count, count(DISTINCT sensor_number) AS sensor_count FROM r GROUP BY 1"""


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Report sensors that never sent a landed line."""
    return D.silent_sensors(sensor_report(spark, root), landed_readings(spark, root))


SILENT_SENSORS_SQL = """SELECT sensor_number, min(report_date) AS first_report_date,
       count(DISTINCT customer_id) AS customer_count
FROM sensor_report
WHERE sensor_number NOT IN (SELECT sensor_number FROM landed_readings WHERE sensor_number IS NOT NULL)
GROUP BY 1"""


def unknown_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Sensors sending lines but listed in no report line, with volume and time span."""
    return D.unknown_sensor_readings(landed_readings(spark, root), sensor_report(spark, root))


UNKNOWN_SENSOR_READINGS_SQL = """SELECT sensor_number, count(*) AS line_count,
       make_timestamp(min("timestamp") * 1000000) AS first_seen,
       make_timestamp(max("timestamp") * 1000000) AS last_seen
FROM landed_readings
WHERE sensor_number IS NOT NULL AND sensor_number NOT IN (SELECT sensor_number FROM sensor_report)
GROUP BY 1"""


def sensors_missing_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose humidity channel never gives a usable value."""
    return D.sensors_missing_humidity(landed_readings(spark, root))


SENSORS_MISSING_HUMIDITY_SQL = """SELECT sensor_number, count(*) AS line_count FROM landed_readings
WHERE sensor_number IS NOT NULL GROUP BY 1
HAVING NOT bool_or(coalesce(regexp_full_match(trim(humidity), '[+-]?[0-9]+(\\.[0-9]+)?'), false))"""


def report_customers_missing_from_crm(spark: SparkSession, root: str) -> DataFrame:
    """Report customer ids that no CRM file holds."""
    return D.report_customers_missing_from_crm(sensor_report(spark, root), crm_customers(spark, root))


REPORT_CUSTOMERS_MISSING_FROM_CRM_SQL = """SELECT customer_id, count(DISTINCT sensor_number) AS sensor_count,
       count(*) AS line_count
FROM sensor_report
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers)
GROUP BY 1"""


def crm_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids held by several CRM files, with their company names."""
    return D.crm_duplicate_customers(crm_customers(spark, root))


CRM_DUPLICATE_CUSTOMERS_SQL = """SELECT customer_id, count(*) AS file_count,
       list_sort(list_distinct(list(company))) AS companies
FROM crm_customers GROUP BY 1 HAVING count(*) > 1"""


def customer_sensor_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per CRM customer: sensors sold, locations equipped, sensors reporting."""
    return D.customer_sensor_inventory(crm_customers(spark, root), sensor_report(spark, root),
                                       landed_readings(spark, root))


CUSTOMER_SENSOR_INVENTORY_SQL = """WITH rep AS (SELECT DISTINCT sensor_number FROM landed_readings),
per AS (
  SELECT s.customer_id, count(DISTINCT s.sensor_number) AS sensor_count,
         count(DISTINCT s.location_id) AS location_count,
         count(DISTINCT CASE WHEN r.sensor_number IS NOT NULL THEN s.sensor_number END) AS reporting_sensors
  FROM sensor_report s LEFT JOIN rep r ON s.sensor_number = r.sensor_number GROUP BY 1)
SELECT c.customer_id, coalesce(p.sensor_count, 0) AS sensor_count,
       coalesce(p.location_count, 0) AS location_count, coalesce(p.reporting_sensors, 0) AS reporting_sensors
FROM (SELECT DISTINCT customer_id FROM crm_customers) c LEFT JOIN per p ON c.customer_id = p.customer_id"""


def heavy_hitter_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors sending at least one percent of all lines, with their share."""
    return D.heavy_hitters(landed_readings(spark, root))


HEAVY_HITTER_SENSORS_SQL = """WITH c AS (SELECT sensor_number, count(*) AS n FROM landed_readings
           WHERE sensor_number IS NOT NULL GROUP BY 1)
SELECT sensor_number, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01"""


def approx_active_sensors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting sensors per UTC day, with exact line counts."""
    return D.approx_active_sensors_daily(landed_readings(spark, root))


def approx_temperature_quantiles_location_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per location and UTC day."""
    return D.approx_temperature_quantiles(landed_readings(spark, root),
                                          sensor_placements(sensor_report(spark, root)))
