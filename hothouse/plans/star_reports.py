"""Star-schema jobs and reports: the one-batch load, its checks and report, the dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.operators import dimensions as DM
from hothouse.operators import star
from hothouse.operators.quality import constraint_violations
from hothouse.plans import warehouse as W
from hothouse.plans.analytics import loaded_fact
from hothouse.plans.catalog import register_star_tables
from hothouse.plans.reference_sql import FACT_CTE, num, ts
from hothouse.session import new_work_dir
from hothouse.sources.tables import crm_customers, landed_readings, sensor_report

log = logging.getLogger(__name__)

FIRST_EDITION = "2025-04-30"
LATER_EDITION = "2025-05-15"


def run_full_load(spark: SparkSession, root: str) -> W.LoadResult:
    """Load every landed line, the whole report and the CRM snapshot into a new empty warehouse."""
    wh = new_work_dir(spark, "warehouse")
    return W.load_batch(landed_readings(spark, root), sensor_report(spark, root), crm_customers(spark, root),
                        wh, batch_id="full")


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The fact table written by a one-batch load into an empty warehouse."""
    res = run_full_load(spark, root)
    return W.read_star_table(spark, res.warehouse_dir, "sensorreadings").drop("batch_id")


LOAD_STAR_SCHEMA_SQL = f"""WITH {FACT_CTE}
SELECT reading_id, "timestamp", sensor_number, customer_id, location_id, ambient_temperature, humidity,
       light_level FROM fact"""


def load_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The six count checks of a one-batch load and the overall verdict."""
    res = run_full_load(spark, root)
    return spark.createDataFrame(res.checks, W.CHECKS_SCHEMA)


LOAD_QUALITY_CHECKS_SQL = f"""WITH {FACT_CTE},
c AS (SELECT (SELECT count(*) FROM landed_readings) AS ev, (SELECT count(*) FROM sensor_report) AS se,
             (SELECT count(*) FROM crm_customers) AS cu, (SELECT count(*) FROM fact) AS fa),
k AS (
  SELECT 'staging_events_non_empty' AS check_name, ev AS staged, CAST(NULL AS BIGINT) AS loaded,
         ev > 0 AS passed FROM c
  UNION ALL SELECT 'staging_sensors_non_empty', se, NULL, se > 0 FROM c
  UNION ALL SELECT 'staging_customers_non_empty', cu, NULL, cu > 0 FROM c
  UNION ALL SELECT 'customers_count_match', cu, cu, true FROM c
  UNION ALL SELECT 'sensors_count_match', se, se, true FROM c
  UNION ALL SELECT 'fact_covers_staging', ev, fa, ev <= fa FROM c)
SELECT * FROM k UNION ALL SELECT 'verdict', NULL, NULL, bool_and(passed) FROM k"""


def load_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-table staged, inserted and quarantined counts of a one-batch load."""
    res = run_full_load(spark, root)
    return spark.createDataFrame(res.report, W.REPORT_SCHEMA)


LOAD_BATCH_REPORT_SQL = f"""WITH {FACT_CTE},
q AS (SELECT count(*) AS n FROM landed_readings r
      JOIN sensor_report s ON r.sensor_number = s.sensor_number
      JOIN crm_customers c ON s.customer_id = c.customer_id WHERE r."timestamp" IS NULL),
c AS (SELECT (SELECT count(*) FROM landed_readings) AS ev, (SELECT count(*) FROM sensor_report) AS se,
             (SELECT count(*) FROM crm_customers) AS cu, (SELECT count(*) FROM fact) AS fa,
             (SELECT count(DISTINCT "timestamp") FROM fact) AS ti,
             (SELECT count(*) FROM (SELECT DISTINCT location_id, location_description, latitude, longitude
                                    FROM sensor_report WHERE location_id IS NOT NULL)) AS lo,
             (SELECT count(*) FROM sensor_report WHERE location_id IS NULL) AS lq,
             (SELECT n FROM q) AS fq)
SELECT 'staging_events' AS table_name, ev AS staged, ev AS inserted, 0 AS quarantined FROM c
UNION ALL SELECT 'staging_sensors', se, se, 0 FROM c
UNION ALL SELECT 'staging_customers', cu, cu, 0 FROM c
UNION ALL SELECT 'sensorreadings', ev, fa, fq FROM c
UNION ALL SELECT 'sensors', se, se, 0 FROM c
UNION ALL SELECT 'customers', cu, cu, 0 FROM c
UNION ALL SELECT 'time', ti, ti, 0 FROM c
UNION ALL SELECT 'locations', se, lo, lq FROM c"""


def staging_events_load(spark: SparkSession, root: str) -> DataFrame:
    """The typed readings staging table after a lenient bulk load (previous contents replaced)."""
    wh = new_work_dir(spark, "staging")
    events, _, _ = W.stage_inputs(landed_readings(spark, root), sensor_report(spark, root),
                                  crm_customers(spark, root), wh)
    return events


STAGING_EVENTS_LOAD_SQL = f"""SELECT {num('ambient_temperature')} AS ambient_temperature,
       {num('humidity')} AS humidity, {num('photosensor')} AS photosensor, "timestamp", sensor_number,
       reading_id
FROM landed_readings"""


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension: each distinct fact second with its calendar parts."""
    return star.time_dimension(loaded_fact(spark, root))


TIME_DIMENSION_SQL = f"""WITH {FACT_CTE}, t AS (SELECT DISTINCT "timestamp" FROM fact)
SELECT "timestamp", CAST(month("timestamp") AS INTEGER) AS month, CAST(day("timestamp") AS INTEGER) AS date,
       CAST(year("timestamp") AS INTEGER) AS year, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(minute("timestamp") AS INTEGER) AS minute, CAST(second("timestamp") AS INTEGER) AS second,
       CAST(dayofweek("timestamp") AS INTEGER) AS weekday
FROM t"""


def sensors_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only sensor dimension after loading the first edition, then all lines."""
    return star.sensors_dimension(sensor_report(spark, root), load_dates=[FIRST_EDITION])


SENSORS_DIMENSION_SQL = f"""WITH l AS (
  SELECT *, CASE WHEN report_date <= DATE '{FIRST_EDITION}' THEN 1 ELSE 2 END AS load FROM sensor_report)
SELECT sensor_number, sensor_name, description, customer_id, sku FROM l
WHERE load = (SELECT min(load) FROM l l2 WHERE l2.sensor_number = l.sensor_number)"""


def customers_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension loaded once from the CRM files, strings cut to 256 bytes."""
    return star.customers_dimension(crm_customers(spark, root))


def locations_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct placements with a location id; lines without one are reported as violations."""
    report = sensor_report(spark, root)
    missing = constraint_violations(star.location_rows(report), "locations", ("location_id",), "location_id")
    for row in missing.where(F.col("kind") == "not_null").collect():
        log.warning("locations: %d placements without location_id left out", row["violations"])
    return star.locations_dimension(report)


LOCATIONS_DIMENSION_SQL = """SELECT DISTINCT location_id, location_description AS description, latitude, longitude
FROM sensor_report WHERE location_id IS NOT NULL"""


def constraint_violations_report(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and primary-key violations in the rows each star table would receive from one load."""
    readings, report, crm = landed_readings(spark, root), sensor_report(spark, root), crm_customers(spark, root)
    fact = star.fact_with_epoch(readings, report, crm, keep_null_time=True)
    tables = {
        "sensorreadings": fact,
        "sensors": star.sensor_rows(report),
        "customers": crm.select("customer_id", "company", "city", "state"),
        "locations": star.location_rows(report),
        "time": fact.select("timestamp").where(F.col("timestamp").isNotNull()).distinct(),
    }
    frames = [constraint_violations(df, name, W.STAR_TABLES[name][1] if name != "time" else ("timestamp",),
                                    W.STAR_TABLES[name][2])
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CONSTRAINT_VIOLATIONS_SQL = f"""WITH fact AS (
  SELECT r.reading_id, {ts('r."timestamp"')} AS "timestamp", r.sensor_number, s.customer_id
  FROM landed_readings r JOIN sensor_report s ON r.sensor_number = s.sensor_number
  JOIN crm_customers c ON s.customer_id = c.customer_id),
loc AS (SELECT DISTINCT location_id, location_description, latitude, longitude FROM sensor_report),
v AS (
  SELECT 'sensorreadings' AS table_name, 'reading_id' AS column_name, 'not_null' AS kind,
         count(*) FILTER (WHERE reading_id IS NULL) AS violations FROM fact
  UNION ALL SELECT 'sensorreadings', 'timestamp', 'not_null', count(*) FILTER (WHERE "timestamp" IS NULL) FROM fact
  UNION ALL SELECT 'sensorreadings', 'sensor_number', 'not_null', count(*) FILTER (WHERE sensor_number IS NULL) FROM fact
  UNION ALL SELECT 'sensorreadings', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM fact
  UNION ALL SELECT 'sensorreadings', 'reading_id', 'primary_key', count(*) FROM
    (SELECT reading_id FROM fact WHERE reading_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'sensors', 'sensor_number', 'not_null', count(*) FILTER (WHERE sensor_number IS NULL) FROM sensor_report
  UNION ALL SELECT 'sensors', 'sensor_number', 'primary_key', count(*) FROM
    (SELECT sensor_number FROM sensor_report WHERE sensor_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'customers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM crm_customers
  UNION ALL SELECT 'customers', 'customer_id', 'primary_key', count(*) FROM
    (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'locations', 'location_id', 'not_null', count(*) FILTER (WHERE location_id IS NULL) FROM loc
  UNION ALL SELECT 'locations', 'location_id', 'primary_key', count(*) FROM
    (SELECT location_id FROM loc WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
SELECT table_name, column_name, kind, violations FROM v WHERE violations > 0"""


def sensor_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sensors renamed or moved between the first and the later report edition."""
    return DM.report_changes(sensor_report(spark, root), FIRST_EDITION, LATER_EDITION)


SENSOR_REPORT_CHANGES_SQL = f"""WITH o AS (SELECT DISTINCT sensor_number, sensor_name, location_id FROM sensor_report
           WHERE report_date = DATE '{FIRST_EDITION}'),
n AS (SELECT DISTINCT sensor_number, sensor_name, location_id FROM sensor_report
      WHERE report_date = DATE '{LATER_EDITION}')
SELECT o.sensor_number, o.sensor_name AS old_name, n.sensor_name AS new_name,
       o.location_id AS old_location_id, n.location_id AS new_location_id,
       o.sensor_name IS DISTINCT FROM n.sensor_name AS name_changed,
       o.location_id IS DISTINCT FROM n.location_id AS location_changed
FROM o JOIN n ON o.sensor_number = n.sensor_number
WHERE o.sensor_name IS DISTINCT FROM n.sensor_name OR o.location_id IS DISTINCT FROM n.location_id"""


def sensor_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge each report edition in date order into a history table, closing superseded versions.

    The list of edition dates is a handful of values; each merge rewrites the
    history table as a new snapshot folder and the next merge reads it back.
    """
    report = sensor_report(spark, root)
    work = new_work_dir(spark, "sensor_history")
    editions = [r[0] for r in report.select("report_date").distinct().orderBy("report_date").collect()]
    history = DM.empty_history(spark)
    for i, edition in enumerate(editions):
        lines = report.where(F.col("report_date") == F.lit(edition))
        merged = DM.merge_sensor_edition(history, lines, edition)
        path = f"{work}/v{i}"
        merged.write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
    return history.select("sensor_number", "sensor_name", "customer_id", "location_id", "valid_from",
                          "valid_to", "is_current")


SENSOR_DIMENSION_HISTORY_SQL = """WITH l AS (
  SELECT sensor_number, report_date, row_number() OVER (PARTITION BY sensor_number ORDER BY report_date) AS k
  FROM (SELECT DISTINCT sensor_number, report_date FROM sensor_report)),
c AS (SELECT DISTINCT s.sensor_number, s.sensor_name, s.customer_id, s.location_id, s.report_date, l.k
      FROM sensor_report s JOIN l ON s.sensor_number = l.sensor_number AND s.report_date = l.report_date),
r AS (SELECT *, k - row_number() OVER (PARTITION BY sensor_number, sensor_name, customer_id, location_id
                                       ORDER BY k) AS run FROM c),
v AS (SELECT sensor_number, sensor_name, customer_id, location_id, min(report_date) AS valid_from,
             max(k) AS last_k FROM r GROUP BY sensor_number, sensor_name, customer_id, location_id, run)
SELECT v.sensor_number, v.sensor_name, v.customer_id, v.location_id, v.valid_from, l.report_date AS valid_to,
       l.report_date IS NULL AS is_current
FROM v LEFT JOIN l ON v.sensor_number = l.sensor_number AND l.k = v.last_k + 1"""


def customer_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the CRM snapshot into an empty customer dimension twice; ambiguous ids are quarantined."""
    crm = crm_customers(spark, root)
    work = new_work_dir(spark, "customer_upsert")
    dim = spark.createDataFrame([], "customer_id string, company string, city string, state string")
    for i in range(2):
        dim, quarantine = DM.upsert_customers(dim, crm)
        dim.write.mode("overwrite").parquet(f"{work}/dimension/v{i}")
        quarantine.write.mode("overwrite").parquet(f"{work}/quarantine/v{i}")
        dim = spark.read.parquet(f"{work}/dimension/v{i}")
    return dim


CUSTOMER_DIMENSION_UPSERT_SQL = """SELECT customer_id, company, city, state FROM crm_customers
WHERE customer_id IN (SELECT customer_id FROM crm_customers GROUP BY 1 HAVING count(*) = 1)"""


LOAD_BY_SENSOR = """SELECT sensor_number, sum(staged) AS staged_lines, sum(listed) AS report_lines, sum(loaded) AS fact_rows
FROM (SELECT sensor_number, count(*) AS staged, 0L AS listed, 0L AS loaded FROM {db}.staging_events GROUP BY sensor_number
      UNION ALL SELECT sensor_number, 0L, count(*), 0L FROM {db}.staging_sensors GROUP BY sensor_number
      UNION ALL SELECT sensor_number, 0L, 0L, count(*) FROM {db}.sensorreadings GROUP BY sensor_number)
WHERE sensor_number IS NOT NULL GROUP BY sensor_number"""


def warehouse_load_by_sensor(spark: SparkSession, root: str, database: str = "warehouse") -> DataFrame:
    """Each sensor's lines in the staging tables and rows in the fact, by SQL over the tables that a load registers.

    Fewer fact rows than staged lines: readings found no report line or customer,
    or had no time. More: repeated report lines or customer files multiply them.
    """
    register_star_tables(spark, run_full_load(spark, root).warehouse_dir, database)
    return spark.sql(LOAD_BY_SENSOR.format(db=database))


WAREHOUSE_LOAD_BY_SENSOR_SQL = f"""WITH {FACT_CTE},
s AS (SELECT sensor_number FROM landed_readings UNION SELECT sensor_number FROM sensor_report)
SELECT sensor_number, (SELECT count(*) FROM landed_readings r WHERE r.sensor_number = s.sensor_number) AS staged_lines,
       (SELECT count(*) FROM sensor_report r WHERE r.sensor_number = s.sensor_number) AS report_lines,
       (SELECT count(*) FROM fact WHERE fact.sensor_number = s.sensor_number) AS fact_rows
FROM s WHERE sensor_number IS NOT NULL"""


def star_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the staging and star tables after a one-batch load, with NOT NULL-quarantined rows.

    The counts are gathered by one aggregation over all written tables.
    """
    res = run_full_load(spark, root)
    wh = res.warehouse_dir
    frames = [spark.read.parquet(W.table_dir(wh, n)).select(F.lit(n).alias("table_name"))
              for n in ("staging_events", "staging_sensors", "staging_customers")]
    frames += [W.read_star_table(spark, wh, n).select(F.lit(n).alias("table_name")) for n in W.TABLE_SCHEMAS]
    frames.append(W.read_star_table(spark, wh, "quarantine_sensorreadings", W.SENSORREADINGS)
                  .select(F.lit("quarantine_sensorreadings").alias("table_name")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


STAR_TABLE_ROW_COUNTS_SQL = f"""WITH {FACT_CTE},
q AS (SELECT r.reading_id FROM landed_readings r JOIN sensor_report s ON r.sensor_number = s.sensor_number
      JOIN crm_customers c ON s.customer_id = c.customer_id WHERE r."timestamp" IS NULL)
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM landed_readings
UNION ALL SELECT 'staging_sensors', count(*) FROM sensor_report
UNION ALL SELECT 'staging_customers', count(*) FROM crm_customers
UNION ALL SELECT 'sensorreadings', count(*) FROM fact
UNION ALL SELECT 'sensors', count(*) FROM sensor_report
UNION ALL SELECT 'customers', count(*) FROM crm_customers
UNION ALL SELECT 'time', count(DISTINCT "timestamp") FROM fact
UNION ALL SELECT 'locations', count(*) FROM (SELECT DISTINCT location_id, location_description, latitude,
                                             longitude FROM sensor_report WHERE location_id IS NOT NULL)
UNION ALL SELECT 'quarantine_sensorreadings', count(*) FROM q"""
