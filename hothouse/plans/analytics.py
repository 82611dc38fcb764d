"""Analyst reports over the loaded fact and the daily averages.

Each report function takes a session and the folder holding the input tables
and returns the report as a DataFrame.  ``*_SQL`` constants state the same
result in SQL over the input tables (see ``reference_sql``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.operators import metrics as M
from hothouse.operators.readings import daily_averages
from hothouse.operators.star import fact_with_epoch, sensor_day_placement as placement_of, sensors_dimension
from hothouse.plans.reference_sql import DAILY_CTE, FACT_CTE, FACT_MEANS, mean
from hothouse.sources.tables import crm_customers, landed_readings, sensor_report


def loaded_fact(spark: SparkSession, root: str, crm_columns: tuple[str, ...] = ()) -> DataFrame:
    """The fact of a one-batch star load (with ``epoch`` seconds) over the input tables."""
    return fact_with_epoch(landed_readings(spark, root), sensor_report(spark, root),
                           crm_customers(spark, root), crm_columns)


def loaded_hours(spark: SparkSession, root: str, crm_columns: tuple[str, ...] = ()) -> DataFrame:
    """Hourly totals of the same fact, for reports that need no single readings."""
    return M.fact_hours(landed_readings(spark, root), sensor_report(spark, root), crm_customers(spark, root), crm_columns)


def metrics_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Reading count, mean measures and first and last reading per sensor over the loaded fact."""
    return M.metrics_by_device(loaded_hours(spark, root))


METRICS_BY_DEVICE_SQL = f"""WITH {FACT_CTE}
SELECT sensor_number, count(*) AS reading_count, {FACT_MEANS},
       min("timestamp") AS first_reading, max("timestamp") AS last_reading
FROM fact GROUP BY sensor_number"""


def metrics_by_customer_location(spark: SparkSession, root: str) -> DataFrame:
    """Sensor count, reading count and mean measures per (customer, location) over the loaded fact."""
    return M.metrics_by_customer_location(loaded_hours(spark, root))


METRICS_BY_CUSTOMER_LOCATION_SQL = f"""WITH {FACT_CTE}
SELECT customer_id, location_id, count(DISTINCT sensor_number) AS sensor_count,
       count(*) AS reading_count, {FACT_MEANS}
FROM fact GROUP BY customer_id, location_id"""


def metrics_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Reading count, sensor count and mean measures per UTC hour over the loaded fact."""
    return M.metrics_by_period(loaded_hours(spark, root))


METRICS_BY_PERIOD_SQL = f"""WITH {FACT_CTE}
SELECT date_trunc('hour', "timestamp") AS period_start, count(*) AS reading_count,
       count(DISTINCT sensor_number) AS sensor_count, {FACT_MEANS}
FROM fact GROUP BY 1"""


def daily_averages_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Sensors, readings and mean measures per customer and UTC day over the loaded fact."""
    return M.daily_metrics(loaded_hours(spark, root), "customer_id")


DAILY_AVERAGES_BY_CUSTOMER_SQL = f"""WITH {FACT_CTE}
SELECT customer_id, CAST("timestamp" AS DATE) AS reading_date,
       count(DISTINCT sensor_number) AS sensor_count, count(*) AS reading_count, {FACT_MEANS}
FROM fact GROUP BY 1, 2"""


def daily_averages_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Sensors, readings and mean measures per greenhouse location and UTC day over the loaded fact."""
    return M.daily_metrics(loaded_hours(spark, root), "location_id")


DAILY_AVERAGES_BY_LOCATION_SQL = f"""WITH {FACT_CTE}
SELECT location_id, CAST("timestamp" AS DATE) AS reading_date,
       count(DISTINCT sensor_number) AS sensor_count, count(*) AS reading_count, {FACT_MEANS}
FROM fact GROUP BY 1, 2"""


def hourly_profile_by_location(spark: SparkSession, root: str) -> DataFrame:
    """A typical day per location: readings and mean measures by UTC hour of day."""
    return M.hourly_profile(loaded_hours(spark, root), "location_id")


HOURLY_PROFILE_BY_LOCATION_SQL = f"""WITH {FACT_CTE}
SELECT location_id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       count(*) AS reading_count, {FACT_MEANS}
FROM fact GROUP BY 1, 2"""


def weekday_profile_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Readings and mean measures per customer and weekday (Sunday = 0)."""
    return M.weekday_profile(loaded_hours(spark, root), "customer_id")


WEEKDAY_PROFILE_BY_CUSTOMER_SQL = f"""WITH {FACT_CTE}
SELECT customer_id, CAST(dayofweek("timestamp") AS INTEGER) AS weekday,
       count(*) AS reading_count, {FACT_MEANS}
FROM fact GROUP BY 1, 2"""


def monthly_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings, customers and mean temperature per normalised customer state and month."""
    return M.monthly_state_summary(loaded_hours(spark, root, ("state",)))


MONTHLY_STATE_SUMMARY_SQL = f"""WITH {FACT_CTE}
SELECT upper(trim(crm_state)) AS state, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month, count(*) AS reading_count,
       count(DISTINCT customer_id) AS customer_count, {mean('ambient_temperature')} AS avg_temp
FROM fact GROUP BY 1, 2, 3"""


def sensor_day_placement(spark: SparkSession, root: str) -> DataFrame:
    """Where each sensor stood on each UTC day, from the loaded fact."""
    return placement_of(loaded_fact(spark, root))


SENSOR_DAY_PLACEMENT_SQL = f"""WITH {FACT_CTE}
SELECT DISTINCT sensor_number, CAST("timestamp" AS DATE) AS reading_date, location_id FROM fact"""


def customer_readings_range(spark: SparkSession, root: str, sensor: int = 7,
                            first_day: str = "2025-05-10", last_day: str = "2025-05-12") -> DataFrame:
    """One customer's fact rows over a date range: the customers on ``sensor``'s report lines.

    The date filter is on the epoch seconds, so it prunes row groups of the
    readings scan; the customer list is a small semi-join side.
    """
    report = sensor_report(spark, root)
    fact = loaded_fact(spark, root)
    lo = _epoch_of(first_day)
    hi = _epoch_of(last_day) + 86400
    customers = report.where(F.col("sensor_number") == sensor).select("customer_id").distinct()
    rows = fact.where((F.col("epoch") >= lo) & (F.col("epoch") < hi))
    return rows.join(customers, "customer_id", "left_semi").select(
        "reading_id", "timestamp", "sensor_number", "customer_id", "location_id",
        "ambient_temperature", "humidity", "light_level")


def _epoch_of(day: str) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp())


CUSTOMER_READINGS_RANGE_SQL = f"""WITH {FACT_CTE}
SELECT reading_id, "timestamp", sensor_number, customer_id, location_id,
       ambient_temperature, humidity, light_level
FROM fact
WHERE customer_id IN (SELECT customer_id FROM sensor_report WHERE sensor_number = 7)
  AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-05-10' AND DATE '2025-05-12'"""


def daily_averages_with_sensor_details(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-sensor averages joined to the insert-only sensor dimension."""
    daily = daily_averages(landed_readings(spark, root)).where(F.col("sensor_number").isNotNull())
    dim = sensors_dimension(sensor_report(spark, root))
    return daily.join(dim, "sensor_number", "inner").select(
        "sensor_number", "reading_date", "avg_temp", "avg_humidity", "avg_light_level",
        "sensor_name", "description", "sku", "customer_id")


DAILY_AVERAGES_WITH_SENSOR_DETAILS_SQL = f"""WITH {DAILY_CTE},
dim AS (SELECT * FROM sensor_report s
        WHERE report_date = (SELECT min(report_date) FROM sensor_report t
                             WHERE t.sensor_number = s.sensor_number))
SELECT d.sensor_number, d.reading_date, d.avg_temp, d.avg_humidity, d.avg_light_level,
       s.sensor_name, s.description, s.sku, s.customer_id
FROM daily d JOIN dim s ON d.sensor_number = s.sensor_number"""


def daily_averages_with_placement(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-sensor averages with the sensor's name, owner and where it stood that day.

    Placement comes from the loaded fact's distinct (sensor, day, location), so
    a sensor moved during a day yields one row per location; the customer's
    company comes from the CRM.  Daily rows whose sensor has no dimension line
    are absent; days without fact rows keep a NULL location.
    """
    readings, report, crm = landed_readings(spark, root), sensor_report(spark, root), crm_customers(spark, root)
    daily = daily_averages(readings).where(F.col("sensor_number").isNotNull())
    dim = sensors_dimension(report).select("sensor_number", "sensor_name", "customer_id")
    placement = placement_of(fact_with_epoch(readings, report, crm))
    company = crm.groupBy("customer_id").agg(F.min("company").alias("company"))
    return (daily.join(dim, "sensor_number", "inner")
            .join(placement, ["sensor_number", "reading_date"], "left")
            .join(company, "customer_id", "left")
            .select("sensor_number", "reading_date", "avg_temp", "avg_humidity", "avg_light_level",
                    "sensor_name", "customer_id", "company", "location_id"))


DAILY_AVERAGES_WITH_PLACEMENT_SQL = f"""WITH {DAILY_CTE}, {FACT_CTE},
dim AS (SELECT sensor_number, sensor_name, customer_id FROM sensor_report s
        WHERE report_date = (SELECT min(report_date) FROM sensor_report t WHERE t.sensor_number = s.sensor_number)),
pl AS (SELECT DISTINCT sensor_number, CAST("timestamp" AS DATE) AS reading_date, location_id FROM fact),
co AS (SELECT customer_id, min(company) AS company FROM crm_customers GROUP BY 1)
SELECT d.sensor_number, d.reading_date, d.avg_temp, d.avg_humidity, d.avg_light_level, s.sensor_name,
       s.customer_id, co.company, pl.location_id
FROM daily d JOIN dim s ON d.sensor_number = s.sensor_number
LEFT JOIN pl ON d.sensor_number = pl.sensor_number AND d.reading_date = pl.reading_date
LEFT JOIN co ON s.customer_id = co.customer_id"""
