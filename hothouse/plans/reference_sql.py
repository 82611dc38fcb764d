"""Building blocks of the reference SQL that states each report's result.

The reference statements are plain SQL over the four input tables registered as
views (landed_readings, feed_messages, sensor_report, crm_customers) in an
embedded DuckDB.  They restate *what* a report returns, independently of the
Spark plan, and the tests compare both.
"""


def num(c: str) -> str:
    """A measure text parsed leniently: a trimmed plain decimal numeral, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({c}) AS DOUBLE) END)")


def mean(c: str) -> str:
    """Exact mean of the non-NULL values of a numeric expression."""
    return f"(CAST(sum(CAST({c} AS DECIMAL(18,4))) AS DOUBLE) / count({c}))"


def ts(c: str) -> str:
    """Epoch seconds as a UTC wall-clock TIMESTAMP."""
    return f"make_timestamp(CAST({c} AS BIGINT) * 1000000)"


def day(c: str) -> str:
    """UTC date of epoch seconds."""
    return f"CAST({ts(c)} AS DATE)"


# The loaded fact: one row per (reading line, report line, CRM row) triple with
# equal sensor_number and customer_id, NULL timestamps excluded.
FACT_CTE = f"""fact AS (
  SELECT r.reading_id, {ts('r."timestamp"')} AS "timestamp", r."timestamp" AS epoch,
         r.sensor_number, s.customer_id, s.location_id, c.state AS crm_state,
         {num('r.ambient_temperature')} AS ambient_temperature,
         {num('r.humidity')} AS humidity,
         {num('r.photosensor')} AS light_level
  FROM landed_readings r
  JOIN sensor_report s ON r.sensor_number = s.sensor_number
  JOIN crm_customers c ON s.customer_id = c.customer_id
  WHERE r."timestamp" IS NOT NULL)"""

FACT_MEANS = (f"{mean('ambient_temperature')} AS avg_temp, {mean('humidity')} AS avg_humidity, "
              f"{mean('light_level')} AS avg_light_level")

# Daily averages per sensor over every landed line.
DAILY_CTE = f"""daily AS (
  SELECT sensor_number, {day('"timestamp"')} AS reading_date,
         {mean(num('ambient_temperature'))} AS avg_temp,
         {mean(num('humidity'))} AS avg_humidity,
         {mean(num('photosensor'))} AS avg_light_level
  FROM landed_readings GROUP BY 1, 2)"""
