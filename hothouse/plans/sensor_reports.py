"""Per-sensor reports over landed readings and the daily averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hothouse.operators import sensor_stats as S
from hothouse.operators.readings import daily_averages
from hothouse.plans.reference_sql import DAILY_CTE, day, mean, num
from hothouse.sources.tables import landed_readings, sensor_report

TIMED_TEMPS_CTE = f"""t AS (
  SELECT sensor_number, "timestamp" AS ts, {day('"timestamp"')} AS reading_date,
         {num('ambient_temperature')} AS temp, reading_id, file_path
  FROM landed_readings WHERE sensor_number IS NOT NULL AND "timestamp" IS NOT NULL)"""


def sensor_daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum and maximum temperature per sensor, and when the maximum first occurred."""
    return S.daily_extremes(landed_readings(spark, root))


SENSOR_DAILY_EXTREMES_SQL = f"""WITH {TIMED_TEMPS_CTE},
g AS (SELECT sensor_number, reading_date, min(temp) AS min_temp, max(temp) AS max_temp
      FROM t WHERE temp IS NOT NULL GROUP BY 1, 2)
SELECT g.sensor_number, g.reading_date, g.min_temp, g.max_temp, g.max_temp - g.min_temp AS temp_range,
       make_timestamp(min(t.ts) * 1000000) AS max_temp_at
FROM g JOIN t ON g.sensor_number = t.sensor_number AND g.reading_date = t.reading_date
             AND t.temp = g.max_temp
GROUP BY 1, 2, 3, 4, 5"""


def sensor_daily_median_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily median temperature per sensor."""
    return S.daily_median_temperature(landed_readings(spark, root))


SENSOR_DAILY_MEDIAN_TEMPERATURE_SQL = f"""WITH {TIMED_TEMPS_CTE}
SELECT sensor_number, reading_date, count(temp) AS value_count, median(temp) AS median_temp
FROM t WHERE temp IS NOT NULL GROUP BY 1, 2"""


def sensor_anomaly_readings(spark: SparkSession, root: str) -> DataFrame:
    """Lines more than four population deviations from their sensor's daily mean temperature."""
    return S.anomaly_readings(landed_readings(spark, root))


SENSOR_ANOMALY_READINGS_SQL = f"""WITH {TIMED_TEMPS_CTE},
s AS (SELECT sensor_number, reading_date, count(temp) AS n, {mean('temp')} AS day_mean,
             stddev_pop(temp) AS day_std
      FROM t WHERE temp IS NOT NULL GROUP BY 1, 2)
SELECT t.sensor_number, t.ts AS "timestamp", t.reading_id, t.file_path, t.temp, s.day_mean, s.day_std,
       (t.temp - s.day_mean) / s.day_std AS z
FROM t JOIN s ON t.sensor_number = s.sensor_number AND t.reading_date = s.reading_date
WHERE t.temp IS NOT NULL AND s.n >= 10 AND s.day_std > 0 AND abs(t.temp - s.day_mean) > 4 * s.day_std"""


def sensor_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours with data, lines and distinct seconds per sensor and UTC day."""
    return S.coverage(landed_readings(spark, root))


SENSOR_DAILY_COVERAGE_SQL = f"""WITH {TIMED_TEMPS_CTE}
SELECT sensor_number, reading_date, CAST(count(DISTINCT hour(make_timestamp(ts * 1000000))) AS INTEGER)
       AS hours_with_data, count(*) AS line_count, count(DISTINCT ts) AS distinct_seconds
FROM t GROUP BY 1, 2"""


def sensor_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: lines, first and last reading, active days."""
    return S.lifecycle(landed_readings(spark, root))


SENSOR_LIFECYCLE_SQL = f"""SELECT sensor_number, count(*) AS line_count,
       make_timestamp(min("timestamp") * 1000000) AS first_seen,
       make_timestamp(max("timestamp") * 1000000) AS last_seen,
       count(DISTINCT {day('"timestamp"')}) AS active_days
FROM landed_readings WHERE sensor_number IS NOT NULL GROUP BY 1"""


def rolling_24h_sensor_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean temperature per sensor at each second it reported."""
    return S.rolling_temperature(landed_readings(spark, root))


ROLLING_24H_SENSOR_AVERAGES_SQL = f"""WITH {TIMED_TEMPS_CTE},
s AS (SELECT sensor_number, ts, sum(CAST(temp AS DECIMAL(18,4))) AS temp_sum, count(temp) AS temp_n
      FROM t GROUP BY 1, 2),
w AS (SELECT sensor_number, ts,
             sum(temp_n) OVER win AS window_count, sum(temp_sum) OVER win AS window_sum
      FROM s WINDOW win AS (PARTITION BY sensor_number ORDER BY ts
                            RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW))
SELECT sensor_number, ts AS "timestamp", CAST(window_count AS BIGINT) AS window_count,
       CASE WHEN window_count > 0 THEN CAST(window_sum AS DOUBLE) / window_count END AS rolling_avg_temp
FROM w"""


def sensor_reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than an hour between consecutive readings of a sensor."""
    return S.reading_gaps(landed_readings(spark, root))


SENSOR_READING_GAPS_SQL = f"""WITH {TIMED_TEMPS_CTE},
s AS (SELECT DISTINCT sensor_number, ts FROM t),
p AS (SELECT sensor_number, ts, lag(ts) OVER (PARTITION BY sensor_number ORDER BY ts) AS prev FROM s)
SELECT sensor_number, prev AS gap_start, ts AS gap_end, ts - prev AS gap_seconds
FROM p WHERE prev IS NOT NULL AND ts - prev > 3600"""


def sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of continuous reporting per sensor (batch form of the streaming job)."""
    return S.sessions(landed_readings(spark, root))


SENSOR_SESSIONS_SQL = f"""WITH {TIMED_TEMPS_CTE},
s AS (SELECT sensor_number, ts, count(*) AS lines FROM t GROUP BY 1, 2),
p AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 1800 THEN 1 ELSE 0 END AS brk
      FROM s WINDOW w AS (PARTITION BY sensor_number ORDER BY ts)),
q AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_number ORDER BY ts) AS sid FROM p)
SELECT sensor_number, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 1800) * 1000000) AS session_end, sum(lines) AS line_count
FROM q GROUP BY sensor_number, sid"""


def top_hot_sensors_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five sensors with the highest daily mean temperature on each day."""
    return S.top_by_day(daily_averages(landed_readings(spark, root)))


TOP_HOT_SENSORS_DAILY_SQL = f"""WITH {DAILY_CTE},
r AS (SELECT reading_date, sensor_number, avg_temp,
             row_number() OVER (PARTITION BY reading_date ORDER BY avg_temp DESC, sensor_number) AS rank
      FROM daily WHERE sensor_number IS NOT NULL AND reading_date IS NOT NULL AND avg_temp IS NOT NULL)
SELECT reading_date, CAST(rank AS INTEGER) AS rank, sensor_number, avg_temp FROM r WHERE rank <= 5"""


def sensor_peer_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's daily mean temperature against the median of its location's sensors."""
    daily = daily_averages(landed_readings(spark, root))
    return S.peer_deviation(daily, S.sensor_placements(sensor_report(spark, root)))


SENSOR_PEER_DEVIATION_SQL = f"""WITH {DAILY_CTE},
pl AS (SELECT DISTINCT sensor_number, location_id FROM sensor_report WHERE location_id IS NOT NULL),
m AS (SELECT pl.location_id, d.sensor_number, d.reading_date, d.avg_temp
      FROM daily d JOIN pl ON d.sensor_number = pl.sensor_number
      WHERE d.sensor_number IS NOT NULL AND d.avg_temp IS NOT NULL),
med AS (SELECT location_id, reading_date, median(avg_temp) AS location_median
        FROM m GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT m.location_id, m.sensor_number, m.reading_date, m.avg_temp, med.location_median,
       m.avg_temp - med.location_median AS deviation
FROM m JOIN med ON m.location_id = med.location_id AND m.reading_date IS NOT DISTINCT FROM med.reading_date"""


def sensor_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares drift of each sensor's daily mean temperature, per day."""
    return S.temperature_trend(daily_averages(landed_readings(spark, root)))


SENSOR_TEMPERATURE_TREND_SQL = f"""WITH {DAILY_CTE},
d AS (SELECT sensor_number, avg_temp AS y, CAST(reading_date - DATE '2025-05-01' AS DOUBLE) AS x
      FROM daily WHERE sensor_number IS NOT NULL AND avg_temp IS NOT NULL AND reading_date IS NOT NULL)
SELECT sensor_number, count(*) AS day_count, regr_slope(y, x) AS slope_per_day,
       regr_intercept(y, x) AS intercept
FROM d GROUP BY 1 HAVING count(*) >= 7"""
