"""Reports without reference SQL: approximate estimates against brute force, models on held-out data."""

from datetime import date

import pandas as pd

from conftest import duck_over
from hothouse.plans import quality_reports


def test_approx_active_sensors_within_five_percent(spark, sf001):
    got = {r["reading_date"]: r for r in quality_reports.approx_active_sensors_daily(spark, sf001).collect()}
    exact = duck_over(sf001).execute(
        """SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS d, count(DISTINCT sensor_number),
                  count(*) FROM landed_readings
           WHERE sensor_number IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, n, lines in exact:
        assert abs(got[d]["estimated_sensors"] - n) <= 0.05 * n
        assert got[d]["line_count"] == lines


def test_approx_quantiles_hold_rank_bounds(spark, sf001):
    got = quality_reports.approx_temperature_quantiles_location_day(spark, sf001).toPandas()
    vals = duck_over(sf001).execute(
        """WITH p AS (SELECT DISTINCT sensor_number, location_id FROM sensor_report WHERE location_id IS NOT NULL)
           SELECT p.location_id, CAST(make_timestamp(r."timestamp" * 1000000) AS DATE) AS d,
                  CASE WHEN regexp_full_match(trim(r.ambient_temperature), '[+-]?[0-9]+(\\.[0-9]+)?')
                       THEN CAST(trim(r.ambient_temperature) AS DOUBLE) END AS t
           FROM landed_readings r JOIN p ON r.sensor_number = p.sensor_number
           WHERE r."timestamp" IS NOT NULL""").df().dropna()
    groups = {k: g["t"].to_numpy() for k, g in vals.groupby(["location_id", "d"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        v = groups[(row.location_id, pd.Timestamp(row.reading_date))] if (row.location_id, pd.Timestamp(
            row.reading_date)) in groups else groups[(row.location_id, row.reading_date)]
        n = len(v)
        assert row.value_count == n
        for q, x in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert x in set(v)
            assert (v <= x).sum() / n >= q - 0.01 and (v < x).sum() / n <= q + 0.01


def test_heavy_hitters_bounds(spark, sf001):
    got = {r["sensor_number"]: r["share"] for r in quality_reports.heavy_hitter_sensors(spark, sf001).collect()}
    counts = duck_over(sf001).execute("SELECT sensor_number, count(*) FROM landed_readings "
                                      "WHERE sensor_number IS NOT NULL GROUP BY 1").fetchall()
    total = sum(c for _, c in counts)
    for s, c in counts:
        share = c / total
        if share >= 0.01:
            assert abs(got[s] - share) <= 0.001
        if share < 0.005:
            assert s not in got


def _daily(spark, rows):
    return spark.createDataFrame(rows, "sensor_number long, reading_date date, avg_temp double")
