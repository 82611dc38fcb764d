"""Stored summaries against exact answers, in two ways of arrival and after a batch that runs again."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hothouse.functions.measures import parse_measure
from hothouse.plans import summaries as S
from hothouse.schemas import LANDED_READINGS
from hothouse.sources.tables import landed_readings


def period_starts(seconds):
    day = (datetime(1970, 1, 1) + timedelta(seconds=seconds)).date()
    return ("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))


def exact(lines):
    """Sorted temperatures by sensor and period; lines and sensors by period."""
    rows = lines.select("sensor_number", "timestamp", F.unix_seconds("written_at").alias("written"),
                        parse_measure("ambient_temperature").alias("t")).collect()
    temperatures, counts, sensors = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        if r.sensor_number is None or not r.timestamp or r.timestamp > r.written + 3600:
            continue
        for period in period_starts(r.timestamp):
            counts[period] += 1
            sensors[period].add(r.sensor_number)
            if r.t is not None:
                temperatures[r.sensor_number, *period].append(r.t)
    return {k: sorted(v) for k, v in temperatures.items()}, counts, sensors


def check(spark, state, lines):
    temperatures, counts, sensors = exact(lines)
    found = S.sensor_percentiles(spark, state).collect()
    assert {(r.sensor_number, r.period_kind, r.period_start) for r in found} == set(temperatures) and len(found) == len(temperatures)
    for r in found:
        own = temperatures[r.sensor_number, r.period_kind, r.period_start]
        n = len(own)
        assert r.value_count == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in own and bisect_right(own, v) / n >= q - 0.01 and bisect_left(own, v) / n <= q + 0.01
    active = S.active_sensors(spark, state).collect()
    assert {(r.period_kind, r.period_start): r.line_count for r in active} == counts
    for r in active:
        now = sensors[r.period_kind, r.period_start]
        last = r.period_start - timedelta(days=1)  # a day of the period before
        before = sensors.get(next(p for p in period_starts((last - datetime(1970, 1, 1).date()).days * 86_400) if p[0] == r.period_kind), set())
        room = 0.05 * len(now | before)
        assert abs(r.active - len(now)) <= 0.05 * len(now)
        assert abs(r.gained - len(now - before)) <= room and abs(r.lost - len(before - now)) <= room


@pytest.mark.parametrize("batches", [1, 3])
def test_periods_come_from_stored_summaries(spark, sf001, tmp_path, batches):
    lines, state = landed_readings(spark, sf001), str(tmp_path)
    part = F.pmod(F.xxhash64("file_path"), F.lit(batches))
    for i in [*range(batches), batches - 1]:  # the last batch runs again
        S.summarise_batch(lines.where(part == i), state, i)
    S.summarise_batch(lines, state, 7)  # known files add nothing
    check(spark, state, lines)


def test_large_groups_stay_within_the_error(spark, tmp_path):
    """Made-up readings: one sensor with 60,000 temperatures in a week, 9,000 sensors on one day of which half stay."""
    written = datetime(2025, 6, 1, tzinfo=timezone.utc)
    monday = 1_746_403_200
    hot = spark.range(60_000).select(F.lit(7).alias("sensor_number"), (F.lit(monday) + F.col("id") % 604_800 * 10 % 604_800).alias("timestamp"),
                                     (F.pmod(F.xxhash64("id"), F.lit(10_000)) / 100).cast("string").alias("ambient_temperature"))
    many = spark.range(9000).select((F.col("id") + 100).alias("sensor_number"), F.lit(monday).alias("timestamp"), F.lit("n/a").alias("ambient_temperature"))
    stay = many.where("sensor_number % 2 = 0").withColumn("timestamp", F.lit(monday + 86_400))
    lines = hot.union(many).union(stay).select(
        F.lit("r").alias("reading_id"), "sensor_number", "timestamp", "ambient_temperature", F.lit(None).cast("string").alias("humidity"),
        F.lit(None).cast("string").alias("photosensor"), F.lit("f").alias("file_path"), F.lit(written).alias("written_at"))
    assert set(lines.columns) == set(LANDED_READINGS.names)
    S.summarise_batch(lines, str(tmp_path), 0)
    check(spark, str(tmp_path), lines)
