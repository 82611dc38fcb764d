"""Streaming jobs: results equal one batch pass whatever the split into files, also across restarts."""

import os
import shutil
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck_over
from hothouse.operators import feed as FD
from hothouse.operators import sensor_stats as S
from hothouse.plans import sensor_reports, stream_reports
from hothouse.schemas import LANDED_READINGS
from hothouse.sources.streams import feed_stream, landed_json_stream, landed_table_stream, load_readings_json
from hothouse.sources.tables import feed_messages, landed_readings
from hothouse.streaming import feed_jobs as FJ
from hothouse.streaming import landed_jobs as LJ
from hothouse.streaming.common import run_to_end


@pytest.fixture()
def work():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def _split_by_day(spark, df, time_col, out):
    """Write a table as one Parquet folder per UTC day of ``time_col`` (files to stream in)."""
    (df.withColumn("_d", F.date_format(time_col, "yyyyMMdd")).repartition(1, "_d")
     .write.partitionBy("_d").parquet(out))
    return sorted(os.listdir(out))


def _feed_in(folder_from, folder_to, names):
    os.makedirs(folder_to, exist_ok=True)
    for n in names:
        if n.startswith("_d="):
            for f in os.listdir(f"{folder_from}/{n}"):
                if f.endswith(".parquet"):
                    shutil.copy(f"{folder_from}/{n}/{f}", f"{folder_to}/{n[3:]}-{f}")


def test_hourly_averages_and_sessions_survive_split_and_restart(spark, work):
    root = data_dir("sf0.001")
    days = _split_by_day(spark, landed_readings(spark, root), "written_at", f"{work}/days")
    src = f"{work}/src"
    half = len(days) // 2
    for part in (days[:half], days[half:]):
        _feed_in(f"{work}/days", src, part)
        lines = landed_table_stream(spark, src, max_files=3)
        run_to_end(LJ.hourly_sensor_averages(lines, f"{work}/hourly", f"{work}/ck_hourly"))
        lines = landed_table_stream(spark, src, max_files=5)
        run_to_end(LJ.sensor_second_counts(lines, f"{work}/seconds", f"{work}/ck_seconds"))
    con = duck_over(root)
    assert_same(LJ.hourly_sensor_result(spark, f"{work}/hourly"), con,
                stream_reports.STREAMING_HOURLY_SENSOR_AVERAGES_SQL)
    assert_same(LJ.sessions_result(spark, f"{work}/seconds"), con, sensor_reports.SENSOR_SESSIONS_SQL)


def test_rejects_per_hour_across_restarts(spark, work):
    root = data_dir("sf0.001")
    days = _split_by_day(spark, feed_messages(spark, root), "received_at", f"{work}/days")
    src = f"{work}/src"
    for part in (days[:3], days[3:]):
        _feed_in(f"{work}/days", src, part)
        run_to_end(FJ.rejects_per_hour(feed_stream(spark, src, max_files=4), f"{work}/out", f"{work}/ck"))
    assert_same(spark.read.parquet(f"{work}/out"), duck_over(root), stream_reports.STREAMING_REJECTS_PER_HOUR_SQL)


def test_dedup_chains_within_ten_minutes_across_batches(spark, work):
    t0 = datetime(2025, 5, 1, 12, 0, 0)
    # Made-up deliveries: the same payload at +0 s, +500 s, +1000 s, +1700 s, and another payload.
    rows = [(1, t0, "A"), (2, t0 + timedelta(seconds=500), "A"), (3, t0 + timedelta(seconds=510), "B"),
            (4, t0 + timedelta(seconds=1000), "A"), (5, t0 + timedelta(seconds=1700), "A"),
            (6, t0 + timedelta(seconds=2300), "A"), (7, t0 + timedelta(seconds=2301), "B")]
    src = f"{work}/src"
    for i, chunk in enumerate((rows[:2], rows[2:4], rows[4:])):
        df = spark.createDataFrame([(s, "greenhouse-telemetry", "message", t, p) for s, t, p in chunk],
                                   "msg_seq long, channel string, event_kind string, received_at timestamp, "
                                   "payload string")
        df.coalesce(1).write.parquet(f"{work}/part{i}")
        _feed_in(work, src, [])
        for f in os.listdir(f"{work}/part{i}"):
            if f.endswith(".parquet"):
                os.makedirs(src, exist_ok=True)
                shutil.copy(f"{work}/part{i}/{f}", f"{src}/{i}-{f}")
        run_to_end(FJ.dedup_redeliveries(feed_stream(spark, src), f"{work}/out", f"{work}/ck"))
    kept = sorted(r["msg_seq"] for r in FJ.read_deduplicated(spark, f"{work}/out").collect())
    # 2 and 4 follow a delivery <= 600 s earlier; 5 is 700 s after 4; 6 is 600 s after 5; 7 is 1791 s after 3
    assert kept == [1, 3, 5, 7]


def test_json_landing_round_trip(spark, work):
    """Enriched lines landed as JSON text read back as reading lines with their measures as text."""
    root = data_dir("sf0.001")
    run_to_end(FJ.enrich_to_hourly_files(feed_stream(spark, root, glob="feed_messages.parquet"),
                                         f"{work}/landing", f"{work}/lines", f"{work}/quarantine", f"{work}/ck"))
    landed = load_readings_json(spark, f"{work}/landing")
    lines = spark.read.parquet(f"{work}/lines")
    assert landed.count() == lines.count() > 0
    got = landed.select("reading_id", "sensor_number").exceptAll(lines.select("reading_id", "sensor_number"))
    assert got.count() == 0
    streamed = landed_json_stream(spark, f"{work}/landing")
    q = streamed.writeStream.format("memory").queryName("landed_back").option(
        "checkpointLocation", f"{work}/ck2").trigger(availableNow=True).start()
    run_to_end(q)
    assert spark.table("landed_back").count() == lines.count()
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    considered = feed_messages(spark, root).where("channel = 'greenhouse-telemetry' AND event_kind = 'message'")
    assert quarantined + lines.count() == considered.count()


def test_enrichment_keeps_no_parsed_messages_in_memory(spark, work, monkeypatch):
    root, cached = data_dir("sf0.001"), []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df.columns) or df)
    run_to_end(FJ.enrich_to_hourly_files(feed_stream(spark, root, glob="feed_messages.parquet"),
                                         f"{work}/landing", f"{work}/lines", f"{work}/quarantine", f"{work}/ck"))
    kept, rejected = spark.read.parquet(f"{work}/lines").count(), spark.read.parquet(f"{work}/quarantine").count()
    assert not cached and kept + rejected == FD.sensor_messages(feed_messages(spark, root)).count()


def test_sessions_ignore_arrival_order(spark):
    # Made-up event seconds of one sensor, given in shuffled order, with a repeated line.
    ts = [100, 1000, 2799, 4599, 4600, 90000, 90000, 91799, 200000]
    rows = [(7, t) for t in reversed(ts)]
    df = spark.createDataFrame(rows, "sensor_number long, timestamp long")
    got = sorted((r["session_start"], r["session_end"], r["line_count"]) for r in S.sessions(df).collect())
    epoch = datetime(1970, 1, 1)
    # 2799 -> 4599 is exactly 1800 s: a new session starts
    want = [(epoch + timedelta(seconds=100), epoch + timedelta(seconds=2799 + 1800), 3),
            (epoch + timedelta(seconds=4599), epoch + timedelta(seconds=4600 + 1800), 2),
            (epoch + timedelta(seconds=90000), epoch + timedelta(seconds=91799 + 1800), 3),
            (epoch + timedelta(seconds=200000), epoch + timedelta(seconds=201800), 1)]
    assert got == want


def test_hourly_averages_skip_a_file_listed_again(spark, work):
    root = data_dir("sf0.001")
    days = _split_by_day(spark, landed_readings(spark, root), "written_at", f"{work}/days")
    src = f"{work}/src"
    _feed_in(f"{work}/days", src, days)
    run_to_end(LJ.hourly_sensor_averages(landed_table_stream(spark, src), f"{work}/hourly", f"{work}/ck"))
    # the same files dropped in again under new names are skipped
    os.makedirs(f"{work}/again")
    _feed_in(f"{work}/days", f"{work}/again", days[:2])
    for f in os.listdir(f"{work}/again"):
        shutil.copy(f"{work}/again/{f}", f"{src}/again-{f}")
    run_to_end(LJ.hourly_sensor_averages(landed_table_stream(spark, src), f"{work}/hourly", f"{work}/ck"))
    assert_same(LJ.hourly_sensor_result(spark, f"{work}/hourly"), duck_over(root),
                stream_reports.STREAMING_HOURLY_SENSOR_AVERAGES_SQL)


def test_sliding_windows_keep_each_line_once(spark, work):
    # Made-up lines at 0:05, 0:10 and 0:50 of one sensor, which stands at two locations.
    day = 1746057600
    rows = [("r", 1, day + 60 * m, str(t), None, None, "f", None) for m, t in ((5, 10), (10, 20), (50, 60))]
    spark.createDataFrame(rows, LANDED_READINGS).write.parquet(f"{work}/in")
    places = spark.createDataFrame([(1, 8), (1, 9)], "sensor_number bigint, location_id bigint")
    run_to_end(LJ.sliding_location_temperature(landed_table_stream(spark, f"{work}/in"), places, f"{work}/p", f"{work}/c"))
    assert spark.read.parquet(f"{work}/p/batch_id=0").count() == 4  # two slices for each location, not a row for each window
    result = LJ.sliding_location_result(spark, f"{work}/p")
    start = datetime(2025, 5, 1)
    means = {-45: (2, 15.0), -30: (2, 15.0), -15: (2, 15.0), 0: (3, 30.0), 15: (1, 60.0), 30: (1, 60.0), 45: (1, 60.0)}
    assert {(r.location_id, r.window_start): (r.line_count, r.avg_temp) for r in result.collect()} == {
        (place, start + timedelta(minutes=m)): v for place in (8, 9) for m, v in means.items()}
    assert result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_bus_publish_counts_delivered_records(spark, work):
    root = data_dir("sf0.001")
    q = run_to_end(FJ.publish_to_bus(feed_stream(spark, root, glob="feed_messages.parquet"), f"{work}/ck",
                                     bus_dir=f"{work}/bus"))
    written = spark.read.parquet(f"{work}/bus").count()
    assert written > 0 and FJ.delivered_records(q) == written


def test_watermark_job_ignores_readings_from_the_future(spark, work):
    # Made-up lines: two hours of readings, then one line stamped in 2038 by a broken clock,
    # then a line one hour late that the watermark still accepts.
    t0 = 1746057600  # 2025-05-01 00:00:00 UTC
    written = datetime(2025, 5, 1, 3, 0, 0)
    batches = [[("a", 7, t0 + 60, "20.00", None, None, "f1", written),
                ("b", 7, t0 + 3660, "22.00", None, None, "f1", written),
                ("c", 7, 2147569270, "99.00", None, None, "f1", written)],
               [("d", 7, t0 + 3700, "24.00", None, None, "f2", written + timedelta(minutes=5))],
               [("e", 7, t0 + 4 * 3600, "30.00", None, None, "f3", datetime(2025, 5, 1, 8))]]
    src = f"{work}/src"
    os.makedirs(src)
    from hothouse.schemas import LANDED_READINGS
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LANDED_READINGS).coalesce(1).write.parquet(f"{work}/b{i}")
        for f in os.listdir(f"{work}/b{i}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{work}/b{i}/{f}", f"{src}/{i}-{f}")
        run_to_end(LJ.hourly_averages_with_watermark(landed_table_stream(spark, src), f"{work}/out", f"{work}/ck",
                                                     delay="2 hours"))
    got = {r["window_start"].hour: (r["line_count"], r["avg_temp"]) for r in spark.read.parquet(f"{work}/out").collect()}
    assert got[0] == (1, 20.0)
    assert got[1] == (2, 23.0)  # the late line d still counted
    assert all(v[1] != 99.0 for v in got.values())


def test_landed_json_files_are_read_once_and_archived(spark, work):
    # Made-up landed reading files in hourly folders.
    root = f"{work}/landing"
    for h in range(3):
        folder = f"{root}/2020/03/08/0{h}"
        os.makedirs(folder)
        with open(f"{folder}/probe-feed-1-2020-03-08-0{h}-05-00-x{h}.json", "w") as f:
            f.write("\n".join(f'{{"reading_id":"r{h}{i}","sensor_number":{i},"timestamp":{1583625600 + h * 3600},'
                              f'"ambient_temperature":"2{i}.00"}}' for i in range(4)) + "\n")
    lines = landed_json_stream(spark, root, max_files=1, archive_dir=f"{work}/archive")
    q = (lines.writeStream.format("memory").queryName("archived_lines")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    run_to_end(q)
    got = spark.table("archived_lines")
    assert got.count() == 12 and got.select("file_path").distinct().count() == 3
    archived = [f for _, _, fs in os.walk(f"{work}/archive") for f in fs if f.endswith(".json")]
    assert len(archived) >= 1
