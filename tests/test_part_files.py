"""Tables stored as folders of part files, read one part at a time, give what a single file gives."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from hothouse.plans import stream_reports as R
from hothouse.session import new_work_dir
from hothouse.sources.tables import crm_customers, landed_readings, sensor_report
from hothouse.streaming import feed_jobs as FJ
from hothouse.streaming.common import run_to_end


@pytest.fixture(scope="module")
def parted(spark):
    """The smallest tables, each stored as three part files with the lines of every landed file spread over them."""
    root, source = new_work_dir(spark, "parted"), data_dir("sf0.001")
    for table in ("landed_readings", "feed_messages", "sensor_report", "crm_customers"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query", [
    R.enrich_feed_to_hourly_files, R.publish_enriched_to_bus, R.streaming_rejects_per_hour, R.streaming_feed_dedup,
    R.streaming_hourly_sensor_averages, R.streaming_location_temperature_sliding, R.streaming_sensor_sessions,
    R.ingest_new_files_once, R.incremental_daily_averages, R.incremental_star_load])
def test_part_files_give_the_same_rows(spark, parted, query):
    expected = rows(query(spark, data_dir("sf0.001")))
    assert expected and rows(query(spark, parted)) == expected


def test_redelivery_after_a_batch_without_messages(spark):
    # Made-up feed: a payload, a presence event, and the payload again two minutes after the first.
    work, start = new_work_dir(spark, "dedup"), datetime(2025, 5, 1)
    events = [("message", 0), ("presence", 60), ("message", 120), ("presence", 3000), ("presence", 3001), ("message", 5000)]
    query = None
    for i, (kind, seconds) in enumerate(events):
        spark.createDataFrame([(i, "greenhouse-telemetry", kind, start + timedelta(seconds=seconds), f'{{"k": "{kind}"}}')],
                              "msg_seq long, channel string, event_kind string, received_at timestamp, payload string"
                              ).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        from hothouse.sources.streams import feed_stream
        query = run_to_end(FJ.dedup_redeliveries(feed_stream(spark, f"{work}/feed"), f"{work}/out", f"{work}/checkpoint"))
    assert query is not None
    assert sorted(r.msg_seq for r in FJ.read_deduplicated(spark, f"{work}/out").collect()) == [0, 5]
