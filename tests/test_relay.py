"""The relay from feed to bus: stopped in mid-feed, restarted, and with a write that fails half-way. Messages are made up."""

import json
from datetime import datetime, timezone

import pytest

from hothouse.schemas import FEED_MESSAGES
from hothouse.streaming.common import run_to_end
from hothouse.streaming.message_bus import BusWriter, MessageBus, deliveries, read_bus, relay_feed


def breaking_bus():
    """A bus whose connection breaks after the first message of a task that has message 61; tasks get its classes by value."""
    class BreakingWriter(BusWriter):
        def write(self, iterator):
            def broken():
                for batch in iterator:
                    yield batch.slice(0, 1)
                    if 61 in batch["msg_seq"].to_pylist():
                        raise ConnectionError("made-up failure")
            return BusWriter.write(self, broken())

    class BreakingBus(MessageBus):
        @classmethod
        def name(cls):
            return "breaking_bus"

        def streamWriter(self, schema, overwrite):
            return BreakingWriter(self.options["path"])

    return BreakingBus


def store(spark, path, numbers):
    rows = []
    for i in numbers:
        payload = json.dumps({"sensor_uuid": f"u{i % 3}", "n": i // 6}) if i % 10 else "not json"
        rows.append((i, "greenhouse-telemetry", "message", datetime(2025, 5, 1, tzinfo=timezone.utc), payload))
    spark.createDataFrame(rows, FEED_MESSAGES).repartition(2).write.mode("append").parquet(path)


@pytest.mark.filterwarnings("ignore")
def test_each_message_arrives_once_and_in_order(spark, tmp_path):
    feed, bus, checkpoint = (str(tmp_path / x) for x in ("feed", "bus", "checkpoint"))
    seen = lambda: sorted(r.msg_seq for r in read_bus(spark, bus).collect())
    good = lambda last: [i for i in range(last) if i % 10]
    assert seen() == []
    store(spark, feed, range(50))
    run_to_end(relay_feed(spark, feed, bus, checkpoint, until=30))
    assert seen() == good(31)
    run_to_end(relay_feed(spark, feed, bus, checkpoint))
    store(spark, feed, range(50, 100))
    query = relay_feed(spark, feed, bus, checkpoint, sink=breaking_bus())
    with pytest.raises(Exception, match="made-up failure"):
        query.awaitTermination()
    assert seen() == good(50)
    run_to_end(relay_feed(spark, feed, bus, checkpoint))
    run_to_end(relay_feed(spark, feed, bus, checkpoint))
    assert seen() == good(100)
    assert sum(r.records for r in deliveries(spark, bus).collect()) == 90
    places = {}
    for r in sorted(read_bus(spark, bus).collect(), key=lambda r: r.msg_seq):
        places[r.key] = places.get(r.key, 0) + 1
        assert r.position == places[r.key] and json.loads(bytes(r.value).decode())["sensor_number"] == int(r.key)
