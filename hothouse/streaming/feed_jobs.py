"""Streaming jobs over the message feed.

* ``enrich_to_hourly_files``: validate, enrich and land reading lines in hourly
  folders, quarantining rejected messages.
* ``publish_to_bus``: keyed UTF-8 records for a message bus.
* ``rejects_per_hour``: running count of rejected messages per arrival hour.
* ``dedup_redeliveries``: drop a payload seen again within ten minutes.

Every job checkpoints its progress; micro-batch outputs go to batch-id
partitions (or Spark's exactly-once file sink), so a restart after a failure
neither loses nor repeats messages.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from hothouse.functions.timecols import ts_hour
from hothouse.operators import feed as FD
from hothouse.operators.filters import where_computed
from hothouse.session import path_exists
from hothouse.streaming.common import start, write_batch

log = logging.getLogger(__name__)


def enrich_to_hourly_files(feed: DataFrame, landing_dir: str, lines_dir: str, quarantine_dir: str,
                           checkpoint: str, available_now: bool = True, trigger_seconds: int = 300,
                           max_records_per_file: int | None = None):
    """Land enriched JSON lines in hourly folders and keep an index and a quarantine table.

    The landing folders are ``year=YYYY/month=MM/day=DD/hour=HH/batch_id=N`` text
    files, one JSON object per line.  ``lines_dir`` keeps (msg_seq, folder,
    sensor_number, reading_id, line) per batch; ``quarantine_dir`` the rejected
    rows with their reason.  Run continuously, a micro-batch every
    ``trigger_seconds`` buffers the feed like a file-delivery stream, and
    ``max_records_per_file`` caps the size of a landed file.
    """
    def per_batch(df: DataFrame, batch_id: int) -> None:
        # Not cached: parsed messages take many times the room of the stored feed, and a task reads a whole split of it.
        accepted = where_computed(FD.classify_messages(FD.sensor_messages(df)), F.col("reason").isNull())
        good = FD.enrich_messages(accepted).select("msg_seq", "folder", "sensor_number", "reading_id", "line")
        write_batch(good, lines_dir, batch_id)
        landed = spark_read_batch(df, lines_dir, batch_id)
        parts = F.split("folder", "/")
        (landed.select(parts[0].alias("year"), parts[1].alias("month"), parts[2].alias("day"),
                       parts[3].alias("hour"), F.lit(str(batch_id)).alias("batch_id"), "line")
         .hint("rebalance", "year", "month", "day", "hour")  # splits large hours, joins small ones
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", str(max_records_per_file or 0))
         .partitionBy("year", "month", "day", "hour", "batch_id").text(landing_dir))
        write_batch(FD.rejected_messages(df), quarantine_dir, batch_id)

    return start(feed.writeStream.foreachBatch(per_batch), checkpoint, available_now,
                 processing_time=f"{trigger_seconds} seconds")


def spark_read_batch(df: DataFrame, table_dir: str, batch_id) -> DataFrame:
    return df.sparkSession.read.parquet(f"{table_dir}/batch_id={batch_id}")


def publish_to_bus(feed: DataFrame, checkpoint: str, bus: dict | None = None, bus_dir: str | None = None,
                   available_now: bool = True):
    """Send (key, value) records: to Kafka when ``bus`` names servers and a topic, else to ``bus_dir``.

    Delivered records are counted as each micro-batch is written.  A failed send
    raises inside the micro-batch, which fails the query; on restart the batch
    runs again from the checkpoint.
    """
    delivered = {}

    def per_batch(df: DataFrame, batch_id: int) -> None:
        count = Observation()
        df = df.observe(count, F.count(F.lit(1)).alias("records"))
        if bus:
            (df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bus["servers"])
             .option("topic", bus["topic"]).save())
        else:
            write_batch(df, bus_dir, batch_id)
        delivered["records"] = delivered.get("records", 0) + count.get["records"]

    query = start(FD.bus_records(feed).writeStream.foreachBatch(per_batch), checkpoint, available_now)
    query.delivered = delivered
    return query


def delivered_records(query) -> int:
    """Records that the bus has accepted since the query was started."""
    return query.delivered.get("records", 0)


def rejects_per_hour(feed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Running count of rejected messages per (arrival hour, reason); the full table is rewritten per batch.

    The state is one counter per hour and reason, so it stays small.
    """
    _, bad = FD.split_bad_messages(feed)
    counts = (bad.select(ts_hour("received_at").alias("received_hour"), "reason")
              .groupBy("received_hour", "reason").agg(F.count(F.lit(1)).alias("rejected")))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    return start(counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint, available_now)


DEDUP_STATE = "payload STRING, last_seen TIMESTAMP"


def drop_redeliveries(batch: DataFrame, state: DataFrame, window_seconds: int = 600) -> tuple[DataFrame, DataFrame]:
    """One micro-batch of redelivery removal; returns (kept rows, new state).

    A row is dropped when the previous delivery of the same payload is at most
    ``window_seconds`` earlier.  Deliveries are bucketed into ``window_seconds``
    slices of arrival time: within a (payload, slice) window the previous
    delivery is the row before; for the first row of a slice it is the latest
    delivery of the slice before (anything older is more than the window away)
    or, across micro-batches, the state's latest delivery.  No task ever holds
    more than one slice of one payload, however often a payload repeats.
    """
    width = window_seconds * 1_000_000
    b = (batch.withColumn("us", F.unix_micros("received_at"))
         .withColumn("slice", F.floor(F.col("us") / width)))
    b = b.withColumn("prev_in_slice", F.lag("us").over(Window.partitionBy("payload", "slice").orderBy("msg_seq")))
    slice_last = (b.groupBy("payload", "slice").agg(F.max("us").alias("prev_slice_us"))
                  .withColumn("slice", F.col("slice") + 1))
    b = b.join(slice_last, ["payload", "slice"], "left")
    b = b.join(state.select("payload", F.unix_micros("last_seen").alias("state_us")), "payload", "left")
    prev = F.coalesce(F.col("prev_in_slice"), F.greatest("prev_slice_us", "state_us"))
    kept = b.where(prev.isNull() | ((F.col("us") - prev) > width)).select("msg_seq", "received_at", "payload")
    latest = batch.groupBy("payload").agg(F.max("received_at").alias("last_seen"))
    merged = state.unionByName(latest).groupBy("payload").agg(F.max("last_seen").alias("last_seen"))
    horizon = batch.select(F.max(F.unix_micros("received_at")) - width).scalar()
    new_state = merged.where(horizon.isNull() | (F.unix_micros("last_seen") >= horizon))  # no message: all stays
    return kept, new_state


def dedup_redeliveries(feed: DataFrame, out_dir: str, checkpoint: str, window_seconds: int = 600,
                       available_now: bool = True):
    """Drop sensor messages whose exact payload was delivered at most ``window_seconds`` earlier.

    The feed arrives in msg_seq order, so arrival time only grows across
    micro-batches.  The state (latest delivery per payload, pruned to the last
    ``window_seconds`` of arrival time) is written per batch into one of three
    slots in turn, so that expired payloads are overwritten; a replayed batch
    reads the slot before its own and overwrites its output and state, so
    restarts neither lose nor repeat rows.
    """
    state_dir = f"{out_dir}/_state"
    rows_dir = f"{out_dir}/rows"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        batch = FD.sensor_messages(df).select("msg_seq", "received_at", "payload")
        before = f"{state_dir}/slot={(batch_id - 1) % 3}"
        state = (spark.read.schema(DEDUP_STATE).parquet(before) if batch_id and path_exists(spark, before)
                 else spark.createDataFrame([], DEDUP_STATE))
        kept, new_state = drop_redeliveries(batch, state, window_seconds)
        write_batch(kept, rows_dir, batch_id)
        new_state.write.mode("overwrite").parquet(f"{state_dir}/slot={batch_id % 3}")

    return start(feed.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def read_deduplicated(spark, out_dir: str) -> DataFrame:
    return spark.read.schema("msg_seq BIGINT, received_at TIMESTAMP, payload STRING, batch_id STRING").parquet(
        f"{out_dir}/rows").drop("batch_id")
