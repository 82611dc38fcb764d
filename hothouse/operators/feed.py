"""Feed message operators shared by the batch reports and the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hothouse.functions import messages as msg
from hothouse.operators.filters import where_computed
from hothouse.functions.timecols import epoch_to_timestamp, ts_date, ts_hour


def sensor_messages(feed: DataFrame) -> DataFrame:
    """Rows on the sensor channel that are messages (presence and status events are ignored)."""
    return feed.where(msg.is_sensor_message())


def classify_messages(feed: DataFrame) -> DataFrame:
    """Adds ``parsed`` (VARIANT), ``obj`` (MAP) and ``reason`` (NULL when accepted)."""
    parsed = msg.parse_payload("payload")
    return (feed.withColumn("parsed", parsed)
            .withColumn("obj", msg.payload_object("parsed"))
            .withColumn("reason", msg.reject_reason("parsed", "obj")))


def split_bad_messages(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) sensor messages; rejected rows carry their reason."""
    c = classify_messages(sensor_messages(feed))
    return c.where(F.col("reason").isNull()), c.where(F.col("reason").isNotNull())


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Rejected sensor messages with their reason, each payload parsed once."""
    c = classify_messages(sensor_messages(feed)).select("msg_seq", "received_at", "reason", "payload")
    return where_computed(c, F.col("reason").isNotNull())


def hour_folder(received_at) -> F.Column:
    """'YYYY/MM/DD/HH' of a TIMESTAMP's UTC hour."""
    t = epoch_to_timestamp(F.unix_seconds(F.col(received_at) if isinstance(received_at, str) else received_at))
    return F.format_string("%04d/%02d/%02d/%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t))


def enrich_messages(accepted: DataFrame) -> DataFrame:
    """Enrich accepted messages: probe, digest, sensor_number, reading_id, the JSON line and its folder."""
    digest = msg.payload_digest("payload")
    return (accepted
            .withColumn("probe", msg.probe_id("obj"))
            .withColumn("digest", digest)
            .withColumn("sensor_number", msg.sensor_number_of("digest"))
            .withColumn("reading_id", msg.reading_id_of("probe", "sensor_number", "digest"))
            .withColumn("line", msg.enriched_line("obj", "sensor_number", "reading_id"))
            .withColumn("folder", hour_folder("received_at")))


def enriched_lines(feed: DataFrame) -> DataFrame:
    """msg_seq, folder, sensor_number, reading_id and line for every accepted sensor message."""
    good, _ = split_bad_messages(feed)
    return enrich_messages(good).select("msg_seq", "folder", "sensor_number", "reading_id", "line")


def bus_records(feed: DataFrame) -> DataFrame:
    """Keyed UTF-8 records for the message bus: key = sensor number, value = the enriched JSON."""
    good, _ = split_bad_messages(feed)
    e = enrich_messages(good)
    return e.select("msg_seq", F.col("sensor_number").cast("string").alias("key"),
                    F.encode("line", "UTF-8").alias("value"))


def feed_fields_daily(feed: DataFrame) -> DataFrame:
    """Fields of the sensor messages and their JSON types per UTC arrival day, as found in the payloads.

    A field inside an object is named with the keys above it, joined by dots.
    ``is_new`` marks a field's type on the first day that has it.
    """
    m = sensor_messages(feed).select("msg_seq", ts_date("received_at").alias("received_date"), msg.parse_payload("payload").alias("parsed"))
    found = m.select("msg_seq", "received_date", F.explode(msg.message_fields("parsed")).alias("found"))
    days = found.groupBy("received_date", "found.field", "found.json_type").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("msg_seq").alias("first_seq"))
    first = F.min("received_date").over(Window.partitionBy("field", "json_type"))  # a row a day at most
    return days.withColumn("is_new", F.col("received_date") == first)


def probe_message_counts_daily(feed: DataFrame) -> DataFrame:
    """Accepted messages per probe and UTC arrival day.

    Acceptance is counted inside the aggregation and empty groups are dropped
    afterwards, so each payload is parsed once (a filter before the grouping
    would be pushed into the scan's projection and parse it again).
    """
    c = classify_messages(sensor_messages(feed))
    g = (c.select(msg.probe_id("obj").alias("probe"), ts_date("received_at").alias("received_date"),
                  F.col("reason").isNull().alias("accepted"))
         .groupBy("probe", "received_date").agg(F.count_if("accepted").alias("message_count")))
    return g.where(F.col("message_count") > 0)


def arrival_lag_hourly(feed: DataFrame, late_after: int = 60) -> DataFrame:
    """Per arrival hour: count, mean lag, max lag and late count of messages with an integer timestamp."""
    parsed = msg.parse_payload("payload")
    m = sensor_messages(feed).select("received_at", parsed.alias("parsed"))
    ts = F.when(msg.payload_object("parsed").isNotNull(), msg.json_integer("parsed", "$.timestamp"))
    lag = (F.unix_seconds("received_at") - ts).alias("lag")
    # Messages without a usable timestamp have a NULL lag and are left out by the
    # aggregates; filtering them first would parse every payload twice.
    g = (m.select(ts_hour("received_at").alias("received_hour"), lag)
         .groupBy("received_hour")
         .agg(F.count("lag").alias("message_count"), F.avg("lag").alias("avg_lag"),
              F.max("lag").alias("max_lag"), F.count_if(F.col("lag") > late_after).alias("late_count")))
    return g.where(F.col("message_count") > 0)


def redeliveries(feed: DataFrame) -> DataFrame:
    """(channel, payload) pairs delivered more than once, with count, sequence range and time span."""
    m = feed.where(F.col("event_kind") == msg.MESSAGE_KIND)
    # Find repeated payloads by their 16-byte digest first, so only candidates'
    # full texts are shuffled; the exact grouping on the text then settles them.
    digest = F.md5(F.encode("payload", "UTF-8"))
    repeated = (m.select("channel", digest.alias("h")).groupBy("channel", "h").count()
                .where(F.col("count") > 1).select("channel", "h"))
    candidates = m.withColumn("h", digest).join(repeated, ["channel", "h"], "left_semi")
    return (candidates.groupBy("channel", "payload")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("msg_seq").alias("first_seq"),
                 F.max("msg_seq").alias("last_seq"),
                 ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 1e6)
                 .alias("span_seconds"))
            .where(F.col("deliveries") > 1))
