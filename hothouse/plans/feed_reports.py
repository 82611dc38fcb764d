"""Reports over the message feed: quarantine, arrival lag, redeliveries, probe activity.

In the reference SQL, DuckDB's JSON reader accepts bare NaN and Infinity, which
strict JSON does not; those payloads are marked invalid explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hothouse.operators import feed as FD
from hothouse.sources.tables import feed_messages

# Sensor-channel messages with their validation verdict, in SQL.
CLASSIFIED_CTE = """considered AS (
  SELECT msg_seq, received_at, payload FROM feed_messages
  WHERE channel = 'greenhouse-telemetry' AND event_kind = 'message'),
classified AS (
  SELECT *,
         CASE WHEN NOT coalesce(json_valid(payload), false) OR trim(payload) = ''
                   OR regexp_matches(payload, '[\\[:,]\\s*-?(NaN|Infinity)\\s*[,\\]}]') THEN 'not_json'
              WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
              WHEN NOT list_contains(json_keys(payload), 'sensor_uuid') THEN 'no_sensor_uuid'
         END AS reason
  FROM considered)"""


def rejected_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Sensor messages that cannot be enriched, each with its reason."""
    return FD.rejected_messages(feed_messages(spark, root))


REJECTED_FEED_MESSAGES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT msg_seq, received_at, reason, payload FROM classified WHERE reason IS NOT NULL"""


def probe_message_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages per probe and UTC arrival day."""
    return FD.probe_message_counts_daily(feed_messages(spark, root))


PROBE_MESSAGE_COUNTS_DAILY_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT replace(CAST(json_extract(payload, '$.sensor_uuid') AS VARCHAR), '"', '') AS probe,
       CAST(received_at AS DATE) AS received_date, count(*) AS message_count
FROM classified WHERE reason IS NULL GROUP BY 1, 2"""


def feed_fields_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types of the sensor messages per UTC arrival day, and which of them are new."""
    return FD.feed_fields_daily(feed_messages(spark, root))


FEED_FIELDS_DAILY_SQL = f"""WITH RECURSIVE {CLASSIFIED_CTE},
found(msg_seq, received_date, field, v) AS (
  SELECT msg_seq, CAST(received_at AS DATE), k, json_extract(payload, '$."' || k || '"')
  FROM (SELECT *, unnest(json_keys(payload)) AS k FROM classified WHERE reason IS NULL OR reason = 'no_sensor_uuid')
  UNION ALL
  SELECT msg_seq, received_date, field || '.' || k, json_extract(v, '$."' || k || '"')
  FROM (SELECT *, unnest(json_keys(v)) AS k FROM found WHERE json_type(v) = 'OBJECT')),
days AS (
  SELECT received_date, field, CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
         count(DISTINCT msg_seq) AS message_count, min(msg_seq) AS first_seq
  FROM found GROUP BY 1, 2, 3)
SELECT *, received_date = min(received_date) OVER (PARTITION BY field, json_type) AS is_new FROM days"""


def feed_arrival_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Delay between a message's own timestamp and its arrival, per arrival hour."""
    return FD.arrival_lag_hourly(feed_messages(spark, root))


FEED_ARRIVAL_LAG_HOURLY_SQL = f"""WITH {CLASSIFIED_CTE},
timed AS (
  SELECT received_at, json_extract(payload, '$.timestamp') AS j FROM classified
  WHERE reason IS NULL OR reason = 'no_sensor_uuid'),
lagged AS (
  SELECT received_at, CAST(epoch(date_trunc('second', received_at)) AS BIGINT)
         - CAST(CAST(j AS DOUBLE) AS BIGINT) AS lag
  FROM timed
  WHERE json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND CAST(j AS DOUBLE) = floor(CAST(j AS DOUBLE)))
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS message_count,
       avg(lag) AS avg_lag, max(lag) AS max_lag, count(*) FILTER (WHERE lag > 60) AS late_count
FROM lagged GROUP BY 1"""


def feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once on any channel."""
    return FD.redeliveries(feed_messages(spark, root))


FEED_REDELIVERIES_SQL = """SELECT channel, payload, count(*) AS deliveries, min(msg_seq) AS first_seq,
       max(msg_seq) AS last_seq,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS span_seconds
FROM feed_messages WHERE event_kind = 'message'
GROUP BY channel, payload HAVING count(*) > 1"""


def enriched_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted sensor message enriched into a reading line with its hourly folder (batch form)."""
    return FD.enriched_lines(feed_messages(spark, root))
