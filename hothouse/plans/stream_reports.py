"""Streaming and incremental jobs run over the input tables as file streams.

Each function streams a table (``<root>/<table>.parquet``, a file or a folder of
part files) through the job with an available-now trigger and a checkpoint
in a fresh work folder, then returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hothouse.operators.sensor_stats import sensor_placements
from hothouse.operators.readings import order_daily
from hothouse.plans import incremental as I
from hothouse.plans import lake as L
from hothouse.plans import summaries as S
from hothouse.plans import warehouse as W
from hothouse.plans.reference_sql import day, mean, num
from hothouse.session import new_work_dir
from hothouse.sources.streams import enriched_file_stream, feed_stream, landed_table_stream
from hothouse.sources.tables import crm_customers, sensor_report
from hothouse.streaming import feed_jobs as FJ
from hothouse.streaming import landed_jobs as LJ
from hothouse.streaming.common import run_to_end


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return feed_stream(spark, f"{root}/feed_message[s].parquet")  # a pattern, as a stream takes no path of one file


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return landed_table_stream(spark, f"{root}/landed_reading[s].parquet")


def enrich_feed_to_hourly_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed, quarantine bad messages and land enriched lines in hourly folders."""
    work = new_work_dir(spark, "enrich")
    run_to_end(FJ.enrich_to_hourly_files(_feed(spark, root), f"{work}/landing", f"{work}/lines",
                                         f"{work}/quarantine", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/lines").select("msg_seq", "folder", "sensor_number", "reading_id", "line")


def publish_enriched_to_bus(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed and publish each enriched message as a keyed UTF-8 record."""
    work = new_work_dir(spark, "bus")
    run_to_end(FJ.publish_to_bus(_feed(spark, root), f"{work}/checkpoint", bus_dir=f"{work}/bus"))
    return spark.read.parquet(f"{work}/bus").select("msg_seq", "key", "value")


def streaming_rejects_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Running count of rejected feed messages per arrival hour and reason."""
    work = new_work_dir(spark, "rejects")
    run_to_end(FJ.rejects_per_hour(_feed(spark, root), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("received_hour", "reason", "rejected")


STREAMING_REJECTS_PER_HOUR_SQL = """WITH c AS (
  SELECT received_at,
         CASE WHEN NOT coalesce(json_valid(payload), false) OR trim(payload) = ''
                   OR regexp_matches(payload, '[\\[:,]\\s*-?(NaN|Infinity)\\s*[,\\]}]') THEN 'not_json'
              WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
              WHEN NOT list_contains(json_keys(payload), 'sensor_uuid') THEN 'no_sensor_uuid' END AS reason
  FROM feed_messages WHERE channel = 'greenhouse-telemetry' AND event_kind = 'message')
SELECT date_trunc('hour', received_at) AS received_hour, reason, count(*) AS rejected
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2"""


def streaming_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed, dropping payloads delivered again within ten minutes."""
    work = new_work_dir(spark, "dedup")
    run_to_end(FJ.dedup_redeliveries(_feed(spark, root), f"{work}/out", f"{work}/checkpoint"))
    return FJ.read_deduplicated(spark, f"{work}/out")


STREAMING_FEED_DEDUP_SQL = """WITH m AS (
  SELECT msg_seq, received_at, payload,
         lag(received_at) OVER (PARTITION BY payload ORDER BY msg_seq) AS prev
  FROM feed_messages WHERE channel = 'greenhouse-telemetry' AND event_kind = 'message')
SELECT msg_seq, received_at, payload FROM m
WHERE prev IS NULL OR epoch_us(received_at) - epoch_us(prev) > 600000000"""


def streaming_hourly_sensor_averages(spark: SparkSession, root: str) -> DataFrame:
    """Event-time hourly means per sensor maintained from streamed lines, late lines included."""
    work = new_work_dir(spark, "hourly")
    run_to_end(LJ.hourly_sensor_averages(_landed(spark, root), f"{work}/partials", f"{work}/checkpoint"))
    return LJ.hourly_sensor_result(spark, f"{work}/partials")


STREAMING_HOURLY_SENSOR_AVERAGES_SQL = f"""SELECT sensor_number,
       date_trunc('hour', make_timestamp("timestamp" * 1000000)) AS window_start, count(*) AS line_count,
       {mean(num('ambient_temperature'))} AS avg_temp, {mean(num('humidity'))} AS avg_humidity,
       {mean(num('photosensor'))} AS avg_light_level
FROM landed_readings WHERE sensor_number IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2"""


def streaming_location_temperature_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per location over one-hour windows sliding every 15 minutes."""
    work = new_work_dir(spark, "sliding")
    placements = sensor_placements(sensor_report(spark, root))
    run_to_end(LJ.sliding_location_temperature(_landed(spark, root), placements, f"{work}/partials",
                                               f"{work}/checkpoint"))
    return LJ.sliding_location_result(spark, f"{work}/partials")


STREAMING_LOCATION_TEMPERATURE_SLIDING_SQL = f"""WITH p AS (
  SELECT DISTINCT sensor_number, location_id FROM sensor_report WHERE location_id IS NOT NULL),
l AS (SELECT p.location_id, r."timestamp" AS ts, {num('r.ambient_temperature')} AS temp
      FROM landed_readings r JOIN p ON r.sensor_number = p.sensor_number WHERE r."timestamp" IS NOT NULL),
w AS (SELECT location_id, temp, (ts - ts % 900) - k * 900 AS ws FROM l, range(0, 4) AS t(k))
SELECT location_id, make_timestamp(ws * 1000000) AS window_start, count(*) AS line_count,
       {mean('temp')} AS avg_temp
FROM w GROUP BY 1, 2"""


def streaming_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading of every sensor, kept up to date from the landed stream."""
    work = new_work_dir(spark, "latest")
    run_to_end(LJ.latest_readings(_landed(spark, root), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


STREAMING_LATEST_READINGS_SQL = f"""WITH l AS (
  SELECT sensor_number, "timestamp" AS epoch, written_at, {num('ambient_temperature')} AS ambient_temperature,
         {num('humidity')} AS humidity, {num('photosensor')} AS light_level
  FROM landed_readings
  WHERE sensor_number IS NOT NULL AND "timestamp" <> 0 AND "timestamp" * 1000000 <= epoch_us(written_at) + 3600000000)
SELECT sensor_number, make_timestamp(epoch * 1000000) AS reading_at, written_at, ambient_temperature, humidity, light_level
FROM l QUALIFY row_number() OVER (PARTITION BY sensor_number ORDER BY epoch DESC, written_at DESC, ambient_temperature DESC NULLS LAST,
                                  humidity DESC NULLS LAST, light_level DESC NULLS LAST) = 1"""


def streaming_heat_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When and how long each location stayed above 30 degrees, hour by hour."""
    work = new_work_dir(spark, "heat")
    run_to_end(LJ.hourly_location_temperature(_landed(spark, root), sensor_placements(sensor_report(spark, root)),
                                              f"{work}/partials", f"{work}/checkpoint"))
    return LJ.heat_episodes(spark, f"{work}/partials")


STREAMING_HEAT_EPISODES_SQL = f"""WITH p AS (
  SELECT DISTINCT sensor_number, location_id FROM sensor_report WHERE location_id IS NOT NULL),
h AS (SELECT location_id, "timestamp" // 3600 AS hour, {num('ambient_temperature')} AS temp
      FROM landed_readings JOIN p USING (sensor_number)
      WHERE "timestamp" <> 0 AND "timestamp" * 1000000 <= epoch_us(written_at) + 3600000000),
m AS (SELECT location_id, hour, {mean('temp')} AS temp FROM h WHERE temp BETWEEN -20 AND 60 GROUP BY 1, 2),
r AS (SELECT *, hour - row_number() OVER (PARTITION BY location_id ORDER BY hour) AS run FROM m WHERE temp > 30)
SELECT location_id, make_timestamp(min(hour) * 3600000000) AS episode_start, count(*) AS hot_hours, max(temp) AS peak_temp
FROM r GROUP BY location_id, run"""


def feed_to_daily_averages(spark: SparkSession, root: str) -> DataFrame:
    """From feed messages to landed files to the daily-average lake, in two streams."""
    work = new_work_dir(spark, "feed_lake")
    run_to_end(FJ.enrich_to_hourly_files(_feed(spark, root), f"{work}/landing", f"{work}/lines",
                                         f"{work}/quarantine", f"{work}/feed_checkpoint"))
    run_to_end(I.incremental_daily_averages(enriched_file_stream(spark, f"{work}/landing"), f"{work}/averages",
                                            f"{work}/lake_checkpoint"))
    return I.daily_counts_and_averages(I.current_partials(spark, f"{work}/averages"))


FEED_TO_DAILY_AVERAGES_SQL = f"""WITH m AS (
  SELECT payload, CASE WHEN json_valid(payload) AND trim(payload) <> ''
                        AND NOT regexp_matches(payload, '[\\[:,]\\s*-?(NaN|Infinity)\\s*[,\\]}}]') THEN payload END AS j
  FROM feed_messages WHERE channel = 'greenhouse-telemetry' AND event_kind = 'message'),
a AS (
  SELECT 1 + CAST('0x' || md5(payload)[1:8] AS BIGINT) % 134 AS sensor_number,
         CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.timestamp' AS DOUBLE) END AS t,
         {', '.join(f"CASE WHEN json_type(j, '$.{c}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.{c}' AS DOUBLE) "
                    f"WHEN json_type(j, '$.{c}') = 'VARCHAR' THEN {num(f"(j ->> '$.{c}')")} END AS {c}"
                    for c in ('ambient_temperature', 'humidity', 'photosensor'))}
  FROM m WHERE json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'sensor_uuid'))
SELECT sensor_number, CASE WHEN t = floor(t) THEN CAST(make_timestamp(CAST(t AS BIGINT) * 1000000) AS DATE) END AS reading_date,
       count(*) AS reading_count, {mean('ambient_temperature')} AS avg_temp, {mean('humidity')} AS avg_humidity,
       {mean('photosensor')} AS avg_light_level
FROM a GROUP BY 1, 2"""


ANALYST_VIEW = """SELECT f.*, avg_temp, avg_humidity, avg_light_level
FROM (SELECT sensor_number, CAST(timestamp AS DATE) AS reading_date, customer_id, location_id, count(*) AS fact_rows
      FROM {db}.sensorreadings GROUP BY ALL) f
JOIN {db}.sensor_avg a ON f.sensor_number = a.sensor_number AND f.reading_date = a.reading_date"""


def feed_to_analyst_view(spark: SparkSession, root: str, database: str = "warehouse") -> DataFrame:
    """From feed messages to landed files, warehouse and lake: daily averages by customer and location, by SQL over both."""
    work = new_work_dir(spark, "analyst_view")
    run_to_end(FJ.enrich_to_hourly_files(_feed(spark, root), f"{work}/landing", f"{work}/lines", f"{work}/quarantine",
                                         f"{work}/feed_checkpoint"))
    run_to_end(I.load_then_lake(enriched_file_stream(spark, f"{work}/landing"), sensor_report(spark, root), crm_customers(spark, root),
                                work, f"{work}/load_checkpoint", database, keep_lines=True))
    return spark.sql(ANALYST_VIEW.format(db=database))


FEED_TO_ANALYST_VIEW_SQL = f"""WITH d AS ({FEED_TO_DAILY_AVERAGES_SQL}),
l AS (SELECT s.sensor_number, s.customer_id, s.location_id, count(*) AS links
      FROM sensor_report s JOIN crm_customers c ON s.customer_id = c.customer_id GROUP BY ALL)
SELECT d.sensor_number, reading_date, customer_id, location_id, reading_count * links AS fact_rows, avg_temp, avg_humidity, avg_light_level
FROM d JOIN l ON d.sensor_number = l.sensor_number WHERE reading_date IS NOT NULL"""


def streaming_sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of continuous reporting per sensor, split at 30 minutes of silence."""
    work = new_work_dir(spark, "sessions")
    run_to_end(LJ.sensor_second_counts(_landed(spark, root), f"{work}/partials", f"{work}/checkpoint"))
    return LJ.sessions_result(spark, f"{work}/partials")


def streaming_hourly_averages_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-sensor means emitted once final; lines later than the watermark are dropped."""
    work = new_work_dir(spark, "watermark")
    run_to_end(LJ.hourly_averages_with_watermark(_landed(spark, root), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def ingest_new_files_once(spark: SparkSession, root: str) -> DataFrame:
    """Hand each landed file downstream exactly once, across restarts and re-listings."""
    work = new_work_dir(spark, "ingest")
    run_to_end(I.ingest_new_files(_landed(spark, root), f"{work}/ledger", f"{work}/checkpoint"))
    return I.ledger_files(I.read_ledger(spark, f"{work}/ledger"))


INGEST_NEW_FILES_ONCE_SQL = """SELECT file_path, max(written_at) AS written_at, count(*) AS line_count
FROM landed_readings GROUP BY 1"""


def incremental_daily_averages(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily-average lake exact as landed files stream in batch by batch."""
    work = new_work_dir(spark, "incremental_lake")
    run_to_end(I.incremental_daily_averages(_landed(spark, root), work, f"{work}/checkpoint"))
    return order_daily(L.read_lake(spark, f"{work}/lake"))


INCREMENTAL_DAILY_AVERAGES_SQL = L.DAILY_AVERAGES_LAKE_SQL


def _summarised(spark: SparkSession, root: str) -> str:
    """Streams the landed lines into summaries; returns their folder."""
    work = new_work_dir(spark, "summaries")
    run_to_end(S.keep_summaries(_landed(spark, root), work, f"{work}/checkpoint"))
    return work


def sensor_percentiles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Temperature percentiles of each sensor per day, week and month, from stored daily summaries."""
    return S.sensor_percentiles(spark, _summarised(spark, root))


def active_sensors_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Active, gained and lost sensors per day, week and month, from stored hourly summaries."""
    return S.active_sensors(spark, _summarised(spark, root))


def incremental_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Load landed files into the star schema as they arrive, each file once."""
    work = new_work_dir(spark, "incremental_warehouse")
    run_to_end(I.incremental_star_load(_landed(spark, root), sensor_report(spark, root),
                                       crm_customers(spark, root), work, f"{work}/checkpoint"))
    return W.read_star_table(spark, work, "sensorreadings").drop("batch_id")


def load_then_lake_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Load landed files into the warehouse, then into the lake, each file once; returns the audit of each file."""
    work = new_work_dir(spark, "workflow")
    run_to_end(I.load_then_lake(_landed(spark, root), sensor_report(spark, root), crm_customers(spark, root), work,
                                f"{work}/checkpoint"))
    return I.file_audit(spark, work)


LOAD_THEN_LAKE_WORKFLOW_SQL = f"""WITH links AS (
  SELECT sensor_number, count(*) AS links FROM sensor_report JOIN crm_customers USING (customer_id) GROUP BY 1),
lines AS (
  SELECT r.*, CASE WHEN "timestamp" IS NOT NULL THEN coalesce(links, 0) ELSE 0 END AS facts,
         struct_pack(s := r.sensor_number, d := {day('"timestamp"')}) AS sensor_day
  FROM landed_readings r LEFT JOIN links USING (sensor_number))
SELECT file_path, min(written_at) AS written_at, count(*) AS line_count, CAST(sum(facts) AS BIGINT) AS fact_rows,
       count(DISTINCT sensor_day) AS sensor_days
FROM lines GROUP BY 1"""
