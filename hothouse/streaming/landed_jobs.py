"""Streaming jobs over landed reading lines.

Aggregates that must stay exact whatever the arrival order (late lines
included, nothing dropped) keep *partial sums per micro-batch* in a table
partitioned by batch id instead of in the state store: a replayed batch
overwrites its own partition, and the current result is the merge of all
partials (sums of sums and counts, never means of means).  State therefore
lives in storage, sized by the result rather than by executor memory.

Each of these jobs also keeps a file ledger (``<partials>/_ledger``): a file
listed again under another name after it was counted is skipped.

``hourly_averages_with_watermark`` is the opposite trade: it finalises each
hour once the event-time watermark passes and drops lines that arrive later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hothouse.functions.measures import SUMS, exact_mean, mean_from_parts, parse_measure, parse_measure_units, total
from hothouse.functions.timecols import epoch_to_timestamp, truncate_epoch
from hothouse.operators.diagnostics import MEASURE_LIMITS
from hothouse.operators.sensor_stats import seconds_from_counts, sessions_from_seconds, timed_lines
from hothouse.streaming.common import merged_means, read_batches, start, write_batch
from hothouse.streaming.ledger import file_summary, read_ledger, record_files, unseen_lines

HOURLY_MEASURES = {"ambient_temperature": "temp", "humidity": "humidity", "photosensor": "light_level"}
LATEST_MEASURES = {"ambient_temperature": "ambient_temperature", "humidity": "humidity", "photosensor": "light_level"}
HOURLY_PARTIALS = ("sensor_number BIGINT, window_start TIMESTAMP_NTZ, line_count BIGINT, "
                   f"sum_temp {SUMS}, n_temp BIGINT, sum_humidity {SUMS}, n_humidity BIGINT, "
                   f"sum_light_level {SUMS}, n_light_level BIGINT")


def _partial_sums(df: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """Line count and per-measure exact sums and non-NULL counts per key."""
    cols = [*keys, *[parse_measure_units(src).alias(dst) for src, dst in measures.items()]]
    aggs = [F.count(F.lit(1)).alias("line_count")]
    for dst in measures.values():
        aggs += [total(dst).alias(f"sum_{dst}"), F.count(dst).alias(f"n_{dst}")]
    return df.select(*cols).groupBy(*keys).agg(*aggs)


def _once(df: DataFrame, partials_dir: str, batch_id: int, write) -> None:
    """Run ``write`` on the lines of files not yet counted, then record those files."""
    ledger_dir = f"{partials_dir}/_ledger"
    fresh = unseen_lines(df, read_ledger(df.sparkSession, ledger_dir), "counted", str(batch_id))
    write(fresh)
    record_files(file_summary(fresh), ledger_dir, "counted", str(batch_id))


def hourly_sensor_averages(lines: DataFrame, partials_dir: str, checkpoint: str, available_now: bool = True):
    """Maintain per-(sensor, event hour) partial sums from a stream of landed lines."""
    def write(lines: DataFrame, batch_id: int) -> None:
        t = timed_lines(lines).withColumn("window_start", epoch_to_timestamp(truncate_epoch("timestamp", 3600)))
        write_batch(_partial_sums(t, ["sensor_number", "window_start"], HOURLY_MEASURES), partials_dir, batch_id)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _once(df, partials_dir, batch_id, lambda fresh: write(fresh, batch_id))

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def hourly_sensor_result(spark, partials_dir: str) -> DataFrame:
    p = read_batches(spark, partials_dir, HOURLY_PARTIALS)
    m = merged_means(p, ["sensor_number", "window_start"], ["temp", "humidity", "light_level"])
    return m.select("sensor_number", "window_start", "line_count", F.col("avg_temp"),
                    F.col("avg_humidity"), F.col("avg_light_level"))


SLICE_PARTIALS = f"location_id BIGINT, slice_start TIMESTAMP_NTZ, line_count BIGINT, sum_temp {SUMS}, n_temp BIGINT"


def sliding_location_temperature(lines: DataFrame, placements: DataFrame, partials_dir: str, checkpoint: str,
                                 slice_width: str = "15 minutes", available_now: bool = True):
    """Per (location, slice of event time) partial temperature sums from landed lines.

    ``placements`` is the static (sensor_number, location_id) table; a sensor
    at two locations counts for both.  Each line falls into one slice;
    ``sliding_location_result`` puts the slices together to overlapping windows.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        t = lines.where(F.col("timestamp").isNotNull()).join(placements, "sensor_number", "inner")
        t = t.withColumn("event_time", epoch_to_timestamp("timestamp"))
        t = t.withColumn("slice_start", F.window("event_time", slice_width)["start"])
        write_batch(_partial_sums(t, ["location_id", "slice_start"], {"ambient_temperature": "temp"}),
                    partials_dir, batch_id)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _once(df, partials_dir, batch_id, lambda fresh: write(fresh, batch_id))

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def sliding_location_result(spark, partials_dir: str, window: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Means per location and sliding window; ``window`` is a multiple of ``slide``, and that of the slices' width.

    Whole locations are dealt out before their slices are repeated for each window they lie in, so a task holds
    the windows of its own locations only. A location has one row for each slice and batch, however many its lines.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = read_batches(spark, partials_dir, SLICE_PARTIALS).repartition(tasks, "location_id")
    # Exploded, as Spark's own sliding window forgets how the rows are dealt out and shuffles every window.
    starts = F.expr(f"sequence(latest - interval {window} + interval {slide}, latest, interval {slide})")
    windows = slices.withColumn("latest", F.window("slice_start", slide)["start"]).withColumn("window_start", F.explode(starts))
    return merged_means(windows, ["location_id", "window_start"], ["temp"]).select(
        "location_id", "window_start", "line_count", "avg_temp")


HOURLY_LOCATION = f"location_id BIGINT, hour BIGINT, line_count BIGINT, sum_temp {SUMS}, n_temp BIGINT"


def hourly_location_temperature(lines: DataFrame, placements: DataFrame, partials_dir: str, checkpoint: str,
                                max_ahead_seconds: int = 3600, available_now: bool = True):
    """Per (location, UTC hour) partial temperature sums; impossible values and incredible clocks are left out."""
    low, high = MEASURE_LIMITS["ambient_temperature"]

    def write(lines: DataFrame, batch_id: int) -> None:
        t = lines.where((F.col("timestamp") != 0)
                        & (F.col("timestamp") - max_ahead_seconds <= F.unix_seconds("written_at"))
                        & parse_measure("ambient_temperature").between(low, high))
        t = t.join(placements, "sensor_number").withColumn("hour", F.expr("timestamp div 3600"))
        write_batch(_partial_sums(t, ["location_id", "hour"], {"ambient_temperature": "temp"}), partials_dir, batch_id)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _once(df, partials_dir, batch_id, lambda fresh: write(fresh, batch_id))

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def heat_episodes(spark, partials_dir: str, limit: int = 30) -> DataFrame:
    """Longest runs of consecutive hours whose mean temperature is above ``limit``, from all sums so far.

    Hours are few (one row for each location and hour), so late lines simply
    change their hour's sum and with it the episodes around it.
    """
    hours = read_batches(spark, partials_dir, HOURLY_LOCATION).groupBy("location_id", "hour").agg(
        mean_from_parts(total("sum_temp"), F.sum("n_temp")).alias("mean"))
    hot = hours.where(F.col("mean") > limit)
    nth = F.row_number().over(Window.partitionBy("location_id").orderBy("hour"))
    return (hot.withColumn("run", F.col("hour") - nth).groupBy("location_id", "run")
            .agg(epoch_to_timestamp(F.min("hour") * 3600).alias("episode_start"), F.count(F.lit(1)).alias("hot_hours"),
                 F.max("mean").alias("peak_temp")).drop("run"))


def latest_readings(lines: DataFrame, out_dir: str, checkpoint: str, max_ahead_seconds: int = 3600, available_now: bool = True):
    """Keep the latest line of every sensor in ``out_dir``; of equal times, the last written and then the highest measures.

    Spark's state holds one line for each sensor. Lines stamped more than
    ``max_ahead_seconds`` after their file was written are left out: a broken
    clock would hide all later readings.
    """
    sound = timed_lines(lines).where((F.col("timestamp") != 0)
                                     & (F.col("timestamp") <= F.unix_seconds("written_at") + max_ahead_seconds))
    line = F.struct("timestamp", "written_at", *[parse_measure(src).alias(dst) for src, dst in LATEST_MEASURES.items()])
    latest = sound.select("sensor_number", line.alias("line")).groupBy("sensor_number").agg(F.max("line").alias("line"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.select("sensor_number", epoch_to_timestamp("line.timestamp").alias("reading_at"), "line.written_at",
                  *[f"line.{m}" for m in LATEST_MEASURES.values()]).write.mode("overwrite").parquet(out_dir)

    return start(latest.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint, available_now)


SECOND_COUNTS = "sensor_number BIGINT, timestamp BIGINT, lines BIGINT"


def sensor_second_counts(lines: DataFrame, partials_dir: str, checkpoint: str, available_now: bool = True):
    """Maintain per-(sensor, event second) line counts, the input of session detection."""
    def write(lines: DataFrame, batch_id: int) -> None:
        c = timed_lines(lines).groupBy("sensor_number", "timestamp").agg(F.count(F.lit(1)).alias("lines"))
        write_batch(c, partials_dir, batch_id)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _once(df, partials_dir, batch_id, lambda fresh: write(fresh, batch_id))

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def sessions_result(spark, partials_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions over every second counted so far; late seconds merge or split sessions correctly."""
    counts = read_batches(spark, partials_dir, SECOND_COUNTS).drop("batch_id")
    return sessions_from_seconds(seconds_from_counts(counts), gap)


def hourly_averages_with_watermark(lines: DataFrame, out_dir: str, checkpoint: str, delay: str = "2 hours",
                                   max_ahead_seconds: int = 3600, available_now: bool = True):
    """Hourly per-sensor means that are emitted once final; lines later than ``delay`` are dropped.

    The watermark follows the largest event time seen, so a single reading
    stamped far in the future (a broken clock, an epoch past 2038) would close
    every current hour and drop all later lines.  Lines whose event time is more
    than ``max_ahead_seconds`` after their file's write time are therefore kept
    out of this job.  The watermark needs a TIMESTAMP, so event time is
    ``timestamp_seconds``; the emitted window_start is the UTC wall-clock hour
    as TIMESTAMP_NTZ.
    """
    t = (timed_lines(lines)
         .where(F.col("timestamp") <= F.unix_seconds("written_at") + max_ahead_seconds)
         .withColumn("event_time", F.timestamp_seconds("timestamp")))
    measures = {src: parse_measure_units(src) for src in HOURLY_MEASURES}
    agg = (t.select("sensor_number", "event_time", *[v.alias(k) for k, v in measures.items()])
           .withWatermark("event_time", delay)
           .groupBy("sensor_number", F.window("event_time", "1 hour"))
           .agg(F.count(F.lit(1)).alias("line_count"),
                *[exact_mean(k).alias(f"avg_{v}")
                  for k, v in HOURLY_MEASURES.items()]))
    out = agg.select("sensor_number",
                     epoch_to_timestamp(F.unix_seconds(F.col("window.start"))).alias("window_start"),
                     "line_count", F.col("avg_temp"), F.col("avg_humidity"),
                     F.col("avg_light_level"))
    w = out.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return start(w, checkpoint, available_now)
