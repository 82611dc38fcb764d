"""Streaming readers for the feed and the landed reading files.

Files are the stream transport here: a folder that new files keep arriving in,
read with an explicit schema (no inference on a stream).  The same readers take
Parquet tables or JSON-lines landing folders.  Where a message bus connector is
installed, ``feed_from_bus`` subscribes to it instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hothouse.functions.measures import MEASURE_COLUMNS
from hothouse.functions.messages import json_integer, json_measure
from hothouse.schemas import FEED_MESSAGES, LANDED_READINGS, READING_LINE

# A landed file is named probe-feed-N-YYYY-MM-DD-HH-MM-SS-<uuid>.json; the time is its write time.
LANDED_NAME_TIME = r"(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-[^/]*$"


def _file_stream(spark: SparkSession, schema, path: str, glob: str | None, max_files: int | None,
                 options: dict | None):
    # By default a stream skips files that are a week older than the newest: backfills would be lost.
    r = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def feed_stream(spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None,
                fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Feed events (msg_seq, channel, event_kind, received_at, payload) arriving as files under ``path``."""
    return _file_stream(spark, FEED_MESSAGES, path, glob, max_files, options).format(fmt).load(path)


def feed_from_bus(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Feed events from a Kafka topic whose values are feed rows as JSON (needs the Kafka connector)."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select(F.from_json(F.col("value").cast("string"), FEED_MESSAGES).alias("m")).select("m.*")


def landed_table_stream(spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None,
                        options: dict | None = None) -> DataFrame:
    """Landed reading lines stored as Parquet with file_path and written_at columns.

    ``part`` names the stored file that holds the line: lines of one landed file
    may be spread over several, which can arrive in different micro-batches.
    """
    lines = _file_stream(spark, LANDED_READINGS, path, glob, max_files, options).parquet(path)
    return lines.select("*", F.col("_metadata.file_path").alias("part"))


def landed_json_stream(spark: SparkSession, root: str, max_files: int | None = None,
                       archive_dir: str | None = None) -> DataFrame:
    """Landed JSON-lines reading files under hourly folders of ``root``.

    Measures are read as text (a quoted number read as DOUBLE would become
    NULL); file_path is the path below ``root`` and written_at the time in the
    file's name.  Both ``.json`` and ``.txt`` files are taken, since Spark's
    text sink names its files ``.txt``.  With ``archive_dir`` processed files are
    moved there after they are committed.
    """
    opts = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{json,txt}"}
    if archive_dir:
        opts.update({"cleanSource": "archive", "sourceArchiveDir": archive_dir})
    df = _file_stream(spark, READING_LINE, root, None, max_files, opts).json(root)
    return _with_file_columns(df, root)


def enriched_file_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Reading lines of the files that the feed's enrichment lands, measures as text.

    Probes send measures as JSON numbers or as text, and times as whole numbers
    in any notation; what is neither has no measure or time.
    """
    lines = _file_stream(spark, "value STRING", root, None, max_files, {"recursiveFileLookup": "true"}).text(root)
    parsed = lines.select(F.try_parse_json("value").alias("v"), F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_modification_time").alias("written_at"))
    return parsed.select(
        F.try_variant_get("v", "$.reading_id", "string").alias("reading_id"),
        F.try_variant_get("v", "$.sensor_number", "bigint").alias("sensor_number"),
        json_integer("v", "$.timestamp").alias("timestamp"),
        *[json_measure("v", f"$.{m}").alias(m) for m in MEASURE_COLUMNS], "file_path", "written_at")


def load_readings_json(spark: SparkSession, root: str, broken_lines_dir: str | None = None) -> DataFrame:
    """Batch load of every landed JSON-lines reading file below ``root`` (recursive).

    A line that is not a JSON object of the expected types fails the load. With
    ``broken_lines_dir`` such lines are written there with their file, and the
    others are loaded.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.{json,txt}")
    if broken_lines_dir is None:
        return _with_file_columns(reader.schema(READING_LINE).option("mode", "FAILFAST").json(root), root)
    lines = reader.schema(StructType([*READING_LINE.fields, StructField("broken", StringType())])).option(
        "columnNameOfCorruptRecord", "broken").json(root)
    # Spark reads the broken text only together with a column of the file, hence reading_id.
    (lines.where("broken is not null").select(F.col("_metadata.file_path").alias("file_path"), "reading_id", "broken")
     .write.mode("append").parquet(broken_lines_dir))
    return _with_file_columns(lines.where("broken is null"), root)


def _with_file_columns(df: DataFrame, root: str) -> DataFrame:
    full = F.col("_metadata.file_path")
    prefix = re.escape(root.rstrip("/").replace("file://", "").split(":", 1)[-1]) + "/"
    rel = F.regexp_replace(full, r"^.*?" + prefix, "")
    parts = [F.regexp_extract(full, LANDED_NAME_TIME, i) for i in range(1, 7)]
    stamp = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "),
                     parts[3], F.lit(":"), parts[4], F.lit(":"), parts[5])
    written = F.coalesce(F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
                         F.col("_metadata.file_modification_time"))
    return df.select(*READING_LINE.fieldNames(), rel.alias("file_path"), written.alias("written_at"))
