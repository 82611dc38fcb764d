"""Batch readers for the raw landed formats: customer JSON files, the sensor CSV, inferred JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.functions.measures import truncate_utf8
from hothouse.schemas import CUSTOMER_FILE, SENSOR_REPORT_CSV


def load_customers_json(spark: SparkSession, root: str, max_bytes: int = 256) -> DataFrame:
    """One customer object per file in letter folders; strings cut to ``max_bytes`` UTF-8 bytes."""
    df = (spark.read.schema(CUSTOMER_FILE).option("recursiveFileLookup", "true")
          .option("multiLine", "true").option("pathGlobFilter", "*.json").json(root))
    return df.select(*[truncate_utf8(c, max_bytes).alias(c) for c in CUSTOMER_FILE.fieldNames()],
                     F.col("_metadata.file_path").alias("file_path"))


def load_sensors_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sensor sales report CSV: 12 columns by position, one header line, quotes doubled inside fields.

    A malformed line fails the load (no error tolerance).
    """
    return (spark.read.schema(SENSOR_REPORT_CSV)
            .options(header=True, escape='"', quote='"', mode="FAILFAST", enforceSchema=True)
            .csv(path))


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON through a path or glob and infer its schema (costs an extra pass over the data)."""
    return spark.read.json(path)
