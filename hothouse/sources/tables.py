"""Readers for the raw inputs stored as Parquet tables.

Each input lives at ``<root>/<name>.parquet``.  Reading with the declared schema
skips schema discovery; Catalyst prunes unused columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hothouse.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; the four telemetry inputs get their declared schema."""
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def landed_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_readings")


def feed_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_messages")


def sensor_report(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_report")


def crm_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_customers")
