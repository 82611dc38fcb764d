"""Helpers shared by the streaming jobs: triggers, batch-partitioned tables, merged partial sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hothouse.functions.measures import mean_from_parts, total


def start(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint: drain what is available now, or run on a processing-time trigger."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "300 seconds")
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_batch(df: DataFrame, table_dir: str, batch_id: str | int) -> None:
    """Replace one batch's partition of a table, so a replayed micro-batch overwrites its own rows."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """A batch-partitioned table with an explicit schema (batch_id included); empty when absent."""
    full = f"{schema}, batch_id STRING"
    try:
        return spark.read.schema(full).parquet(table_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def merged_means(partials: DataFrame, keys: list[str], measures: list[str], count_col: str = "line_count") -> DataFrame:
    """Merge per-batch ``sum_<m>``/``n_<m>`` partials into means per key (never a mean of means)."""
    aggs = [F.sum(count_col).alias(count_col)]
    for m in measures:
        aggs += [total(f"sum_{m}").alias(f"sum_{m}"), F.sum(f"n_{m}").alias(f"n_{m}")]
    g = partials.groupBy(*keys).agg(*aggs)
    return g.select(*keys, count_col, *[mean_from_parts(f"sum_{m}", f"n_{m}").alias(f"avg_{m}") for m in measures])
