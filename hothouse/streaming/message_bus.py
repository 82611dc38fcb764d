"""A message bus kept as files, whose consumers see a micro-batch whole or not at all.

Each task writes its records to a file of its own. When all tasks are done, one
small file lists theirs: only then do the records exist for consumers. A write
that fails half-way leaves files that no list names, and a micro-batch that is
written again replaces its list. So each record is delivered once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage

from hothouse.operators.feed import bus_records
from hothouse.session import path_exists
from hothouse.sources.message_feed import MessageFeed
from hothouse.streaming.common import start

RECORDS = "msg_seq BIGINT, key STRING, value BINARY"
DELIVERIES = "batch_id BIGINT, file STRING, records BIGINT"
#: Sequence numbers whose records are put in order together.
BLOCK = 100_000


@dataclass
class Written(WriterCommitMessage):
    file: str
    records: int


class MessageBus(DataSource):
    """Option ``path``: the folder of the bus, on storage that pyarrow can write to and all executors share."""

    @classmethod
    def name(cls) -> str:
        return "message_bus"

    def streamWriter(self, schema, overwrite: bool) -> BusWriter:
        return BusWriter(self.options["path"])


class BusWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def _put(self, folder: str, name: str, batches: Iterator[pa.RecordBatch]) -> int:
        """Writes a file under a hidden name and shows it when it is whole."""
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{root}/{folder}")
        hidden, rows, writer = f"{root}/{folder}/.{name}-{uuid.uuid4().hex}", 0, None
        with system.open_output_stream(hidden) as out:
            for batch in batches:
                writer = writer or pq.ParquetWriter(out, batch.schema)
                writer.write_batch(batch)
                rows += len(batch)
            if writer is not None:
                writer.close()
        if writer is None:
            system.delete_file(hidden)
        else:
            system.move(hidden, f"{root}/{folder}/{name}")
        return rows

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name = f"{uuid.uuid4().hex}.parquet"
        return Written(name, self._put("records", name, iterator))

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        done = [m for m in messages if m is not None and m.records]
        table = pa.record_batch({"batch_id": pa.array([batchId] * len(done), pa.int64()), "file": pa.array([m.file for m in done], pa.string()),
                                 "records": pa.array([m.records for m in done], pa.int64())})
        self._put("deliveries", f"{batchId}.parquet", iter([table]))

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m is not None and m.records:
                system.delete_file(f"{root}/records/{m.file}")


def relay_feed(spark: SparkSession, feed: str, bus: str, checkpoint: str, until: int | None = None, sink: type[DataSource] = MessageBus,
               available_now: bool = True, options: dict | None = None):
    """Send each accepted message of the feed to the bus once, enriched and keyed by sensor number.

    Stopped and started again with the same ``checkpoint``, it goes on after the
    last message whose micro-batch was delivered. ``until`` ends the feed early.
    """
    spark.dataSource.register(MessageFeed)
    spark.dataSource.register(sink)
    reader = spark.readStream.format(MessageFeed.name()).option("path", feed)
    messages = (reader if until is None else reader.option("until", str(until))).load()
    writer = bus_records(messages).writeStream.format(sink.name()).option("path", bus).options(**(options or {}))
    return start(writer, checkpoint, available_now)


def deliveries(spark: SparkSession, bus: str) -> DataFrame:
    """``batch_id``, ``file`` and ``records`` of each delivered file."""
    path = f"{bus}/deliveries"
    return spark.read.schema(DELIVERIES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DELIVERIES)


def read_bus(spark: SparkSession, bus: str) -> DataFrame:
    """``msg_seq, key, value, position`` of all delivered records; ``position`` numbers those of a key in reading order, from 1.

    A micro-batch follows on the one before, so records are read in order of
    ``msg_seq``. They are numbered within blocks of it, and blocks are added up,
    so that no task holds all records of a key.
    """
    if not path_exists(spark, f"{bus}/records"):
        return spark.createDataFrame([], f"{RECORDS}, position BIGINT")
    files = spark.read.schema(RECORDS).parquet(f"{bus}/records").withColumn("file", F.col("_metadata.file_name"))
    found = files.join(deliveries(spark, bus), "file", "left_semi").withColumn("block", F.floor(F.col("msg_seq") / BLOCK))
    blocks = found.groupBy("key", "block").agg(F.count(F.lit(1)).alias("records"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("key", "block", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("key", "block").orderBy("msg_seq"))
    return found.withColumn("own", own).join(before, ["key", "block"]).select(
        "msg_seq", "key", "value", (F.col("before") + F.col("own")).alias("position"))
