"""The message feed as a streaming source of its own, whose offsets are sequence numbers.

The feed's messages are stored as Parquet files that keep growing in number. A
file stream remembers which files it has read; this source remembers the last
sequence number, so that it goes on exactly there however files are cut, merged
or listed again. Row groups are the partitions: their statistics tell which of
them hold new messages, and only these are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from hothouse.schemas import FEED_MESSAGES


@dataclass
class RowGroup(InputPartition):
    """A row group and the sequence numbers wanted of it: above ``after``, up to ``last``."""

    file: str
    group: int
    after: int
    last: int


class MessageFeed(DataSource):
    """Options: ``path``, a file or folder that pyarrow can open; ``until``, the last message to read (default: all)."""

    @classmethod
    def name(cls) -> str:
        return "message_feed"

    def schema(self):
        return FEED_MESSAGES

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedReader(self.options["path"], int(self.options.get("until", 1 << 62)))


class FeedReader(DataSourceStreamReader):
    def __init__(self, path: str, until: int):
        self.path, self.until = path, until
        self.known: dict[str, list[tuple[int, int]]] = {}

    def ranges(self) -> dict[str, list[tuple[int, int]]]:
        """Smallest and largest sequence number of each row group of each file; files never change once written."""
        system, root = fs.FileSystem.from_uri(self.path)
        whole = system.get_file_info(root)
        files = [whole] if whole.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        for info in files:
            if info.is_file and info.path.endswith(".parquet") and info.path not in self.known:
                with system.open_input_file(info.path) as file:
                    meta = pq.ParquetFile(file).metadata
                at = meta.schema.names.index("msg_seq")
                stats = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
                self.known[info.path] = [(s.min, s.max) if s is not None and s.has_min_max else (-(1 << 62), 1 << 62) for s in stats]
        return self.known

    def initialOffset(self) -> dict:
        return {"msg_seq": -1}

    def latestOffset(self) -> dict:
        return {"msg_seq": min(self.until, max((high for file in self.ranges().values() for _, high in file), default=-1))}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        after, last = start["msg_seq"], end["msg_seq"]
        return [RowGroup(file, i, after, last) for file, groups in self.ranges().items()
                for i, (low, high) in enumerate(groups) if high > after and low <= last]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        shape = to_arrow_schema(FEED_MESSAGES)
        with system.open_input_file(partition.file) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.group], columns=shape.names):
                seq = batch["msg_seq"]
                new = batch.filter(pc.and_(pc.greater(seq, partition.after), pc.less_equal(seq, partition.last)))
                yield pa.RecordBatch.from_arrays([new[f.name].cast(f.type) for f in shape], schema=shape)
