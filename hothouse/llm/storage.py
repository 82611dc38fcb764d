"""Writes intermediate tables to the shared work folder, so that they are computed once and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hothouse.session import new_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written as Parquet and read again."""
    path = f"{new_work_dir(frame.sparkSession, 'llm')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
