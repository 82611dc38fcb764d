"""Runs a function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def carried(docs: DataFrame, text: str, keep: Sequence[str] | None, beside: Sequence[str] = ()) -> DataFrame:
    """``doc``: a struct of the columns named by ``keep`` (all if None); ``text``: the text, null as it is; then ``beside``."""
    names = docs.columns if keep is None else list(keep)
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("doc"),
                       docs[f"`{text}`"].cast("string").alias("text"), *beside)


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[..., Sequence]], results: str,
              text: str = "text", keep: Sequence[str] | None = None, beside: Sequence[str] = ()) -> DataFrame:
    """Adds the columns of the DDL string ``results`` to each row of ``docs``.

    ``prepare`` runs once in each task and returns the function that turns an
    Arrow array of texts (nulls included) into one array for each column. It is
    also given the columns named by ``beside``.
    """
    source = carried(docs, text, keep, beside)
    schema = StructType([source.schema["doc"], *StructType.fromDDL(results).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            made = compute(*batch.columns[1:])
            columns = [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type)
                       for x, f in zip(made, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=arrow.names)

    return source.mapInArrow(run, schema)
