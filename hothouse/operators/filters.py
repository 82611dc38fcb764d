"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, computing the columns it uses only once.

    Catalyst pushes a filter below the projection that defines its columns and
    substitutes their definitions, so an expensive expression (a JSON parse, a
    regular expression) would run once in the filter and again in the
    projection.  The condition is evaluated as a one-element ``explode``, which
    the optimizer does not push through.
    """
    return (df.select("*", F.explode(F.array(condition)).alias("_keep"))
            .where(F.col("_keep")).drop("_keep"))
