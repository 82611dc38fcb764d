"""Numbers rows in a given order without bringing a group's rows together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offsets(rows: DataFrame, path: Sequence[str], ties: Sequence[Column | str], weight: str | None = None,
                 within: int = 0) -> DataFrame:
    """Adds ``position``, ``before`` and ``total``: rank from 0, sum of ``weight`` before the row, number of rows.

    Rows are ordered by the columns of ``path`` and then by ``ties``; the first
    ``within`` columns of the path name groups that are numbered apart. Only
    rows with the same whole path are sorted together, so its last column should
    split large groups; of the rest only counts are summed up, level by level.
    """
    amount = F.col(weight).cast("long") if weight else F.lit(0).cast("long")
    level = rows.groupBy(*path).agg(F.count("*").alias("_rows"), F.sum(amount).alias("_sum"))
    table = level.select(*path, F.lit(0).cast("long").alias("_rank"), F.lit(0).cast("long").alias("_start"))
    for depth in range(len(path), within, -1):
        keys, parent = list(path[:depth]), list(path[:depth - 1])
        order = Window.partitionBy(*parent).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
        sums = level.select(*[F.col(k).alias(f"_{k}") for k in keys],
                            F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_r"),
                            F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_s"))
        same = [table[k].eqNullSafe(sums[f"_{k}"]) for k in keys]
        table = table.join(sums, _all(same)).select(
            *path, (F.col("_rank") + F.col("_r")).alias("_rank"), (F.col("_start") + F.col("_s")).alias("_start"))
        level = level.groupBy(*parent).agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
    groups = level.select(*[F.col(k).alias(f"_{k}") for k in path[:within]], F.col("_rows").alias("total"))
    table = (table.join(groups, _all([table[k].eqNullSafe(groups[f"_{k}"]) for k in path[:within]]))
             .select(*[F.col(k).alias(f"_{k}") for k in path], "_rank", "_start", "total"))
    own = Window.partitionBy(*path).orderBy(*ties)
    placed = rows.join(table, _all([rows[k].eqNullSafe(table[f"_{k}"]) for k in path]))
    earlier = F.coalesce(F.sum(amount).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.select(*rows.columns, (F.col("_rank") + F.row_number().over(own) - 1).alias("position"),
                         (F.col("_start") + earlier).alias("before"), "total")


def _all(conditions: list[Column]) -> Column:
    found = F.lit(True)
    for x in conditions:
        found = found & x
    return found
