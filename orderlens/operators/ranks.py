"""Exact ranks within groups of any size.

``rank().over(Window.partitionBy(group))`` sorts each group in one task. Here all
rows are put in order at once, range by range, and numbered. A row's rank is the
distance from the first row of its group to the first row with its value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quantiles import global_position


def rank_in_group(df: DataFrame, group: list[str], value: str, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the rank of ``value``, ascending, among rows equal in ``group``.

    Equal values share a rank and the next one skips; nulls come first and nulls
    in ``group`` are equal. ``key`` spreads equal values over the ranges. Only one row
    per group and distinct value is joined back.
    """
    placed = global_position(df, [F.col(c) for c in [*group, value, key]], partitions, prefix="_rank")
    ties = placed.groupBy(*group, value).agg(F.min("_rank_pos").alias("_first"))
    starts = ties.groupBy(*group).agg(F.min("_first").alias("_start"))
    ranks = _join_equal(ties, starts, group).withColumn(out, (F.col("_first") - F.col("_start") + 1).cast("int")).drop("_first", "_start")
    return _join_equal(placed, ranks, [*group, value]).select(*df.columns, out)


def _join_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where null equals null."""
    renamed = right.withColumnsRenamed({k: f"_same_{k}" for k in keys})
    matches = [left[k].eqNullSafe(renamed[f"_same_{k}"]) for k in keys]
    condition = matches[0]
    for match in matches[1:]:
        condition = condition & match
    return left.join(renamed, condition).drop(*[f"_same_{k}" for k in keys])
