"""Joins in which one key may hold a large share of all rows.

A shuffle join sends all rows of a key to one task. Here the rows of keys with
very many of them are dealt into slices, and the other side's rows of these keys
are repeated once per slice. Each slice is a key of its own, so it may go to
another task. All other keys are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: rows of one key that may meet in one task
ROWS_PER_SLICE = 1_000_000


def join_hot_keys(many: DataFrame, one: DataFrame, key: str, rows_per_key: DataFrame, spread: str, how: str = "left",
                  rows_per_slice: int | None = None) -> DataFrame:
    """``many`` joined with ``one`` on ``key``; ``how`` is ``left`` or ``inner``.

    ``rows_per_key`` has each ``key`` once, with its number of ``rows`` in ``many``; keys it
    lacks are not split. ``spread`` is a column of ``many`` that tells rows of one key
    apart. At most one key per ``rows_per_slice`` rows is hot, so the list of hot keys is
    small enough to broadcast at any size: a millionth of the rows by default.
    """
    size = rows_per_slice or ROWS_PER_SLICE
    hot = F.broadcast(rows_per_key.where(F.col("rows") > size).select(key, F.ceil(F.col("rows") / size).cast("int").alias("_slices")))
    dealt = F.coalesce(F.pmod(F.xxhash64(spread), F.col("_slices")), F.lit(0)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    left = many.join(hot, key, "left").withColumn("_slice", dealt).drop("_slices")
    right = one.join(hot, key, "left").withColumn("_slice", every).drop("_slices")
    return left.join(right, [key, "_slice"], how).drop("_slice")
