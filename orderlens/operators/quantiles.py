"""Exact equal-count tiles (``NTILE``) over a global order, without a
single-partition window.

``ntile(k).over(Window.orderBy(...))`` moves every row into one task. Here the
rows are range-partitioned on the full ordering (which is unique, so even a
metric value shared by a third of all rows is split across partitions),
sorted inside each partition, and numbered there. A row's global position is
its partition's offset plus its number inside the partition; the offsets come
from a table with one row per partition, whose size is bounded by the
partition count and is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.store import scratch_table

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[Column], partitions: int | None = None,
                    prefix: str = "_gp") -> DataFrame:
    """Add ``<prefix>_pos`` (0-based position in ``order``) and ``<prefix>_n``
    (row count). ``order`` must be a total order (ties broken by a key)."""
    spark = df.sparkSession
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the record number inside the partition in the lower 33 bits
    mid = F.monotonically_increasing_id()
    pid, rn = f"{prefix}_pid", f"{prefix}_rn"
    ranged = ranged.withColumn(f"{prefix}_mid", mid).withColumns({
        pid: F.shiftright(F.col(f"{prefix}_mid"), 33),
        rn: F.col(f"{prefix}_mid").bitwiseAND(F.lit(_LOW_BITS)),
    }).drop(f"{prefix}_mid")
    ranged = scratch_table(ranged, "tiles")
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("_cnt"))
    # one row per partition: a table bounded by the partition count
    w = Window.orderBy(pid)
    offsets = counts.select(
        pid,
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias(f"{prefix}_n"),
    )
    out = ranged.join(F.broadcast(offsets), pid)
    return out.withColumn(f"{prefix}_pos", F.col("_off") + F.col(rn)).drop("_off", pid, rn)


def tile_of(pos: Column, n: Column, k: int) -> Column:
    """Tile number (1..k) of a 0-based position among n rows, with the same
    group sizes as Spark's ``ntile``: the first ``n mod k`` tiles hold one
    extra row."""
    b = F.floor(n / k).cast("long")
    m = (n % k).cast("long")
    t = m * (b + 1)
    first = F.floor(pos / (b + 1)) + 1
    rest = m + F.floor((pos - t) / F.greatest(b, F.lit(1))) + 1
    return F.when(pos < t, first).otherwise(rest).cast("int")


def exact_ntile(df: DataFrame, k: int, order: list[Column], out: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` plus column ``out`` = ``ntile(k)`` over ``order``, computed in parallel."""
    p = f"_nt_{out}"
    pos = global_position(df, order, partitions, prefix=p)
    return pos.withColumn(out, tile_of(F.col(f"{p}_pos"), F.col(f"{p}_n"), k)).drop(
        f"{p}_pos", f"{p}_n")
