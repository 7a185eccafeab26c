"""Ordered operations within a key that stay parallel when one key is hot.

A window partitioned by a key sends all rows of that key to one task; a
reseller account or a monitoring crawler can hold a tenth of a table. These
operators partition by ``(key, bucket)`` instead, where ``bucket`` is a time
chunk that is monotone in the row order, and repair the chunk boundaries
from a per-chunk summary. The summary has one row per key and non-empty
chunk, so the only window over a whole key runs on at most
``time span / chunk length`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import MICROS_PER_DAY


def time_bucket(ts: Column, bucket_micros: int) -> Column:
    """Chunk number of an instant (or a date, in days) for ``bucket_micros``-long chunks."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("long")


def date_bucket(d: Column, days: int = 30) -> Column:
    """Chunk number of a date for ``days``-long chunks."""
    return F.floor(F.unix_date(d) / F.lit(days)).cast("long")


def previous_in_key(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                    bucket: Column, prefix: str = "prev_", reverse: bool = False) -> DataFrame:
    """Add ``prefix + v`` = value ``v`` of the previous row of the same key in
    ``order`` (NULL for a key's first row), like ``lag`` over
    ``partitionBy(keys).orderBy(order)``; with ``reverse`` the next row instead
    (``lead``). ``bucket`` must not decrease along ``order`` and ``order`` must
    be a total order within a key."""
    b = "_bucket"
    d = df.withColumn(b, -bucket if reverse else bucket)
    sort = [F.desc(o) for o in order] if reverse else [F.asc(o) for o in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    d = d.withColumns({f"_l_{v}": F.lag(v).over(w) for v in values})
    d = d.withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    pick = F.min_by if reverse else F.max_by
    last = pick(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    summary = d.groupBy(*keys, b).agg(last.alias("_last"))
    # one row per key and non-empty chunk
    wk = Window.partitionBy(*keys).orderBy(b)
    carry = summary.select(*keys, b, F.lag("_last").over(wk).alias("_carry"))
    d = d.join(carry, [*keys, b], "left")
    return d.withColumns({
        f"{prefix}{v}": F.when(F.col("_first_in_bucket"), F.col(f"_carry.{v}")).otherwise(F.col(f"_l_{v}"))
        for v in values
    }).drop(b, "_first_in_bucket", "_carry", *[f"_l_{v}" for v in values])


def sessionize(events: DataFrame, key: str, ts: str, tie: str, gap_micros: int,
               bucket_micros: int = 3_600_000_000, dedupe: bool = False) -> DataFrame:
    """Add ``session_start`` to every event: a new session starts at a key's
    first event and wherever the gap to the previous event exceeds
    ``gap_micros`` (an equal gap continues the session).

    Events are windowed per ``(key, hour chunk)``; the start of the session
    in force when a chunk begins is carried in from earlier chunks through a
    running maximum over the chunk summary. With ``dedupe``, rows repeating a
    ``tie`` value (redelivered copies, which share key and time) are kept
    once, inside the same shuffle that feeds the windows.
    """
    b = "_bucket"
    t = F.unix_micros(F.col(ts))
    d = events.withColumns({b: time_bucket(F.col(ts), bucket_micros), "_t": t}).repartition(key, b)
    if dedupe:
        # copies share (key, chunk), so hash partitioning on (key, chunk) already clusters them
        first = F.row_number().over(Window.partitionBy(key, b, tie).orderBy("_t"))
        d = d.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")
    w = Window.partitionBy(key, b).orderBy("_t", tie)
    d = d.withColumns({
        "_prev_t": F.lag("_t").over(w),
        "_first_in_bucket": F.row_number().over(w) == 1,
    })
    # a start found inside the chunk (the chunk's first event is decided below)
    inner_start = (~F.col("_first_in_bucket")) & ((F.col("_t") - F.col("_prev_t")) > gap_micros)
    d = d.withColumn("_inner_start_t", F.when(inner_start, F.col("_t")))
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_run_start_t", F.max("_inner_start_t").over(w_run))
    summary = d.groupBy(key, b).agg(
        F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"),
        F.max("_inner_start_t").alias("_max_inner"))
    wk = Window.partitionBy(key).orderBy(b)
    prev_last = F.lag("_last_t").over(wk)
    summary = summary.withColumn(
        "_first_is_start", prev_last.isNull() | ((F.col("_first_t") - prev_last) > gap_micros))
    chunk_last_start = F.greatest(
        F.col("_max_inner"), F.when(F.col("_first_is_start"), F.col("_first_t")))
    summary = summary.withColumn("_chunk_last_start", chunk_last_start)
    summary = summary.select(
        key, b, "_first_is_start", "_first_t",
        F.max("_chunk_last_start").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_in"))
    d = d.join(summary, [key, b], "left")
    start = F.greatest(F.col("_run_start_t"),
                       F.when(F.col("_first_is_start"), F.col("_first_t")),
                       F.col("_carry_in"))
    return d.withColumn("session_start", F.timestamp_micros(start)).drop(
        b, "_t", "_prev_t", "_first_in_bucket", "_inner_start_t", "_run_start_t",
        "_first_is_start", "_first_t", "_carry_in")


def asof_lookup(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                values: list[str], bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """For each left row, the ``values`` of the right row of the same key with
    the greatest ``right_ts`` strictly below ``left_ts`` (NULL when none).

    Left and right rows are merged into one time-ordered stream per
    ``(key, chunk)`` and the latest right row is carried forward, so no pairs
    of left and right rows are ever formed. ``right_ts`` must be unique per key.
    """
    b = "_bucket"
    payload = F.struct(*[F.col(v) for v in values])
    payload_type = right.select(payload.alias("p")).schema["p"].dataType
    row_type = left.select(F.struct(*[F.col(c) for c in left.columns]).alias("r")).schema["r"].dataType
    l = left.select(
        F.col(key), time_bucket(F.col(left_ts), bucket_micros).alias(b),
        F.unix_micros(F.col(left_ts)).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(payload_type).alias("_payload"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"))
    r = right.select(
        F.col(key), time_bucket(F.col(right_ts), bucket_micros).alias(b),
        F.unix_micros(F.col(right_ts)).alias("_t"), F.lit(1).alias("_side"), payload.alias("_payload"),
        F.lit(None).cast(row_type).alias("_row"))
    # latest right row per chunk, carried into later chunks of the same key
    last = r.groupBy(key, b).agg(F.max_by("_payload", "_t").alias("_last")).withColumn(
        "_is_left", F.lit(False))
    wanted = l.select(key, b).distinct().withColumns(
        {"_last": F.lit(None).cast(payload_type), "_is_left": F.lit(True)})
    wk = Window.partitionBy(key).orderBy(b, F.col("_is_left").desc())
    carry = last.unionByName(wanted).select(
        key, b, "_is_left",
        F.last("_last", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    ).where("_is_left").drop("_is_left")
    # inside a chunk, a left row sorts before a right row of the same instant (strictly below)
    w = Window.partitionBy(key, b).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, -1)
    found = l.unionByName(r).withColumn("_in", F.last("_payload", ignorenulls=True).over(w)).where(
        F.col("_side") == 0)
    found = found.join(carry, [key, b], "left").select(
        "_row", F.coalesce("_in", "_carry").alias("_match"))
    return found.select(*[F.col(f"_row.{c}").alias(c) for c in left.columns],
                        *[F.col(f"_match.{v}").alias(v) for v in values])
