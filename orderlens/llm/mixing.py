"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each of which takes one block of words from one
source. Slot i gets the golden-ratio point frac(i * phi), which falls into one
source's share of [0, 1). Such points spread evenly, so every stretch of the
mix is close to the target weights, not just the whole. Within a source, its
documents lie in a fixed random order, cut into blocks of equal words; the
source's r-th slot takes its r-th block, starting over when all are used.

Documents are placed by running totals per (source, hash bucket), and slots are
ranked per (source, stretch of slots), so a source that holds most of the corpus
still spreads over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path

PHI_DIGITS = 6180339887498948482045868343656381177203  # (sqrt(5) - 1) / 2, times 10^40
BUCKETS = 1024  # hash buckets per source
STRETCH = 8192  # slots ranked together


@dataclass(frozen=True)
class MixPlan:
    """Weights go to sources in code-point order, null last, and repeat."""

    weights: tuple[int, ...] = (5, 2, 1)
    max_repeats: int = 3  # a target stops at so many times its source's words
    block_words: int = 32


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """From ``source`` and ``source_size``, one row per source: its ``target``.

    The targets share the total size by weight. One that passes its limit stops
    there and the others share what is left, until none is above. With sources
    in order of limit / weight, those that stop come first, and the level of the
    rest is what is left over at the first that does not.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(plan.max_repeats)
    weights = F.array(*[F.lit(w) for w in plan.weights])
    return (
        sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(named) - 1, F.lit(len(plan.weights)))))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                    / F.sum("weight").over(onward))
        .withColumn("level", F.when(limit > F.col("level") * F.col("weight"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.coalesce(F.least(limit.cast("double"), F.col("level") * F.col("weight")),
                                                    limit.cast("double")).alias("target")))


def place_documents(docs: DataFrame, size: Column) -> DataFrame:
    """Lay every source's documents end to end in a fixed random order.

    Returns ``row`` (all columns of ``docs``), ``source``, ``key`` (the source,
    never null), ``size`` and ``start``: the words of the source before it.
    """
    rows = docs.select(F.struct("*").alias("row"), "source", size.alias("size")).select(
        "row", "source", "size", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.xxhash64("row").alias("order"), F.hash("row").alias("tie"))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("key", "bucket").agg(F.sum("size").alias("n")).select(
        "key", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("key", "bucket").orderBy("order", "tie").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(buckets, ["key", "bucket"]).select(
        "row", "source", "key", "size", (F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start"))


def schedule(spark: SparkSession, targets: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The slots of the mix: ``slot``, ``key`` and the ``block`` it takes from that source.

    Reads one row per source on the driver, for the sources' shares of [0, 1).
    """
    sources = [r for r in targets.collect() if r.source_size]
    total = math.fsum(r.target for r in sources)
    ends = [math.fsum(r.target for r in sources[:i + 1]) / total for i in range(len(sources))]
    shares = F.array(*[F.lit(end) for end in ends[:-1]]).cast("array<double>")
    keys = F.array(*[F.lit("" if r.source is None else f"={r.source}") for r in sources]).cast("array<string>")
    blocks = F.array(*[F.lit(-(-r.source_size // plan.block_words)) for r in sources]).cast("array<long>")

    def phi_times(n: int) -> float:
        return n * PHI_DIGITS % 10**40 / 10**40

    # In two parts, so that the fraction stays exact for any number of slots.
    high, low = F.shiftright("id", 20), F.col("id").bitwiseAND(F.lit((1 << 20) - 1))
    point = F.pmod(high * F.lit(phi_times(1 << 20)) + low * F.lit(phi_times(1)), F.lit(1.0))
    slots = spark.range(math.ceil(total / plan.block_words)).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / STRETCH).alias("stretch"),
        F.size(F.filter(shares, lambda end: end <= point)).alias("which"))
    earlier = Window.partitionBy("which").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = slots.groupBy("which", "stretch").agg(F.count("*").alias("n")).select(
        "which", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.row_number().over(Window.partitionBy("which", "stretch").orderBy("slot")) - 1
    n_blocks = F.get(blocks, F.col("which"))
    return (slots.join(stretches, ["which", "stretch"]).withColumn("rank", rank)
            .where(F.col("rank") < n_blocks * F.lit(plan.max_repeats))
            .select("slot", F.get(keys, F.col("which")).alias("key"), F.pmod("rank", n_blocks).alias("block")))


def mix_blocks(placed: DataFrame, slots: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """What each slot takes: ``slot``, and ``first`` to ``last`` (exclusive) words
    of the document at (``key``, ``start``)."""
    width = F.lit(plan.block_words).cast("long")
    start, end = F.col("start"), F.col("start") + F.col("size")
    first = F.floor(start / width)
    parts = placed.where("size > 0").select("key", "start", "size", F.explode(
        F.sequence(first, F.floor((end - 1) / width))).alias("block"))
    return slots.join(parts, ["key", "block"]).select(
        "slot", "key", "start", (F.greatest(F.col("block") * width, start) - start).alias("first"),
        (F.least((F.col("block") + 1) * width, end) - start).alias("last"))


def mix_counts(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How much the mix takes of every document of ``docs`` (``doc_id``, ``text``,
    ``source``): ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes are in words; a null or empty text has none and is never taken. A null
    source is a source of its own. Repeated rows are mixed as separate documents.
    """
    docs = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), plan)
    placed = place_documents(docs, F.col("size"))
    taken = mix_blocks(placed, schedule(docs.sparkSession, targets, plan), plan).groupBy("key", "start").agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"))
    named = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")
    got = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return placed.join(taken, ["key", "start"], "left").join(named, "key").select(
        "row.doc_id", "size", "source_size", "target", got.alias("taken"))


def mix_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as slots take the
    block in which it begins, columns unchanged. Documents without words have no
    place in a mix."""
    sized = docs.select("source", count_words(F.col("text")).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), plan)
    placed = place_documents(docs, count_words(F.col("text"))).where("size > 0").withColumn(
        "block", F.floor(F.col("start") / plan.block_words))
    return schedule(docs.sparkSession, targets, plan).join(placed, ["key", "block"]).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a mix of all documents by source."""
    return mix_counts(spark.read.parquet(table_path(data_dir, "documents")))
