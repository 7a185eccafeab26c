"""Joining documents whose word n-grams overlap, by chosen paths.

A document is the set of its 5-word shingles; two are linked if their Jaccard
similarity is 0.8 or more. Each set is stood for by ``tokens`` min-hash tokens,
which two sets share as often as they are similar. A run splits all sets into
buckets by a sampled token, then every bucket that is still large by further
ones, 1 / similarity of them on average, so that a similar pair is expected to
stay together once however deep the path. Small buckets are compared pair by
pair; runs are repeated until the target recall is met.

The candidates' connected groups are then compared exactly on their whole
texts, which gives each document its number of links and its class. Groups too
large for one task are cut into blocks, and each pair of blocks is a task of its
own. Only sums and the least linked id leave a task, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.arrays import grouped, mix, shingles, slices, text_bytes
from orderlens.llm.components import components
from orderlens.sources.raw import table_path
from orderlens.sources.store import scratch_table

FIRST = -(1 << 63)  # stands for a null id


@dataclass(frozen=True)
class JoinPlan:
    words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    tokens: int = 64
    bucket_sets: int = 64  # larger buckets are split again
    depth: int = 5  # after so many splits, blocks of the bucket are compared
    block_sets: int = 512
    block_bytes: int = 4 << 20

    @property
    def two_tokens(self) -> float:
        """How often a bucket is split by two tokens instead of one."""
        return 1 / self.similarity - 1

    @property
    def runs(self) -> int:
        """Runs after which a pair at the threshold has met with probability ``recall``."""
        meet = 1.0
        for _ in range(self.depth):
            one = self.similarity * meet
            meet = (1 - self.two_tokens) * one + self.two_tokens * (1 - (1 - one) ** 2)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - meet))


def min_hash(text: Column, plan: JoinPlan) -> Column:
    """The tokens of each whole text, 4 bytes each; null if it has no words."""
    factors = mix(np.arange(1, plan.tokens + 1, dtype=np.uint64)) | np.uint64(1)

    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20):
                hashes, before = shingles(*text_bytes(part.column(0)), plan.words)
                full = np.flatnonzero(np.diff(before))
                least = np.empty((len(full), plan.tokens), np.uint64)
                for k, factor in enumerate(factors if len(full) else ()):
                    least[:, k] = np.minimum.reduceat(hashes * factor, before[full])
                found: list[bytes | None] = [None] * len(part)
                for i, row in zip(full.tolist(), mix(least).astype("<u4")):
                    found[i] = row.tobytes()
                rows += found
            yield pa.array(rows, pa.binary())

    return F.arrow_udf(tokens, "binary")(text)


def split(nodes: DataFrame, plan: JoinPlan) -> DataFrame:
    """The next buckets of ``nodes`` (``set_id``, ``node``, ``tokens``): ``set_id``, ``node``."""
    def draw(k: int, n: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(k)), F.lit(n)).cast("int")

    one, two = draw(0, plan.tokens), draw(1, plan.tokens)
    which = F.when(draw(2, 10_000) < round(10_000 * plan.two_tokens), F.array_distinct(F.array(one, two))).otherwise(F.array(one))
    return nodes.select("set_id", "node", "tokens", F.explode(which).alias("k")).select(
        "set_id", F.xxhash64("node", "k", F.substring("tokens", F.col("k") * 4 + 1, F.lit(4))).alias("node"))


def chosen_buckets(sets: DataFrame, plan: JoinPlan) -> DataFrame:
    """The buckets to compare: ``set_id``, ``node`` and ``size``, 2 or more."""
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(plan.runs).cast("long")))
    level = sets.select("set_id", "tokens", roots.alias("node"))
    done = []
    for depth in range(1, plan.depth + 1):
        level = split(level, plan)
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = scratch_table(level.join(sizes, "node"), "buckets")
        if depth == plan.depth:
            return _union([*done, sized])
        done.append(sized.where(F.col("size") <= plan.bucket_sets))
        large = sized.where(F.col("size") > plan.bucket_sets)
        if large.isEmpty():
            return _union(done)
        level = large.select("set_id", "node").join(sets.select("set_id", "tokens"), "set_id")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each ``group`` out over ``blocks`` blocks and give every pair of blocks
    a ``key``; ``block`` tells the two apart. Rows of a key come together."""
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    rows = rows.withColumn("blocks", F.greatest(blocks.cast("long"), F.lit(1))).withColumn("block", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.withColumn("key", pair).withColumn("alone", F.col("blocks") == 1).drop("other", "blocks")
    return rows.repartition("key").sortWithinPartitions("key")


def _labels(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that each row reaches through ``near``."""
    labels = ids.copy()
    rows, columns = np.nonzero(near)
    while True:
        following = labels.copy()
        np.minimum.at(following, rows, labels[columns])
        if (following == labels).all():
            return labels
        labels = following


def candidate_links(buckets: DataFrame, sets: DataFrame, plan: JoinPlan) -> DataFrame:
    """Links ``a``, ``b`` that connect the sets which share enough tokens within a bucket."""
    # Four standard deviations below the threshold.
    enough = plan.tokens * plan.similarity - 4 * math.sqrt(plan.tokens * plan.similarity * (1 - plan.similarity))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "key"):
            if len(group) < 2:
                continue
            tokens = np.frombuffer(b"".join(group.column(2).to_pylist()), np.uint32).reshape(len(group), -1)
            near = np.zeros((len(group), len(group)), np.uint16)
            for column in np.ascontiguousarray(tokens.T):
                near += column[:, None] == column
            ids = group.column(1).to_numpy()
            labels = _labels(near >= enough, ids)
            linked = labels != ids
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(labels[linked])], ["a", "b"])

    rows = buckets.join(sets.select("set_id", "tokens"), "set_id")
    rows = in_blocks(rows, "node", F.when(F.col("size") <= plan.bucket_sets, 1).otherwise(F.ceil(F.col("size") / plan.block_sets)))
    return rows.select("key", "set_id", "tokens").mapInArrow(compare, "a long, b long").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[number] > 1
    owner, number = owner[shared], (np.cumsum(count > 1) - 1)[number[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        total += has @ has.T
    return total


def exact_links(groups: DataFrame, plan: JoinPlan) -> DataFrame:
    """From ``set_id``, ``component``, ``copies`` and ``text``, per set and task:
    ``set_id``, ``label`` (the least set reached) and ``links`` (documents linked to it)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "key"):
            ids, copies, block, alone = (group.column(k).to_numpy(zero_copy_only=False) for k in range(1, 5))
            hashes, before = shingles(*text_bytes(group.column(5)), plan.words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(before, before[1:])]
            sizes = np.array([len(s) for s in sets])
            both = overlaps(sets)
            near = both >= plan.similarity * (sizes[:, None] + sizes - both) - 1e-6
            np.fill_diagonal(near, False)
            if len(set(block.tolist())) > 1 and not alone.all():
                near &= block[:, None] != block  # pairs within a block have a task of their own
            linked = near.any(1)
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(_labels(near, ids)[linked]), pa.array((near @ copies)[linked])],
                    ["set_id", "label", "links"])

    sizes = groups.groupBy("component").agg(F.sum(F.octet_length("text") + 1).alias("bytes"), F.count("*").alias("n"))
    rows = in_blocks(groups.join(sizes, "component"), "component", F.greatest(
        F.ceil(F.col("bytes") / plan.block_bytes), F.ceil(F.col("n") / plan.block_sets)))
    return rows.select("key", "set_id", "copies", "block", "alone", "text").mapInArrow(
        compare, "set_id long, label long, links long")


def similarity_classes(docs: DataFrame, plan: JoinPlan = JoinPlan()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_id``
    (a hash of the text), ``class_id`` (the least doc_id of the documents it is
    linked to, directly or through others), ``n_links`` (other documents with a
    similarity of 0.8 or more, copies included) and ``first``: whether the row comes
    first in its class, by doc_id and then by text_id.

    Texts shorter than five words count as one shingle. Copies of a text without
    words (null and empty are the same) are copies of each other. A null doc_id is
    never the class_id of a class that has another.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id"), text.alias("text"), F.xxhash64(text).alias("set_id"))
    keyed = docs.withColumn("at", F.coalesce("doc_id", F.lit(FIRST)))
    # Copies are set aside before any work on texts: one row stands for them all.
    sets = keyed.groupBy("set_id").agg(F.min("at").alias("at"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    chosen = keyed.select("set_id", "at", "text").join(sets.select("set_id", "at"), ["set_id", "at"])
    tokens = scratch_table(chosen.select("set_id", min_hash(F.col("text"), plan).alias("tokens"))
                           .where("tokens is not null").dropDuplicates(["set_id"]), "tokens")
    links = candidate_links(chosen_buckets(tokens, plan), tokens, plan)
    groups = components(links).withColumnRenamed("id", "set_id")
    members = groups.join(sets.select("set_id", "at", "copies"), "set_id")
    texts = members.join(keyed.select("set_id", "at", "text"), ["set_id", "at"]).dropDuplicates(["set_id"])
    exact = scratch_table(exact_links(texts.select("set_id", "component", "copies", "text"), plan), "exact-links")
    classes = components(exact.select(F.col("set_id").alias("a"), F.col("label").alias("b"))).withColumnRenamed("id", "set_id")
    named = classes.join(sets.select("set_id", "doc_id", "at"), "set_id")
    named = named.join(named.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("at", "set_id")).alias("least")),
                       "component").select("set_id", "class_id", (F.col("least.set_id") == F.col("set_id")).alias("leads"))
    counts = exact.groupBy("set_id").agg(F.sum("links").alias("links"))
    found = (sets.join(named, "set_id", "left").join(counts, "set_id", "left")
             .select("set_id", F.coalesce("class_id", "doc_id").alias("class_id"), "at", F.coalesce("leads", F.lit(True)).alias("leads"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return keyed.select("doc_id", "set_id", F.col("at").alias("own")).join(found, "set_id").select(
        "doc_id", F.col("set_id").alias("text_id"), "class_id", "n_links", (F.col("leads") & (F.col("own") == F.col("at"))).alias("first"))


def keep_one_each(docs: DataFrame, plan: JoinPlan = JoinPlan()) -> DataFrame:
    """The first document of every similarity class of ``docs``, columns unchanged."""
    first = similarity_classes(docs, plan).where("first").select(
        F.coalesce("doc_id", F.lit(FIRST)).alias("at"), "text_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(FIRST)).alias("at"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"))
    return rows.join(first, ["at", "text_id"]).dropDuplicates(["at", "text_id"]).select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similarity_classes(spark.read.parquet(table_path(data_dir, "documents"))).drop("first")
