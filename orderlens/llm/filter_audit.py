"""Audit of how text filters interact: what each one removes in every order.

Each text is judged once by all filters, and its failures become the bits of a
mask. Texts are counted by part, mask and label, which leaves a few dozen cells
for each part, however many texts there are. A recursive query then starts from
no filter and extends each order by every letter it has not used. It carries the
bits applied so far, so the counts of a step follow from the cells alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path
from orderlens.sources.store import scratch_table

LETTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"

#: ``cells`` has one row per part with an array of (mask, good, toxic, texts).
STEPS_SQL = """
WITH RECURSIVE letters AS (SELECT letter, CAST(shiftleft(1, at) AS INT) AS bit FROM (SELECT posexplode(split('{letters}', '')) AS (at, letter))),
steps AS (
  SELECT part, cells, '' AS prefix, 0 AS applied, 0 AS step, '' AS letter, 0L AS kept, 0L AS removed, 0L AS redundant,
         0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT part, cells, concat(prefix, l.letter), applied | bit, step + 1, l.letter,
         aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = 0, c.texts, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.texts, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.mask & bit != 0 AND c.mask & applied != 0, c.texts, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.mask = bit, c.texts, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.good AND c.mask & (applied | bit) = bit, c.texts, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.toxic AND c.mask & (applied | bit) = bit, c.texts, 0L))
  FROM steps JOIN letters l ON applied & bit = 0)
SELECT part, prefix, step, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost FROM steps WHERE step > 0 LIMIT ALL
"""


def failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: 1 too few words, 2 too few
    distinct words, 4 too many capital letters, 8 symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    tests = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.char_length(text), text.rlike(SYMBOLS)]
    return sum(F.when(failed, 1 << at).otherwise(0) for at, failed in enumerate(tests))


def mask_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts per ``part``, ``mask``, ``good`` and ``toxic``.

    The fifth bit, 16, stands for texts that a smaller ``doc_id`` has too, in
    whatever part. The first of them is found per text and joined by text and
    id, so copies of one text are spread over all tasks. Documents without id are
    never copies. Of several labels for one id, any that says so counts.
    """
    text = F.coalesce("text", F.lit(""))
    judged = scratch_table(documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failures(text).alias("alone"), F.unhex(F.sha2(text, 256)).alias("said")), "judged-texts")
    first = judged.where("doc_id is not null").groupBy("said").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (judged.join(first, ["said", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("alone") + F.when(copy, 16).otherwise(0)).alias("mask"), F.coalesce("good", F.lit(False)).alias("good"),
                     F.coalesce("toxic", F.lit(False)).alias("toxic"))
            .agg(F.count("*").alias("texts")))


def audit_orders(cells: DataFrame) -> DataFrame:
    """Per ``part``, each order of the filters (``filter_order``) and ``step``: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``: what its filter removes, summed over all orders.

    Null sources are the part ``''``; a part with documents has all its rows, zeros included.
    """
    spark = cells.sparkSession
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "texts")).alias("cells"))
    # Every order shares its first steps with others, so they are computed once and joined to the whole orders.
    steps = scratch_table(spark.sql(STEPS_SQL.format(letters=LETTERS, cells="{cells}"), cells=by_part), "filter-steps")
    orders = steps.where(F.col("step") == len(LETTERS)).select("part", F.col("prefix").alias("filter_order"))
    longer = orders.select("part", "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
    longer = longer.withColumn("prefix", F.substring("filter_order", F.lit(1), F.col("step")))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    whole = longer.join(steps, ["part", "step", "prefix"])
    total = whole.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return whole.join(total, ["part", "letter"]).select("part", "filter_order", "step", *counts, "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the five filters over all documents, by source."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return audit_orders(mask_cells(documents, spark.read.parquet(table_path(data_dir, "labels"))))
