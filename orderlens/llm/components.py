"""Connected components of a link table, by alternating star contractions.

Every round points each vertex's larger neighbours, then its smaller ones, at the
smallest vertex nearby, which about halves the distances in the graph. The links
are written to the shared folder between rounds, so nothing is gathered in one
place and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import scratch_table


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` has ``a`` > ``b``. Links neighbours of each vertex to its least one."""
    near = links.select(F.col("a").alias("v"), F.col("b").alias("u"))
    if larger:
        near = near.unionByName(links.select(F.col("b").alias("v"), F.col("a").alias("u")))
    least = near.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
    moved = near.join(least, "v")
    moved = moved.where("u > v").select(F.col("u").alias("a"), F.col("m").alias("b")) if larger else moved.select(
        F.col("u").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("v").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id in it) of all ids in ``links`` (``a``, ``b``).

    Ids with no link to another have no row. Runs until the links stop changing.
    """
    links = scratch_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                          "links")
    state = None
    while state != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()):
        state = now
        links = scratch_table(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
