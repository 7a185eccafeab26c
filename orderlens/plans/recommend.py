"""Product recommendations learnt from who bought what.

A matrix factorisation (Spark's ALS on implicit feedback) gives each customer and
each product a vector. Customers are then scored against the catalogue in
blocks of products: a block is small whatever the number of customers, so its
vectors travel to the tasks, and each task keeps only the best ``k`` of its
customers. No table of all customers times all products is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.quantiles import global_position
from orderlens.sources.store import scratch_table

#: products that are scored together; their vectors go to every task
BLOCK = 5000
#: customers that a task scores at a time
CHUNK = 1000
RECOMMENDATION = "customer_id long, recommendation_rank int, product_id long, score double"


def purchases(raw_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct ``order_id``, ``order_date``, ``customer_id`` and ``product_id`` of everything bought.

    An order's date is the least one delivered for it, and each customer that
    any delivery names bought its products.
    """
    orders = raw_orders.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id")).agg(
        F.min("order_date").alias("order_date"), F.collect_set("user_id").alias("customers"))
    lines = order_lines.select("order_id", "product_id").distinct()
    return orders.where(F.col("order_date").isNotNull()).join(lines, "order_id").select(
        "order_id", "order_date", F.explode("customers").alias("customer_id"), "product_id")


def _numbered(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with a dense ``<column>_at``, since ALS takes 32-bit ids."""
    ids = global_position(df.select(column).distinct(), [F.col(column)])
    return ids.select(column, F.col("_gp_pos").cast("int").alias(f"{column}_at"))


def best_products(customers: DataFrame, products: DataFrame, k: int, popularity_weight: float, rank: int) -> DataFrame:
    """The ``k`` products of one block that suit each customer best.

    ``customers`` has ``customer_id``, ``features`` (``rank`` numbers) and ``bought`` (product ids);
    ``products`` has ``product_id``, ``features`` (null for what nobody bought) and
    ``popularity``, and holds no more than :data:`BLOCK` rows.
    """
    rows = products.orderBy("product_id").collect()
    ids = np.array([r.product_id for r in rows], np.int64)
    popularity = np.array([r.popularity for r in rows], np.float32) * popularity_weight
    vectors = np.array([r.features or [0.0] * rank for r in rows], np.float32).reshape(len(rows), rank)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if len(ids) else 0, CHUNK):
                part = batch.slice(start, CHUNK)
                customer_ids = part["customer_id"].to_numpy()
                wanted = part["features"].flatten().to_numpy().reshape(-1, rank)
                scores = wanted @ vectors.T + popularity
                lists = part["bought"]
                owner = np.repeat(np.arange(len(customer_ids)), lists.value_lengths().to_numpy())
                bought = lists.flatten().to_numpy()
                at = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
                known = ids[at] == bought
                scores[owner[known], at[known]] = -np.inf
                # stable, so equal scores go by product id
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, axis=1)
                row, place = np.nonzero(np.isfinite(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(customer_ids[row]), pa.array((place + 1).astype(np.int32)), pa.array(ids[best[row, place]]),
                     pa.array(found[row, place].astype(np.float64))], ["customer_id", "recommendation_rank", "product_id", "score"])

    return customers.select("customer_id", "features", "bought").mapInArrow(score, RECOMMENDATION)


def product_recommendations(raw_orders: DataFrame, order_lines: DataFrame, products: DataFrame, cutoff: date = date(2025, 1, 1),
                            k: int = 10, popularity_weight: float = 10.0, rank: int = 12, iterations: int = 8) -> DataFrame:
    """Per customer who bought before ``cutoff``: the ``k`` active products that it has not
    bought before and is most likely to buy next, or all of them if fewer.

    The score is the preference that the factorisation predicts plus the share
    of customers who bought the product, times ``popularity_weight``. Only orders
    before ``cutoff`` are learnt from.
    """
    past = purchases(raw_orders, order_lines).where(F.col("order_date") < F.lit(cutoff))
    past = scratch_table(past.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders")), "purchases")
    buyers, items = scratch_table(_numbered(past, "customer_id"), "buyers"), _numbered(past, "product_id")
    items = scratch_table(items, "bought-products")
    ratings = past.join(items, "product_id").join(buyers, "customer_id").select(
        "customer_id_at", "product_id_at", F.log1p("orders").cast("float").alias("weight"))
    model = ALS(rank=rank, maxIter=iterations, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=7, userCol="customer_id_at",
                itemCol="product_id_at", ratingCol="weight").fit(scratch_table(ratings, "ratings"))

    history = past.groupBy("customer_id").agg(F.collect_list("product_id").alias("bought")).join(buyers, "customer_id")
    customers = scratch_table(history.join(model.userFactors.withColumnRenamed("id", "customer_id_at"), "customer_id_at"), "customer-vectors")
    popularity = past.groupBy("product_id").agg((F.count("*") / buyers.agg(F.count("*")).scalar()).alias("popularity"))
    vectors = items.join(model.itemFactors.withColumnRenamed("id", "product_id_at"), "product_id_at").join(popularity, "product_id")
    active = global_position(products.where("is_active").select("product_id"), [F.col("product_id")])
    catalogue = scratch_table(active.join(vectors, "product_id", "left").select(
        "product_id", "features", F.coalesce("popularity", F.lit(0.0)).alias("popularity"), F.floor(F.col("_gp_pos") / BLOCK).alias("block")), "catalogue")

    blocks = [row.block for row in catalogue.select("block").distinct().orderBy("block").collect()]
    found = [best_products(customers, catalogue.where(F.col("block") == block), k, popularity_weight, rank) for block in blocks or [0]]
    if len(found) == 1:
        return found[0]
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return merged.withColumn("recommendation_rank", F.row_number().over(order)).where(F.col("recommendation_rank") <= k)
