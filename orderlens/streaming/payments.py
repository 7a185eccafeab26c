"""Streaming ingest of landed payment rows into the staged payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import staging
from orderlens.streaming.common import read_stream

RAW_COLUMNS = ["id", "order_id", "payment_method", "amount", "ingested_at"]
STAGED_COLUMNS = ["payment_id", "order_id", "payment_method", "amount", "amount_usd", "payment_category",
                  "ingested_at"]


def split_payment_stream(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows and quarantined rows of a raw payment stream.

    Exact repeats (at-least-once delivery) are removed by a stateful
    de-duplication on all raw columns (NULL equals NULL); rows without id or
    amount go to quarantine with a reason.
    """
    unique = raw.dropDuplicates(RAW_COLUMNS)
    ok = F.col("id").isNotNull() & F.col("amount").isNotNull()
    staged = unique.where(ok).selectExpr(*staging.PAYMENT_COLUMNS, "ingested_at")
    quarantined = unique.where(~ok).withColumn(
        "reason", F.when(F.col("id").isNull(), F.lit("id is null")).otherwise(F.lit("amount is null")))
    return staged, quarantined


def ingest_payments(spark: SparkSession, source_folder: str, out_folder: str, checkpoint_folder: str,
                    max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Run the ingest until every landed file is processed, then return the
    staged table.

    Output and quarantine are Spark file sinks, whose commit log makes each
    appended file visible exactly once; the checkpoints let a rerun resume
    where the last one stopped, without repeating rows.
    """
    staged, quarantined = split_payment_stream(
        read_stream(spark, source_folder, "raw_payments", max_files, pattern))
    q1 = (staged.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_folder}/staged")
          .trigger(availableNow=True).start(f"{out_folder}/staged_payments"))
    q2 = (quarantined.writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint_folder}/quarantine")
          .trigger(availableNow=True).start(f"{out_folder}/quarantined_payments"))
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{out_folder}/staged_payments").select(*STAGED_COLUMNS)
