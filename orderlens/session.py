"""Spark settings the jobs are tuned for, and a session builder that applies them.

These are starting points for a large cluster; every one can be overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024

RECOMMENDED = {
    # adaptive execution: runtime partition sizing, broadcast conversion, skew splitting
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
    # a measured side below this size is broadcast; larger sides shuffle
    "spark.sql.autoBroadcastJoinThreshold": str(32 * MB),
    "spark.sql.files.maxPartitionBytes": str(256 * MB),
    # calendar results do not depend on it, but displayed instants read best in UTC
    "spark.sql.session.timeZone": "UTC",
    # streaming de-duplication keeps state per row: keep it off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "orderlens", master: str | None = None,
            conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings, then ``conf`` on top."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        b = b.config(key, value)
    return b
