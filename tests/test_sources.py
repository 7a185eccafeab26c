"""Sources: CSV export and load round trip, versioned store commits, metric helpers."""

from __future__ import annotations

import tempfile
from datetime import date


from orderlens.functions.metrics import date_spine, growth_rate, safe_ratio
from orderlens.sources.raw import load_csv, read_raw
from orderlens.sources.store import TableStore
from tests.compare import diff


def test_csv_round_trip(spark, small_dir):
    for name in ("raw_customers", "raw_orders", "raw_payments"):
        df = read_raw(spark, small_dir, name)
        folder = tempfile.mkdtemp(prefix="csv-")
        (df.write.mode("append").option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder))
        back = load_csv(spark, folder, name)
        assert back.schema == df.schema
        assert not diff([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_store_versions_and_reads_latest(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    assert not store.exists("t")
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert len(store._versions("t")) == 2


def test_metric_helpers(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 4.0), (1.0, None)], "cur double, prev double")
    rows = df.select(growth_rate("cur", "prev").alias("g"), safe_ratio("cur", "prev").alias("r")).collect()
    assert [(None if r.g is None else float(r.g), r.r) for r in rows] == [
        (10.0, 1.1), (None, 0.0), (None, None), (None, 0.0)]
    span = spark.createDataFrame([(date(2024, 1, 30), date(2024, 2, 2)), (date(2024, 3, 5), date(2024, 3, 1))],
                                 "lo date, hi date")
    days = sorted(str(r.date_day) for r in date_spine(span).collect())
    assert days == ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02", "2024-03-05"]
