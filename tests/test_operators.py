"""Distributed operators equal their single-task definitions on small rows
built here, with a hot key, ties and boundary cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.hot_keys import join_hot_keys
from orderlens.operators.quantiles import exact_ntile, tile_of
from orderlens.operators.sequence import asof_lookup, previous_in_key, sessionize, time_bucket

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_tile_formula_matches_ntile(spark):
    for n in range(1, 61):
        df = spark.range(n).withColumn("pos", F.col("id"))
        got = df.select(tile_of(F.col("pos"), F.lit(n), 5).alias("t")).orderBy("pos").collect()
        want = df.select(F.ntile(5).over(Window.orderBy("id")).alias("t")).orderBy("id").collect()
        assert [r.t for r in got] == [r.t for r in want], n


def test_exact_ntile_matches_builtin_with_heavy_ties(spark):
    rng = random.Random(3)
    # a third of the rows share one value; ids break ties
    rows = [(i, 1 if i % 3 == 0 else rng.randint(0, 50)) for i in range(2003)]
    df = spark.createDataFrame(rows, "id long, v long")
    order = [F.asc("v"), F.asc("id")]
    got = {r.id: r.t for r in exact_ntile(df, 5, order, "t", partitions=7).collect()}
    want = {r.id: r.t for r in df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == want


def test_previous_and_next_in_key_match_lag_and_lead(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        key = 1 if i % 2 == 0 else rng.randint(2, 40)   # key 1 is hot
        rows.append((key, i, T0 + timedelta(hours=rng.randint(0, 24 * 90))))
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp")
    w = Window.partitionBy("k").orderBy("ts", "id")
    bucket = time_bucket(F.col("ts"), 86_400_000_000)
    got = previous_in_key(df, ["k"], ["ts", "id"], ["id"], bucket).select("id", "prev_id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got = previous_in_key(df, ["k"], ["ts", "id"], ["id"], bucket, prefix="next_", reverse=True)
    want = df.select("id", F.lead("id").over(w).alias("next_id"))
    assert sorted(map(tuple, got.select("id", "next_id").collect())) == sorted(map(tuple, want.collect()))


def _plain_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, i, ts in rows:
        by_key.setdefault(k, []).append((ts, i))
    for k, evs in by_key.items():
        evs.sort()
        start = None
        prev = None
        for ts, i in evs:
            if prev is None or (ts - prev) > gap:
                start = ts
            out[i] = start
            prev = ts
    return out


def test_sessionize_matches_plain_scan(spark):
    rng = random.Random(11)
    rows = []
    i = 0
    for k in range(1, 30):
        t = T0 + timedelta(minutes=rng.randint(0, 600))
        for _ in range(rng.randint(1, 40) if k > 1 else 600):   # key 1 is a hot, always-on visitor
            rows.append((k, i, t))
            i += 1
            t += timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 120]))
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp")
    got = {r.id: r.session_start.replace(tzinfo=timezone.utc)
           for r in sessionize(df, "k", "ts", "id", 30 * 60 * 1_000_000, 3_600_000_000).collect()}
    want = _plain_sessions(rows, timedelta(minutes=30))
    assert got == want


def test_asof_lookup_matches_scan(spark):
    rng = random.Random(17)
    right = []
    for k in range(1, 8):
        seen = set()
        for j in range(rng.randint(0, 30 if k == 1 else 5)):
            t = T0 + timedelta(hours=rng.randint(0, 24 * 40))
            if t not in seen:
                seen.add(t)
                right.append((k, t, f"v{k}-{j}"))
    left = [(i, rng.randint(1, 8), T0 + timedelta(hours=rng.randint(0, 24 * 45))) for i in range(800)]
    # some left rows sit exactly on a right timestamp: strictly-before must skip it
    left += [(1000 + n, k, t) for n, (k, t, _) in enumerate(right[:10])]
    ldf = spark.createDataFrame(left, "id long, k long, ts timestamp")
    rdf = spark.createDataFrame(right, "k long, rts timestamp, v string")
    got = {r.id: r.v for r in asof_lookup(ldf, rdf, "k", "ts", "rts", ["v"], 86_400_000_000).collect()}
    want = {}
    for i, k, t in left:
        cands = [(rt, v) for kk, rt, v in right if kk == k and rt < t]
        want[i] = max(cands)[1] if cands else None
    assert got == want


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_hot_key_is_joined_in_several_tasks(spark, how):
    many = spark.createDataFrame([(1 if n < 300 else n % 9 or None, n) for n in range(400)], "k int, n int")
    one = spark.createDataFrame([(k, f"name{k}") for k in (1, 1, 2, 3)], "k int, name string")
    counts = many.groupBy("k").agg(F.count("*").alias("rows"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = join_hot_keys(many, one, "k", counts, "n", how, rows_per_slice=20)
        tasks = joined.where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tasks > 3
    assert sorted(map(str, joined.collect())) == sorted(map(str, many.join(one, "k", how).collect()))
