"""Results do not depend on the session time zone: UTC days, hours and
instants are computed from epoch microseconds."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.jobs import analytics, checks, history


def snapshot(df):
    cols = [F.unix_micros(f.name).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_same_results_in_another_session_zone(spark, small_dir):
    jobs = [analytics.daily_conversion_rate, analytics.late_order_arrivals, checks.source_freshness_check,
            analytics.visitor_sessions, history.order_names_at_order_time]
    before = {j.__name__: snapshot(j(spark, small_dir)) for j in jobs}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {j.__name__: snapshot(j(spark, small_dir)) for j in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
