"""Restartable runs, uncommitted writes and join fallbacks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.jobs.refresh import Step, run_steps
from orderlens.sources.store import TableStore


def test_stopped_run_resumes_at_the_failed_step(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    calls = {"a": 0, "b": 0}
    fail = {"b": True}

    def build(name, n):
        def run():
            calls[name] += 1
            if fail.get(name):
                raise RuntimeError("stopped")
            return spark.range(n)
        return run

    steps = [Step("a", "t_a", build("a", 3)), Step("b", "t_b", build("b", 5))]
    with pytest.raises(RuntimeError):
        run_steps(store, "run-1", steps)
    fail["b"] = False
    log = {r.step: (r.status, r.rows) for r in run_steps(store, "run-1", steps).collect()}
    assert log == {"a": ("reused", 3), "b": ("built", 5)}
    assert calls == {"a": 1, "b": 2}


def test_uncommitted_version_is_ignored(spark):
    root = tempfile.mkdtemp()
    store = TableStore(spark, root)
    store.write(spark.range(4), "t")
    # a later version folder without the committer's marker: a write that stopped
    spark.range(9).write.parquet(f"{root}/t/v99999999999999999999-stopped")
    os.remove(f"{root}/t/v99999999999999999999-stopped/_SUCCESS")
    assert store.read("t").count() == 4
