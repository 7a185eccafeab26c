"""Releases replace production whole or not at all."""

from __future__ import annotations

import pytest

from orderlens.jobs import release
from orderlens.sources.store import TableStore
from tests.fixtures import shop


def held(store):
    return sorted(map(tuple, release.production(store).collect()))


def test_release_is_made_only_if_all_tests_pass(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    refused = release.release(store, shop(spark, dirty=True)).collect()
    assert not any(r.released for r in refused) and held(store) == []

    made = release.release(store, shop(spark)).collect()
    first = held(store)
    assert [r.model_name for r in made] == release.MODELS and all(r.released for r in made)
    assert [r.candidate_rows for r in made][:5] == [5, 8, 10, 5, 8]
    assert release.model_of(release.production(store), "fact_orders").count() == 8

    assert not release.release(store, shop(spark, dirty=True)).first().released
    assert held(store) == first

    # a release that stops before the switch
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(release, "failed_tests", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        release.release(store, shop(spark))
    assert held(store) == first

    # tests that fail on production after the switch
    outcomes = iter([[], ["assert_business_logic"]])
    monkeypatch.setattr(release, "failed_tests", lambda *_: next(outcomes))
    assert not release.release(store, shop(spark), "staging").first().released
    assert held(store) == first
    report = store.read("deployment_report").orderBy("released_at").collect()
    assert [(r.environment, r.status) for r in report] == [
        ("production", "refused"), ("production", "released"), ("production", "refused"), ("staging", "rolled back")]
