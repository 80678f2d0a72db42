"""The nightly release publishes all of its tables or none."""

from __future__ import annotations

import pytest

from ladderflow.operators import pages
from ladderflow.plans import loads, reference_queries, release
from ladderflow.sources import TableStore
from tests.conftest import data_dir

SQL = reference_queries()


def test_a_failed_step_keeps_the_release_before(spark, scratch, monkeypatch):
    folder = data_dir("odd")
    store = TableStore(spark, scratch)
    release.release(spark, folder, store)
    before = release.current_release(store)

    def fails(*_):
        raise RuntimeError("no pages tonight")

    monkeypatch.setattr(pages, "player_pages", fails)
    with pytest.raises(RuntimeError, match="no pages"):
        release.release(spark, folder, store)
    # The new fact table was written by then, but readers don't see it.
    assert len(store.versions(loads.PARTICIPANTS)) == 2
    assert release.current_release(store) == before
