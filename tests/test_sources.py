"""Readers and the table store."""

from __future__ import annotations

import os

import pytest

from ladderflow import schemas
from ladderflow.plans.champions import ISO_MICROS
from ladderflow.sources import TableStore, read_database_table, read_table
from ladderflow.sources.landed import table_path
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_landed_json_lines_round_trip(spark, scratch):
    for name in ("ladder_pages", "match_histories", "match_docs", "summoner_docs"):
        original = read_table(spark, table_path(data_dir("odd"), name), name)
        out = os.path.join(scratch, name)
        original.write.option("ignoreNullFields", "false").option("timestampFormat", ISO_MICROS).json(out)
        back = read_table(spark, out, name, fmt="json")
        assert back.schema == schemas.LANDED[name]
        assert spark_rows(back) == spark_rows(original)


def test_store_publishes_versions_and_skips_committed_ones(spark, scratch):
    store = TableStore(spark, scratch, initial={"t": "/nowhere"})
    assert store.current_path("t") == "/nowhere"
    one = spark.range(3).toDF("x")
    assert store.publish("t", one) == 1
    assert store.publish("t", spark.range(5).toDF("x")) == 2
    assert store.publish("t", spark.range(9).toDF("x"), version=2) == 2
    assert store.versions("t") == [1, 2]
    assert store.read("t", "x long").count() == 5


def test_store_ignores_uncommitted_attempts(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.range(2).toDF("x"))
    # A folder left by an interrupted write has no _SUCCESS marker.
    os.makedirs(os.path.join(scratch, "t", "v00000002_0123456789ab"))
    assert store.versions("t") == [1]
    assert store.read("t", "x long").count() == 2


def test_init_tables_creates_empty_typed_tables_once(spark, scratch):
    from ladderflow.plans import loads

    store = TableStore(spark, scratch)
    assert sorted(loads.init_tables(store)) == ["leaderboards", "participant_stats", "players"]
    assert loads.init_tables(store) == []
    table = store.read("participant_stats", schemas.PARTICIPANT_STATS)
    assert table.count() == 0 and table.schema == schemas.PARTICIPANT_STATS


class RecordingReader:
    """Stands in for a session whose database reads only note their options."""

    def __init__(self, table):
        self.read, self.table, self.options = self, table, None

    def jdbc(self, url, name, **options):
        self.options = options
        return self.table


def test_database_table_is_read_in_ranges(spark):
    session = RecordingReader(spark.createDataFrame([], schemas.PARTICIPANT_STATS))
    read_database_table(session, "jdbc:made-up", "participant_stats", {}, "matchId", (1, 900), 9)
    assert session.options == {"properties": {}, "column": "matchId", "lowerBound": 1, "upperBound": 900, "numPartitions": 9}
    with pytest.raises(ValueError):
        read_database_table(session, "jdbc:made-up", "participant_stats", {}, "matchId")
