"""Bucketed sequence reports give the same answer for any bucket size."""

from __future__ import annotations

import pytest

from ladderflow.operators import sequences
from ladderflow.plans import reference_queries
from ladderflow.sources import read_match_docs, read_participant_stats
from tests.compare import diff, duckdb_views, spark_rows, sql_rows
from tests.conftest import data_dir

SQL = reference_queries()


@pytest.mark.parametrize("bucket_size", [1, 3, 50, 1 << 30])
def test_streaks_any_bucket(spark, bucket_size):
    folder = data_dir("odd")
    got = spark_rows(sequences.player_streaks(read_participant_stats(spark, folder), bucket_size))
    want = sql_rows(duckdb_views(folder), SQL["player_streaks"])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("bucket_ms", [60_000, 1_800_000, 3_600_000, 86_400_000 * 365])
def test_sessions_any_bucket(spark, bucket_ms):
    folder = data_dir("odd")
    got = spark_rows(sequences.player_sessions(read_match_docs(spark, folder), bucket_ms=bucket_ms))
    want = sql_rows(duckdb_views(folder), SQL["player_sessions"])
    assert got == want, diff(got, want)


def test_streaks_on_made_up_rows(spark):
    # Made-up rows: one player, outcomes W W null W L L W across buckets of size 2.
    rows = [(1, True), (2, True), (3, None), (4, True), (5, False), (6, False), (7, True)]
    df = spark.createDataFrame(
        [(m, "p", None, None, w, None, None, None, None, None) for m, w in rows],
        "matchId bigint, puuid string, summonerName string, championName string, win boolean, kills int, deaths int, assists int, lp int, ladderRank int",
    )
    r = sequences.player_streaks(df, bucket_size=2).first()
    assert (r.games, r.longest_win, r.longest_loss, r.current) == (7, 2, 2, 1)
