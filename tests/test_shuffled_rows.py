"""Jobs over current documents shuffle little: documents fetched once stay where they are, and players are numbers."""

from __future__ import annotations

import datetime as dt

import pytest

from ladderflow import schemas
from ladderflow.operators import documents, game_ranks, pairs, patches, players, sequences
from ladderflow.sources import TableStore
from ladderflow.streaming.totals import PlayerChampionTotals

HOUR = 3_600_000


def _docs(spark, matches):
    """Documents from (fetch_id, match_ref, start in ms, puuids); the first half of the players is team 100."""
    rows = []
    for fetch, ref, start, names in matches:
        team = [{"puuid": name, "championId": 7, "championName": "Ahn", "teamId": 100 if i < len(names) / 2 else 200, "win": i < len(names) / 2, "kills": fetch, "deaths": 1,
                 "assists": 1, "goldEarned": 100 * i, "totalMinionsKilled": i} for i, name in enumerate(names)]
        info = {"gameId": fetch, "gameCreation": start, "gameDuration": 600, "platformId": "OC9", "queueId": 410, "gameVersion": "16.5.1", "participants": team}
        rows.append((fetch, ref, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=fetch), 200, {"info": info}))
    return spark.createDataFrame(rows, schemas.MATCH_DOCS)


@pytest.fixture()
def docs(spark):
    return _docs(spark, [(1, "A_1", 0, ["p", "q"]), (2, "A_2", HOUR, ["q", "r"]), (3, "A_2", HOUR, ["q", "s"]), (3, "A_2", HOUR, ["q", "s"]), (4, "A_3", 24 * HOUR, ["t", "u"])])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df):
    """Shuffles in the plan of a DataFrame."""
    return [line for line in _plan(df).splitlines() if "Exchange hashpartitioning" in line]


@pytest.mark.parametrize("listed", [0, 100])
def test_current_documents_are_the_latest_however_many_are_refetched(spark, docs, monkeypatch, listed):
    monkeypatch.setattr(documents, "LISTED_REFETCHES", listed, raising=False)
    found = documents.current_documents_in_place(docs, (), None).select("match_ref", "fetch_id").collect()
    assert sorted(map(tuple, found)) == [("A_1", 1), ("A_2", 3), ("A_3", 4)]


@pytest.mark.parametrize("job", [players.player_first_last_seen, sequences.player_sessions, pairs.duo_partners])
def test_documents_fetched_once_are_not_shuffled(docs, job):
    assert "LeftAnti, BuildRight" in _plan(job(docs))


def test_ranks_at_game_time_leave_documents_fetched_once_in_place(spark, docs):
    pages = spark.createDataFrame([], schemas.LADDER_PAGES)
    rows = game_ranks.rank_at_game_time(docs, pages)
    assert rows.count() == 6
    assert "LeftAnti, BuildRight" in _plan(rows)


def test_patch_counts_are_summed_in_a_hash_map(spark):
    games = spark.createDataFrame([("16.5", 7, "Ahn", 0, 0, 0, 1, 1), ("16.5", 7, "ahn", 0, 0, 0, 1, 0)], "patch string, championId int, championName string, games long, picked long, banned long, played long, won long")
    totals = patches.champion_totals(games)
    assert [(row.championName, row.played, row.won) for row in totals.collect()] == [("Ahn", 2, 1)]
    assert "HashAggregate(keys=[patch" in _plan(totals) and "championName" in _shuffled(totals)[-1]


def test_totals_take_documents_as_they_land(spark, docs, scratch):
    job = PlayerChampionTotals(spark, TableStore(spark, scratch))
    job.apply(docs.where("fetch_id = 3"), 0)
    job.apply(docs.where("fetch_id < 3"), 1)  # an older document of A_2 lands late
    assert sorted((row.puuid, row.games, row.kills) for row in job.publish().collect()) == [("p", 1, 1), ("q", 2, 4), ("s", 1, 3)]
