"""Worked examples of the leaderboard, discovery, flatten, statistics and upsert rules.

All ids, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from ladderflow import schemas
from ladderflow.functions.champions import fold_name, percent_label, win_rate_percent
from ladderflow.operators import documents, history, ladder, stats
from ladderflow.plans import loads
from ladderflow.sources import TableStore
from tests.builders import doc, frame, history as hist, page

LADDER_BODY = (
    '{"entries":[{"puuid":"a","leaguePoints":900,"rank":"I","wins":10,"losses":5,"veteran":true,'
    '"inactive":false,"freshBlood":false,"hotStreak":true},{"leaguePoints":1200},'
    '{"puuid":"z","leaguePoints":1000,"wins":null},{"puuid":"b","leaguePoints":1000},{"puuid":"c"}]}'
)


def board(spark, top_n):
    pages = frame(spark, "ladder_pages", [page(1, 0, LADDER_BODY)])
    rows = ladder.leaderboard_history(pages, top_n).orderBy("leaderboardRank").collect()
    return [(r.puuid, r.leaderboardRank, r.leaguePoints, r.rank, r.wins, r.losses, r.veteran, r.hotStreak) for r in rows]


def test_top_cut_and_rank_come_before_the_id_filter(spark):
    assert board(spark, 4) == [
        ("z", 2, 1000, "N/A", None, 0, False, False),
        ("b", 3, 1000, "N/A", 0, 0, False, False),
        ("a", 4, 900, "I", 10, 5, True, True),
    ]


def test_absent_points_count_as_zero_and_rank_after_the_rest(spark):
    assert board(spark, 100)[-1] == ("c", 5, 0, "N/A", 0, 0, False, False)


def test_null_and_string_points_sort_last_and_stay_null(spark):
    body = {"entries": [{"puuid": "p", "leaguePoints": None}, {"puuid": "q", "leaguePoints": "700"}, {"puuid": "r", "leaguePoints": -5}]}
    pages = frame(spark, "ladder_pages", [page(1, 0, body)])
    rows = ladder.leaderboard_history(pages).orderBy("leaderboardRank").collect()
    assert [(r.puuid, r.leaderboardRank, r.leaguePoints) for r in rows] == [("r", 1, -5), ("p", 2, None), ("q", 3, None)]


def test_ladder_entries_tell_absent_keys_from_nulls(spark):
    pages = frame(spark, "ladder_pages", [page(1, 0, LADDER_BODY), page(1, 0, LADDER_BODY), page(2, 1, {"tier": "X"}), page(3, 2, None)])
    rows = ladder.ladder_entries(pages).orderBy("pos").collect()
    assert len(rows) == 5
    assert (rows[1].has_puuid, rows[1].puuid, rows[1].has_points) == (False, None, True)
    assert (rows[2].wins, rows[4].has_points, rows[4].leaguePoints) == (None, False, None)


def test_invalid_board_is_rejected(spark):
    body = {"entries": [{"puuid": "x" * 101, "leaguePoints": 5}, {"puuid": "y", "leaguePoints": 4}]}
    dup = {"entries": [{"puuid": "y", "leaguePoints": 5}, {"puuid": "y", "leaguePoints": 4}]}
    pages = frame(spark, "ladder_pages", [page(1, 0, body), page(2, 0, dup), page(3, 0, LADDER_BODY)])
    got = {r.fetch_id: r.accepted for r in ladder.rank_snapshots(pages).collect()}
    assert got == {1: False, 2: False, 3: True}


HISTORIES = [
    hist(1, "z", 0, ["NA1_3", "NA1_2", "NA1_1"]),
    hist(2, "b", 0, ["NA1_2", "NA1_9"]),
    hist(3, "a", 0, ["NA1_4"]),
    hist(4, "z", 5, None, status=503),
]


def players_frame(spark):
    rows = [("z", 2), ("b", 3), ("a", 4)]
    return spark.createDataFrame(rows, "puuid string, leaderboardRank int")


def test_discovery_cuts_before_deduplicating(spark):
    seeds = history.seed_players(players_frame(spark), 2)
    found = history.match_discovery(seeds, frame(spark, "match_histories", HISTORIES), 2).collect()
    assert sorted((r.match_ref, r.seed_count) for r in found) == [("NA1_2", 2), ("NA1_3", 1), ("NA1_9", 1)]


def test_seed_players_put_null_ranks_first(spark):
    players = spark.createDataFrame([("x", None), ("y", 1), ("w", 2)], "puuid string, leaderboardRank int")
    assert [r.puuid for r in history.seed_players(players, 2).collect()] == ["x", "y"]


def P(puuid, name, champ, win, k, d, a):
    return {"puuid": puuid, "summonerName": name, "championName": champ, "win": win, "kills": k, "deaths": d, "assists": a}

DOCS = [
    doc(1, "NA1_2", 0, {"gameId": 2, "participants": [P("z", "Zee", "Ahri", True, 5, 1, 7), P("b", "Bee", "Garen", False, 2, 6, 3)]}),
    doc(2, "NA1_3", 0, {"gameId": 3, "participants": [P("z", "Zee", "Ahri", False, 1, 4, 2), {"puuid": "x", "championName": "ahri"}, {"puuid": "y", "win": True}]}),
    doc(3, "NA1_4", 0, {}),
    doc(4, "NA1_5", 0, {"gameId": 5}),
    doc(5, "NA1_6", 0, None),
    doc(6, "NA1_9", 0, None, body=False),
    # An older fetch of NA1_2 that the current one replaces.
    doc(7, "NA1_2", -60, {"gameId": 2, "participants": [P("q", "Old", "Lux", True, 0, 0, 0)]}),
]

FLAT = [
    (2, "z", "Zee", "Ahri", True, 5, 1, 7),
    (2, "b", "Bee", "Garen", False, 2, 6, 3),
    (3, "z", "Zee", "Ahri", False, 1, 4, 2),
    (3, "x", None, "ahri", None, None, None, None),
    (3, "y", None, None, True, None, None, None),
]


def flat(spark):
    return documents.flatten_participants(frame(spark, "match_docs", DOCS))


def test_flatten_takes_the_current_document(spark):
    rows = flat(spark).collect()
    got = [(r.matchId, r.puuid, r.summonerName, r.championName, r.win, r.kills, r.deaths, r.assists) for r in rows]
    assert sorted(got, key=str) == sorted(FLAT, key=str)
    assert {(r.lp, r.ladderRank) for r in rows} == {(0, 0)}


def test_champion_stats_fold_case_and_accents(spark):
    rows = stats.champion_stats(flat(spark)).collect()
    got = {r.championName: (r.playCount, r.winCount, r.winRate) for r in rows}
    assert got == {
        "Ahri": (3, 1, decimal.Decimal("33.3333")),
        "Garen": (1, 0, decimal.Decimal("0.0000")),
        None: (0, 1, None),
    }


@pytest.mark.parametrize(
    "wins,plays,rate,label",
    [(2, 3, "66.6667", "66.67%"), (1, 128, "0.7813", "0.78%"), (1, 32, "3.1250", "3.13%"), (0, 5, "0.0000", "0.00%")],
)
def test_rounding_is_half_up(spark, wins, plays, rate, label):
    df = spark.createDataFrame([(wins, plays)], "w bigint, p bigint").select(win_rate_percent("w", "p").alias("r"))
    row = df.select("r", percent_label("r").alias("l")).first()
    assert (row.r, row.l) == (decimal.Decimal(rate), label)


def test_fold_name():
    assert fold_name("Céismir") == fold_name("CEISMIR") == "ceismir"
    assert fold_name("Ahri ") != fold_name("Ahri")


BATCH = [
    (2, "z", "New", "Lux", False, 9, None, 8, 0),
    (7, "z", "One", "Jinx", True, 1, 1, 1, 1),
    (7, "z", "Two", "Vi", False, 2, 2, 2, 2),
]


def stored_g3(spark):
    return flat(spark).select(*[c for c in schemas.STORED_COLUMNS if c not in ("lp", "ladderRank")]).withColumn(
        "lp", F.lit(None).cast("int")
    ).withColumn("ladderRank", F.lit(None).cast("int"))


def batch_frame(spark):
    return spark.createDataFrame(
        BATCH, "matchId bigint, puuid string, summonerName string, championName string, win boolean, kills int, deaths int, assists int, ord int"
    )


def test_rejected_batch_keeps_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    bad = batch_frame(spark).withColumn("puuid", F.when(F.col("ord") == 2, F.lit(None)).otherwise(F.col("puuid")))
    with pytest.raises(loads.BatchRejected):
        loads.upsert_batch(stored_g3(spark), bad, store, ["ord"], ["int"])
    assert store.versions(loads.PARTICIPANTS) == []


def test_match_load_stops_without_seeds(spark, scratch):
    store = TableStore(spark, scratch)
    empty = spark.createDataFrame([], schemas.PLAYERS)
    stored = stored_g3(spark)
    result = loads.match_load(empty, frame(spark, "match_histories", HISTORIES), frame(spark, "match_docs", DOCS), stored, store)
    assert result.counts == {"seeds": 0} and store.versions(loads.PARTICIPANTS) == []


def test_match_load_end_to_end(spark, scratch):
    store = TableStore(spark, scratch)
    players = spark.createDataFrame([("z", 2), ("b", 3)], "puuid string, leaderboardRank int")
    result = loads.match_load(players, frame(spark, "match_histories", HISTORIES), frame(spark, "match_docs", DOCS), stored_g3(spark).limit(0), store, limit=2, count=2)
    rows = sorted((r.matchId, r.puuid, r.kills) for r in result.table.collect())
    assert rows == [(2, "b", 2), (2, "z", 5), (3, "x", None), (3, "y", None), (3, "z", 1)]
    assert store.versions(loads.PARTICIPANTS) == [1]
    assert result.counts == {"seeds": 2, "distinct_ids": 3, "documents": 2, "rows_written": 5}
    # Loading again on top of the result changes nothing.
    again = loads.match_load(players, frame(spark, "match_histories", HISTORIES), frame(spark, "match_docs", DOCS), result.table, store, limit=2, count=2)
    assert sorted(map(tuple, again.table.collect()), key=str) == sorted(map(tuple, result.table.collect()), key=str)


def test_empty_leaderboard_keeps_old_rows(spark, scratch):
    store = TableStore(spark, scratch)
    pages = frame(spark, "ladder_pages", [page(1, 0, {"entries": []})])
    result = loads.refresh_leaderboards(pages, None, store)
    assert result.table.count() == 0 and store.versions(loads.LEADERBOARDS) == []


def test_backfill_quarantines_bad_rows_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    docs = DOCS + [doc(8, "NA1_8", 5, {"gameId": None, "participants": [P("w", "W", "Vi", True, 1, 1, 1)]})]
    result = loads.backfill(frame(spark, "match_docs", docs), stored_g3(spark).limit(0), store)
    assert result.counts == {"rows_read": 7, "quarantined": 1, "rows_written": 6}
    bad = store.read(loads.QUARANTINE, "fetch_id long, pos int, reason string").collect()
    assert [(r.fetch_id, r.pos, r.reason) for r in bad] == [(8, 0, "null_key")]
    again = loads.backfill(frame(spark, "match_docs", docs), result.table, TableStore(spark, scratch + "/again"))
    assert sorted(map(tuple, again.table.collect()), key=str) == sorted(map(tuple, result.table.collect()), key=str)


def test_values_of_the_wrong_json_type_are_null(spark):
    # Made-up entry with a numeric rank, an object puuid and a string flag.
    body = '{"entries":[{"puuid":{"x":1},"rank":1,"summonerId":"s","wins":3.5,"losses":7,"veteran":"true"}]}'
    pages = frame(spark, "ladder_pages", [page(1, 0, body), page(2, 0, "not json"), page(3, 0, '{"entries":{"a":1}}')])
    rows = ladder.ladder_entries(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.puuid, r.has_puuid, r.rank, r.summonerId, r.wins, r.losses, r.veteran, r.has_points) == (
        None, True, None, "s", None, 7, None, False,
    )


def test_fold_udf_agrees_with_fold_name(spark):
    from ladderflow.functions.champions import fold_column

    # Made-up spellings: a ligature, sharp s, precomposed and combining accents, a trailing space, fullwidth letters.
    names = ["ﬁora", "Straße", "Céismir", "Céismir", "Ahri ", "ＡＨＲＩ", "Kai'Sa", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", fold_column("n").alias("k")).collect()
    assert {r.n: r.k for r in rows} == {n: (fold_name(n) if n is not None else None) for n in names}
