"""Ranks at game time, player pages and recommendations against plain versions."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from ladderflow.functions.champions import fold_name
from ladderflow.operators import asof, documents, game_ranks
from ladderflow.operators.asof import join_latest
from ladderflow.plans import reports
from ladderflow.sources import read_match_docs, read_participant_stats, read_players
from tests.conftest import data_dir


def test_ranks_are_those_of_the_latest_earlier_snapshot(spark):
    folder = data_dir("odd")
    boards, snapshots = defaultdict(dict), defaultdict(set)
    for row in reports.leaderboard_history(spark, folder).collect():
        snapshots[row.platform, row.queue].add((row.fetched_at, row.fetch_id))
        place = row.leaderboardRank, row.leaguePoints
        boards[row.fetch_id][row.puuid] = min(place, boards[row.fetch_id].get(row.puuid, place))
    ordered = {key: sorted(found) for key, found in snapshots.items()}
    want = {}
    fields = ("gameId", "gameCreation", "platformId", "queueId")
    games = documents.current_documents(read_match_docs(spark, folder), fields, ("puuid",))
    for game in games.selectExpr("*", "timestamp_millis(gameCreation) as began").collect():
        ladder = ((game.platformId or "").lower(), {410: "ranked_solo", 460: "ranked_flex"}.get(game.queueId))
        earlier = ordered.get(ladder, [])
        n = bisect_right(earlier, (game.began, 1 << 62)) if game.began else 0
        at, fetch = earlier[n - 1] if n else (None, None)
        for pos, player in enumerate(game.participants or []):
            rank, points = boards[fetch].get(player.puuid, (None, None)) if fetch is not None and player.puuid is not None else (None, None)
            want[game.match_ref, pos] = (game.gameId, player.puuid, at, points, rank)
    rows = reports.rank_at_game_time(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r.match_ref, r.pos): (r.matchId, r.puuid, r.snapshot_at, r.lp, r.ladderRank) for r in rows} == want
    assert any(r.ladderRank for r in rows)


def test_as_of_join_across_slots_and_without_states(spark):
    events = spark.createDataFrame([("a", t) for t in (0, 5, 9, 10, 25, 99, None)] + [("b", 5), (None, 5)], "k string, t long")
    states = spark.createDataFrame([("a", 5, "x"), ("a", 9, "y"), ("a", 31, "z"), ("c", 1, "w")], "k string, since long, v string")
    got = {(row.k, row.t): row.v for row in join_latest(events, states, ["k"], "t", "since", slot=10).collect()}
    assert got == {("a", 0): None, ("a", 5): "x", ("a", 9): "y", ("a", 10): "y", ("a", 25): "y", ("a", 99): "z", ("a", None): None, ("b", 5): None, (None, 5): None}


@pytest.mark.parametrize("listed", [0, 100_000])
def test_as_of_join_leaves_events_in_place_where_states_are_few(spark, monkeypatch, listed):
    monkeypatch.setattr(asof, "LISTED_INTERVALS", listed, raising=False)
    monkeypatch.setattr(game_ranks, "LISTED_PLAYERS", listed, raising=False)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        events = spark.createDataFrame([("a", 3), ("a", 7), ("b", 7)], "k string, t long")
        found = join_latest(events, spark.createDataFrame([("a", 5, "x")], "k string, since long, v string"), ["k"], "t", "since")
        assert sorted((row.k, row.t, row.v) for row in found.collect()) == [("a", 3, None), ("a", 7, "x"), ("b", 7, None)]
        assert ("LeftOuter, BuildRight" in found._jdf.queryExecution().executedPlan().toString()) == (listed > 0)
        ranks = reports.rank_at_game_time(spark, data_dir("odd"))
        assert ("_player" in ranks._jdf.queryExecution().executedPlan().toString()) == (listed > 0)
        test_ranks_are_those_of_the_latest_earlier_snapshot(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_player_pages_equal_plain_counts_and_the_written_records(spark, scratch):
    folder = data_dir("odd")
    stored = read_participant_stats(spark, folder).collect()
    labels, rows = {}, defaultdict(list)
    for row in stored:
        rows[row.puuid].append(row)
        if row.championName is not None:
            key = fold_name(row.championName)
            labels[key] = min(labels.get(key, row.championName), row.championName)
    out = f"{scratch}/pages"
    got = {row.puuid: row for row in reports.player_pages(spark, folder, out).collect()}
    players = read_players(spark, folder).collect()
    assert set(got) == {player.puuid for player in players} and len(players) == len(got)
    for player in players:
        page, mine = got[player.puuid], sorted(rows[player.puuid], key=lambda row: -row.matchId)
        total = lambda name: sum(row[name] or 0 for row in mine)
        assert (page.leaderboardRank, page.leaguePoints) == (player.leaderboardRank, player.leaguePoints)
        assert (page.summonerName, page.games) == (mine[0].summonerName if mine else None, len(mine))
        assert (page.wins, page.kills, page.deaths, page.assists) == (total("win"), total("kills"), total("deaths"), total("assists"))
        games, wins = Counter(), Counter()
        for row in mine:
            if row.championName is not None:
                games[labels[fold_name(row.championName)]] += 1
                wins[labels[fold_name(row.championName)]] += bool(row.win)
        assert [tuple(c) for c in page.champions] == [(name, n, wins[name]) for name, n in sorted(games.items(), key=lambda c: (-c[1], c[0]))]
        assert [tuple(g) for g in page.recent] == [(r.matchId, r.championName, r.win, r.kills, r.deaths, r.assists) for r in mine[:10]]
    assert all('"summonerName":' in line.value and '"recent":' in line.value for line in spark.read.text(out).collect())
