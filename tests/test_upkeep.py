"""Loads that rewrite only what they change, on small tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ladderflow import schemas
from ladderflow.plans import loads
from ladderflow.sources import TableStore
from tests.builders import T0, at, doc, frame, history

DAY_MS = 86_400_000
START = int(T0.timestamp() * 1000)


def _info(game, day, duration=1800, winner=200):
    return {
        "gameId": game, "gameCreation": START + day * DAY_MS, "gameDuration": duration, "platformId": "NX1", "queueId": 410, "gameVersion": "16.5.1.2",
        "participants": [{"puuid": "a", "teamId": 100, "win": winner == 100}, {"puuid": "b", "teamId": 200, "win": winner == 200}],
    }


def test_match_load_rewrites_only_the_slices_of_its_matches(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "MATCHES_PER_SLICE", 10)
    rows = [(i, "z", "Zee", "Ahri", True, 1, 1, 1, None, None) for i in range(100)]
    stored = spark.createDataFrame(rows, schemas.PARTICIPANT_STATS)
    stored.write.parquet(f"{scratch}/initial")
    store = TableStore(spark, f"{scratch}/tables", initial={loads.PARTICIPANTS: f"{scratch}/initial"})
    player = {"puuid": "z", "summonerName": "New", "championName": "Vi", "win": False, "kills": 9, "deaths": 9, "assists": 9}
    docs = frame(spark, "match_docs", [doc(i, f"NX1_{i}", i, {"gameId": i, "participants": [player]}) for i in (37, 38, 104)])
    histories = frame(spark, "match_histories", [history(1, "z", 5, ["NX1_37", "NX1_38", "NX1_104"])])
    players = spark.createDataFrame([("z", 1)], "puuid string, leaderboardRank int")
    result = loads.match_load(players, histories, docs, stored, store)
    got = {row.matchId: (row.championName, row.kills) for row in result.table.collect()}
    assert got == {i: ("Vi", 9) if i == 104 else ("Ahri", 9 if i in (37, 38) else 1) for i in [*range(100), 104]}
    assert sorted(path.split("slice=")[1] for path in glob.glob(f"{store.root}/{loads.PARTICIPANTS}_files/*/slice=*")) == ["10", "3"]
    changed = loads.participants_table(store).changes(["matchId", "puuid"], 0, 1).collect()
    assert sorted((row.matchId, row.change, row.kills) for row in changed) == [(37, "update", 9), (38, "update", 9), (104, "insert", 9)]


def _summoner(fetch_id, account, minutes, status, puuid=None):
    return {"fetch_id": fetch_id, "summoner_id": account, "fetched_at": at(minutes), "http_status": status, "body": {"puuid": puuid} if status == 200 else None}


def _timeline(fetch_id, ref, minutes, events, participants=((1, "a"), (1, "x"), (2, None))):
    body = {"participants": [{"participantId": n, "puuid": p} for n, p in participants], "events": events}
    return {"fetch_id": fetch_id, "match_ref": ref, "fetched_at": at(minutes), "http_status": 200, "body": body}


def _event(kind, participant, item):
    return {"second": 7, "type": f"ITEM_{kind}", "participantId": participant, "itemId": item}
