"""Streaming jobs give the same result however their input is split and restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ladderflow.operators import stats
from ladderflow.plans import loads
from ladderflow.sources import TableStore, read_match_docs, read_participant_stats
from ladderflow.streaming.champion_counts import run_champion_counts
from tests.compare import spark_rows
from tests.conftest import data_dir


def split_files(spark, df, folder, parts, seed=3):
    """Write `df` as `parts` files in a random row order (one file per part)."""
    shuffled = df.withColumn("_r", F.rand(seed)).repartitionByRange(parts, "_r").drop("_r")
    shuffled.write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_dedup_stream_passes_each_fetch_once_across_restarts(spark, scratch):
    from ladderflow.streaming.fetches import run_dedup

    docs = read_match_docs(spark, data_dir("odd"))
    # Every delivery twice, so copies land in different files and batches.
    doubled = docs.unionByName(docs)
    staged = os.path.join(scratch, "staged")
    files = split_files(spark, doubled, staged, 6, seed=5)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch, "work")
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(landing, f))
    run_dedup(spark, landing, work, files_per_batch=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(landing, f))
    out = run_dedup(spark, landing, work, files_per_batch=1)
    assert out.count() == out.select("fetch_id").distinct().count() == docs.select("fetch_id").distinct().count()


def _arriving(spark, tables, scratch, parts=4):
    """Split tables into files; gives their landing folders and a function that lands files `a` to `b` of each."""
    staged, landings = {}, {}
    for name, df in tables.items():
        staged[name] = os.path.join(scratch, f"staged_{name}")
        split_files(spark, df, staged[name], parts, seed=11)
        landings[name] = os.path.join(scratch, f"landing_{name}")
        os.makedirs(landings[name])

    def land(a, b):
        for name, folder in staged.items():
            for f in sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))[a:b]:
                os.link(os.path.join(folder, f), os.path.join(landings[name], f))

    return landings, land


def test_player_totals_take_back_earlier_documents_across_restarts(spark, scratch):
    from ladderflow.streaming import totals

    docs = read_match_docs(spark, data_dir("odd"))
    landings, land = _arriving(spark, {"docs": docs.unionByName(docs)}, scratch)
    work = os.path.join(scratch, "work")
    land(0, 2)
    totals.run_totals(spark, landings["docs"], work, files_per_batch=1, compact_every=2)
    land(2, 4)
    streamed = spark_rows(totals.run_totals(spark, landings["docs"], work, files_per_batch=1, compact_every=2))
    assert streamed == spark_rows(totals.player_champion_totals(spark, data_dir("odd")))
    assert spark_rows(totals.run_totals(spark, landings["docs"], work)) == streamed


def test_player_totals_follow_a_corrected_match(spark, scratch):
    from ladderflow.streaming import totals
    from tests.builders import doc, frame

    # Made-up matches: "a" has two games, of which the later one is corrected to have been played by "b".
    def info(created, puuid, kills):
        return {"gameCreation": created, "participants": [{"puuid": puuid, "championId": 7, "win": True, "kills": kills}]}

    landing, work = os.path.join(scratch, "docs"), os.path.join(scratch, "work")
    steps = [
        ([doc(1, "m1", 10, info(1000, "a", 3)), doc(2, "m2", 10, info(9000, "a", 5))], [("a", 2, 8, 9)]),
        ([doc(3, "m2", 20, info(9000, "b", 4))], [("a", 1, 3, 1), ("b", 1, 4, 9)]),
        ([doc(2, "m2", 10, info(9000, "a", 5))], [("a", 1, 3, 1), ("b", 1, 4, 9)]),
        ([doc(4, "m1", 30, {"gameCreation": 1000, "participants": None})], [("b", 1, 4, 9)]),
    ]
    for rows, want in steps:
        frame(spark, "match_docs", rows).coalesce(1).write.mode("append").parquet(landing)
        found = totals.run_totals(spark, landing, work).orderBy("puuid").collect()
        assert [(r.puuid, r.games, r.kills, int(r.last_game.timestamp())) for r in found] == want


def test_match_records_wait_for_both_halves_across_restarts(spark, scratch):
    from ladderflow.sources import read_draft_docs
    from ladderflow.streaming import records

    src = data_dir("odd")
    landings, land = _arriving(spark, {"docs": read_match_docs(spark, src), "drafts": read_draft_docs(spark, src)}, scratch)
    work = os.path.join(scratch, "work")
    land(0, 1)
    first = records.run_records(spark, landings["docs"], landings["drafts"], work, files_per_batch=1, compact_every=2).count()
    land(1, 4)
    streamed = spark_rows(records.run_records(spark, landings["docs"], landings["drafts"], work, files_per_batch=1, compact_every=2))
    assert first < len(streamed)
    assert streamed == spark_rows(records.match_records(spark, src))


def test_champion_counts_equal_the_fact_table_across_restarts(spark, scratch):
    src = data_dir("odd")
    docs, stored = read_match_docs(spark, src), read_participant_stats(spark, src)
    landings, land = _arriving(spark, {"match_docs": docs, "participant_stats": stored}, scratch)
    run = lambda: run_champion_counts(spark, *landings.values(), os.path.join(scratch, "work"), files_per_batch=1, compact_every=2)
    land(0, 2)
    run()
    land(2, 4)
    job = run()
    table = loads.backfill(docs, stored, TableStore(spark, os.path.join(scratch, "batch"))).table
    want = spark_rows(stats.champion_stats(table))
    assert spark_rows(job.stats()) == want
    assert spark_rows(run().stats()) == want


def test_an_earlier_fetch_that_arrives_late_takes_counts_back(spark, scratch):
    from tests.builders import doc, frame

    # Made-up fetches of one match, landed in this order; the last repeats the first.
    picks = [(2, 20, "Ash", True), (3, 30, "Bram", True), (1, 10, "Cole", False), (2, 20, "Ash", True)]
    landing, stored = os.path.join(scratch, "docs"), os.path.join(scratch, "stored")
    frame(spark, "participant_stats", []).write.parquet(stored)
    got = []
    for i, (fetch_id, minutes, name, win) in enumerate(picks):
        info = {"gameId": 7, "participants": [{"puuid": "p", "championName": name, "win": win}]}
        frame(spark, "match_docs", [doc(fetch_id, "m", minutes, info)]).coalesce(1).write.mode("append").parquet(landing)
        job = run_champion_counts(spark, landing, stored, os.path.join(scratch, "work"))
        got.append([(r.championName, r.playCount, r.winCount) for r in job.stats().collect()])
    assert got == [[("Ash", 1, 1)], [("Ash", 1, 1)], [("Cole", 1, 0)], [("Cole", 1, 0)]]


def test_champion_counts_need_no_state_in_the_stream(spark, scratch):
    from tests.builders import doc, frame

    landing, stored, work = (os.path.join(scratch, name) for name in ("docs", "stored", "work"))
    frame(spark, "participant_stats", []).write.parquet(stored)
    frame(spark, "match_docs", [doc(1, "m", 10, {"gameId": 7, "participants": [{"puuid": "p", "championName": "Ash", "win": True}]})]).write.parquet(landing)
    job = run_champion_counts(spark, landing, stored, work)
    assert [(r.championName, r.playCount) for r in job.stats().collect()] == [("Ash", 1)]
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))
