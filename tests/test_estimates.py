"""Approximate, sampled, learned and graph reports checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ladderflow.functions.champions import fold_name
from ladderflow.models import draft
from ladderflow.plans import champions, reports
from ladderflow.sources import read_match_docs
from tests.compare import duckdb_views
from tests.conftest import data_dir

CURRENT = """
WITH current_docs AS (
    SELECT match_ref, body FROM (
        SELECT match_ref, body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL) WHERE rn = 1
)
"""


def current_rows(folder):
    """(match_ref, gameCreation, participant dict) for every participant of a current document."""
    con = duckdb_views(folder)
    rows = con.execute(
        CURRENT + "SELECT match_ref, body.info.gameCreation, unnest(body.info.participants) FROM current_docs"
    ).fetchall()
    return rows


def test_distinct_players_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = defaultdict(set)
    for _, _, p in current_rows(folder):
        if p["puuid"] is not None and p["championName"] is not None:
            exact[fold_name(p["championName"])].add(p["puuid"])
    got = {fold_name(r.championName): r.players for r in reports.approx_distinct_players_per_champion(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, players in exact.items():
        assert abs(got[key] - len(players)) <= 0.05 * len(players)


def test_kill_quantiles_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    values = defaultdict(list)
    for _, _, p in current_rows(folder):
        if p["championName"] is not None and p["kills"] is not None:
            values[fold_name(p["championName"])].append(p["kills"])
    for r in reports.approx_kill_quantiles(spark, folder).collect():
        vals = sorted(values[fold_name(r.championName)])
        n = len(vals)
        assert r.games == n
        for f, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals[min(max(math.ceil(n * (f - 0.01)), 1), n) - 1]
            hi = vals[min(max(math.ceil(n * (f + 0.01)), 1), n) - 1]
            assert lo <= v <= hi


def test_top_champions_per_day(spark):
    folder = data_dir("sf0.01")
    counts = defaultdict(lambda: defaultdict(int))
    for _, created, p in current_rows(folder):
        if p["championName"] is not None and created is not None:
            day = dt.datetime.fromtimestamp(created / 1000, dt.timezone.utc).date()
            counts[day][fold_name(p["championName"])] += 1
    got = defaultdict(dict)
    for r in reports.approx_top_champions_per_day(spark, folder).collect():
        got[r.day][fold_name(r.championName)] = r.picks
    assert set(got) == set(counts)
    for day, exact in counts.items():
        total = sum(exact.values())
        tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
        assert len(got[day]) == min(10, len(exact))
        for key, picks in got[day].items():
            assert abs(picks - exact[key]) <= 0.01 * total
            assert exact[key] >= tenth - 0.02 * total


def test_distinct_listed_matches_within_two_percent(spark):
    folder = data_dir("sf0.01")
    con = duckdb_views(folder)
    exact = dict(
        con.execute(
            "SELECT CAST(timezone('UTC', fetched_at) AS DATE), count(DISTINCT ref) FROM "
            "(SELECT fetched_at, unnest(body) AS ref FROM match_histories WHERE http_status = 200 AND body IS NOT NULL) GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.refs for r in reports.approx_distinct_listed_matches(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_sampled_win_rates_close_to_exact(spark):
    folder = data_dir("sf0.1")
    plays, wins = defaultdict(int), defaultdict(int)
    for _, _, p in current_rows(folder):
        if p["championName"] is not None:
            k = fold_name(p["championName"])
            plays[k] += 1
            wins[k] += bool(p["win"])
    sample = reports.sampled_win_rates(spark, folder).collect()
    for r in sample:
        k = fold_name(r.championName)
        if r.plays >= 400:
            assert abs(r.win_rate - wins[k] / plays[k]) <= 0.1
    docs = read_match_docs(spark, folder)
    from ladderflow.operators.documents import current_documents

    n_docs = current_documents(docs, (), None).count()
    kept = current_documents(docs, (), None).sample(False, 0.1, 7).count()
    assert n_docs < 10_000 or 0.09 <= kept / n_docs <= 0.11


def test_draft_model_ranks_winners(spark):
    folder = data_dir("sf0.1")
    docs = read_match_docs(spark, folder)
    examples = draft.draft_examples(docs)
    scored = draft.draft_win_model(docs)
    assert scored.where((F.col("p_blue_win") < 0) | (F.col("p_blue_win") > 1)).count() == 0
    joined = scored.join(examples.select("match_ref", "label"), "match_ref")
    assert joined.count() == examples.where(F.col("gameId") % 5 == 0).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_blue_win", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def brute_force_edges(folder):
    docs = defaultdict(set)
    for ref, _, p in current_rows(folder):
        if p["puuid"] is not None:
            docs[ref].add(p["puuid"])
    return docs


def test_json_exports_keep_nulls(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "stats")
    rows = champions.champion_stats_export(spark, folder, out).collect()
    records = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert len(records) == len(rows)
    assert all(set(r) == {"championName", "playCount", "winCount", "winRate", "label"} for r in records)
    null_group = [r for r in records if r["championName"] is None]
    assert null_group and null_group[0]["winRate"] is None and null_group[0]["label"] is None
    out = os.path.join(scratch, "players")
    players = reports.players_export(spark, folder, out).collect()
    records = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert len(records) == len(players) and all(len(r) == 11 for r in records)
