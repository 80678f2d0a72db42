"""Physical plans keep the work in the JVM, prune columns and avoid cartesian products."""

from __future__ import annotations

import re

import pytest

from ladderflow.operators import history
from ladderflow.plans import champions, loads, reports
from ladderflow.sources import read_match_docs, read_match_histories, read_players
from tests.conftest import data_dir

ROW_AT_A_TIME = ("BatchEvalPython",)
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = {
    "champion_stats": champions.champion_stats,
    "flatten_participants": champions.flatten_participants,
    "champion_synergy": champions.champion_synergy,
    "champion_matchups": champions.champion_matchups,
    "duo_partners": reports.duo_partners,
    "leaderboard_history": reports.leaderboard_history,
    "match_discovery": reports.match_discovery,
    "run_counts": loads.run_counts_job,
    "player_streaks": reports.player_streaks,
    "team_balance": reports.team_balance,
    "fetch_worklist": reports.fetch_worklist,
}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_row_at_a_time_python_and_no_all_pairs_join(spark, name):
    plan = physical(JOBS[name](spark, data_dir("sf0.001")))
    for node in ROW_AT_A_TIME + ALL_PAIRS:
        assert node not in plan, f"{name} plans a {node}"


def test_champion_stats_reads_two_columns(spark):
    plan = physical(champions.champion_stats(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\]\n]*>)", plan)
    assert schemas and all(s == "struct<championName:string,win:boolean>" for s in schemas)


def test_document_status_filter_reaches_the_scan_and_fields_are_pruned(spark):
    plan = physical(champions.flatten_participants(spark, data_dir("sf0.001")))
    assert "EqualTo(http_status,200)" in plan
    read = re.search(r"ReadSchema: (struct<.*)", plan).group(1)
    assert "goldEarned" not in read and "gameVersion" not in read and "metadata" not in read


def test_latest_fetch_is_limited_before_the_shuffle(spark):
    plan = physical(champions.flatten_participants(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_per_team_aggregation_reuses_the_document_partitioning(spark):
    plan = physical(reports.team_balance(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_ladder_ranking_needs_no_window(spark):
    plan = physical(reports.leaderboard_history(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def _window_specs(plan: str) -> list[tuple[str, str]]:
    """(partition columns, order columns) of every Window node."""
    specs = []
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            groups = re.findall(r"\[([^\[\]]*)\]", line)
            specs.append((re.sub(r"#\d+L?", "", groups[-2]), re.sub(r"#\d+L?", "", groups[-1])))
    return specs


@pytest.mark.parametrize("job", [reports.player_streaks, reports.player_sessions])
def test_per_player_windows_only_order_bucket_summaries(spark, job):
    specs = _window_specs(physical(job(spark, data_dir("sf0.001"))))
    assert specs
    for partition, order in specs:
        if partition == "puuid":
            # A per-player window only ever runs over one row per bucket.
            assert order.startswith("_b ")
        else:
            assert partition.startswith("puuid, _b")


def recent_match_rows(spark, folder):
    """The batch of a match load."""
    seeds = history.seed_players(read_players(spark, folder))
    return loads.seed_batch(seeds, read_match_histories(spark, folder), read_match_docs(spark, folder))[2]


@pytest.mark.parametrize("job", [reports.fetch_health, reports.fetch_worklist, reports.seed_coverage, recent_match_rows])
def test_only_needed_body_fields_are_read(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    for read in re.findall(r"ReadSchema: (struct<.*)", plan):
        assert "goldEarned" not in read and "gameVersion" not in read and "accountId" not in read
