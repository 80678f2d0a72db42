"""Reports over landed tables and the stored tables, one job per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.operators import approx, changes, documents, game_ranks, games, health, history, ladder, ladder_trends, pages, pairs, players, sequences
from ladderflow.plans.champions import export_json
from ladderflow.session import work_folder
from ladderflow.sources import (
    read_ladder_pages,
    read_match_docs,
    read_match_histories,
    read_outcomes,
    read_participant_stats,
    read_players,
    read_summoner_docs,
)


# --- ladders ----------------------------------------------------------------


def ladder_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful ladder page unnested into one row per entry."""
    return ladder.ladder_entries(read_ladder_pages(spark, tables_dir))


def leaderboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful ladder snapshot ranked into its top-100 leaderboard."""
    return ladder.leaderboard_history(read_ladder_pages(spark, tables_dir))


def ladder_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank change per ladder and player between consecutive snapshots."""
    return ladder_trends.ladder_rank_movement(read_ladder_pages(spark, tables_dir))


def ladder_lp_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-known, lowest and highest points per player, ladder and UTC day."""
    return ladder_trends.ladder_lp_daily(read_ladder_pages(spark, tables_dir))


def ladder_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players entering, leaving and staying in each ladder's top 100."""
    return ladder_trends.ladder_churn(read_ladder_pages(spark, tables_dir))


def resolve_summoners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ladder summonerIds resolved to puuids through account documents."""
    return health.resolve_summoners(read_ladder_pages(spark, tables_dir), read_summoner_docs(spark, tables_dir))


def latest_summoners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful account document per summoner id."""
    return health.latest_summoners(read_summoner_docs(spark, tables_dir))


def players_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored leaderboard in rank order, written as JSON lines with nulls present."""
    order = F.asc_nulls_first("leaderboardRank"), F.asc("puuid")
    board = read_players(spark, tables_dir).orderBy(*order)
    return export_json(spark, board, out_dir or work_folder(spark, "players_export")).orderBy(*order)


def player_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A detail page for every leaderboard player, written as JSON lines with nulls present."""
    found = pages.player_pages(read_players(spark, tables_dir), read_participant_stats(spark, tables_dir))
    return export_json(spark, found, out_dir or work_folder(spark, "player_pages"))


def rank_at_game_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant with the league points and ladder rank they had when the game began."""
    return game_ranks.rank_at_game_time(read_match_docs(spark, tables_dir), read_ladder_pages(spark, tables_dir))


# --- discovery --------------------------------------------------------------


def seed_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-ranked stored players that seed match discovery."""
    return history.seed_players(read_players(spark, tables_dir))


def recent_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's 10 newest match ids from their latest successful history."""
    return history.recent_match_ids(read_match_histories(spark, tables_dir))


def match_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct recent match refs of the 20 seed players."""
    seeds = history.seed_players(read_players(spark, tables_dir))
    return history.match_discovery(seeds, read_match_histories(spark, tables_dir))


def lookup_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered refs paired with their current landed document."""
    seeds = history.seed_players(read_players(spark, tables_dir))
    refs = history.match_discovery(seeds, read_match_histories(spark, tables_dir))
    return documents.lookup_matches(F.broadcast(refs), read_match_docs(spark, tables_dir))


def fetch_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed match refs still without a successful document fetch."""
    return documents.fetch_worklist(read_match_histories(spark, tables_dir), read_outcomes(spark, tables_dir, "match_docs"))


def history_flatten(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every successful history response as flat rows, written as a parquet table."""
    rows = history.history_flatten(read_match_histories(spark, tables_dir))
    path = out_dir or work_folder(spark, "history_flatten")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def seed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seed player: history freshness, listed matches with documents, stored rows."""
    seeds = history.seed_players(read_players(spark, tables_dir))
    return health.seed_coverage(
        seeds, read_match_histories(spark, tables_dir), read_outcomes(spark, tables_dir, "match_docs"), read_participant_stats(spark, tables_dir)
    )


# --- documents --------------------------------------------------------------


def malformed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 document fetches that yield no participant rows, with the reason."""
    return documents.malformed_docs(read_match_docs(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows of current documents that break a stored-table rule."""
    return documents.constraint_violations(read_match_docs(spark, tables_dir))


def gameid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ids found under more than one match ref."""
    return documents.gameid_conflicts(read_match_docs(spark, tables_dir))


def late_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document fetches that landed more than 48 hours after the game ended."""
    return documents.late_docs(read_match_docs(spark, tables_dir))


def refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant values that changed between a match's first and latest fetch."""
    return changes.refetch_changes(read_match_docs(spark, tables_dir))


def name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players seen under more than one summonerName."""
    return changes.name_changes(read_match_docs(spark, tables_dir))


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request outcomes per landed source, UTC day and status."""
    return health.fetch_health(
        {
            "ladder": read_ladder_pages(spark, tables_dir),
            "history": read_match_histories(spark, tables_dir),
            "match": read_outcomes(spark, tables_dir, "match_docs"),
            "summoner": read_outcomes(spark, tables_dir, "summoner_docs"),
        }
    )


# --- games ------------------------------------------------------------------


def team_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team: kills, gold, result and gold lead."""
    return games.team_balance(read_match_docs(spark, tables_dir))


def game_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game counts, mean and median length and remakes per platform and queue."""
    return games.game_duration_stats(read_match_docs(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games started per platform and UTC hour of day."""
    return games.hourly_activity(read_match_docs(spark, tables_dir))


def side_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of each team side per platform and patch."""
    return games.side_win_rate(read_match_docs(spark, tables_dir))


# --- players ----------------------------------------------------------------


def player_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player totals and KDA from the stored fact table."""
    return players.player_summary(read_participant_stats(spark, tables_dir))


def leaderboard_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored leaderboard with each player's latest stored name and game count."""
    return players.leaderboard_with_names(read_players(spark, tables_dir), read_participant_stats(spark, tables_dir))


def participant_rank_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows with lp and ladderRank filled from the stored leaderboard."""
    return players.participant_rank_enrichment(read_participant_stats(spark, tables_dir), read_players(spark, tables_dir))


def player_champion_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: champions played and the most played one with its share."""
    return players.player_champion_pool(read_participant_stats(spark, tables_dir))


def one_trick_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with 20+ stored games whose top champion is at least 60% of them."""
    return players.one_trick_players(read_participant_stats(spark, tables_dir))


def player_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest win and loss streaks and the current streak per player."""
    return sequences.player_streaks(read_participant_stats(spark, tables_dir))


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's games grouped into sessions split by 30-minute breaks."""
    return sequences.player_sessions(read_match_docs(spark, tables_dir))


def player_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last game time, games and platforms per player."""
    return players.player_first_last_seen(read_match_docs(spark, tables_dir))


def duo_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player pairs on the same team in at least five current documents."""
    return pairs.duo_partners(read_match_docs(spark, tables_dir))


# --- approximate ------------------------------------------------------------


def approx_distinct_players_per_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per champion."""
    return approx.approx_distinct_players_per_champion(read_match_docs(spark, tables_dir))


def approx_kill_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of kills per champion."""
    return approx.approx_kill_quantiles(read_match_docs(spark, tables_dir))


def approx_top_champions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most picked champions per UTC game day."""
    return approx.top_champions_per_day(read_match_docs(spark, tables_dir))


def approx_distinct_listed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct match refs listed per UTC day."""
    return approx.approx_distinct_listed_matches(read_match_histories(spark, tables_dir))


def sampled_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion win rates estimated from a 10% sample of current documents."""
    return approx.sampled_win_rates(read_match_docs(spark, tables_dir))


def player_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's win rate over their last 20 stored games next to their overall rate."""
    return players.player_form(read_participant_stats(spark, tables_dir))


def inactive_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored leaderboard players idle for more than seven days before the latest game played."""
    return players.inactive_leaders(read_players(spark, tables_dir), read_match_docs(spark, tables_dir))


def points_vs_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ladder player's league-point change over a week next to their recent stored win rate."""
    return ladder_trends.points_vs_form(read_ladder_pages(spark, tables_dir), read_participant_stats(spark, tables_dir))
