"""Per-player reports over the stored fact table and the current documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import KEY, champion_key_map, ratio
from ladderflow.operators.documents import current_documents_in_place, current_participant_rows


def player_summary(stored: DataFrame) -> DataFrame:
    """Games, wins, losses, kill/death/assist sums and KDA per player."""
    out = stored.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win")).alias("wins"),
        F.count_if(~F.col("win")).alias("losses"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("bigint").alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("bigint").alias("assists"),
    )
    return out.withColumn(
        "kda", (F.col("kills") + F.col("assists")).cast("double") / F.greatest(F.col("deaths"), F.lit(1)).cast("double")
    )


def leaderboard_with_names(players: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored leaderboard rows with each player's latest stored name and stored game count.

    Only the leaderboard's players are aggregated, to one row each, with the name
    taken from the largest matchId (game ids rise with time).
    """
    per_player = stored.join(players.select("puuid"), "puuid", "left_semi").groupBy("puuid").agg(
        F.max_by("summonerName", "matchId").alias("summonerName"),
        F.count(F.lit(1)).alias("games"),
    )
    out = players.select("puuid", "leaderboardRank", "leaguePoints").join(per_player, "puuid", "left")
    return out.select(
        "puuid", "leaderboardRank", "leaguePoints", "summonerName", F.coalesce("games", F.lit(0)).cast("bigint").alias("games")
    )


# The stored leaderboard is broadcast when it has at most this many rows.
BROADCAST_BOARD_ROWS = 1_000_000


def participant_rank_enrichment(stored: DataFrame, players: DataFrame) -> DataFrame:
    """Stored rows with lp and ladderRank filled from the stored leaderboard.

    The leaderboard is a top-N table, so after counting it (a small action) it
    is broadcast and the fact table is streamed through once without a
    shuffle; a leaderboard over the limit is joined by shuffle instead.
    """
    board = players.select(
        F.col("puuid").alias("_p"), F.col("leaguePoints").alias("_lp"), F.col("leaderboardRank").alias("_rank")
    ).dropDuplicates(["_p"])
    if players.count() <= BROADCAST_BOARD_ROWS:
        board = F.broadcast(board)
    joined = stored.join(board, stored["puuid"] == board["_p"], "left")
    return joined.select(
        "matchId", "puuid", "summonerName", "championName", "win", "kills", "deaths", "assists",
        F.col("_lp").alias("lp"), F.col("_rank").alias("ladderRank"),
    )


def _player_champion_counts(stored: DataFrame) -> DataFrame:
    """(puuid, champion group label, rows, wins) with labels taken over the whole table.

    The fact table is first reduced to one row per (player, spelling). The
    spelling map (one row per distinct spelling) carries each group's label,
    the smallest spelling of the group, so the label needs no second pass.
    """
    named = stored.where(F.col("championName").isNotNull())
    per_spelling = named.groupBy("puuid", "championName").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("win")).alias("w")
    )
    mapping = champion_key_map(per_spelling).withColumn("_label", F.min("_spelling").over(Window.partitionBy(KEY)))
    labelled = per_spelling.join(mapping, per_spelling["championName"] == mapping["_spelling"])
    return labelled.groupBy("puuid", F.col("_label").alias("champion")).agg(F.sum("n").alias("n"), F.sum("w").alias("w"))


def _with_top(counts: DataFrame) -> DataFrame:
    """Per player: games, champions, and the top champion (ties to the smaller label)."""
    return counts.groupBy("puuid").agg(
        F.sum("n").alias("games"),
        F.count(F.lit(1)).alias("champions"),
        F.min_by(F.struct("champion", "n", "w"), F.struct(-F.col("n"), F.col("champion"))).alias("_top"),
    )


def player_champion_pool(stored: DataFrame) -> DataFrame:
    """How many champions each player plays, and their most played one with its share."""
    top = _with_top(_player_champion_counts(stored))
    return top.select(
        "puuid",
        F.col("games").cast("bigint").alias("games"),
        F.col("champions").cast("bigint").alias("champions"),
        F.col("_top.champion").alias("top_champion"),
        F.col("_top.n").cast("bigint").alias("top_games"),
        ratio("_top.n", "games").alias("top_share"),
    )


def one_trick_players(stored: DataFrame, min_games: int = 20, min_share: float = 0.6) -> DataFrame:
    """Players with at least `min_games` whose top champion is at least `min_share` of them."""
    top = _with_top(_player_champion_counts(stored))
    out = top.select(
        "puuid",
        F.col("games").cast("bigint").alias("games"),
        F.col("_top.champion").alias("top_champion"),
        ratio("_top.n", "games").alias("top_share"),
        F.col("_top.w").cast("bigint").alias("top_wins"),
    )
    return out.where((F.col("games") >= min_games) & (F.col("top_share") >= min_share))


def player_first_last_seen(docs: DataFrame) -> DataFrame:
    """First and last game time, game count and platforms per player."""
    current = current_documents_in_place(docs, ("gameCreation", "platformId"), ("puuid",)).where("gameCreation is not null")
    # Each match has one current document, so a player named once in it counts the match once.
    rows = current.select("gameCreation", "platformId", F.explode(F.array_distinct("participants.puuid")).alias("puuid")).where("puuid is not null")
    by_platform = rows.groupBy("puuid", "platformId").agg(
        F.min("gameCreation").alias("_first"), F.max("gameCreation").alias("_last"), F.count(F.lit(1)).alias("_games")
    )
    out = by_platform.groupBy("puuid").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_games").alias("games"), F.count("platformId").alias("platforms")
    )
    return out.select(
        "puuid",
        F.timestamp_millis("_first").alias("first_game"),
        F.timestamp_millis("_last").alias("last_game"),
        "games",
        "platforms",
    )


def player_form(stored: DataFrame, last: int = 20) -> DataFrame:
    """Each player's win rate over their last `last` stored games next to their overall rate.

    Games are ordered by matchId (game ids rise with time); rows with a null
    win count as games but not wins. The cut is a per-player top-k, which
    Spark limits inside each task before the shuffle, so a very active player
    sends at most `last` rows per task.
    """
    overall = stored.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins")
    )
    w = Window.partitionBy("puuid").orderBy(F.desc("matchId"))
    recent = (
        stored.select("puuid", "matchId", "win")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= last)
        .groupBy("puuid")
        .agg(F.count(F.lit(1)).alias("recent_games"), F.count_if(F.col("win")).alias("recent_wins"))
    )
    out = overall.join(recent, "puuid")
    return out.select(
        "puuid",
        "games",
        ratio("wins", "games").alias("win_rate"),
        "recent_games",
        ratio("recent_wins", "recent_games").alias("recent_win_rate"),
        (ratio("recent_wins", "recent_games") - ratio("wins", "games")).alias("form"),
    )


def inactive_leaders(players: DataFrame, docs: DataFrame, days: int = 7) -> DataFrame:
    """Stored leaderboard players idle for more than `days` before the latest game played.

    A player's last game is their latest game start among the current
    documents. The latest game overall is a single aggregate value, computed
    once and applied as a constant. Players without any game are idle too,
    with null last_game and idle_days.
    """
    rows = current_participant_rows(docs, ["puuid"], info_fields=("gameCreation",)).where(
        F.col("puuid").isNotNull() & F.col("gameCreation").isNotNull()
    )
    last = rows.join(players.select("puuid"), "puuid", "left_semi").groupBy("puuid").agg(F.max("gameCreation").alias("_last"))
    latest = rows.agg(F.max("gameCreation")).first()[0]
    board = players.select("puuid", "leaderboardRank").join(last, "puuid", "left")
    idle = (F.lit(latest).cast("bigint") - F.col("_last")) / 86_400_000.0
    out = board.where(F.col("_last").isNull() | (idle > days))
    return out.select(
        "puuid",
        "leaderboardRank",
        F.timestamp_millis("_last").alias("last_game"),
        idle.alias("idle_days"),
    )
