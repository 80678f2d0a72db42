"""Per-game and per-team reports over the current match documents.

`current_documents` leaves its output hash-partitioned by match_ref, so
per-(match, team) aggregations after it add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import ratio
from ladderflow.functions.fetches import utc_date_of_millis, utc_hour_of_millis
from ladderflow.operators.documents import current_documents, explode_participants
from ladderflow.operators.stats import patch_of


def team_balance(docs: DataFrame) -> DataFrame:
    """Per match and team: players, kill and gold totals, result and gold lead."""
    current = current_documents(docs, ("gameId",), ("teamId", "win", "kills", "goldEarned"))
    rows = explode_participants(current, keep=["gameId"]).where(F.col("teamId").isNotNull())
    teams = rows.groupBy("match_ref", "teamId").agg(
        F.first("gameId").alias("gameId"),
        F.count(F.lit(1)).alias("players"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("bigint").alias("kills"),
        F.coalesce(F.sum("goldEarned"), F.lit(0)).cast("bigint").alias("gold"),
        F.max(F.col("win").cast("int")).alias("_win"),
    )
    total = F.sum("gold").over(Window.partitionBy("match_ref"))
    return teams.select(
        "match_ref",
        "teamId",
        "gameId",
        "players",
        "kills",
        "gold",
        F.when(F.col("_win").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_win") == 1).alias("win"),
        (F.col("gold") - (total - F.col("gold"))).cast("bigint").alias("gold_diff"),
    )


def game_duration_stats(docs: DataFrame) -> DataFrame:
    """Games, mean and lower-median length in minutes, and remakes per platform and queue."""
    current = current_documents(docs, ("platformId", "queueId", "gameDuration"), None)
    games = current.where(F.col("has_info") & F.col("gameDuration").isNotNull())
    return games.groupBy(F.col("platformId").alias("platform"), "queueId").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("gameDuration") / 60.0).alias("avg_minutes"),
        # The lower median: the value at position ceil(n / 2) in ascending order.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gameDuration) / 60.0").alias("median_minutes"),
        F.count_if(F.col("gameDuration") < 300).alias("remakes"),
    )


def hourly_activity(docs: DataFrame) -> DataFrame:
    """Games started per platform and UTC hour of day, with mean length."""
    current = current_documents(docs, ("platformId", "gameCreation", "gameDuration"), None)
    games = current.where(
        F.col("gameCreation").isNotNull() & F.col("gameDuration").isNotNull() & F.col("platformId").isNotNull()
    )
    return games.groupBy(
        F.col("platformId").alias("platform"), utc_hour_of_millis("gameCreation").alias("hour")
    ).agg(F.count(F.lit(1)).alias("games"), F.avg(F.col("gameDuration") / 60.0).alias("avg_minutes"))


def team_results(docs: DataFrame, info_fields=("platformId", "gameVersion")) -> DataFrame:
    """One row per (current document, teamId): the win of its first element with a non-null win."""
    current = current_documents(docs, info_fields, ("teamId", "win"))
    rows = explode_participants(current, keep=list(info_fields)).where(
        F.col("teamId").isNotNull() & F.col("win").isNotNull()
    )
    return rows.groupBy("match_ref", "teamId").agg(
        *[F.first(c).alias(c) for c in info_fields],
        F.min_by("win", "pos").alias("result"),
    )


def side_win_rate(docs: DataFrame) -> DataFrame:
    """Win rate of each team side per platform and patch."""
    teams = team_results(docs)
    return (
        teams.groupBy(F.col("platformId").alias("platform"), patch_of().alias("patch"), "teamId")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("result").alias("wins"))
        .withColumn("win_rate", ratio("wins", "games"))
    )


def game_rows(docs: DataFrame) -> DataFrame:
    """One row per match ref for the stored games table, from its current document.

    A document without info or start time gives a row that is null but for the
    document itself.
    """
    fields = ("gameId", "gameCreation", "gameDuration", "platformId", "queueId", "gameVersion")
    current = current_documents(docs, fields, ("teamId", "win"))
    started = F.timestamp_millis("gameCreation")
    won = F.filter("participants", lambda p: p.win & p.teamId.isNotNull())
    values = {
        "gameId": F.col("gameId"),
        "day": utc_date_of_millis("gameCreation"),
        "started": started,
        "duration": F.col("gameDuration"),
        "platform": F.col("platformId"),
        "queueId": F.col("queueId"),
        "patch": patch_of(),
        "players": F.coalesce(F.array_size("participants"), F.lit(0)),
        "winner": F.get(won, F.lit(0)).teamId,
    }
    begun = F.col("gameCreation").isNotNull()
    return current.select("match_ref", "fetched_at", "fetch_id", *[F.when(begun, value).alias(name) for name, value in values.items()])
