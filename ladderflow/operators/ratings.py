"""Elo-style team ratings, updated once per UTC game day.

A game counts when its current document has a game start, exactly two distinct
teams, a known player in both, and known, different results for them (each
team's result is the win of its first element with a known win). Every player starts at `base`. All games
of one day are scored against the ratings at the start of that day: a team's
rating is the mean of its distinct players' ratings, the expected score is
1 / (1 + 10^((opponent - own) / 400)), and each distinct player of a team gains
`k` x (score - expected). A day's gains are added at the end of the day.

Because a day's games only read start-of-day ratings, each day is one parallel
Spark step however many games it holds or however active a player is; only
the sequence of days is sequential. The game rows are written once to the
checkpoint folder, partitioned by day, so each step reads only its own day, and
the ratings are checkpointed after every day: caching alone would keep each
day's plan nested inside the next one, and the plan would grow with every day.
Players are numbers until the last day is done, since all ratings are written daily.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.fetches import utc_date_of_millis
from ladderflow.operators.documents import current_documents_in_place
from ladderflow.operators.player_numbers import player_numbers
from ladderflow.session import checkpoint_root


def rated_games(docs: DataFrame, number: Callable[[Column | str], Column]) -> DataFrame:
    """(day, match_ref, teamId, player, score) for each distinct player of each countable game."""
    current = current_documents_in_place(docs, ("gameCreation",), ("puuid", "teamId", "win"))
    parts = F.col("participants")
    teams = F.array_distinct(F.filter(parts["teamId"], lambda t: t.isNotNull()))

    def result(team):
        return F.get(F.filter(parts, lambda p: (p["teamId"] == team) & p["win"].isNotNull()), 0)["win"]

    games = current.where(F.col("gameCreation").isNotNull() & (F.size(teams) == 2)).select(
        "match_ref",
        utc_date_of_millis("gameCreation").alias("day"),
        "participants",
        F.get(teams, 0).alias("_t0"),
        F.get(teams, 1).alias("_t1"),
        result(F.get(teams, 0)).alias("_r0"),
        result(F.get(teams, 1)).alias("_r1"),
    )
    known = lambda team: F.exists("participants", lambda p: (p["teamId"] == F.col(team)) & p["puuid"].isNotNull())
    games = games.where(known("_t0") & known("_t1"))
    games = games.where(F.col("_r0").isNotNull() & F.col("_r1").isNotNull() & (F.col("_r0") != F.col("_r1")))
    players = games.select(
        "day", "match_ref", "_t0", "_r0", "_r1", F.explode("participants").alias("p")
    ).where(F.col("p.puuid").isNotNull() & F.col("p.teamId").isNotNull())
    score = F.when(F.col("p.teamId") == F.col("_t0"), F.col("_r0")).otherwise(F.col("_r1")).cast("double")
    return players.select(
        "day", "match_ref", F.col("p.teamId").alias("teamId"), number("p.puuid").alias("player"), score.alias("score")
    ).distinct()


def _day_update(games: DataFrame, ratings: DataFrame, base: float, k: float) -> DataFrame:
    """Each player's rating change and games over one day's games."""
    start = games.join(ratings.select("player", "rating"), "player", "left").withColumn(
        "rating", F.coalesce("rating", F.lit(base))
    )
    teams = start.groupBy("match_ref", "teamId").agg(F.avg("rating").alias("_own"), F.first("score").alias("score"))
    both = F.sum("_own").over(Window.partitionBy("match_ref"))
    teams = teams.withColumn("_opp", both - F.col("_own")).withColumn(
        "_delta", F.lit(k) * (F.col("score") - 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("_opp") - F.col("_own")) / 400.0)))
    )
    gains = start.select("match_ref", "teamId", "player").join(teams.select("match_ref", "teamId", "_delta"), ["match_ref", "teamId"])
    return gains.groupBy("player").agg(F.sum("_delta").alias("_gain"), F.count(F.lit(1)).alias("_games"))


def daily_team_ratings(docs: DataFrame, base: float = 1500.0, k: float = 32.0) -> DataFrame:
    """Per player: rating after all days, and games played (see the module notes)."""
    spark = docs.sparkSession
    root = checkpoint_root(spark)
    staged = f"{root}/ladderflow/rated-games-{uuid.uuid4().hex[:12]}"
    players, number = player_numbers(docs)
    rated_games(docs, number).write.partitionBy("day").parquet(staged)
    games = spark.read.parquet(staged)
    days = [r.day for r in games.select("day").distinct().orderBy("day").collect()]
    ratings = spark.createDataFrame([], "player bigint, rating double, games bigint")
    for day in days:
        update = _day_update(games.where(F.col("day") == F.lit(day)), ratings, base, k)
        ratings = (
            ratings.join(update, "player", "full")
            .select(
                "player",
                (F.coalesce("rating", F.lit(base)) + F.coalesce("_gain", F.lit(0.0))).alias("rating"),
                (F.coalesce("games", F.lit(0)) + F.coalesce("_games", F.lit(0))).cast("bigint").alias("games"),
            )
            .checkpoint()
        )
    return ratings.join(players, "player").select("puuid", "rating", "games")
