"""Champion bans from draft documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.champions import KEY, ratio, with_champion_key
from ladderflow.functions.fetches import latest_per_key, successful


def champion_ban_rates(drafts: DataFrame) -> DataFrame:
    """Share of games in which each champion group is banned, by either team or both.

    A game is a match whose latest successful draft has teams. Bans without a
    champion name, such as unused ones, are left out.
    """
    named = F.flatten(
        F.transform("body.teams", lambda t: F.coalesce(t["bans"]["championName"], F.array().cast("array<string>")))
    )
    latest = latest_per_key(
        successful(drafts).select(
            "match_ref", "fetch_id", "fetched_at", F.size("body.teams").alias("_teams"), F.array_distinct(named).alias("_banned")
        ),
        ["match_ref"],
    ).where(F.col("_teams") > 0)
    bans = latest.select("match_ref", F.explode("_banned").alias("championName")).where(F.col("championName").isNotNull())
    # One row per game and champion group, whatever the spellings in it.
    per_game = with_champion_key(bans).groupBy("match_ref", KEY).agg(F.min("championName").alias("championName"))
    return (
        per_game.groupBy(KEY)
        .agg(F.min("championName").alias("championName"), F.count(F.lit(1)).alias("banned"))
        .withColumn("games", F.lit(latest.count()).cast("bigint"))
        .select("championName", "games", "banned", ratio("banned", "games").alias("ban_rate"))
    )
