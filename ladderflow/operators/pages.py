"""Detail pages of leaderboard players, as nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import KEY, champion_key_map

RECENT = ["matchId", "championName", "win", "kills", "deaths", "assists"]
COUNTS = ["games", "wins", "kills", "deaths", "assists"]


def player_pages(players: DataFrame, stored: DataFrame, newest: int = 10) -> DataFrame:
    """One record per leaderboard player: name, totals, champions played and latest games.

    The newest rows of a player are chosen in every task before the shuffle, and
    games are counted per spelling there, so an account with very many games is
    no burden. Players without games have a null name, zeros and empty lists.
    """
    mine = stored.join(players.select("puuid"), "puuid", "left_semi")

    spelled = mine.groupBy("puuid", "championName").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"), *[F.sum(name).alias(name) for name in COUNTS[2:]]
    )
    totals = spelled.groupBy("puuid").agg(*[F.sum(name).alias(name) for name in COUNTS])

    # Champions are named by their smallest spelling in the whole table.
    spellings = champion_key_map(stored)
    labels = spellings.withColumn("_label", F.min("_spelling").over(Window.partitionBy(KEY)))
    named = spelled.join(labels, spelled["championName"] == labels["_spelling"]).groupBy("puuid", "_label").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    champion = F.struct((-F.col("games")).alias("order"), F.col("_label").alias("championName"), "games", "wins")
    champions = named.groupBy("puuid").agg(F.sort_array(F.collect_list(champion)).alias("_champions"))

    latest = Window.partitionBy("puuid").orderBy(F.desc("matchId"))
    newest_rows = mine.select("puuid", "summonerName", *RECENT).withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= newest)
    recent = newest_rows.groupBy("puuid").agg(F.sort_array(F.collect_list(F.struct("_n", "summonerName", *RECENT))).alias("_recent"))

    page = players.select("puuid", "leaderboardRank", "leaguePoints").join(totals, "puuid", "left").join(champions, "puuid", "left").join(recent, "puuid", "left")
    listed = F.transform("_champions", lambda c: F.struct(c.championName.alias("championName"), c.games.alias("games"), c.wins.alias("wins")))
    games = F.transform("_recent", lambda g: F.struct(*[g[name].alias(name) for name in RECENT]))
    return page.select(
        "puuid",
        "leaderboardRank",
        "leaguePoints",
        F.get("_recent", F.lit(0)).summonerName.alias("summonerName"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS],
        F.coalesce(listed, F.array()).alias("champions"),
        F.coalesce(games, F.array()).alias("recent"),
    )
