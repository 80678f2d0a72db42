"""Match histories and seed players: which matches to load next.

A history response is one player's newest-first list of match refs. The same
player is requested many times; the latest successful response wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.fetches import latest_per_key, successful


def seed_players(players: DataFrame, limit: int = 20) -> DataFrame:
    """The first `limit` stored players by leaderboardRank (nulls first).

    Gaps in ranks are not filled, so this can differ from rank <= limit. The
    cut is a global top-k (`TakeOrderedAndProject`): each task sends at most
    `limit` rows to the final step.
    """
    return (
        players.select("puuid", "leaderboardRank")
        .orderBy(F.asc_nulls_first("leaderboardRank"), "puuid")
        .limit(limit)
    )


def latest_histories(histories: DataFrame) -> DataFrame:
    """Each player's latest successful history fetch."""
    narrow = successful(histories).select("puuid", "fetch_id", "fetched_at", "start", "body")
    return latest_per_key(narrow, ["puuid"])


def recent_match_ids(histories: DataFrame, count: int = 10) -> DataFrame:
    """The first `count` refs of each player's latest successful history, one row per ref."""
    latest = latest_histories(histories)
    rows = latest.select("puuid", F.posexplode(F.slice("body", 1, count)).alias("pos", "match_ref"))
    return rows.select("puuid", F.col("pos").cast("int").alias("pos"), "match_ref")


def seed_recent_ids(seeds: DataFrame, histories: DataFrame, count: int = 10) -> DataFrame:
    """recent_match_ids restricted to the seed players.

    The seeds are a top-k result (at most `limit` rows), so they are
    broadcast into a semi join that filters histories before the shuffle.
    """
    mine = histories.join(F.broadcast(seeds.select("puuid")), "puuid", "left_semi")
    return recent_match_ids(mine, count)


def match_discovery(seeds: DataFrame, histories: DataFrame, count: int = 10) -> DataFrame:
    """Distinct refs among the newest `count` ids of each seed's latest history.

    The cut comes before de-duplication; seed_count is the number of seeds
    listing the ref.
    """
    ids = seed_recent_ids(seeds, histories, count)
    return ids.groupBy("match_ref").agg(F.count_distinct("puuid").alias("seed_count"))


def history_flatten(histories: DataFrame) -> DataFrame:
    """Every successful history response as (fetch_id, puuid, fetched_at, pos, match_ref).

    pos = start + index, the ref's place in the player's full newest-first list.
    """
    fetches = successful(histories).dropDuplicates(["fetch_id"])
    rows = fetches.select(
        "fetch_id", "puuid", "fetched_at", "start", F.posexplode("body").alias("i", "match_ref")
    )
    return rows.select(
        "fetch_id",
        "puuid",
        "fetched_at",
        (F.col("start") + F.col("i")).cast("int").alias("pos"),
        "match_ref",
    )
