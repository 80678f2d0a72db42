"""How ladders change over time: rank movement, daily points and top-100 churn.

Consecutive snapshots of one ladder are compared by numbering a ladder's
snapshots in (fetched_at, fetch_id) order. Only one row per snapshot takes part
in that numbering, so the window stays small even for a ladder with many
snapshots; the per-player rows are then joined on (ladder, snapshot number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.fetches import utc_date
from ladderflow.operators.players import player_form
from ladderflow.operators.ladder import board_rows, ladder_entries, rank_snapshots

LADDER = ["platform", "queue"]


def _number(snaps: DataFrame) -> DataFrame:
    """Number snapshots per ladder in (fetched_at, fetch_id) order.

    The numbering sorts only (ladder, fetched_at, fetch_id); the boards join
    back on fetch_id afterwards.
    """
    w = Window.partitionBy(*LADDER).orderBy("fetched_at", "fetch_id")
    seq = snaps.select(*LADDER, "fetched_at", "fetch_id").withColumn("_seq", F.row_number().over(w))
    return snaps.join(seq.select("fetch_id", "_seq"), "fetch_id")


def _numbered_snapshots(pages: DataFrame) -> DataFrame:
    """Distinct successful snapshots with at least one kept row, numbered per ladder."""
    snaps = rank_snapshots(pages).dropDuplicates(["fetch_id"]).where(F.col("kept") > 0)
    return _number(snaps)


def ladder_rank_movement(pages: DataFrame) -> DataFrame:
    """Per ladder, snapshot and player: rank, previous snapshot's rank and the change."""
    snaps = _numbered_snapshots(pages)
    rows = board_rows(snaps, keep=[*LADDER, "fetch_id", "fetched_at", "_seq"]).where(F.col("puuid").isNotNull())
    best = rows.groupBy(*LADDER, "fetch_id", "fetched_at", "_seq", "puuid").agg(
        F.min("leaderboardRank").alias("leaderboardRank")
    )
    prev = best.select(
        *LADDER, (F.col("_seq") + 1).alias("_seq"), "puuid", F.col("leaderboardRank").alias("prev_rank")
    )
    out = best.join(prev, [*LADDER, "_seq", "puuid"], "left")
    return out.select(
        *LADDER,
        "fetch_id",
        "fetched_at",
        "puuid",
        "leaderboardRank",
        "prev_rank",
        (F.col("prev_rank") - F.col("leaderboardRank")).cast("int").alias("change"),
    )


def ladder_churn(pages: DataFrame) -> DataFrame:
    """Players entering, leaving and staying in a ladder's top 100 between consecutive snapshots."""
    snaps = rank_snapshots(pages).dropDuplicates(["fetch_id"]).where(F.col("kept") > 0)
    sets = snaps.select(
        *LADDER,
        "fetch_id",
        "fetched_at",
        F.array_distinct(F.filter(F.col("board.puuid"), lambda p: p.isNotNull())).alias("_set"),
    ).where(F.size("_set") > 0)
    # Re-number over non-empty sets only, so "previous" skips empty snapshots.
    sets = _number(sets.drop("_seq"))
    prev = sets.select(*LADDER, (F.col("_seq") + 1).alias("_seq"), F.col("_set").alias("_prev"))
    pairs = sets.join(prev, [*LADDER, "_seq"], "inner")
    return pairs.select(
        *LADDER,
        "fetch_id",
        "fetched_at",
        F.size(F.array_except("_set", "_prev")).cast("bigint").alias("entered"),
        F.size(F.array_except("_prev", "_set")).cast("bigint").alias("departed"),
        F.size(F.array_intersect("_set", "_prev")).cast("bigint").alias("stayed"),
    )


def ladder_lp_daily(pages: DataFrame) -> DataFrame:
    """Each player's last-known, lowest and highest points per ladder and UTC day."""
    entries = ladder_entries(pages).where(F.col("puuid").isNotNull() & F.col("leaguePoints").isNotNull())
    per_fetch = entries.groupBy(*LADDER, "puuid", "fetch_id", "fetched_at").agg(
        F.max("leaguePoints").alias("_lp"), F.min("leaguePoints").alias("_min")
    )
    return per_fetch.groupBy(*LADDER, "puuid", utc_date("fetched_at").alias("day")).agg(
        F.max_by("_lp", F.struct("fetched_at", "fetch_id")).alias("lp"),
        F.min("_min").alias("min_lp"),
        F.max("_lp").alias("max_lp"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def points_vs_form(pages: DataFrame, stored: DataFrame, days: int = 7, last: int = 20) -> DataFrame:
    """Each ladder player's league-point change over `days` days next to their recent win rate.

    lp_now is the player's points in their latest ladder fetch (latest
    fetched_at, then fetch_id; the larger value if listed twice), and
    lp_before the same in their latest fetch at least `days` days earlier than
    that one, null if there is none. The recent win rate comes from their last
    `last` stored games (see `players.player_form`), null without stored games.
    """
    entries = ladder_entries(pages).where(F.col("puuid").isNotNull() & F.col("leaguePoints").isNotNull())
    per_fetch = entries.groupBy(*LADDER, "puuid", "fetch_id", "fetched_at").agg(F.max("leaguePoints").alias("_lp"))
    order = F.struct("fetched_at", "fetch_id")
    now = per_fetch.groupBy(*LADDER, "puuid").agg(
        F.max_by("_lp", order).alias("lp_now"), F.max("fetched_at").alias("_now")
    )
    earlier = (
        per_fetch.join(now.select(*LADDER, "puuid", "_now"), [*LADDER, "puuid"])
        .where(F.col("fetched_at") <= F.col("_now") - F.expr(f"INTERVAL {days} DAYS"))
        .groupBy(*LADDER, "puuid")
        .agg(F.max_by("_lp", order).alias("lp_before"))
    )
    form = player_form(stored, last).select("puuid", "recent_games", "recent_win_rate")
    out = now.join(earlier, [*LADDER, "puuid"], "left").join(form, "puuid", "left")
    return out.select(
        *LADDER,
        "puuid",
        "lp_now",
        "lp_before",
        (F.col("lp_now") - F.col("lp_before")).alias("lp_change"),
        F.coalesce("recent_games", F.lit(0)).cast("bigint").alias("recent_games"),
        "recent_win_rate",
    )
