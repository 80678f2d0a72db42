"""Per-champion play, win and win-rate statistics.

Every variant aggregates in two steps. The first groups by the exact spelling
(plus any other keys), which Spark does with a partial hash aggregate before the
shuffle, so even the champion picked in most games costs one row per map task.
The second merges spellings into case/accent groups over that small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import regroup_champions, win_rate_percent

STATS_COLUMNS = ["championName", "playCount", "winCount", "winRate"]


def champion_stats(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Plays, wins and win rate per champion group (and per `keys`).

    playCount counts rows with a non-null name, so the null-name group has 0
    plays and a null rate; winCount counts rows whose win is true. Ordered by
    playCount descending.
    """
    partial = rows.groupBy(*keys, "championName").agg(
        F.count("championName").alias("playCount"),
        F.count_if(F.col("win")).alias("winCount"),
    )
    return stats_of_spellings(partial, keys)


def stats_of_spellings(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The same from `playCount` and `winCount` of each exact spelling (and `keys`)."""
    grouped = regroup_champions(counts, keys, ["playCount", "winCount"])
    return grouped.select(
        *keys,
        "championName",
        F.col("playCount").cast("bigint").alias("playCount"),
        F.col("winCount").cast("bigint").alias("winCount"),
        win_rate_percent("winCount", "playCount").alias("winRate"),
    ).orderBy(F.desc("playCount"), *keys, F.asc_nulls_first("championName"))


def patch_of(version_col: str = "gameVersion"):
    """The first two dot-separated parts of a game version ('16.5.612.1' -> '16.5')."""
    v = F.col(version_col)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.slice(F.split(v, r"\."), 1, 2), ".")
    )


def champion_kda(rows: DataFrame) -> DataFrame:
    """Average kills, deaths, assists and overall KDA per champion group.

    `rows` are participant rows with a non-null championName. Sums and counts
    per spelling are additive, so they merge exactly into groups.
    """
    full = F.col("kills").isNotNull() & F.col("deaths").isNotNull() & F.col("assists").isNotNull()
    partial = rows.groupBy("championName").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(c).alias(f"_s_{c}") for c in ("kills", "deaths", "assists")],
        *[F.count(c).alias(f"_n_{c}") for c in ("kills", "deaths", "assists")],
        F.sum(F.when(full, F.col("kills") + F.col("assists"))).alias("_ka"),
        F.sum(F.when(full, F.col("deaths"))).alias("_d"),
        F.count_if(full).alias("_full"),
    )
    measures = ["games", "_s_kills", "_s_deaths", "_s_assists", "_n_kills", "_n_deaths", "_n_assists", "_ka", "_d", "_full"]
    merged = regroup_champions(partial, [], measures)

    def mean(c: str):
        return F.try_divide(F.col(f"_s_{c}").cast("double"), F.col(f"_n_{c}").cast("double"))

    return merged.select(
        "championName",
        F.col("games").cast("bigint").alias("games"),
        mean("kills").alias("avg_kills"),
        mean("deaths").alias("avg_deaths"),
        mean("assists").alias("avg_assists"),
        F.when(F.col("_full") > 0, F.col("_ka").cast("double") / F.greatest(F.col("_d"), F.lit(1)).cast("double")).alias("kda"),
    )


def winrate_by_duration(rows: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Champion win rates per game-length bucket (bucket = start of the bucket in minutes)."""
    bucket = (F.floor(F.col("gameDuration") / (bucket_minutes * 60)) * bucket_minutes).cast("int")
    partial = rows.groupBy(bucket.alias("bucket"), "championName").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")
    )
    merged = regroup_champions(partial, ["bucket"], ["games", "wins"])
    return merged.select(
        "bucket",
        "championName",
        F.col("games").cast("bigint").alias("games"),
        F.col("wins").cast("bigint").alias("wins"),
        (F.col("wins") / F.col("games")).alias("win_rate"),
    )


def champion_pick_trend(rows: DataFrame, days: int = 7) -> DataFrame:
    """Daily pick share per champion group, with its mean over the last `days` days.

    `rows` are participant rows with `day` and a non-null championName. share
    = the group's picks / all picks that day; share_avg is the mean share over
    the `days` days ending that day (or those since the first day, if fewer),
    counting days without picks of the group as 0. The windows run over one row
    per (group, day) and one per day, which are few.
    """
    partial = rows.groupBy("day", "championName").agg(F.count(F.lit(1)).alias("picks"))
    daily = regroup_champions(partial, ["day"], ["picks"])
    totals = daily.groupBy("day").agg(F.sum("picks").alias("_total"))
    since = F.date_diff("day", F.min("day").over(Window.partitionBy(F.lit(0)))) + 1
    totals = totals.withColumn("_days", F.least(since, F.lit(days)))
    shares = daily.join(totals, "day").withColumn("share", F.col("picks") / F.col("_total"))
    w = (
        Window.partitionBy("championName")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return shares.select(
        "day",
        "championName",
        F.col("picks").cast("bigint").alias("picks"),
        "share",
        (F.sum("share").over(w) / F.col("_days")).alias("share_avg"),
    )
