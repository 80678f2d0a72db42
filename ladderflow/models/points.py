"""Forecast league points from each player's own trend.

A straight line is fitted to the points that a player had so far. Its slope is
uncertain where there are few fetches, so it is shrunk by how much slopes differ
between the players of a ladder, compared with what the scatter of their points
explains. All of it is sums, so players are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.operators.ladder import ladder_entries

LADDER = ["platform", "queue"]
#: Fetches from which a player's line says something about the scatter around it.
ENOUGH = 3


def points_by_fetch(pages: DataFrame) -> DataFrame:
    """`lp` of each player in each fetch; the largest if a fetch lists them several times."""
    entries = ladder_entries(pages).where("puuid is not null and leaguePoints is not null")
    return entries.groupBy(*LADDER, "puuid", "fetch_id", "fetched_at").agg(F.max("leaguePoints").alias("lp"))


def league_point_forecast(pages: DataFrame, days: int = 7) -> DataFrame:
    """Points that each ladder player should have at the ladder's latest fetch, from fetches `days` or more before it.

    One row per ladder and player with points in such a fetch: `target_at`,
    `last_lp` (their latest points known then) and `forecast_lp`, at least 0.
    Other ladders aren't used, since their fetches may be later.
    """
    points = points_by_fetch(pages).checkpoint()
    targets = points.groupBy(*LADDER).agg(F.max("fetched_at").alias("target_at"))
    known = points.join(targets, LADDER).where(F.col("fetched_at") <= F.col("target_at") - F.expr(f"INTERVAL {days} DAYS"))
    day = (F.unix_micros("fetched_at") - F.unix_micros("target_at")) / 86_400_000_000  # 0 is the time to forecast
    lines = (
        known.withColumn("day", day)
        .groupBy(*LADDER, "puuid", "target_at")
        .agg(
            F.max_by("lp", F.struct("fetched_at", "fetch_id")).alias("last_lp"),
            F.count("lp").alias("n"),
            F.avg("lp").alias("mean_lp"),
            F.avg("day").alias("mean_day"),
            F.regr_slope("lp", "day").alias("slope"),
            F.regr_sxx("lp", "day").alias("spread"),
            F.regr_syy("lp", "day").alias("scatter"),
        )
    )
    fitted = lines.where((F.col("n") >= ENOUGH) & (F.col("spread") > 0))
    ladders = fitted.groupBy(*LADDER).agg(
        (F.sum(F.col("scatter") - F.col("slope") ** 2 * F.col("spread")) / F.sum(F.col("n") - 2)).alias("noise"),
        F.avg(F.col("slope") ** 2).alias("slopes"),
        F.avg(1 / F.col("spread")).alias("doubt"),
    )
    trend = F.greatest(F.lit(0.0), F.col("slopes") - F.col("noise") * F.col("doubt"))  # variance of the true slopes
    trust = F.try_divide(trend, trend + F.col("noise") / F.col("spread"))
    line = F.col("mean_lp") - trust * F.col("slope") * F.col("mean_day")
    found = F.when(F.col("spread") > 0, line)
    return lines.join(ladders, LADDER, "left").select(
        *LADDER, "puuid", "target_at", "last_lp", F.greatest(F.lit(0.0), F.coalesce(found, F.col("last_lp").cast("double"))).alias("forecast_lp")
    )
