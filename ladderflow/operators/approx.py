"""Approximate reports built on mergeable sketches and sampling.

Sketches are built per exact champion spelling (a partial aggregation before
the shuffle) and then merged per case/accent group, so the fold never touches
row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import ratio, regroup_champions
from ladderflow.functions.fetches import successful, utc_date, utc_date_of_millis
from ladderflow.operators.documents import current_documents, current_participant_rows, explode_participants


def approx_distinct_players_per_champion(docs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct players per champion group (HLL, lgConfigK=`lg_k`, ~0.8% error)."""
    rows = current_participant_rows(docs, ["puuid", "championName"], info_fields=())
    rows = rows.where(F.col("puuid").isNotNull() & F.col("championName").isNotNull())
    partial = rows.groupBy("championName").agg(F.hll_sketch_agg("puuid", lg_k).alias("_sk"))
    merged = regroup_champions(partial, [], [], merges=[F.hll_union_agg("_sk").alias("_sk")])
    return merged.select("championName", F.hll_sketch_estimate("_sk").cast("double").alias("players"))


def approx_kill_quantiles(docs: DataFrame, k: int = 800) -> DataFrame:
    """Median, 90th and 99th percentile of kills per champion group, from KLL sketches.

    The rank error falls with the sketch size `k`; at 800 it is below 0.5%.
    """
    rows = current_participant_rows(docs, ["championName", "kills"], info_fields=())
    rows = rows.where(F.col("championName").isNotNull() & F.col("kills").isNotNull())
    partial = rows.groupBy("championName").agg(
        F.count(F.lit(1)).alias("games"),
        F.expr(f"kll_sketch_agg_bigint(CAST(kills AS BIGINT), {k})").alias("_sk"),
    )
    merged = regroup_champions(partial, [], ["games"], merges=[F.expr("kll_merge_agg_bigint(_sk)").alias("_sk")])

    def quantile(fraction: float):
        return F.expr(f"kll_sketch_get_quantile_bigint(_sk, {fraction})").cast("int")

    return merged.select(
        "championName",
        F.col("games").cast("bigint").alias("games"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
        quantile(0.99).alias("p99"),
    )


def top_champions_per_day(docs: DataFrame, top_n: int = 10) -> DataFrame:
    """The `top_n` most picked champion groups per UTC game day.

    Counts per (day, spelling) are exact and tiny next to the picks they
    summarise, so the top-k is taken over exact counts (ties to the smaller
    label).
    """
    rows = current_participant_rows(docs, ["championName"], info_fields=("gameCreation",))
    rows = rows.where(F.col("championName").isNotNull() & F.col("gameCreation").isNotNull())
    partial = rows.groupBy(utc_date_of_millis("gameCreation").alias("day"), "championName").agg(
        F.count(F.lit(1)).alias("picks")
    )
    merged = regroup_champions(partial, ["day"], ["picks"])
    w = Window.partitionBy("day").orderBy(F.desc("picks"), "championName")
    top = merged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n).drop("_r")
    return top.select("day", "championName", F.col("picks").cast("bigint").alias("picks"))


def approx_distinct_listed_matches(histories: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct refs listed per UTC day of fetch (HLL, ~0.4% error at lg_k 16)."""
    rows = successful(histories).select(utc_date("fetched_at").alias("day"), F.explode("body").alias("ref"))
    return rows.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("ref", lg_k)).cast("double").alias("refs"))


def sampled_win_rates(docs: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Champion win rates from a random sample of whole current documents.

    A hash of the match ref draws the sample before documents are shuffled, so
    all fetches of a match are in it or none.
    """
    drawn = F.pmod(F.xxhash64("match_ref", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    current = current_documents(docs.where(drawn), (), ("championName", "win"))
    rows = explode_participants(current).where(F.col("championName").isNotNull())
    partial = rows.groupBy("championName").agg(F.count(F.lit(1)).alias("plays"), F.count_if("win").alias("wins"))
    merged = regroup_champions(partial, [], ["plays", "wins"])
    return merged.select(
        "championName",
        F.col("plays").cast("bigint").alias("plays"),
        F.col("wins").cast("bigint").alias("wins"),
        ratio("wins", "plays").alias("win_rate"),
    )
