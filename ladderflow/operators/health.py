"""Fetch outcomes, account lookups and seed coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.fetches import latest_per_key, successful, utc_date
from ladderflow.operators.history import latest_histories
from ladderflow.operators.ladder import ladder_entries


def fetch_outcomes(sources: dict[str, DataFrame]) -> DataFrame:
    """(source, fetch_id, fetched_at, http_status, has_body) for every delivery of every source."""
    frames = [
        df.select(
            F.lit(name).alias("source"), "fetch_id", "fetched_at", "http_status", F.col("body").isNotNull().alias("has_body")
        )
        for name, df in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fetch_health(sources: dict[str, DataFrame]) -> DataFrame:
    """Requests, null bodies and deliveries per source, UTC day and status.

    Repeated deliveries are counted once as requests: one row per (source,
    fetch_id) is formed first, with its number of deliveries.
    """
    rows = fetch_outcomes(sources)
    per_request = rows.groupBy("source", "fetch_id").agg(
        F.first("fetched_at").alias("fetched_at"),
        F.first("http_status").alias("http_status"),
        F.first("has_body").alias("has_body"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_request.groupBy("source", utc_date("fetched_at").alias("day"), "http_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("has_body")).alias("null_bodies"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    )


def latest_summoners(summoners: DataFrame) -> DataFrame:
    """The latest successful account document per summoner id."""
    latest = latest_per_key(
        successful(summoners).select(
            "summoner_id",
            "fetch_id",
            "fetched_at",
            F.col("body.puuid").alias("puuid"),
            F.col("body.summonerLevel").alias("summonerLevel"),
            F.col("body.profileIconId").alias("profileIconId"),
            F.col("body.revisionDate").alias("_rev"),
        ),
        ["summoner_id"],
    )
    return latest.select(
        "summoner_id", "puuid", "summonerLevel", "profileIconId", F.timestamp_millis("_rev").alias("revision"), "fetched_at"
    )


def resolve_summoners(pages: DataFrame, summoners: DataFrame) -> DataFrame:
    """Each distinct ladder summonerId resolved to a puuid through account documents."""
    ids = ladder_entries(pages).where(F.col("summonerId").isNotNull()).select("summonerId").distinct()
    accounts = latest_summoners(summoners).select(F.col("summoner_id").alias("summonerId"), "puuid", F.lit(True).alias("_found"))
    out = ids.join(accounts, "summonerId", "left")
    return out.select("summonerId", "puuid", F.coalesce("_found", F.lit(False)).alias("found"))


def seed_coverage(seeds: DataFrame, histories: DataFrame, docs: DataFrame, stored: DataFrame, count: int = 10) -> DataFrame:
    """Per seed: freshness of its latest history, listed refs with documents, and stored rows.

    Seeds are a top-k result, so they are broadcast into every join against the
    large tables.
    """
    seed_ids = F.broadcast(seeds.select("puuid"))
    latest = latest_histories(histories.join(seed_ids, "puuid", "left_semi"))
    listed = latest.select(
        "puuid", F.col("fetched_at").alias("last_history"), F.explode_outer(F.array_distinct(F.slice("body", 1, count))).alias("match_ref")
    )
    fetched_refs = successful(docs).select("match_ref").join(
        listed.select("match_ref").where(F.col("match_ref").isNotNull()).distinct(), "match_ref", "left_semi"
    ).distinct().withColumn("_fetched", F.lit(1))
    per_seed = (
        listed.join(fetched_refs, "match_ref", "left")
        .groupBy("puuid")
        .agg(
            F.first("last_history").alias("last_history"),
            F.count("match_ref").alias("listed"),
            F.count("_fetched").alias("fetched"),
        )
    )
    stored_counts = stored.join(seed_ids, "puuid", "left_semi").groupBy("puuid").agg(F.count(F.lit(1)).alias("stored"))
    out = seeds.join(per_seed, "puuid", "left").join(stored_counts, "puuid", "left")
    return out.select(
        "puuid",
        "leaderboardRank",
        "last_history",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
    )
