"""Champion reports over the stored fact table and the current match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.champions import percent_label
from ladderflow.functions.fetches import utc_date_of_millis
from ladderflow.operators import bans, documents, pairs, patches, percentiles, stats
from ladderflow.session import checkpoint_root, work_folder
from ladderflow.sources import read_draft_docs, read_match_docs, read_participant_stats


def champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, wins and win rate per champion over all stored rows, most played first."""
    stored = read_participant_stats(spark, tables_dir).select("championName", "win")
    return stats.champion_stats(stored)


def flatten_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's current document as one row per participant, ready to load."""
    return documents.flatten_participants(read_match_docs(spark, tables_dir))


def _current_rows(spark: SparkSession, tables_dir: str, fields, info=()):
    return documents.current_participant_rows(read_match_docs(spark, tables_dir), list(fields), info_fields=tuple(info))


def champion_stats_by_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, wins and win rate per game patch and champion, from current documents."""
    rows = _current_rows(spark, tables_dir, ["championName", "win"], ["gameVersion"])
    return stats.champion_stats(rows.withColumn("patch", stats.patch_of()), ["patch"])


def champion_stats_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, wins and win rate per team position and champion, from current documents."""
    rows = _current_rows(spark, tables_dir, ["championName", "win", "teamPosition"])
    return stats.champion_stats(rows.withColumnRenamed("teamPosition", "position"), ["position"])


def champion_stats_by_platform_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, wins and win rate per platform, queue and champion, from current documents."""
    rows = _current_rows(spark, tables_dir, ["championName", "win"], ["platformId", "queueId"])
    return stats.champion_stats(rows.withColumnRenamed("platformId", "platform"), ["platform", "queueId"])


def champion_kda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average kills, deaths, assists and KDA per champion, from current documents."""
    rows = _current_rows(spark, tables_dir, ["championName", "kills", "deaths", "assists"])
    return stats.champion_kda(rows.where(F.col("championName").isNotNull()))


def winrate_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion win rates per five-minute game-length bucket, from current documents."""
    rows = _current_rows(spark, tables_dir, ["championName", "win"], ["gameDuration"])
    return stats.winrate_by_duration(rows.where(F.col("championName").isNotNull() & F.col("gameDuration").isNotNull()))


def champion_ban_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of games in which each champion is banned."""
    return bans.champion_ban_rates(read_draft_docs(spark, tables_dir))


def patch_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each champion's pick, ban and win rates changed from patch to patch."""
    checkpoint_root(spark)
    return patches.patch_balance_report(read_match_docs(spark, tables_dir), read_draft_docs(spark, tables_dir))


def performance_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each participant did, compared with everyone else on the same champion."""
    checkpoint_root(spark)
    return percentiles.performance_percentiles(read_match_docs(spark, tables_dir))


def champion_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each champion fares against each opposing champion in the same position."""
    return pairs.champion_matchups(read_match_docs(spark, tables_dir))


def champion_synergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins for each pair of champions on the same team."""
    return pairs.champion_synergy(read_match_docs(spark, tables_dir))


def champion_stats_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Champion statistics with a two-decimal percent label, written as JSON lines.

    Every record has all five keys, with nulls written as JSON null. The
    returned rows are read back from the written records.
    """
    table = champion_stats(spark, tables_dir).withColumn("label", percent_label("winRate"))
    written = export_json(spark, table, out_dir or work_folder(spark, "champion_stats_export"))
    return written.orderBy(F.desc("playCount"), F.asc_nulls_first("championName"))


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Write `df` as JSON lines with null fields present, and read the records back.

    Timestamps are written as ISO-8601 UTC text with microseconds, so the
    records hold the stored values exactly.
    """
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", ISO_MICROS)
        .option("timeZone", "UTC")
        .json(out_dir)
    )
    return spark.read.schema(df.schema).json(out_dir)


def champion_pick_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pick share per champion group with its seven-day mean, from current documents."""
    rows = _current_rows(spark, tables_dir, ["championName"], ["gameCreation"])
    rows = rows.where(F.col("championName").isNotNull() & F.col("gameCreation").isNotNull())
    return stats.champion_pick_trend(rows.withColumn("day", utc_date_of_millis("gameCreation")))
