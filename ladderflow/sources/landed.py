"""Scans of the landed response tables and of the stored tables.

Landed responses arrive as parquet (one row per request) or as JSON Lines with
the same envelope. Both are read with a fixed schema; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ladderflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of landed tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed or stored table with its fixed schema.

    `fmt` is "parquet" or "json" (JSON Lines, one response per line).
    """
    schema = schemas.LANDED[name]
    reader = spark.read.schema(schema)
    if fmt == "json":
        # Malformed lines become rows of nulls rather than failing the scan;
        # the jobs drop rows without a successful body.
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def read_ladder_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ladder responses; the session then also accepts repeated keys in their JSON text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, table_path(tables_dir, "ladder_pages"), "ladder_pages")


def read_match_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "match_histories"), "match_histories")


def read_match_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "match_docs"), "match_docs")


def read_draft_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "draft_docs"), "draft_docs")


def read_timeline_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "timeline_docs"), "timeline_docs")


def read_item_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "item_catalogue"), "item_catalogue")


def read_outcomes(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Requests of a landed table, for jobs that only ask whether a response had a body."""
    return spark.read.schema(schemas.outcome_schema(name)).parquet(table_path(tables_dir, name))


def read_summoner_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "summoner_docs"), "summoner_docs")


def read_participant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "participant_stats"), "participant_stats")


def read_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "players"), "players")


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 32,
) -> DataFrame:
    """Read a stored table (`participant_stats` or `players`) from an existing database over JDBC.

    Only the table's known columns are selected, in the fixed schema's types,
    so the rest of the jobs see the same DataFrame as from parquet. The JDBC
    driver of the database must be on Spark's classpath.

    With a numeric `partition_column` (such as matchId) and its lowest and
    highest value as `bounds`, `partitions` tasks each read a range of it.
    Values beyond the bounds are read too; the bounds only set the ranges.
    """
    schema = schemas.LANDED[name]
    ranges = {}
    if partition_column:
        if bounds is None:
            raise ValueError("a partitioned read needs the bounds of its column")
        ranges = {"column": partition_column, "lowerBound": bounds[0], "upperBound": bounds[1], "numPartitions": partitions}
    table = spark.read.jdbc(url, name, properties=properties, **ranges)
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
