"""The nightly release: all tables that the site shows, rebuilt and published together.

Every table is written as a version of its own first. A release is the list of
these versions, and publishing the list is the one step that switches readers to
all of them. If anything fails before it, readers stay with the release before.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from ladderflow import schemas
from ladderflow.operators import erasure, pages, stats
from ladderflow.plans import loads, upkeep
from ladderflow.session import work_folder
from ladderflow.sources import (
    TableStore,
    read_item_catalogue,
    read_ladder_pages,
    read_match_docs,
    read_summoner_docs,
    read_timeline_docs,
)
from ladderflow.sources.landed import table_path

log = logging.getLogger(__name__)

RELEASES = "releases"
_LIST = "table_name string, version int, rows bigint"


def current_release(store: TableStore) -> dict[str, str]:
    """Table name -> folder of the tables that the latest release shows; empty before the first one."""
    listed = store.read(RELEASES, _LIST)
    return {row.table_name: store.version_paths(row.table_name)[row.version] for row in listed.collect()} if listed is not None else {}


def read_released(store: TableStore, name: str) -> DataFrame:
    """A table as the latest release shows it."""
    return store.spark.read.parquet(current_release(store)[name])


def release(spark: SparkSession, tables_dir: str, store: TableStore, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild and publish all tables from the landed data; `table_name` and `rows` of each.

    The fact table and the leaderboard go on from the latest release, or from
    the stored tables in `tables_dir` before the first one. Players with deleted
    accounts are in none of the tables.
    """
    first = {name: table_path(tables_dir, name) for name in (loads.PARTICIPANTS, loads.PLAYERS)}
    # Loads keep their own tables while they run, apart from those that readers see.
    build = TableStore(spark, f"{store.root}/builds/{uuid.uuid4().hex[:12]}", initial=first | {k: v for k, v in current_release(store).items() if k in first})
    erased = build.stage("erased_players", erasure.erased_players(read_summoner_docs(spark, tables_dir)))
    docs = read_match_docs(spark, tables_dir)
    versions = {}

    def write(name: str, table: DataFrame) -> DataFrame:
        versions[name] = store.publish(name, table)
        return spark.read.schema(table.schema).parquet(store.version_paths(name)[versions[name]])

    def without_erased(table: DataFrame) -> DataFrame:
        return table.join(erased, "puuid", "left_anti").select(*table.columns)

    stored = build.read(loads.PARTICIPANTS, schemas.PARTICIPANT_STATS)
    participants = write(loads.PARTICIPANTS, without_erased(loads.backfill(docs, stored, build).table))
    players = write(loads.PLAYERS, without_erased(loads.refresh_players(read_ladder_pages(spark, tables_dir), build, as_of)))
    purchases = upkeep.load_purchases(read_timeline_docs(spark, tables_dir), read_item_catalogue(spark, tables_dir), build)
    written = {
        loads.PARTICIPANTS: participants,
        loads.PLAYERS: players,
        "champion_stats": write("champion_stats", stats.champion_stats(participants.select("championName", "win"))),
        "player_pages": write("player_pages", pages.player_pages(players, participants)),
        "games": write("games", upkeep.load_games(docs, build)),
        "item_purchases": write("item_purchases", without_erased(purchases)),
    }
    listed = spark.createDataFrame([(name, versions[name], table.count()) for name, table in written.items()], _LIST)
    number = store.publish(RELEASES, listed.coalesce(1))
    log.info("release %d: %s", number, versions)
    return store.read(RELEASES, _LIST).select("table_name", "rows")


def nightly_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all tables that the site shows and publish them together; their numbers of rows."""
    return release(spark, tables_dir, TableStore(spark, work_folder(spark, "nightly_release")))
