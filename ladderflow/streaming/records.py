"""One record per match, put together from two streams: match documents and drafts.

Either half may land long before the other, so both are kept in a `DeltaTable`
by match, and a record appears once it has both. The latest fetch of each half
wins in whatever order fetches arrive, and repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.fetches import successful
from ladderflow.session import work_folder
from ladderflow.sources import TableStore
from ladderflow.sources.landed import table_path
from ladderflow.streaming.runner import drain_with_batches, read_stream
from ladderflow.streaming.state import DeltaTable

RECORDS = "match_records"
_CHAMPIONS = "array<struct<teamId:int,championName:string>>"
_GAME = f"struct<fetched_at:timestamp,fetch_id:bigint,started:timestamp,winner:int,picks:{_CHAMPIONS}>"
_DRAFT = f"struct<fetched_at:timestamp,fetch_id:bigint,bans:{_CHAMPIONS}>"


def _or_empty(champions: Column) -> Column:
    return F.coalesce(champions, F.array().cast(_CHAMPIONS))


def game_halves(docs: DataFrame) -> DataFrame:
    """Start, winner and picks from match documents."""
    people = F.col("body.info.participants")
    won = F.filter(people, lambda p: p.win & p.teamId.isNotNull())
    picks = F.transform(people, lambda p: F.struct(p.teamId.alias("teamId"), p.championName.alias("championName")))
    game = F.struct("fetched_at", "fetch_id", F.timestamp_millis("body.info.gameCreation").alias("started"), F.get(won, F.lit(0)).teamId.alias("winner"), _or_empty(picks).alias("picks"))
    return successful(docs).select("match_ref", game.cast(_GAME).alias("game"), F.lit(None).cast(_DRAFT).alias("draft"))


def draft_halves(drafts: DataFrame) -> DataFrame:
    """Bans from drafts, in the order of teams and of their bans."""

    def bans(team: Column) -> Column:
        named = F.filter(team.bans, lambda b: b.championName.isNotNull())
        return _or_empty(F.transform(named, lambda b: F.struct(team.teamId.alias("teamId"), b.championName.alias("championName"))))

    draft = F.struct("fetched_at", "fetch_id", _or_empty(F.flatten(F.transform("body.teams", bans))).alias("bans"))
    return successful(drafts).select("match_ref", F.lit(None).cast(_GAME).alias("game"), draft.cast(_DRAFT).alias("draft"))


def _latest_halves(halves: DataFrame) -> DataFrame:
    # Structs are compared by their first fields: fetched_at, then fetch_id.
    return halves.groupBy("match_ref").agg(F.max("game").alias("game"), F.max("draft").alias("draft"))


def run_records(spark: SparkSession, docs_path: str, drafts_path: str, work_dir: str, files_per_batch: int | None = None, compact_every: int = 10) -> DataFrame:
    """Stream both tables into the records kept under `work_dir`; drain, stop and give the records.

    Running again with the same `work_dir` goes on where the last run stopped.
    """
    store = TableStore(spark, f"{work_dir}/tables")
    schema = spark.createDataFrame([], f"match_ref string, game {_GAME}, draft {_DRAFT}").schema
    halves = DeltaTable(spark, store, "match_halves", schema, _latest_halves, compact_every=compact_every)
    stream = game_halves(read_stream(spark, docs_path, "match_docs", files_per_batch)).unionByName(
        draft_halves(read_stream(spark, drafts_path, "draft_docs", files_per_batch))
    )
    drain_with_batches(stream, f"{work_dir}/checkpoint", lambda batch, batch_id: halves.append(batch, batch_id + 1), RECORDS)
    records = halves.read().where("game is not null and draft is not null").select(
        "match_ref", "game.started", "game.winner", "game.picks", "draft.bans", F.greatest("game.fetched_at", "draft.fetched_at").alias("updated_at")
    )
    store.publish(RECORDS, records, version=halves.latest() or 0)
    return store.read(RECORDS, records.schema)


def match_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per match with result, picks and bans, after draining both streams."""
    return run_records(spark, table_path(tables_dir, "match_docs"), table_path(tables_dir, "draft_docs"), work_folder(spark, RECORDS))
