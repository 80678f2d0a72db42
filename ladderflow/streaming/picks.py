"""Hourly champion picks by game end time, from a stream of match documents.

A document counts for the hour its game ended in only if it landed within the
allowed delay after that hour ends; later fetches are dropped. Each match
counts once, through its earliest counting fetch, whatever order fetches
arrive in: the state keeps, per match ref, the counting fetch that is first by
(fetched_at, fetch_id), with its picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow import schemas
from ladderflow.functions.champions import regroup_champions
from ladderflow.functions.fetches import earliest_per_key, successful, utc_hour_start_of_millis
from ladderflow.operators.documents import participants_of
from ladderflow.session import work_folder
from ladderflow.sources import TableStore
from ladderflow.sources.landed import table_path
from ladderflow.streaming.runner import drain_with_batches, read_stream
from ladderflow.streaming.state import DeltaTable


def counting_fetches(docs: DataFrame, delay_hours: int = 48) -> DataFrame:
    """Fetches that count: (match_ref, fetched_at, fetch_id, window_start, picks array)."""
    info = F.col("body.info")
    ok = successful(docs).where(
        info.isNotNull()
        & info["participants"].isNotNull()
        & info["gameCreation"].isNotNull()
        & info["gameDuration"].isNotNull()
    )
    end_ms = info["gameCreation"] + info["gameDuration"].cast("bigint") * 1000
    rows = ok.select(
        "match_ref",
        "fetched_at",
        "fetch_id",
        utc_hour_start_of_millis(end_ms).alias("window_start"),
        participants_of(["championName", "win"]).alias("picks"),
    )
    deadline = F.col("window_start") + F.expr(f"INTERVAL {delay_hours + 1} HOURS")
    return rows.where(F.col("fetched_at") <= deadline)


def _earliest(rows: DataFrame) -> DataFrame:
    return earliest_per_key(rows, ["match_ref"])


class HourlyPicks:
    """The earliest counting fetch per match ref, as a `DeltaTable` (earliest-of is associative)."""

    def __init__(self, spark: SparkSession, store: TableStore, delay_hours: int = 48):
        self.spark = spark
        self.delay_hours = delay_hours
        schema = counting_fetches(spark.createDataFrame([], schemas.MATCH_DOCS), delay_hours).schema
        self.chosen = DeltaTable(spark, store, "chosen_fetches", schema, _earliest)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.chosen.append(counting_fetches(batch, self.delay_hours), batch_id + 1)

    def table(self) -> DataFrame:
        chosen = self.chosen.read()
        rows = chosen.select("window_start", F.explode("picks").alias("p")).where(F.col("p.championName").isNotNull())
        partial = rows.groupBy("window_start", F.col("p.championName").alias("championName")).agg(
            F.count(F.lit(1)).alias("picks"), F.count_if("p.win").alias("wins")
        )
        merged = regroup_champions(partial, ["window_start"], ["picks", "wins"])
        return merged.select(
            "window_start", "championName", F.col("picks").cast("bigint").alias("picks"), F.col("wins").cast("bigint").alias("wins")
        )


def windowed_champion_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly picks and wins per champion by game end, over the drained document stream."""
    work = work_folder(spark, "windowed_champion_picks")
    job = HourlyPicks(spark, TableStore(spark, f"{work}/tables"))
    stream = read_stream(spark, table_path(tables_dir, "match_docs"), "match_docs")
    drain_with_batches(stream, f"{work}/checkpoint", job.apply, "windowed_champion_picks")
    return job.table()
