"""Champion statistics over the fact table, kept current from a stream of match documents.

The fact table keeps the earliest champion and result of each participant, and
fetches may arrive in any order. A `DeltaTable` therefore holds, for each
participant, what counts now and which fetch it came from. A micro-batch only
adds its own earliest values; an earlier fetch that arrives late replaces what
later ones said. Neither the fact table nor earlier documents are read again.

The rows stored before the stream began enter it as the earliest values of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.operators import stats, upsert
from ladderflow.plans.loads import document_rows
from ladderflow.session import work_folder
from ladderflow.sources import TableStore
from ladderflow.sources.landed import table_path
from ladderflow.streaming.runner import drain_with_batches, read_stream
from ladderflow.streaming.state import DeltaTable

_EARLIEST = "struct<src:int,fetched:bigint,fetch_id:bigint,pos:int,championName:string,won:boolean>"
PICKS = f"matchId bigint, puuid string, earliest {_EARLIEST}"


def _pick(src: int, *order: Column) -> Column:
    """A participant's champion and result behind their order, so that the smallest one is the earliest."""
    return F.struct(F.lit(src), *order, "championName", F.coalesce("win", F.lit(False))).cast(_EARLIEST).alias("earliest")


def champion_picks(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Champion and result of each participant in streamed rows of the fact table and streamed match documents.

    Rows that break a constraint of the fact table don't count.
    """
    good = document_rows(docs).where(upsert.violation_reason().isNull())
    return stored.select("matchId", "puuid", _pick(0, *[F.lit(None)] * 3)).unionByName(
        good.select("matchId", "puuid", _pick(1, F.unix_micros("fetched_at"), F.col("fetch_id"), F.col("pos")))
    )


def _earliest(picks: DataFrame) -> DataFrame:
    return picks.groupBy("matchId", "puuid").agg(F.min("earliest").alias("earliest"))


class ChampionCounts:
    """The pick that counts for each participant, with one delta for each micro-batch."""

    def __init__(self, spark: SparkSession, store: TableStore, compact_every: int = 10):
        self.picks = DeltaTable(spark, store, "champion_picks", spark.createDataFrame([], PICKS).schema, _earliest, compact_every=compact_every)

    def apply(self, picks: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of `champion_picks`; a replayed batch id is a no-op."""
        self.picks.append(picks, batch_id + 1)

    def stats(self) -> DataFrame:
        """Plays, wins and win rate per champion; participants without a champion's name are no plays."""
        counts = self.picks.read().groupBy("earliest.championName").agg(F.count("earliest.championName").alias("playCount"), F.count_if("earliest.won").alias("winCount"))
        return stats.stats_of_spellings(counts)


def run_champion_counts(
    spark: SparkSession, docs_path: str, stored_path: str, work_dir: str, files_per_batch: int | None = None, compact_every: int = 10
) -> ChampionCounts:
    """Stream `docs_path` into the picks kept under `work_dir`, which start from the table at `stored_path`.

    Running again with the same `work_dir` goes on where the last run stopped.
    """
    job = ChampionCounts(spark, TableStore(spark, f"{work_dir}/tables"), compact_every)
    picks = champion_picks(read_stream(spark, stored_path, "participant_stats"), read_stream(spark, docs_path, "match_docs", files_per_batch))
    drain_with_batches(picks, f"{work_dir}/checkpoint", job.apply, "champion_counts")
    return job


def streaming_champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion statistics after draining the document stream into the picks of the stored table."""
    paths = [table_path(tables_dir, name) for name in ("match_docs", "participant_stats")]
    return run_champion_counts(spark, *paths, work_folder(spark, "streaming_champion_stats")).stats()
