"""Each player's totals per champion, kept current from a stream of match documents.

What each match's current document adds is kept as one row in a `DeltaTable`. A
micro-batch writes only the rows of its own documents. A later document of a
match replaces its row, which takes back what the earlier one had added, in
whatever order they arrive. Neither updating nor publishing the totals reads
earlier documents again; publishing adds up the kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.fetches import latest_per_key, successful
from ladderflow.session import work_folder
from ladderflow.sources import TableStore
from ladderflow.sources.landed import table_path
from ladderflow.streaming.runner import drain_with_batches, read_stream
from ladderflow.streaming.state import DeltaTable

TOTALS = "player_champion_totals"
SUMS = ["games", "wins", "kills", "deaths", "assists"]
KEYS = ["puuid", "championId"]
_PLAYED = "array<struct<puuid:string,championId:int,win:boolean,kills:int,deaths:int,assists:int>>"
_MATCHES = f"match_ref string, fetched_at timestamp, fetch_id bigint, played bigint, players {_PLAYED}"


def match_rows(docs: DataFrame) -> DataFrame:
    """What each successful document adds: the game's start, and the participants that count."""
    counted = F.filter("body.info.participants", lambda p: p.puuid.isNotNull() & p.championId.isNotNull())
    fields = [*KEYS, "win", "kills", "deaths", "assists"]
    players = F.transform(counted, lambda p: F.struct(*[p[name].alias(name) for name in fields]))
    return successful(docs).select("match_ref", "fetched_at", "fetch_id", F.col("body.info.gameCreation").alias("played"), players.alias("players"))


class PlayerChampionTotals:
    """The totals table, and the matches behind it with one delta for each micro-batch."""

    def __init__(self, spark: SparkSession, store: TableStore, compact_every: int = 10):
        self.store = store
        schema = spark.createDataFrame([], _MATCHES).schema
        self.matches = DeltaTable(spark, store, "champion_matches", schema, lambda rows: latest_per_key(rows, ["match_ref"]), compact_every=compact_every)

    def apply(self, docs: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of documents; a replayed batch id is a no-op."""
        self.matches.append(match_rows(docs), batch_id + 1)

    def publish(self) -> DataFrame:
        """Write the totals as a table, once for each state of the stream, and read it back."""
        rows = self.matches.read().select("played", F.inline("players"))
        amounts = {"games": F.count(F.lit(1)), "wins": F.count_if("win")}
        totals = rows.groupBy(*KEYS).agg(
            *[amounts.get(name, F.coalesce(F.sum(name), F.lit(0))).alias(name) for name in SUMS], F.timestamp_millis(F.max("played")).alias("last_game")
        )
        self.store.publish(TOTALS, totals, version=self.matches.latest() or 0)
        return self.store.read(TOTALS, totals.schema)


def run_totals(spark: SparkSession, docs_path: str, work_dir: str, files_per_batch: int | None = None, compact_every: int = 10) -> DataFrame:
    """Stream `docs_path` into the totals kept under `work_dir`; drain, stop and give the totals.

    Running again with the same `work_dir` goes on where the last run stopped.
    """
    job = PlayerChampionTotals(spark, TableStore(spark, f"{work_dir}/tables"), compact_every)
    drain_with_batches(read_stream(spark, docs_path, "match_docs", files_per_batch), f"{work_dir}/checkpoint", job.apply, TOTALS)
    return job.publish()


def player_champion_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's games, wins, kills, deaths and assists per champion, after draining the document stream."""
    return run_totals(spark, table_path(tables_dir, "match_docs"), work_folder(spark, TOTALS))
