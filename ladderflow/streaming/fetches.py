"""Streams of fetch records: de-duplicated deliveries and request outcomes per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.session import work_folder
from ladderflow.sources import TableStore
from ladderflow.sources.landed import table_path
from ladderflow.streaming.runner import drain_to_parquet, drain_with_batches, read_stream
from ladderflow.streaming.state import DeltaTable

SOURCES = {"ladder": "ladder_pages", "history": "match_histories", "match": "match_docs", "summoner": "summoner_docs"}


def dedup_fetches(stream: DataFrame) -> DataFrame:
    """Pass each fetch_id once. Seen ids are kept in the checkpointed state store."""
    return stream.select(
        "fetch_id", "match_ref", "fetched_at", "http_status", F.col("body").isNotNull().alias("has_body")
    ).dropDuplicates(["fetch_id"])


def run_dedup(spark: SparkSession, docs_path: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream `docs_path` through the de-duplication into `<work_dir>/out`; drain, stop, read back.

    Rerunning with the same `work_dir` resumes from the checkpoint: fetches
    already passed are neither lost nor emitted again.
    """
    stream = dedup_fetches(read_stream(spark, docs_path, "match_docs", files_per_batch, outcomes=True))
    drain_to_parquet(stream, f"{work_dir}/checkpoint", f"{work_dir}/out", "streaming_dedup_docs")
    return spark.read.parquet(f"{work_dir}/out")


def streaming_dedup_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct match-document fetch, after draining the document stream."""
    return run_dedup(spark, table_path(tables_dir, "match_docs"), work_folder(spark, "streaming_dedup_docs"))


def _outcome_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed sources as one stream of (source, fetch_id, fetched_at, http_status)."""
    out = None
    for source, table in SOURCES.items():
        s = read_stream(spark, table_path(tables_dir, table), table).select(
            F.lit(source).alias("source"), "fetch_id", "fetched_at", "http_status"
        )
        out = s if out is None else out.unionByName(s)
    return out


WINDOW_COUNTS = "source string, window_start timestamp, http_status int, requests bigint"


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source", "window_start", "http_status").agg(F.sum("requests").cast("bigint").alias("requests"))


class WindowCounts:
    """Requests per (source, window, status), summed across micro-batches in a `DeltaTable`.

    Each fetch passes the de-duplication once, so its count is added once.
    """

    def __init__(self, spark: SparkSession, store: TableStore, minutes: int = 15):
        self.minutes = minutes
        schema = spark.createDataFrame([], WINDOW_COUNTS).schema
        self.counts = DeltaTable(spark, store, "fetch_windows", schema, _sum_counts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            "source", F.window("fetched_at", f"{self.minutes} minutes").start.alias("window_start"), "http_status"
        ).agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
        self.counts.append(counts, batch_id + 1)

    def table(self) -> DataFrame:
        return self.counts.read()


def streaming_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per landed source, 15-minute fetch window and status, over the drained streams."""
    work = work_folder(spark, "streaming_fetch_health")
    job = WindowCounts(spark, TableStore(spark, f"{work}/tables"))
    stream = _outcome_stream(spark, tables_dir).dropDuplicates(["source", "fetch_id"])
    drain_with_batches(stream, f"{work}/checkpoint", job.apply, "streaming_fetch_health")
    return job.table()
