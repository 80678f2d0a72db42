"""Each ladder's current leaderboard, maintained from a stream of ladder pages.

Every snapshot is ranked and validated inside its own row (see
`operators.ladder`). The state holds, per ladder, the latest accepted snapshot
by (fetched_at, fetch_id), so a snapshot that arrives late or out of order
never replaces a newer one, and a snapshot that fails validation never
replaces an accepted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderflow import schemas
from ladderflow.functions.fetches import latest_per_key
from ladderflow.operators import ladder
from ladderflow.session import work_folder
from ladderflow.sources import TableStore
from ladderflow.sources.landed import table_path
from ladderflow.streaming.runner import drain_with_batches, read_stream

BOARDS = "ladder_boards"
STATE_COLUMNS = ["platform", "queue", "fetch_id", "fetched_at", "board"]


class StreamingLeaderboard:
    def __init__(self, spark: SparkSession, store: TableStore, top_n: int = 100):
        self.spark = spark
        self.store = store
        self.top_n = top_n

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.store.versions(BOARDS):
            return
        accepted = ladder.rank_snapshots(pages, self.top_n).where("accepted").select(*STATE_COLUMNS)
        previous = self.store.read(BOARDS, accepted.schema)
        candidates = accepted if previous is None else previous.unionByName(accepted)
        self.store.publish(BOARDS, latest_per_key(candidates, ["platform", "queue"]), version=version)

    def boards(self) -> DataFrame:
        path = self.store.current_path(BOARDS)
        if path is None:
            none = self.spark.createDataFrame([], schemas.LADDER_PAGES)
            state = ladder.rank_snapshots(none, self.top_n).select(*STATE_COLUMNS)
        else:
            state = self.spark.read.parquet(path)
        return ladder.board_rows(state, keep=["platform", "queue", "fetch_id"])


def streaming_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ladder's top-100 board from its latest accepted snapshot, after draining the stream."""
    work = work_folder(spark, "streaming_leaderboard")
    job = StreamingLeaderboard(spark, TableStore(spark, f"{work}/tables"))
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stream = read_stream(spark, table_path(tables_dir, "ladder_pages"), "ladder_pages")
    drain_with_batches(stream, f"{work}/checkpoint", job.apply, "streaming_leaderboard")
    return job.boards()
