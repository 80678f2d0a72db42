"""Load jobs: refresh leaderboards, load matches into the fact table, backfill.

Every job validates its whole batch before it writes, writes the new table as a
new version in a `TableStore`, and only then is that version visible to
readers. A rejected batch raises `BatchRejected` and leaves the stored table as
it was.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow import schemas
from ladderflow.functions.fetches import latest_per_key, successful
from ladderflow.operators import history, ladder, upsert
from ladderflow.operators.documents import document_view, explode_participants
from ladderflow.sources import SlicedTable, TableStore, read_ladder_pages, read_match_docs, read_match_histories, read_participant_stats, read_players
from ladderflow.sources.landed import table_path
from ladderflow.session import work_folder

log = logging.getLogger(__name__)

PARTICIPANTS = "participant_stats"
PLAYERS = "players"
LEADERBOARDS = "leaderboards"
QUARANTINE = "quarantine"
LEADERBOARD_COLUMNS = ["platform", "queue", *schemas.PLAYER_COLUMNS]


# Batches with at most this many rows have their keys broadcast during the
# merge, so untouched stored rows are never shuffled (see upsert.merge_into).
# 100,000 keys are a few megabytes; larger batches take the shuffle merge.
BROADCAST_BATCH_ROWS = 100_000

# Match ids in one slice of the fact table: about a million rows. Recent matches
# have neighbouring ids, so a load of recent matches rewrites few slices.
MATCHES_PER_SLICE = 100_000


class BatchRejected(RuntimeError):
    """A batch broke a stored-table constraint; nothing was written.

    `counts` holds what the load had counted by then.
    """

    counts: dict[str, object] = {}


@dataclass
class LoadResult:
    """What a load job left behind: the current table and the counts it reports."""

    table: DataFrame
    counts: dict[str, object] = field(default_factory=dict)


def init_tables(store: TableStore) -> list[str]:
    """Create the stored tables (empty, with their fixed schemas) where they do not exist yet."""
    made = []
    for name, schema in ((PARTICIPANTS, schemas.PARTICIPANT_STATS), (PLAYERS, schemas.PLAYERS), (LEADERBOARDS, _leaderboard_schema())):
        if store.create_if_absent(name, schema):
            made.append(name)
    return made


def _leaderboard_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("platform", T.StringType()), T.StructField("queue", T.StringType()), *schemas.PLAYERS.fields]
    )


def _as_of(as_of: dt.datetime | None) -> dt.datetime:
    return as_of or dt.datetime.now(dt.timezone.utc)


# --- leaderboards -----------------------------------------------------------


def latest_snapshots(pages: DataFrame, ladders: list[tuple[str, str]] | None = None) -> DataFrame:
    """The latest successful snapshot of each (platform, queue), optionally only `ladders`."""
    ok = successful(pages)
    if ladders is not None:
        cond = None
        for platform, queue in ladders:
            c = (F.col("platform") == platform) & (F.col("queue") == queue)
            cond = c if cond is None else cond | c
        ok = ok.where(cond)
    return latest_per_key(ok.select(*ladder.SNAPSHOT_COLUMNS, "body"), ["platform", "queue"])


def refresh_leaderboards(
    pages: DataFrame,
    previous: DataFrame | None,
    store: TableStore,
    as_of: dt.datetime | None = None,
    top_n: int = 100,
    ladders: list[tuple[str, str]] | None = None,
) -> LoadResult:
    """Rank the latest snapshot of each ladder and replace that ladder's stored board.

    A ladder whose board is empty or invalid keeps its previous rows. The
    stored table `leaderboards` holds one board per ladder; the result table
    is the accepted boards of this run, stamped with one run time.
    """
    stamp = _as_of(as_of)
    snaps = ladder.rank_snapshots(latest_snapshots(pages, ladders), top_n).persist(StorageLevel.MEMORY_AND_DISK)
    report = snaps.select("platform", "queue", "fetch_id", "selected", "kept", "accepted")
    accepted = ladder.board_rows(snaps.where("accepted"), keep=["platform", "queue"]).withColumn(
        "last_updated", F.lit(stamp).cast("timestamp")
    ).select(*LEADERBOARD_COLUMNS)
    counts = {f"{r.platform}/{r.queue}": (r.selected, r.kept, r.accepted) for r in report.collect()}
    table = accepted.limit(0)
    if any(v[2] for v in counts.values()):
        new = accepted
        if previous is not None:
            replaced = snaps.where("accepted").select("platform", "queue")
            kept_old = previous.join(replaced, ["platform", "queue"], "left_anti").select(*LEADERBOARD_COLUMNS)
            new = new.unionByName(kept_old)
        store.publish(LEADERBOARDS, new)
        # This run's boards are those of the accepted ladders, which are a few hundred at most.
        replaced = pages.sparkSession.createDataFrame(
            [tuple(name.split("/", 1)) for name, v in counts.items() if v[2]], "platform string, queue string"
        )
        table = store.read(LEADERBOARDS, new.schema).join(F.broadcast(replaced), ["platform", "queue"], "left_semi")
    snaps.unpersist()
    log.info("leaderboard refresh (selected, kept, accepted): %s", counts)
    return LoadResult(table=table, counts=counts)


def refresh_players(pages: DataFrame, store: TableStore, as_of: dt.datetime | None = None) -> DataFrame:
    """Replace the stored `players` by the latest nx1 solo leaderboard, unless that is empty or invalid; the table after it."""
    stamp = _as_of(as_of)
    snaps = ladder.rank_snapshots(latest_snapshots(pages, [("nx1", "ranked_solo")]))
    board = ladder.board_rows(snaps.where("accepted"), keep=[]).withColumn("last_updated", F.lit(stamp).cast("timestamp"))
    board = board.select(*schemas.PLAYER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    if not board.isEmpty():
        store.publish(PLAYERS, board)
    board.unpersist()
    return store.read(PLAYERS, schemas.PLAYERS)


# --- participant batches ----------------------------------------------------


def document_rows(docs: DataFrame) -> DataFrame:
    """Participant rows of documents that have info and participants.

    Keeps fetch_id, match_ref and fetched_at with each row, and `pos`, the
    element index; matchId is info.gameId.
    """
    return _participant_rows(document_view(docs))


def _participant_rows(view: DataFrame) -> DataFrame:
    """The same for documents already narrowed by `document_view`."""
    rows = explode_participants(view.withColumnRenamed("gameId", "matchId"), keep=["fetch_id", "fetched_at", "matchId"])
    return rows.withColumn("pos", F.col("pos").cast("int"))


def check_batch(batch: DataFrame) -> tuple[int, int]:
    """(rows, rows breaking a stored-table constraint), in one action."""
    row = batch.agg(F.count(F.lit(1)).alias("n"), F.count_if(upsert.batch_violations(batch)).alias("bad")).first()
    return row["n"], row["bad"]


def upsert_batch(
    stored: DataFrame,
    batch: DataFrame,
    store: TableStore,
    order_cols: list[str],
    order_types: list[str],
) -> DataFrame:
    """Validate the whole batch, merge it and publish the merged table.

    Raises BatchRejected when any row breaks a constraint; nothing is merged.
    """
    batch = store.stage(f"{PARTICIPANTS}_batch", batch)
    rows, bad = check_batch(batch)
    if bad:
        raise BatchRejected(f"{bad} of {rows} batch rows break a stored-table constraint")
    table = merge_batch(stored, batch, rows, store, order_cols, order_types)
    log.info("upsert: %d batch rows merged", rows)
    return table


def participants_table(store: TableStore) -> SlicedTable:
    """The stored fact table, in slices by match id."""
    return SlicedTable(store, PARTICIPANTS, schemas.PARTICIPANT_STATS, "matchId", MATCHES_PER_SLICE)


def merge_batch(stored: DataFrame, batch: DataFrame, rows: int, store: TableStore, order_cols: list[str], order_types: list[str]) -> DataFrame:
    """Merge a checked batch of `rows` rows into the fact table; the table after it.

    Only the slices that hold matches of the batch are read, merged and
    rewritten. A store without the table yet begins with `stored`.
    """

    def merged(held: DataFrame) -> DataFrame:
        return upsert.merge_participants(held, batch, order_cols, order_types, broadcast_keys=rows <= BROADCAST_BATCH_ROWS)

    table = participants_table(store)
    if store.current_path(PARTICIPANTS) is None:
        store.publish(PARTICIPANTS, merged(stored))
    else:
        touched = table.slices_of(batch)
        table.replace(merged(table.read(only=touched)), touched)
    return table.read()


def seed_batch(seeds: DataFrame, histories: DataFrame, docs: DataFrame, count: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Discovered refs, their current documents and the participant batch of a match load."""
    refs = history.match_discovery(seeds, histories, count)
    # The refs are at most limit * count rows, a bound set by the job's parameters.
    mine = document_view(docs).join(F.broadcast(refs.select("match_ref")), "match_ref", "left_semi")
    current = latest_per_key(mine, ["match_ref"])
    return refs, current, _participant_rows(current)


def match_load(
    players: DataFrame,
    histories: DataFrame,
    docs: DataFrame,
    stored: DataFrame,
    store: TableStore,
    limit: int = 20,
    count: int = 10,
) -> LoadResult:
    """Load the recent matches of the top `limit` stored players into the fact table."""
    seeds = history.seed_players(players, limit)
    if seeds.isEmpty():
        log.info("match load: no seed players, nothing to do")
        return LoadResult(table=stored, counts={"seeds": 0})
    refs, current, _ = seed_batch(seeds, histories, docs, count)
    # Both are at most limit * count rows; keeping them makes the counts cheap.
    refs = refs.persist(StorageLevel.MEMORY_AND_DISK)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)
    batch = _participant_rows(current)
    counts = {
        "seeds": seeds.count(),
        "distinct_ids": refs.count(),
        "documents": current.count(),
        "rows_written": 0,
    }
    try:
        table = upsert_batch(stored, batch, store, ["match_ref", "pos"], ["string", "int"])
        # Inserts and updates: one row for each key of the batch.
        counts["rows_written"] = batch.select("matchId", "puuid").distinct().count()
    except BatchRejected as err:
        err.counts = counts
        raise
    finally:
        refs.unpersist()
        current.unpersist()
        log.info("match load: %s", counts)
    return LoadResult(table=table, counts=counts)


RUN_COUNTS = (
    "seeds bigint, histories bigint, distinct_ids bigint, documents bigint, "
    "batch_rows bigint, inserted bigint, updated bigint, rejected boolean"
)


def run_counts(players: DataFrame, histories: DataFrame, docs: DataFrame, stored: DataFrame, limit: int = 20, count: int = 10) -> DataFrame:
    """The counts a match load reports, as one row, without writing anything.

    The seeds, discovered refs and their current documents are at most
    `limit * count` rows, so they are cached and counted directly. The stored
    table is only probed for the batch keys: broadcast when the batch is small
    (the usual case), joined by shuffle otherwise.
    """
    spark = players.sparkSession
    seeds = history.seed_players(players, limit).persist(StorageLevel.MEMORY_AND_DISK)
    refs, current, _ = seed_batch(seeds, histories, docs, count)
    refs = refs.persist(StorageLevel.MEMORY_AND_DISK)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)
    batch = _participant_rows(current).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = successful(histories).join(F.broadcast(seeds.select("puuid")), "puuid", "left_semi")
        batch_rows, bad = check_batch(batch)
        keys = batch.select("matchId", "puuid").distinct()
        probe = F.broadcast(keys) if batch_rows <= BROADCAST_BATCH_ROWS else keys
        distinct_keys = keys.count()
        updated = stored.join(probe, ["matchId", "puuid"], "left_semi").select("matchId", "puuid").distinct().count()
        row = (
            seeds.count(),
            found.select("puuid").distinct().count(),
            refs.count(),
            current.count(),
            batch_rows,
            distinct_keys - updated,
            updated,
            bad > 0,
        )
    finally:
        for frame in (batch, current, refs, seeds):
            frame.unpersist()
    return spark.createDataFrame([row], RUN_COUNTS)


def backfill(docs: DataFrame, stored: DataFrame, store: TableStore) -> LoadResult:
    """Replay every successful document fetch, in fetch order, into the fact table.

    Rows that break a constraint are written to the `quarantine` table with
    their fetch_id, element index and reason, and left out of the merge.
    Repeated deliveries carry the same order and values, so they change
    nothing.
    """
    rows = store.stage(f"{PARTICIPANTS}_batch", document_rows(docs).withColumn("reason", upsert.violation_reason()))
    tally = rows.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNull()).alias("good")).first()
    bad = rows.where(F.col("reason").isNotNull()).dropDuplicates(["fetch_id", "pos"])
    store.publish(QUARANTINE, bad)
    good = rows.where(F.col("reason").isNull())
    table = merge_batch(stored, good, tally["good"], store, ["fetched_at", "fetch_id", "pos"], ["timestamp", "bigint", "int"])
    counts = {
        "rows_read": tally["read"],
        "quarantined": store.read(QUARANTINE, bad.schema).count(),
        "rows_written": table.count(),
    }
    log.info("backfill: %s", counts)
    return LoadResult(table=table, counts=counts)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a stored table: its declaration, and how many rows break it.

    All columns are checked in one pass over the table.
    """
    limits, keys, columns = schemas.STORED_LIMITS[name], schemas.STORED_KEYS[name], []
    for pos, field in enumerate(schemas.LANDED[name].fields):
        bad = F.lit(False)
        if field.name in limits:
            bad = bad | F.coalesce(F.char_length(field.name) > limits[field.name], F.lit(False))
        if field.name in keys:
            bad = bad | F.col(field.name).isNull()
        columns.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(pos).alias("pos"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("type"),
                F.lit(limits.get(field.name)).cast("int").alias("max_length"),
                F.lit(field.name in keys).alias("is_key"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(bad).alias("bad_rows"),
            )
        )
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


# --- jobs over a folder of landed tables ------------------------------------


def table_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the stored tables that are absent, and report how well all rows meet the declared columns."""
    store = _store(spark, "table_setup", tables_dir)
    init_tables(store)
    return column_report(store.read(PARTICIPANTS, schemas.PARTICIPANT_STATS), PARTICIPANTS).unionByName(
        column_report(store.read(PLAYERS, schemas.PLAYERS), PLAYERS)
    )


def _store(spark: SparkSession, name: str, tables_dir: str) -> TableStore:
    return TableStore(
        spark,
        work_folder(spark, name),
        initial={PARTICIPANTS: table_path(tables_dir, PARTICIPANTS), PLAYERS: table_path(tables_dir, PLAYERS)},
    )


def leaderboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every ladder's top-100 leaderboard from its latest snapshot.

    The stored boards start from the `players` table, which holds the nx1
    solo ladder.
    """
    store = _store(spark, "leaderboard_refresh", tables_dir)
    previous = read_players(spark, tables_dir).select(
        F.lit("nx1").alias("platform"), F.lit("ranked_solo").alias("queue"), *schemas.PLAYER_COLUMNS
    )
    result = refresh_leaderboards(read_ladder_pages(spark, tables_dir), previous, store)
    return result.table


def match_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the recent matches of the top 20 stored players; the whole fact table after it."""
    store = _store(spark, "match_load", tables_dir)
    stored = read_participant_stats(spark, tables_dir)
    try:
        return match_load(
            read_players(spark, tables_dir),
            read_match_histories(spark, tables_dir),
            read_match_docs(spark, tables_dir),
            stored,
            store,
        ).table
    except BatchRejected as err:
        log.warning("match load rejected: %s", err)
        return stored


def full_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Refresh the nx1 solo leaderboard into `players`, then run the match load from it."""
    store = _store(spark, "full_refresh", tables_dir)
    players = refresh_players(read_ladder_pages(spark, tables_dir), store, as_of)
    stored = read_participant_stats(spark, tables_dir)
    try:
        return match_load(
            players, read_match_histories(spark, tables_dir), read_match_docs(spark, tables_dir), stored, store
        ).table
    except BatchRejected as err:
        log.warning("match load rejected: %s", err)
        return stored


def run_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts a match load over these tables reports."""
    return run_counts(
        read_players(spark, tables_dir),
        read_match_histories(spark, tables_dir),
        read_match_docs(spark, tables_dir),
        read_participant_stats(spark, tables_dir),
    )


def match_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all successful document fetches into the fact table; the table after it."""
    store = _store(spark, "match_backfill", tables_dir)
    return backfill(read_match_docs(spark, tables_dir), read_participant_stats(spark, tables_dir), store).table


def upsert_latest_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every match's current document into the fact table as one batch."""
    from ladderflow.operators.documents import flatten_participants

    store = _store(spark, "upsert_latest_docs", tables_dir)
    stored = read_participant_stats(spark, tables_dir)
    batch = flatten_participants(read_match_docs(spark, tables_dir))
    try:
        return upsert_batch(stored, batch, store, ["match_ref", "pos"], ["string", "int"])
    except BatchRejected as err:
        log.warning("upsert rejected: %s", err)
        return stored
