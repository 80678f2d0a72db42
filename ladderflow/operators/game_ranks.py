"""The rank that players had when their games began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.fetches import latest_per_key
from ladderflow.operators import ladder
from ladderflow.operators.asof import join_latest
from ladderflow.operators.documents import current_documents_in_place, explode_participants

#: The ladder that each ranked queue counts for.
QUEUES = {410: "ranked_solo", 460: "ranked_flex"}
#: Up to so many players of leaderboards are listed on every executor (8 bytes each, and their hash table).
LISTED_PLAYERS = 5_000_000


def rank_at_game_time(docs: DataFrame, pages: DataFrame, top_n: int = 100) -> DataFrame:
    """Every participant element of the current documents with its player's points and rank at that time.

    They come from the game's ladder: its latest snapshot with a leaderboard that
    was fetched no later than the game began. All three columns are null without
    such a snapshot; `lp` and `ladderRank` also where the player isn't on its
    leaderboard.
    """
    boards = ladder.rank_snapshots(pages, top_n).where("kept > 0").select(*ladder.SNAPSHOT_COLUMNS, "board")
    # Of snapshots fetched at the same time, the one with the largest fetch_id counts.
    boards = latest_per_key(boards, ["platform", "queue", "fetched_at"])
    snapshots = boards.select("platform", "queue", F.unix_micros("fetched_at").alias("since"), F.col("fetched_at").alias("snapshot_at"), F.col("fetch_id").alias("snapshot"))

    queue = F.coalesce(*[F.when(F.col("queueId") == number, name) for number, name in QUEUES.items()])
    games = current_documents_in_place(docs, ("gameId", "gameCreation", "platformId", "queueId"), ("puuid",)).select(
        "match_ref", F.col("gameId").alias("matchId"), "participants", F.lower("platformId").alias("platform"), queue.alias("queue"), (F.col("gameCreation") * 1000).alias("began")
    )
    dated = join_latest(games, snapshots, ["platform", "queue"], "began", "since")
    rows = explode_participants(dated, keep=["matchId", "snapshot_at", "snapshot"])

    ranks = (
        ladder.board_rows(boards, keep=["fetch_id"])
        .where("puuid is not null")
        .groupBy(F.col("fetch_id").alias("snapshot"), "puuid")
        .agg(F.min_by(F.struct("leaguePoints", "leaderboardRank"), "leaderboardRank").alias("_place"))
    )
    # Players who are on no leaderboard at all need no lookup, so their rows stay in place.
    known = ranks.select(F.xxhash64("puuid").alias("_player")).distinct().checkpoint()
    if known.count() <= LISTED_PLAYERS:
        may_rank = F.col("snapshot").isNotNull() & (F.xxhash64("puuid") == F.col("_player"))
        theirs, others = (rows.join(F.broadcast(known), may_rank, how) for how in ("left_semi", "left_anti"))
        ranked = theirs.join(ranks, ["snapshot", "puuid"], "left").unionByName(others, allowMissingColumns=True)
    else:
        ranked = rows.join(ranks, ["snapshot", "puuid"], "left")
    return ranked.select(
        "match_ref",
        F.col("pos").cast("int").alias("pos"),
        "matchId",
        "puuid",
        "snapshot_at",
        F.col("_place.leaguePoints").alias("lp"),
        F.col("_place.leaderboardRank").alias("ladderRank"),
    )
