"""Per-player sequences: win/loss streaks and play sessions.

Both follow each player's games in order, which a plain window would do by
sending all of a player's games to one task. One account can take part in a
large share of all games, so the sequence is cut into buckets (a range of game
ids, or of start times) and the row-level windows run per (player, bucket).
What a bucket needs to know about the buckets before it (how many rows, of
which outcome, or the latest end so far) comes from a per-bucket summary: a
table with one row per player and bucket, whose own window per player is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.operators.documents import current_participant_rows

BEFORE = (Window.unboundedPreceding, -1)
UPTO = (Window.unboundedPreceding, 0)


def _prefix_before(summary: DataFrame, keys: list[str], order: str, cols: dict[str, tuple]) -> DataFrame:
    """Add, for each bucket, `agg` of `col` over the earlier buckets of the same keys."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(*BEFORE)
    out = summary
    for name, (agg, col) in cols.items():
        out = out.withColumn(name, agg(col).over(w))
    return out


def player_streaks(stored: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Longest win and loss streaks and the current streak per player, in matchId order.

    A null win ends any streak and belongs to none. `current` is the length of
    the run holding the last row: positive for wins, negative for losses, 0
    when the last row's win is null.

    Runs are found by the row-number difference: for a row with outcome s,
    (rows before it) - (rows before it with outcome s) is constant along a run
    and changes whenever another outcome, or a null, comes between. Both counts
    are a per-(player, bucket) row number plus the count of earlier buckets.
    """
    rows = stored.select("puuid", "matchId", "win", F.floor(F.col("matchId") / bucket_size).alias("_b"))
    per_bucket = rows.groupBy("puuid", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("win").alias("_nt"), F.count_if(~F.col("win")).alias("_nf")
    )
    offsets = _prefix_before(
        per_bucket, ["puuid"], "_b", {"_before": (F.sum, "_n"), "_before_t": (F.sum, "_nt"), "_before_f": (F.sum, "_nf")}
    ).select("puuid", "_b", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_before", "_before_t", "_before_f")])
    local = Window.partitionBy("puuid", "_b").orderBy("matchId")
    local_state = Window.partitionBy("puuid", "_b", "win").orderBy("matchId")
    numbered = rows.withColumn("_i", F.row_number().over(local)).withColumn("_j", F.row_number().over(local_state))
    numbered = numbered.join(offsets, ["puuid", "_b"])
    same_before = F.when(F.col("win"), F.col("_before_t")).when(~F.col("win"), F.col("_before_f"))
    island = (F.col("_before") + F.col("_i")) - (same_before + F.col("_j"))
    runs = (
        numbered.where(F.col("win").isNotNull())
        .groupBy("puuid", "win", island.alias("_island"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("matchId").alias("_end"))
    )
    per_player = rows.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"), F.max_by("win", "matchId").alias("_last_win"), F.max("matchId").alias("_last")
    )
    run_stats = runs.groupBy("puuid").agg(
        F.max(F.when(F.col("win"), F.col("n"))).alias("_lw"),
        F.max(F.when(~F.col("win"), F.col("n"))).alias("_ll"),
        F.max_by(F.struct("_end", "n"), "_end").alias("_tail"),
    )
    out = per_player.join(run_stats, "puuid", "left")
    tail = F.when(F.col("_tail._end") == F.col("_last"), F.col("_tail.n"))
    current = F.when(F.col("_last_win"), tail).when(~F.col("_last_win"), -tail).otherwise(F.lit(0))
    return out.select(
        "puuid",
        F.col("games").cast("bigint").alias("games"),
        F.coalesce("_lw", F.lit(0)).cast("int").alias("longest_win"),
        F.coalesce("_ll", F.lit(0)).cast("int").alias("longest_loss"),
        F.coalesce(current, F.lit(0)).cast("int").alias("current"),
    )


def player_sessions(docs: DataFrame, gap_minutes: int = 30, bucket_ms: int = 86_400_000) -> DataFrame:
    """Each player's games grouped into sessions split by breaks of more than `gap_minutes`.

    A game opens a new session when it starts more than the gap after the
    latest end among the earlier games (earlier sessions all ended before the
    current one began, so that is the latest end of the current session).
    Games are joined to sessions within a bucket of start times (`bucket_ms`, a
    day by default) first. Breaks lie between these, so a bucket has a bounded
    number of them, which fit one row. Across buckets, a session goes on with
    those that begin too soon after the latest end before their bucket.
    """
    rows = current_participant_rows(docs, ["puuid", "win"], info_fields=("gameCreation", "gameDuration"))
    games = rows.where(
        F.col("puuid").isNotNull() & F.col("gameCreation").isNotNull() & F.col("gameDuration").isNotNull()
    ).select(
        "puuid",
        F.floor(F.col("gameCreation") / bucket_ms).alias("_b"),
        F.col("gameCreation").alias("_s"),
        (F.col("gameCreation") + F.col("gameDuration").cast("bigint") * 1000).alias("_e"),
        F.lit(1).cast("bigint").alias("games"),
        F.coalesce("win", F.lit(False)).cast("bigint").alias("wins"),
    )
    gap = gap_minutes * 60 * 1000
    totals = [F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("games").alias("games"), F.sum("wins").alias("wins")]
    local = Window.partitionBy("puuid", "_b").orderBy("_s", "_e")
    opens = F.when(F.col("_s") <= F.max("_e").over(local.rowsBetween(*BEFORE)) + gap, 0).otherwise(1)
    numbered = games.withColumn("_opens", opens).withColumn("_local", F.sum("_opens").over(local.rowsBetween(*UPTO)))
    spans = numbered.groupBy("puuid", "_b", "_local").agg(*totals)
    buckets = spans.groupBy("puuid", "_b").agg(F.max("_e").alias("_end"), F.collect_list(F.struct("_s", "_e", "games", "wins")).alias("_spans"))

    buckets = _prefix_before(buckets, ["puuid"], "_b", {"_end_before": (F.max, "_end")})
    new = F.filter("_spans", lambda span: F.col("_end_before").isNull() | (span["_s"] > F.col("_end_before") + gap))
    buckets = buckets.withColumn("_new", F.transform(new, lambda span: span["_s"])).withColumn("_opened", F.size("_new"))
    buckets = _prefix_before(buckets, ["puuid"], "_b", {"_opened_before": (F.sum, "_opened")})
    found = buckets.select("puuid", "_new", F.coalesce("_opened_before", F.lit(0)).alias("_opened_before"), F.inline("_spans"))
    session = F.col("_opened_before") + F.size(F.filter("_new", lambda start: start <= F.col("_s")))
    sessions = found.groupBy("puuid", session.alias("_session")).agg(*totals)
    return sessions.select(
        "puuid",
        F.timestamp_millis("_s").alias("session_start"),
        F.timestamp_millis("_e").alias("session_end"),
        "games",
        "wins",
    )
