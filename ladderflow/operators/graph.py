"""Player graphs: crawling outward from the seed players, and co-play components.

Both work on the bipartite graph of players and the current match documents
they appear in, never on player pairs, so a player who appears in a large
share of all games adds edges only in proportion to their own games. Each
iteration ends with `checkpoint()` into the session's checkpoint folder, which
keeps the plan short and lets a lost executor's work be recovered from the
last completed iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.fetches import latest_per_key
from ladderflow.operators.documents import current_documents_in_place, document_view
from ladderflow.operators.history import recent_match_ids
from ladderflow.operators.player_numbers import player_numbers
from ladderflow.session import checkpoint_root


def document_players(docs: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Distinct (match_ref, puuid) of the non-null participants of current documents, optionally only of `refs`."""
    view = document_view(docs, (), ("puuid",))
    current = latest_per_key(view if refs is None else view.join(refs, "match_ref", "left_semi"), ["match_ref"])
    edges = current.select("match_ref", F.explode("participants.puuid").alias("puuid")).where(F.col("puuid").isNotNull())
    return edges.distinct()


def crawl_frontier(seeds: DataFrame, histories: DataFrame, docs: DataFrame, rounds: int = 3, count: int = 10) -> DataFrame:
    """Players reachable from the seeds within `rounds` rounds, with the round they were first reached.

    In each round the players reached in the previous round take the first
    `count` refs of their latest successful history; every participant of
    those refs' current documents not reached before is reached in this round.
    Only the histories and documents that a round asks for are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    reached = seeds.select("puuid", F.lit(0).alias("round")).distinct().checkpoint()
    frontier = reached
    for r in range(1, rounds + 1):
        asked = histories.join(frontier.select("puuid"), "puuid", "left_semi")
        refs = recent_match_ids(asked, count).select("match_ref").distinct()
        found = document_players(docs, refs).select("puuid").distinct()
        new = found.join(reached.select("puuid"), "puuid", "left_anti").select("puuid", F.lit(r).alias("round"))
        frontier = new.checkpoint()
        reached = reached.unionByName(frontier).checkpoint()
    return reached.select("puuid", F.col("round").cast("int").alias("round"))


def coplay_components(docs: DataFrame) -> DataFrame:
    """Connected groups of players linked by sharing a current document.

    Players are numbers here, and each document links its smallest one to the
    others. In every round each player is merged into the smallest one linked to
    it, which leaves a smaller graph of the merged players, until no link is
    left. In the end each component is named by its smallest puuid.
    """
    players, number = player_numbers(docs)
    current = current_documents_in_place(docs, (), ("puuid",))
    team = current.select(F.array_distinct(F.transform(F.filter("participants.puuid", lambda p: p.isNotNull()), number)).alias("team"))
    links = team.select(F.array_min("team").alias("a"), F.explode("team").alias("b")).distinct().checkpoint()
    # A player whose matches were all corrected away is in no current document.
    merged = links.select(F.col("b").alias("player")).distinct().withColumn("into", F.col("player")).checkpoint()
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()
        of = lambda end: smallest.select(F.col("a").alias(end), F.col("low").alias(f"_{end}"))
        ends = links.join(of("a"), "a").select("_a", "b").distinct().join(of("b"), "b").where("_a <> _b")
        links = ends.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct().checkpoint()
        merged = merged.join(of("into"), "into", "left").select("player", F.coalesce("_into", "into").alias("into")).checkpoint()
    named = merged.join(players, "player").select("into", "puuid")
    groups = named.groupBy("into").agg(F.min("puuid").alias("component"), F.count(F.lit(1)).alias("size"))
    return named.join(groups, "into").select("puuid", "component", "size")
