"""Pairs of champions and players that share a match.

All pairs come from one match document, whose participants sit in one row. The
pairs are generated inside that row with array functions, so no self join or
shuffle is needed to find them, and the number of pairs per document is bounded
by the size of that one document. The pairs are then counted with a partial
aggregation before the shuffle. Champion groups are applied after counting,
over the small per-spelling result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import KEY, fold_column, ratio
from ladderflow.operators.documents import current_documents, current_documents_in_place
from ladderflow.operators.player_numbers import player_numbers


def _pairs(parts: Column, keep, emit) -> Column:
    """All (a, b) element pairs of one array with keep(a, b), mapped by emit(a, b)."""
    return F.flatten(
        F.transform(parts, lambda a, i: F.transform(F.filter(F.transform(parts, lambda b, j: F.struct(b.alias("b"), j.alias("j"))), lambda bj: keep(a, i, bj["b"], bj["j"])), lambda bj: emit(a, bj["b"])))
    )


def _pair_and_name_counts(current: DataFrame, parts: Column, keep, pair) -> DataFrame:
    """One aggregation over the documents giving both pair counts and the names seen.

    Each document emits its kept names (kind 's') and its pairs (kind 'p') in
    one explode, so the documents are read once; the pair counts and the label
    spellings are then both taken from the small aggregated result.
    """
    singles = F.transform(
        parts,
        lambda p: F.struct(
            F.lit("s").alias("kind"),
            F.lit(None).cast("string").alias("position"),
            p["championName"].alias("a"),
            F.lit(None).cast("string").alias("b"),
            F.lit(False).alias("win"),
        ),
    )
    rows = current.select(F.explode(F.concat(singles, _pairs(parts, keep, pair))).alias("x"))
    return rows.groupBy("x.kind", "x.position", "x.a", "x.b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("x.win").alias("wins")
    )


def _labels(counts: DataFrame) -> DataFrame:
    """(spelling, key, label) over the names seen in the kept rows."""
    keyed = counts.where(F.col("kind") == "s").select(F.col("a").alias("_spelling")).withColumn(KEY, fold_column("_spelling"))
    return keyed.withColumn("_label", F.min("_spelling").over(Window.partitionBy(KEY)))


def champion_matchups(docs: DataFrame) -> DataFrame:
    """How each champion fares against each opposing champion in the same position."""
    current = current_documents(docs, (), ("championName", "teamId", "teamPosition", "win"))
    parts = F.filter(
        "participants",
        lambda p: p["championName"].isNotNull()
        & p["teamId"].isNotNull()
        & p["teamPosition"].isNotNull()
        & (p["teamPosition"] != ""),
    )
    counts = _pair_and_name_counts(
        current,
        parts,
        lambda a, i, b, j: (a["teamId"] != b["teamId"]) & (a["teamPosition"] == b["teamPosition"]),
        lambda a, b: F.struct(
            F.lit("p").alias("kind"),
            a["teamPosition"].alias("position"),
            a["championName"].alias("a"),
            b["championName"].alias("b"),
            F.coalesce(a["win"], F.lit(False)).alias("win"),
        ),
    )
    labels = _labels(counts)
    la = labels.select(F.col("_spelling").alias("a"), F.col("_label").alias("championName"))
    lb = labels.select(F.col("_spelling").alias("b"), F.col("_label").alias("opponent"))
    keyed = counts.where(F.col("kind") == "p").join(la, "a").join(lb, "b")
    out = keyed.groupBy("position", "championName", "opponent").agg(
        F.sum("games").cast("bigint").alias("games"), F.sum("wins").cast("bigint").alias("wins")
    )
    return out.withColumn("win_rate", ratio("wins", "games"))


def champion_synergy(docs: DataFrame) -> DataFrame:
    """Games and wins for each pair of champion groups on the same team."""
    current = current_documents(docs, (), ("championName", "teamId", "win"))
    parts = F.filter("participants", lambda p: p["championName"].isNotNull() & p["teamId"].isNotNull())
    counts = _pair_and_name_counts(
        current,
        parts,
        lambda a, i, b, j: (i < j) & (a["teamId"] == b["teamId"]),
        lambda a, b: F.struct(
            F.lit("p").alias("kind"),
            F.lit(None).cast("string").alias("position"),
            a["championName"].alias("a"),
            b["championName"].alias("b"),
            (F.coalesce(a["win"], F.lit(False)) & F.coalesce(b["win"], F.lit(False))).alias("win"),
        ),
    )
    labels = _labels(counts)
    la = labels.select(F.col("_spelling").alias("a"), F.col(KEY).alias("ka"), F.col("_label").alias("la"))
    lb = labels.select(F.col("_spelling").alias("b"), F.col(KEY).alias("kb"), F.col("_label").alias("lb"))
    keyed = counts.where(F.col("kind") == "p").join(la, "a").join(lb, "b").where(F.col("ka") != F.col("kb"))
    out = keyed.groupBy(
        F.least("la", "lb").alias("champion_a"), F.greatest("la", "lb").alias("champion_b")
    ).agg(F.sum("games").cast("bigint").alias("games"), F.sum("wins").cast("bigint").alias("wins"))
    return out.withColumn("win_rate", ratio("wins", "games"))


def duo_partners(docs: DataFrame, min_games: int = 5) -> DataFrame:
    """Pairs of players on the same team in at least `min_games` current documents.

    Within a document each player pair counts once, even if a player appears
    twice; wins need both players' rows to have win true. Pairs are counted as
    pairs of numbers, and only those that are kept get their puuids.
    """
    players, number = player_numbers(docs)
    current = current_documents_in_place(docs, (), ("puuid", "teamId", "win"))
    known = F.filter("participants", lambda p: p["puuid"].isNotNull() & p["teamId"].isNotNull())
    parts = F.transform(known, lambda p: F.struct(number(p["puuid"]).alias("player"), p["teamId"].alias("teamId"), F.coalesce(p["win"], F.lit(False)).alias("win")))
    pairs = _pairs(
        F.col("parts"),
        lambda a, i, b, j: (a["teamId"] == b["teamId"]) & (a["player"] < b["player"]),
        lambda a, b: F.struct(a["player"].alias("a"), b["player"].alias("b"), (a["win"] & b["win"]).alias("won")),
    )
    # Of a pair found twice in a document, the row that isn't won counts.
    once = F.filter(
        F.array_distinct("pairs"),
        lambda p: ~p["won"] | ~F.array_contains("pairs", F.struct(p["a"].alias("a"), p["b"].alias("b"), F.lit(False).alias("won"))),
    )
    rows = current.select(parts.alias("parts")).select(pairs.alias("pairs")).select(F.inline(once))
    counts = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")).where(F.col("games") >= min_games)
    one, other = [players.select(F.col("player").alias(end), F.col("puuid").alias(f"_{end}")) for end in ("a", "b")]
    return counts.join(one, "a").join(other, "b").select(
        F.least("_a", "_b").alias("puuid_a"), F.greatest("_a", "_b").alias("puuid_b"), "games", "wins"
    )
