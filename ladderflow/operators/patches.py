"""How champions fare from one game patch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import ratio
from ladderflow.functions.fetches import latest_per_key, successful
from ladderflow.operators.documents import current_documents_in_place

RATES = ["pick_rate", "ban_rate", "win_rate"]
_COUNTS = ["games", "picked", "banned", "played", "won"]
_NO_CHAMPION = -1


def _counted(champion, name=None, **counts):
    """One thing to add up for a champion of a game."""
    return F.struct(
        champion.alias("championId"),
        (F.lit(None).cast("string") if name is None else name).alias("championName"),
        *[F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in _COUNTS],
    )


def champion_totals(counts: DataFrame) -> DataFrame:
    """Sums for each patch and champion, with the champion's smallest spelling.

    They are summed by spelling first: a hash map can hold these sums, while the
    smallest of many texts would need all rows sorted.
    """
    by_spelling = counts.groupBy("patch", "championId", "championName").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return by_spelling.groupBy("patch", "championId").agg(F.min("championName").alias("championName"), *[F.sum(c).alias(c) for c in _COUNTS])


def patch_balance_report(docs: DataFrame, drafts: DataFrame) -> DataFrame:
    """Pick, ban and win rate of every champion in every patch, next to those of the patch before.

    A game counts where both its current document and its current draft are
    known. A champion that nobody picked or banned in a patch has rates of 0
    there, and no win rate. All counts of a game are made inside its own row and
    added up in one aggregation; what follows has one row per patch and champion.
    """
    played = current_documents_in_place(docs, ("gameVersion",), ("championId", "championName", "win"))
    played = played.withColumn("patch", F.regexp_extract("gameVersion", r"^[0-9]+\.[0-9]+", 0)).where(F.size("participants") > 0).where("patch <> ''")
    banned = latest_per_key(
        successful(drafts).select("match_ref", "fetch_id", "fetched_at", F.size("body.teams").alias("_teams"), F.flatten(F.filter("body.teams.bans", lambda b: b.isNotNull())).alias("bans")),
        ["match_ref"],
    ).where("_teams > 0")
    games = played.select("match_ref", "patch", "participants").join(banned.select("match_ref", "bans"), "match_ref")

    champions = lambda elements: F.array_distinct(F.transform(elements, lambda e: e.championId))
    counted = F.concat(
        F.array(_counted(F.lit(_NO_CHAMPION), games=1)),
        F.transform(champions("participants"), lambda c: _counted(c, picked=1)),
        F.transform(champions("bans"), lambda c: _counted(c, banned=1)),
        F.transform("participants", lambda p: _counted(p.championId, p.championName, played=1).withField("won", F.coalesce(p.win, F.lit(False)).cast("bigint"))),
        F.transform("bans", lambda b: _counted(b.championId, b.championName)),
    )
    # Picks and bans of "no champion" are dropped; the first element of a game counts the game itself.
    real = F.filter(counted, lambda c: c.championId.isNotNull() & ((c.championId != _NO_CHAMPION) | (c.games == 1)))
    totals = champion_totals(games.select("patch", F.inline(real))).checkpoint()

    patches = totals.where(F.col("championId") == _NO_CHAMPION).select("patch", "games").collect()  # one row per patch
    numbers = lambda patch: tuple(int(part) for part in patch.split("."))
    ordered = [F.struct(F.lit(i).alias("_order"), F.lit(p.patch).alias("patch"), F.lit(p.games).alias("games")) for i, p in enumerate(sorted(patches, key=lambda p: numbers(p.patch)))]
    if not ordered:
        ordered = [F.struct(F.lit(0).alias("_order"), F.lit("").alias("patch"), F.lit(0).alias("games"))]
    found = totals.where(F.col("championId") != _NO_CHAMPION)
    grid = found.groupBy("championId").agg(F.min("championName").alias("championName")).select("championId", "championName", F.inline(F.array(*ordered)))

    rows = grid.join(found.drop("championName", "games"), ["patch", "championId"], "left").select(
        "patch", "championId", "championName", F.col("games").cast("bigint").alias("games"), "_order",
        ratio(F.coalesce("picked", F.lit(0)), F.col("games")).alias("pick_rate"),
        ratio(F.coalesce("banned", F.lit(0)), F.col("games")).alias("ban_rate"),
        ratio("won", "played").alias("win_rate"),
    )
    previous = Window.partitionBy("championId").orderBy("_order")
    return rows.select("patch", "championId", "championName", "games", *RATES, *[F.lag(r).over(previous).alias(f"prev_{r}") for r in RATES])
