"""How match documents and player names change between fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.fetches import successful
from ladderflow.operators.documents import current_participant_rows, participants_of

CHANGE_FIELDS = ["summonerName", "kills", "deaths", "assists"]


def _first_by_puuid(parts: Column) -> Column:
    """Elements with a non-null puuid that are the first element carrying it."""
    return F.filter(
        parts,
        lambda p, i: p["puuid"].isNotNull() & (F.array_position(parts["puuid"], p["puuid"]) == i + 1),
    )


def refetch_changes(docs: DataFrame) -> DataFrame:
    """Participant values that differ between the first and the latest usable fetch of a match.

    Both fetches are picked per match ref in one aggregation (min_by/max_by on
    (fetched_at, fetch_id)), and the two participant lists are paired inside
    the row, so no join is needed.
    """
    usable = successful(docs).where(
        F.col("body.info").isNotNull() & F.col("body.info.participants").isNotNull()
    )
    view = usable.select(
        "match_ref",
        "fetch_id",
        F.struct("fetched_at", "fetch_id").alias("_ord"),
        participants_of(["puuid", *CHANGE_FIELDS]).alias("parts"),
    )
    pairs = (
        view.groupBy("match_ref")
        .agg(
            F.count_distinct("fetch_id").alias("_fetches"),
            F.min_by("parts", "_ord").alias("first"),
            F.max_by("parts", "_ord").alias("last"),
        )
        .where(F.col("_fetches") >= 2)
    )
    pairs = pairs.select(
        "match_ref",
        _first_by_puuid(F.col("first")).alias("first"),
        F.map_from_entries(
            F.transform(_first_by_puuid(F.col("last")), lambda p: F.struct(p["puuid"], p))
        ).alias("last"),
    )
    matched = pairs.select("match_ref", F.explode("first").alias("a"), "last").select(
        "match_ref", "a", F.element_at("last", F.col("a.puuid")).alias("b")
    ).where(F.col("b").isNotNull())
    differs = None
    for f in CHANGE_FIELDS:
        d = ~F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}"))
        differs = d if differs is None else differs | d
    out = matched.where(differs)
    return out.select(
        "match_ref",
        F.col("a.puuid").alias("puuid"),
        F.col("a.summonerName").alias("first_name"),
        F.col("b.summonerName").alias("last_name"),
        F.col("a.kills").alias("first_kills"),
        F.col("b.kills").alias("last_kills"),
        F.col("a.deaths").alias("first_deaths"),
        F.col("b.deaths").alias("last_deaths"),
        F.col("a.assists").alias("first_assists"),
        F.col("b.assists").alias("last_assists"),
    )


def name_changes(docs: DataFrame) -> DataFrame:
    """Players seen under more than one summonerName in the current documents."""
    rows = current_participant_rows(docs, ["puuid", "summonerName"], info_fields=("gameCreation",))
    rows = rows.where(
        F.col("puuid").isNotNull()
        & F.col("summonerName").isNotNull()
        & (F.col("summonerName") != "")
        & F.col("gameCreation").isNotNull()
    )
    names = rows.groupBy("puuid", F.col("summonerName").alias("name")).agg(
        F.min("gameCreation").alias("_first"),
        F.max("gameCreation").alias("_last"),
        F.count(F.lit(1)).alias("games"),
    )
    multi = names.groupBy("puuid").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    out = names.join(multi, "puuid", "left_semi")
    return out.select(
        "puuid",
        "name",
        F.timestamp_millis("_first").alias("first_game"),
        F.timestamp_millis("_last").alias("last_game"),
        "games",
    )
