"""Item purchases from match timelines, and what champions' players build."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.champions import regroup_champions
from ladderflow.functions.fetches import latest_per_key, successful
from ladderflow.operators.documents import current_documents

PURCHASED, UNDONE = "ITEM_PURCHASED", "ITEM_UNDO"
SOURCE = ["match_ref", "fetched_at", "fetch_id"]


def current_timelines(timelines: DataFrame) -> DataFrame:
    """The current timeline of each match ref: `participants` and `events`."""
    view = successful(timelines).select(*SOURCE, F.col("body.participants").alias("participants"), F.col("body.events").alias("events"))
    return latest_per_key(view, ["match_ref"])


def standing_purchases(timelines: DataFrame) -> DataFrame:
    """Purchases of current timelines that no undo took back, with their place `pos` among the events.

    An undo takes back the nearest earlier purchase of the same item by the same
    participant that still stands; without one it does nothing. So purchases and
    undos match like brackets: a purchase is taken back when the number of
    standing ones later falls below what it was with this purchase. All windows
    are within a match, and reuse the way its timeline was dealt out.
    """
    event = F.col("_event")
    player = F.get(F.filter("participants", lambda p: p.participantId == event.participantId), F.lit(0)).puuid
    events = (
        current_timelines(timelines)
        .select(*SOURCE, "participants", F.posexplode("events").alias("pos", "_event"))
        .where(event.participantId.isNotNull() & event.itemId.isNotNull() & event.type.isin(PURCHASED, UNDONE))
        .select(*SOURCE, "pos", event.second.alias("second"), event.participantId.alias("participantId"), player.alias("puuid"), event.itemId.alias("itemId"),
                F.when(event.type == PURCHASED, 1).otherwise(-1).alias("_step"))
    )
    in_order = Window.partitionBy("match_ref", "participantId", "itemId").orderBy("pos")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    # Undos without a purchase lower the sum for good, so it is taken above its lowest value so far.
    counted = events.withColumn("_sum", F.sum("_step").over(so_far))
    counted = counted.withColumn("_standing", F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(so_far)))
    return (
        counted.withColumn("_lowest", F.min("_standing").over(later))
        .where((F.col("_step") == 1) & (F.col("_lowest").isNull() | (F.col("_lowest") >= F.col("_standing"))))
        .drop("_step", "_sum", "_standing", "_lowest")
    )


def item_purchases(timelines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Standing purchases with the item's name, price and kind, null for unknown items."""
    return standing_purchases(timelines).join(catalogue, "itemId", "left")


def champion_item_builds(purchases: DataFrame, docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Completed items by champion and order of purchase, with their share and win rate.

    `purchases` are rows of `item_purchases`. slot 1 is the first completed item
    that a player bought in a game, repeated ones counted again. Champion and
    result come from the match's current document; purchases of players that it
    lacks, or without a champion name, are left out.
    """
    in_order = Window.partitionBy("match_ref", "participantId").orderBy("pos")
    slots = purchases.where(F.col("completed") & F.col("puuid").isNotNull()).select(
        "match_ref", "puuid", "itemId", F.row_number().over(in_order).alias("slot")
    )
    results = current_documents(docs, (), ("puuid", "championName", "win")).select("match_ref", "participants")
    own = F.get(F.filter("participants", lambda p: p.puuid == F.col("puuid")), F.lit(0))
    played = slots.join(results, "match_ref").select("slot", "itemId", own.alias("_own")).where("_own.championName is not null")
    partial = played.groupBy(F.col("_own.championName").alias("championName"), "slot", "itemId").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("_own.win").alias("wins")
    )
    builds = regroup_champions(partial, ["slot", "itemId"], ["games", "wins"])
    all_bought = F.sum("games").over(Window.partitionBy("championName", "slot"))
    return (
        builds.withColumn("share", F.col("games") / all_bought)
        .join(catalogue.select("itemId", "itemName"), "itemId", "left")
        .select("championName", "slot", "itemId", "itemName", "games", "wins", "share", (F.col("wins") / F.col("games")).alias("win_rate"))
    )
