"""Stored tables whose rows come from each match's current document.

A match's rows are replaced when a newer document of it lands, and stay as they
are otherwise, so loading the same documents again changes nothing. A match
whose newer document gives no rows keeps one row with nothing but its document,
so that an older document that lands late doesn't bring the old rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.sources import SlicedTable

ORDER = ["fetched_at", "fetch_id"]


def replace_matches(table: SlicedTable, incoming: DataFrame) -> int:
    """Put the rows of newer documents in place of their matches' rows; how many matches changed.

    `incoming` holds all rows of one document for each match, at least one.
    Only the slices that hold old or new rows of changed matches are rewritten.
    """
    incoming = table.store.stage(f"{table.name}_batch", incoming.select(*table.schema.fieldNames()))
    held = table.read().groupBy("match_ref", table.slice.alias("_old_slice")).agg(F.max(F.struct(*ORDER)).alias("_held"))
    offered = incoming.groupBy("match_ref").agg(F.max(F.struct(*ORDER)).alias("_offered"))
    newer = table.store.stage(
        f"{table.name}_changed", offered.join(held, "match_ref", "left").where("_held is null or _offered > _held").select("match_ref", "_old_slice")
    )
    new_rows = incoming.join(newer.select("match_ref").distinct(), "match_ref", "left_semi")
    old_slices = [row[0] for row in newer.select("_old_slice").distinct().collect() if row[0] is not None]
    touched = sorted({*old_slices, *table.slices_of(new_rows)})
    kept = table.read(only=touched).join(newer.select("match_ref"), "match_ref", "left_anti")
    table.replace(kept.unionByName(new_rows), touched)
    return newer.select("match_ref").distinct().count()
