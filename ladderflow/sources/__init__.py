"""Readers for landed API responses and the stored tables, and the versioned table store."""

from ladderflow.sources.landed import (
    read_database_table,
    read_draft_docs,
    read_item_catalogue,
    read_ladder_pages,
    read_match_docs,
    read_match_histories,
    read_outcomes,
    read_participant_stats,
    read_players,
    read_summoner_docs,
    read_table,
    read_timeline_docs,
)
from ladderflow.sources.store import TableStore

__all__ = [
    "TableStore",
    "read_database_table",
    "read_draft_docs",
    "read_item_catalogue",
    "read_outcomes",
    "read_ladder_pages",
    "read_match_docs",
    "read_match_histories",
    "read_participant_stats",
    "read_players",
    "read_summoner_docs",
    "read_table",
    "read_timeline_docs",
]
