"""Jobs over a folder of landed tables: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds one parquet table per landed source (ladder_pages,
match_histories, match_docs, summoner_docs) and the two stored tables
(participant_stats, players), each named `<table>.parquet`.

Beside the job modules, `<report>.sql` files state in plain SQL what a report
returns, over the same tables registered as views under their names. The tests
run them on DuckDB and compare them with the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Report name -> reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
