"""Run one job over a folder of landed tables and write its result.

    python -m ladderflow champion_stats /data/landed --out /data/reports/champion_stats
    spark-submit --py-files ladderflow.zip ladderflow/__main__.py match_load /data/landed --out ...

The result is written as parquet (or JSON lines with --format json) to a new
folder; jobs that keep tables write their versions under spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect

from ladderflow.plans import champions, learned, loads, release, reports, upkeep
from ladderflow.session import build_session
from ladderflow.streaming import fetches, ladders, picks, records, totals
from ladderflow.streaming import loads as stream_loads

MODULES = (champions, reports, learned, upkeep, release, fetches, ladders, picks, records, totals, stream_loads)
JOB_SUFFIX = "_job"


def jobs() -> dict[str, object]:
    """Job name -> function of (spark, tables_dir) returning a DataFrame."""
    found = {}
    for module in MODULES + (loads,):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix(JOB_SUFFIX)] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ladderflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each landed and stored table")
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"ladderflow-{args.job}")
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
