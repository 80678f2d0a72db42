"""Ladder snapshots: unnesting entries and ranking them into leaderboards.

A ladder response holds all entries of one ladder in one JSON array, so one
landed row is one whole snapshot. Sorting, cutting to the top N, dropping
entries without an id and validating are all done inside that row with array
functions. Ranking therefore needs no shuffle and no window, and a ladder with
very many entries or snapshots cannot skew a task.

Each response is parsed once into a VARIANT, which keeps every value's JSON
type, so an absent key can be told from an explicit null and a value of the
wrong JSON type from a right one: absent keys take defaults, explicit nulls and
values of the wrong JSON type stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow import schemas
from ladderflow.functions.fetches import successful

SNAPSHOT_COLUMNS = ["fetch_id", "platform", "queue", "fetched_at"]
ENTRY_FIELDS = [f.name for f in schemas.LADDER_ENTRY.fields]
BOARD_COLUMNS = [
    "puuid",
    "leaderboardRank",
    "leaguePoints",
    "rank",
    "wins",
    "losses",
    "veteran",
    "inactive",
    "freshBlood",
    "hotStreak",
]

# Defaults for keys that are absent from an entry (not for explicit nulls).
ABSENT_DEFAULTS = {
    "leaguePoints": 0,
    "rank": "N/A",
    "wins": 0,
    "losses": 0,
    "veteran": False,
    "inactive": False,
    "freshBlood": False,
    "hotStreak": False,
}


_JSON_TYPES = {
    T.StringType(): ("STRING", "string"),
    T.IntegerType(): ("BIGINT", "int"),
    T.BooleanType(): ("BOOLEAN", "boolean"),
}


def _typed(value: Column, data_type: T.DataType) -> Column:
    """A JSON value as `data_type`, or null when it is null or of another JSON type.

    JSON integers out of the int range also give null.
    """
    json_type, sql_type = _JSON_TYPES[data_type]
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", sql_type))


def _entry(entry: Column, pos: Column) -> Column:
    """One ladder entry (a JSON value) as struct(pos, keys, v).

    `keys` lists the entry's keys that are present, even with a null value;
    `v` holds each field typed, null when absent, null or of the wrong JSON type.
    """
    values = {f.name: F.try_variant_get(entry, f"$.{f.name}", "variant") for f in schemas.LADDER_ENTRY.fields}
    keys = F.filter(F.array(*[F.when(v.isNotNull(), F.lit(k)) for k, v in values.items()]), lambda k: k.isNotNull())
    typed = F.struct(*[_typed(values[f.name], f.dataType).alias(f.name) for f in schemas.LADDER_ENTRY.fields])
    return F.struct(pos.alias("pos"), keys.alias("keys"), typed.alias("v"))


def _has(entry: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(entry["keys"], key), F.lit(False))


def parsed_entries(body: Column) -> Column:
    """The entries of a ladder response text as an array of struct(pos, keys, v).

    The body is parsed once into a VARIANT, which keeps each value's JSON type.
    Null when the body is not JSON or has no `entries` array.
    """
    raw = F.try_variant_get(F.try_parse_json(body), "$.entries", "array<variant>")
    return F.transform(raw, lambda e, i: _entry(e, i))


def ladder_entries(pages: DataFrame) -> DataFrame:
    """One row per entry of every successful ladder fetch, with key-presence flags."""
    fetches = successful(pages).dropDuplicates(["fetch_id"])
    rows = fetches.select(*SNAPSHOT_COLUMNS, F.explode(parsed_entries(F.col("body"))).alias("e"))
    return rows.select(
        *SNAPSHOT_COLUMNS,
        F.col("e.pos").cast("int").alias("pos"),
        F.col("e.v.summonerId").alias("summonerId"),
        F.col("e.v.puuid").alias("puuid"),
        _has(F.col("e"), "puuid").alias("has_puuid"),
        F.col("e.v.leaguePoints").alias("leaguePoints"),
        _has(F.col("e"), "leaguePoints").alias("has_points"),
        *[F.col(f"e.v.{c}").alias(c) for c in ["rank", "wins", "losses", *schemas.LADDER_FLAGS]],
    )


def _board_entry(ranked: Column, rank: Column) -> Column:
    """A ranked entry with absent-key defaults applied."""
    e = ranked["e"]
    values = [e["v"]["puuid"].alias("puuid"), rank.alias("leaderboardRank")]
    for name, default in ABSENT_DEFAULTS.items():
        values.append(F.when(_has(e, name), e["v"][name]).otherwise(F.lit(default)).alias(name))
    return F.struct(*values)


def ranked_board(entries: Column, top_n: int = 100) -> Column:
    """The top-N leaderboard of one snapshot's parsed entries, as an array of board entries.

    Entries sort by leaguePoints descending; absent points count as 0, null or
    non-integer points sort after all others, and ties keep array order. The
    first `top_n` get ranks 1..top_n. Entries without a `puuid` key are then
    dropped, so ranks keep their gaps and no entry moves up.
    """

    def sort_key(e: Column) -> Column:
        present = _has(e, "leaguePoints")
        points = e["v"]["leaguePoints"]
        unusable = present & points.isNull()
        value = F.when(present, points).otherwise(F.lit(0)).cast("bigint")
        return F.struct(
            unusable.cast("int").alias("k1"),
            F.coalesce(-value, F.lit(0).cast("bigint")).alias("k2"),
            e["pos"].alias("k3"),
            e.alias("e"),
        )

    ordered = F.sort_array(F.transform(entries, sort_key))
    top = F.slice(ordered, 1, top_n)
    ranked = F.transform(top, lambda r, i: F.struct(r["e"].alias("e"), (i + 1).cast("int").alias("rank")))
    kept = F.filter(ranked, lambda r: _has(r["e"], "puuid"))
    return F.transform(kept, lambda r: _board_entry(r, r["rank"]))


def board_is_valid(board: Column) -> Column:
    """A board can be stored: not empty, puuids non-null, distinct and at most
    100 characters, and rank labels at most 10 characters."""
    puuids = board["puuid"]
    return (
        (F.size(board) > 0)
        & F.forall(puuids, lambda p: p.isNotNull() & (F.char_length(p) <= schemas.MAX_PUUID))
        & (F.size(F.array_distinct(puuids)) == F.size(puuids))
        & F.forall(board["rank"], lambda r: r.isNull() | (F.char_length(r) <= schemas.MAX_RANK))
    )


def rank_snapshots(pages: DataFrame, top_n: int = 100) -> DataFrame:
    """One row per successful ladder fetch with its board, sizes and validity.

    Adds `board` (array of board entries), `selected` (entries in the top N,
    before dropping those without an id), `kept` and `accepted`.
    """
    parsed = successful(pages).select(*SNAPSHOT_COLUMNS, parsed_entries(F.col("body")).alias("_entries"))
    snap = parsed.select(
        *SNAPSHOT_COLUMNS,
        ranked_board(F.col("_entries"), top_n).alias("board"),
        F.least(F.coalesce(F.size("_entries"), F.lit(0)), F.lit(top_n)).alias("selected"),
    )
    snap = snap.withColumn("board", F.coalesce("board", F.array().cast(snap.schema["board"].dataType)))
    return snap.withColumn("kept", F.size("board")).withColumn("accepted", board_is_valid(F.col("board")))


def board_rows(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unnest snapshot boards into one row per kept entry."""
    keep = SNAPSHOT_COLUMNS if keep is None else keep
    rows = snapshots.select(*keep, F.explode("board").alias("b"))
    return rows.select(*keep, *[F.col(f"b.{c}").alias(c) for c in BOARD_COLUMNS])


def leaderboard_history(pages: DataFrame, top_n: int = 100) -> DataFrame:
    """Every successful snapshot ranked into its top-N board, without validation."""
    snaps = rank_snapshots(pages, top_n).dropDuplicates(["fetch_id"])
    return board_rows(snaps)
