"""Match documents: choosing the current one per match, and unnesting participants.

A match is fetched several times (failures, late corrections, repeated
deliveries). The *current* document of a match ref is its successful fetch with
the latest fetched_at, then the largest fetch_id.

Only the fields a job needs are projected out of the nested body before any
shuffle; `arrays_zip` over `participants.<field>` keeps parquet's nested schema
pruning, so a job reading two participant fields reads only those two columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.fetches import latest_per_key, successful
from ladderflow.session import checkpoint_root

#: Up to so many matches with several fetches are listed on every executor.
LISTED_REFETCHES = 2_000_000

STAT_FIELDS = ("puuid", "summonerName", "championName", "win", "kills", "deaths", "assists")


def participants_of(fields: Sequence[str], source: str = "body.info.participants") -> Column:
    """The participant array narrowed to `fields` (null when participants is null)."""
    return F.arrays_zip(*[F.col(f"{source}.{f}").alias(f) for f in fields])


def document_view(
    docs: DataFrame,
    info_fields: Sequence[str] = ("gameId",),
    participant_fields: Sequence[str] | None = STAT_FIELDS,
) -> DataFrame:
    """Narrow projection of successful fetches.

    Gives fetch_id, match_ref, fetched_at, `has_info`, the requested
    `info.<field>` columns and, unless `participant_fields` is None, a
    `participants` array of structs with only the requested fields.
    """
    cols = [
        "fetch_id",
        "match_ref",
        "fetched_at",
        F.col("body.info").isNotNull().alias("has_info"),
    ]
    cols += [F.col(f"body.info.{f}").alias(f) for f in info_fields]
    if participant_fields is not None:
        cols.append(participants_of(participant_fields).alias("participants"))
    return successful(docs).select(*cols)


def current_documents(
    docs: DataFrame,
    info_fields: Sequence[str] = ("gameId",),
    participant_fields: Sequence[str] | None = STAT_FIELDS,
) -> DataFrame:
    """The current document of each match ref, narrowed as in `document_view` and partitioned by match_ref."""
    return latest_per_key(document_view(docs, info_fields, participant_fields), ["match_ref"])


def current_documents_in_place(
    docs: DataFrame,
    info_fields: Sequence[str] = ("gameId",),
    participant_fields: Sequence[str] | None = STAT_FIELDS,
) -> DataFrame:
    """The same documents for jobs that don't go on to group by match: most of them aren't shuffled.

    Most matches have one successful fetch, which needs no choice. The others are
    counted first, by a hash of their ref. If they are few enough to be listed on
    every executor, only their documents are shuffled. Refs that share a hash
    with another merely take part in the choice.
    """
    view = document_view(docs, info_fields, participant_fields)
    checkpoint_root(docs.sparkSession)
    ref = F.xxhash64("match_ref")
    fetches = successful(docs).groupBy(ref.alias("_ref")).agg(F.count(F.lit(1)).alias("_fetches"))
    again = fetches.where("_fetches > 1").select("_ref").checkpoint()
    if again.count() > LISTED_REFETCHES:
        return latest_per_key(view, ["match_ref"])
    listed = F.broadcast(again)
    once = view.join(listed, ref == F.col("_ref"), "left_anti")
    values = [name for name in view.columns if name != "match_ref"]
    latest = F.max_by(F.struct(*values), F.struct("fetched_at", "fetch_id")).alias("_latest")
    several = view.join(listed, ref == F.col("_ref"), "left_semi").groupBy("match_ref").agg(latest)
    return once.unionByName(several.select("match_ref", "_latest.*"))


def explode_participants(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per participant element, with `pos` (index from 0) and the element's fields.

    Documents with a null or empty participant array give no rows.
    """
    fields = docs.schema["participants"].dataType.elementType.fieldNames()
    exploded = docs.select(
        "match_ref", *keep, F.posexplode("participants").alias("pos", "_p")
    )
    return exploded.select("match_ref", *keep, "pos", *[F.col(f"_p.{f}").alias(f) for f in fields])


def flatten_participants(docs: DataFrame) -> DataFrame:
    """Current documents unnested into the rows the load step writes.

    One row per participant element of each match ref's current document:
    match_ref, pos, matchId (= info.gameId), the seven stat fields as they are,
    and lp = ladderRank = 0 as the transform step produces them.
    """
    current = current_documents(docs)
    rows = explode_participants(current, keep=["gameId"])
    return rows.select(
        "match_ref",
        F.col("pos").cast("int").alias("pos"),
        F.col("gameId").alias("matchId"),
        *STAT_FIELDS,
        F.lit(0).alias("lp"),
        F.lit(0).alias("ladderRank"),
    )


def current_participant_rows(
    docs: DataFrame,
    participant_fields: Sequence[str],
    info_fields: Sequence[str] = ("gameId",),
) -> DataFrame:
    """Participant rows of the current documents with the requested fields."""
    current = current_documents_in_place(docs, info_fields, participant_fields)
    return explode_participants(current, keep=list(info_fields))


def lookup_matches(refs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pair refs with their current document; refs without a successful fetch drop out.

    Gives match_ref, fetch_id, fetched_at, gameId and the number of
    participant elements (null when info or participants is null).
    """
    view = successful(docs).select(
        "fetch_id",
        "match_ref",
        "fetched_at",
        F.col("body.info.gameId").alias("gameId"),
        F.col("body.info.participants.puuid").alias("_puuids"),
    )
    mine = view.join(refs.select("match_ref"), "match_ref", "left_semi")
    latest = latest_per_key(mine, ["match_ref"])
    return latest.select(
        "match_ref",
        "fetch_id",
        "fetched_at",
        "gameId",
        F.when(F.col("_puuids").isNull(), F.lit(None)).otherwise(F.size("_puuids")).cast("int").alias("participants"),
    )


def malformed_docs(docs: DataFrame) -> DataFrame:
    """Fetches with status 200 that yield no participant rows, with the first reason that applies."""
    ok = docs.where(F.col("http_status") == 200).select(
        "fetch_id",
        "match_ref",
        "fetched_at",
        F.col("body").isNull().alias("_no_body"),
        F.col("body.info").isNull().alias("_no_info"),
        F.size(F.col("body.info.participants.puuid")).alias("_n"),
        F.col("body.info.participants.puuid").isNull().alias("_no_parts"),
    )
    reason = (
        F.when(F.col("_no_body"), "no_body")
        .when(F.col("_no_info"), "no_info")
        .when(F.col("_no_parts"), "no_participants")
        .when(F.col("_n") == 0, "empty_participants")
    )
    found = ok.select("fetch_id", "match_ref", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())
    return found.dropDuplicates(["fetch_id"])


def fetch_worklist(histories: DataFrame, docs: DataFrame) -> DataFrame:
    """Refs listed by a successful history that still lack a successful document.

    listed = distinct history fetches listing the ref, first_listed = earliest
    of them, attempts = distinct document fetches of the ref, last_status = the
    status of the latest attempt.
    """
    listed = (
        successful(histories)
        .select("fetch_id", "fetched_at", F.explode("body").alias("match_ref"))
        .groupBy("match_ref")
        .agg(F.count_distinct("fetch_id").alias("listed"), F.min("fetched_at").alias("first_listed"))
    )
    done = successful(docs).select("match_ref")
    pending = listed.join(done, "match_ref", "left_anti")
    attempts = docs.groupBy("match_ref").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    out = pending.join(attempts, "match_ref", "left")
    return out.select(
        "match_ref",
        "listed",
        "first_listed",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


def constraint_violations(docs: DataFrame) -> DataFrame:
    """Participant rows of current documents that break a stored-table rule, one row per rule.

    Rules: null_key, puuid_length, name_length, champion_length, and
    duplicate_key for every row sharing a non-null (matchId, puuid) with another.
    """
    current = current_documents(docs, ("gameId",), ("puuid", "summonerName", "championName"))
    rows = explode_participants(current, keep=["gameId"]).withColumnRenamed("gameId", "matchId")
    dup_counts = (
        rows.where(F.col("matchId").isNotNull() & F.col("puuid").isNotNull())
        .groupBy("matchId", "puuid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    rows = rows.join(dup_counts, ["matchId", "puuid"], "left")
    rules = F.array(
        F.when(F.col("matchId").isNull() | F.col("puuid").isNull(), F.lit("null_key")),
        F.when(F.char_length("puuid") > 100, F.lit("puuid_length")),
        F.when(F.char_length("summonerName") > 100, F.lit("name_length")),
        F.when(F.char_length("championName") > 50, F.lit("champion_length")),
        F.when(F.col("_n").isNotNull(), F.lit("duplicate_key")),
    )
    broken = rows.select(
        "match_ref", F.col("pos").cast("int").alias("pos"), "matchId", "puuid", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )
    return broken


def gameid_conflicts(docs: DataFrame) -> DataFrame:
    """gameIds found in the current documents of two or more match refs."""
    current = current_documents(docs, ("gameId",), None).where(F.col("gameId").isNotNull())
    grouped = current.groupBy("gameId").agg(
        F.count(F.lit(1)).alias("refs"), F.array_sort(F.collect_list("match_ref")).alias("match_refs")
    )
    return grouped.where(F.col("refs") >= 2)


def late_docs(docs: DataFrame, hours: float = 48.0) -> DataFrame:
    """Fetches that landed more than `hours` after their game ended."""
    ok = successful(docs).where(
        F.col("body.info").isNotNull()
        & F.col("body.info.gameCreation").isNotNull()
        & F.col("body.info.gameDuration").isNotNull()
    )
    end_ms = F.coalesce(
        F.col("body.info.gameEndTimestamp"),
        F.col("body.info.gameCreation") + F.col("body.info.gameDuration").cast("bigint") * 1000,
    )
    rows = ok.select("fetch_id", "match_ref", end_ms.alias("_end"), "fetched_at")
    lateness = (F.unix_micros("fetched_at") - F.col("_end") * 1000) / F.lit(3_600_000_000.0)
    late = rows.select(
        "fetch_id",
        "match_ref",
        F.timestamp_millis("_end").alias("game_end"),
        "fetched_at",
        lateness.alias("lateness_hours"),
    ).where(F.col("lateness_hours") > hours)
    return late.dropDuplicates(["fetch_id"])
