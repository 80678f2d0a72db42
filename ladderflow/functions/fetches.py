"""Choosing among repeated fetches of the same resource.

Landed tables hold one row per request, and the same resource (a ladder, a
player's history, a match document) is requested many times. Repeated
deliveries of one request share a `fetch_id` and are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FETCH_ORDER = ("fetched_at", "fetch_id")


def successful(df: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body. The status test reaches the parquet scan."""
    return df.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """Keep, per key, the row that is last by `order` (latest fetched_at, then largest fetch_id).

    Written as `row_number() == 1` so that Spark plans a partial
    `WindowGroupLimit` before the shuffle: each map task forwards at most one
    row per key, which also absorbs repeated deliveries early.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """Keep, per key, the row that is first by `order`."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def distinct_fetches(df: DataFrame) -> DataFrame:
    """One row per fetch_id; repeated deliveries of a request are identical."""
    return df.dropDuplicates(["fetch_id"])


def utc_from_millis(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


# UTC calendar parts computed from epoch values, so they do not depend on the
# session time zone.
_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def _millis(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date_of_millis(ms: Column | str) -> Column:
    """The UTC date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_millis(ms) / _MS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return utc_date_of_millis(F.unix_millis(F.col(ts) if isinstance(ts, str) else ts))


def utc_hour_of_millis(ms: Column | str) -> Column:
    """The UTC hour of day (0-23) of an epoch-milliseconds value."""
    return F.pmod(F.floor(_millis(ms) / _MS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start_of_millis(ms: Column | str) -> Column:
    """The start of the UTC hour holding an epoch-milliseconds value, as a timestamp."""
    return F.timestamp_millis(F.floor(_millis(ms) / _MS_PER_HOUR) * _MS_PER_HOUR)
