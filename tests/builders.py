"""Small landed tables built from JSON lines inside the tests."""

from __future__ import annotations

import datetime as dt
import json

from ladderflow import schemas

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of `table`'s landed schema from a list of dicts (JSON-encoded values)."""
    lines = [json.dumps(r, default=str) for r in rows]
    if not lines:
        return spark.createDataFrame([], schemas.LANDED[table])
    return spark.read.schema(schemas.LANDED[table]).json(spark.sparkContext.parallelize(lines, 2))


def at(minutes: float) -> str:
    return (T0 + dt.timedelta(minutes=minutes)).isoformat()


def doc(fetch_id, ref, minutes, info, status=200, body=True):
    """A match-document fetch; `info` None gives a body without info."""
    b = None
    if body:
        b = {"metadata": {"matchId": ref}}
        if info is not None:
            b["info"] = info
    return {"fetch_id": fetch_id, "match_ref": ref, "fetched_at": at(minutes), "http_status": status, "body": b}


def page(fetch_id, minutes, body, platform="nx1", queue="ranked_solo", status=200):
    return {
        "fetch_id": fetch_id,
        "platform": platform,
        "queue": queue,
        "fetched_at": at(minutes),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def history(fetch_id, puuid, minutes, refs, status=200, start=0):
    return {
        "fetch_id": fetch_id,
        "puuid": puuid,
        "fetched_at": at(minutes),
        "start": start,
        "count": 10,
        "http_status": status,
        "body": refs,
    }
