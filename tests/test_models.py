"""Play-style clusters, champion vectors and point forecasts: exact inputs, and models better than none."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ladderflow import session
from ladderflow.models import points

CURRENT = """
WITH current_docs AS (
    SELECT match_ref, body FROM (
        SELECT match_ref, body, row_number() OVER (PARTITION BY match_ref ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM match_docs WHERE http_status = 200 AND body IS NOT NULL) WHERE rn = 1
), parts AS (SELECT match_ref, unnest(body.info.participants) AS p FROM current_docs)
"""


def test_point_forecast_follows_steady_players_and_ignores_the_last_week(spark):
    # Made-up ladder: "up" wins 10 points a day and "still" none; what the last week shows must not count.
    from tests.builders import frame, page

    days = [*range(0, 10), 17, 18]
    rows = [
        page(day, day * 1440, {"entries": [{"puuid": "up", "leaguePoints": 100 + 10 * day if day < 12 else 5}, {"puuid": "still", "leaguePoints": 50}]}) for day in days
    ] + [page(99, 0, {"entries": [{"puuid": "once", "leaguePoints": 7}]})]
    session.checkpoint_root(spark)
    found = {r.puuid: (r.last_lp, round(r.forecast_lp)) for r in points.league_point_forecast(frame(spark, "ladder_pages", rows)).collect()}
    assert found == {"up": (190, 280), "still": (50, 50), "once": (7, 7)}
