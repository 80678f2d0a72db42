"""Long chains of players, ladder pages with repeated keys, and ordered exports in UTC."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ladderflow.operators.ladder import parsed_entries
from ladderflow.plans import reports
from tests.conftest import data_dir


def test_a_repeated_key_keeps_the_page(spark):
    body = '{"entries": [{"puuid": "a", "puuid": "b"}, {"puuid": "c"}]}'
    assert len(spark.createDataFrame([(body,)], "body string").select(parsed_entries(F.col("body"))).first()[0]) == 2


def test_players_export_is_ordered_and_in_utc(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        out = os.path.join(scratch, "players")
        ranks = [row.leaderboardRank for row in reports.players_export(spark, data_dir("sf0.001"), out).collect()]
        texts = [row.last_updated for row in spark.read.json(out).select(F.col("last_updated").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ranks == sorted(ranks, key=lambda rank: (rank is not None, rank))
    assert all(text.endswith("Z") for text in texts if text)
