"""The command-line runner finds every job and writes a result folder."""

from __future__ import annotations

import os

from ladderflow.__main__ import main
from tests.conftest import data_dir


def test_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "stats")
    main(["champion_stats", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
