"""Recommend champions that players haven't played yet, from what all players play.

The model is a linear one between champions (an "embarrassingly shallow
autoencoder"): a matrix of weights, from each champion played to each other one,
that best restores the players' champions from the rest of them. It follows in
closed form from how many players each pair of champions has in common, so the
data is read once, and what is gathered depends on the number of champions only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.champions import KEY, label_groups, with_champion_key
from ladderflow.session import checkpoint_root

#: Champions that can be recommended, the most played ones first. Far more than any game has.
MOST_CHAMPIONS = 1024
#: Matches with a number divisible by this are held out for testing.
HELD_OUT = 5
#: Strength of regularisation, as a share of the players. It keeps weights between rare champions small.
SHRINKAGE = 0.2


def profiles(stored: DataFrame) -> tuple[DataFrame, list[str]]:
    """The champions each player has played in training matches, as numbers, and the champions' names by number."""
    named = stored.where("championName is not null").select("puuid", "championName", (F.col("matchId") % HELD_OUT != 0).alias("training"))
    spelled = named.groupBy("puuid", "championName", "training").agg(F.count(F.lit(1)).alias("n"))
    keyed = with_champion_key(spelled)
    played = keyed.where("training").groupBy("puuid", KEY).agg(F.sum("n").alias("n"))
    known = played.groupBy(KEY).agg(F.sum("n").alias("n")).join(label_groups(keyed), KEY).orderBy(F.desc("n"), "_label").limit(MOST_CHAMPIONS).collect()
    numbers = stored.sparkSession.createDataFrame([(row[KEY], i) for i, row in enumerate(known)], f"{KEY} string, champion int")
    # At most MOST_CHAMPIONS rows are broadcast.
    found = played.join(F.broadcast(numbers), KEY, "left").groupBy("puuid").agg(F.collect_list("champion").alias("champions"))
    return found, [row._label for row in known]


def _matrix(champions: pa.Array, size: int) -> np.ndarray:
    """One row a player, with 1 for each champion played."""
    out = np.zeros((len(champions), size), np.float32)
    lengths = np.diff(champions.offsets.to_numpy())
    out[np.repeat(np.arange(len(champions)), lengths), champions.flatten().to_numpy()] = 1
    return out


def champion_weights(played: DataFrame, size: int) -> np.ndarray:
    """Weight of each champion played (row) for each other champion (column)."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros((size, size))
        for batch in batches:
            players = _matrix(batch.column("champions"), size)
            common += players.T @ players
        a, b = np.nonzero(common)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(common[a, b].astype(np.int64))], ["a", "b", "n"])

    common = np.zeros((size, size))
    for row in played.select("champions").mapInArrow(together, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        common[row.a, row.b] = row.n
    players = max(1.0, common.trace())
    inverse = np.linalg.inv(common + SHRINKAGE * players * np.eye(size))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights


def champion_recommendations(stored: DataFrame, top: int = 5) -> DataFrame:
    """The `top` best champions for each player that they haven't played in training matches.

    Spellings of a champion count as one, named by the smallest. Players who have
    played nearly all champions get fewer rows.
    """
    checkpoint_root(stored.sparkSession)
    played, names = profiles(stored)
    played = played.checkpoint()
    weights = champion_weights(played, len(names))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            players = _matrix(batch.column("champions"), len(names))
            scores = np.where(players > 0, -np.inf, players @ weights)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            row, place = np.nonzero(np.isfinite(np.take_along_axis(scores, order, axis=1)))
            champion = order[row, place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("puuid").take(pa.array(row)), pa.array(place + 1, pa.int32()), pa.array([names[i] for i in champion], pa.string()), pa.array(scores[row, champion])],
                ["puuid", "position", "championName", "score"],
            )

    return played.mapInArrow(best, "puuid string, position int, championName string, score double")
