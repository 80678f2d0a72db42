"""Predicting which team wins from the ten champions picked.

Each example is a current document with exactly ten participants, five on team
100 and five on team 200, all with a champion name, and a known result for
team 100. A team's champions become tokens `blue:<group>` and `red:<group>`
(case/accent groups), counted into a sparse vector by `CountVectorizer`, and a
logistic regression learns P(team 100 wins). Everything runs in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.champions import KEY, with_champion_key
from ladderflow.operators.documents import current_documents, explode_participants
from ladderflow.session import checkpoint_root


def draft_examples(docs: DataFrame) -> DataFrame:
    """(match_ref, gameId, tokens, label) for every usable current document."""
    current = current_documents(docs, ("gameId",), ("championName", "teamId", "win"))
    parts = F.col("participants")
    usable = current.where(
        (F.size(parts) == 10)
        & (F.size(F.filter(parts, lambda p: p["teamId"] == 100)) == 5)
        & (F.size(F.filter(parts, lambda p: p["teamId"] == 200)) == 5)
        & F.forall(parts, lambda p: p["championName"].isNotNull())
    )
    blue_result = F.get(F.filter(parts, lambda p: (p["teamId"] == 100) & p["win"].isNotNull()), 0)["win"]
    labelled = usable.withColumn("_blue_win", blue_result).where(F.col("_blue_win").isNotNull())
    rows = explode_participants(labelled, keep=["gameId", "_blue_win"])
    keyed = with_champion_key(rows)
    tokens = keyed.groupBy("match_ref", "gameId", "_blue_win").agg(
        F.collect_list(F.concat(F.when(F.col("teamId") == 100, "blue:").otherwise("red:"), F.col(KEY))).alias("tokens")
    )
    return tokens.select("match_ref", "gameId", "tokens", F.col("_blue_win").cast("double").alias("label"))


def draft_win_model(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Train on examples with gameId % 5 != 0 and score the rest: (match_ref, p_blue_win)."""
    checkpoint_root(docs.sparkSession)
    # Read again in every pass of the fit, and for scoring.
    examples = draft_examples(docs).checkpoint()
    train = examples.where(F.col("gameId") % 5 != 0)
    held_out = examples.where(F.col("gameId") % 5 == 0)
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(held_out)
    return scored.select("match_ref", vector_to_array("probability")[1].alias("p_blue_win"))
