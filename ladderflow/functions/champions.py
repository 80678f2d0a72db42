"""Champion name grouping and win-rate arithmetic.

Champion names are grouped so that case and accents do not matter: two
spellings are one champion when they are equal after Unicode NFKD
decomposition, dropping combining marks, and case folding. White space and all
other characters still count. Spark has no Unicode normalisation built in, so the
fold runs in a vectorised pandas UDF, but only over distinct spellings: either
over rows already aggregated per spelling, or as a small spelling -> key map
that is joined back to row-level data. The per-row work stays in the JVM.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "_champion_key"


def fold_name(name: str) -> str:
    """Case- and accent-insensitive form of a champion name."""
    decomposed = unicodedata.normalize("NFKD", name)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _make_fold_udf():
    """The fold as a pandas UDF whose code travels with the task.

    The function is local, so it is serialised by value: executors need only
    the standard library and pandas, not this package. It repeats `fold_name`
    for that reason; `test_fold_name` and the SQL comparisons cover both.
    """

    def fold_names(names: pd.Series) -> pd.Series:
        def fold(name: str) -> str:
            decomposed = unicodedata.normalize("NFKD", name)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()

        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_names, T.StringType())


_fold_names = _make_fold_udf()


def champion_key_map(df: DataFrame, name_col: str = "championName") -> DataFrame:
    """Map each distinct non-null spelling in `df[name_col]` to its fold key."""
    spellings = df.select(F.col(name_col).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    return spellings.select("_spelling", _fold_names("_spelling").alias(KEY))


def with_champion_key(df: DataFrame, name_col: str = "championName", key_col: str = KEY) -> DataFrame:
    """Add the fold key of `name_col` as `key_col`; null names get a null key.

    The map has one row per distinct spelling, so adaptive execution broadcasts
    it when it is small, and shuffles otherwise, without any fixed size guess.
    """
    mapping = champion_key_map(df, name_col).withColumnRenamed(KEY, key_col)
    return df.join(mapping, df[name_col] == mapping["_spelling"], "left").drop("_spelling")


def fold_column(name: str | Column) -> Column:
    """The fold key of a name column (vectorised; use on distinct or pre-aggregated rows)."""
    return _fold_names(F.col(name) if isinstance(name, str) else name)


def label_groups(keyed: DataFrame, name_col: str = "championName", key_col: str = KEY) -> DataFrame:
    """(key, label): each group's smallest spelling in code-point order."""
    return keyed.groupBy(key_col).agg(F.min(name_col).alias("_label"))


def regroup_champions(
    partial: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    name_col: str = "championName",
    merges: Sequence[Column] = (),
) -> DataFrame:
    """Merge rows that were grouped by exact spelling into case/accent groups.

    `partial` has one row per (keys, spelling) with additive measures `sums`
    (and optionally mergeable sketches, combined by `merges`). It is already far
    smaller than the rows it summarises, so the fold is applied to it directly.
    A group is labelled by its smallest spelling over all of `partial`, so a
    champion keeps one label across every other key; null names stay one group
    with a null label.
    """
    keyed = partial.withColumn(KEY, fold_column(name_col))
    grouped = keyed.groupBy(*keys, KEY).agg(
        F.min(name_col).alias("_label"), *[F.sum(c).alias(c) for c in sums], *merges
    )
    if keys:
        # The label is the smallest spelling over every key, taken over the
        # grouped rows themselves, so the input is read once.
        grouped = grouped.withColumn("_label", F.min("_label").over(Window.partitionBy(KEY)))
    return grouped.withColumnRenamed("_label", name_col).drop(KEY)


def win_rate_percent(wins: str | Column, plays: str | Column) -> Column:
    """wins * 100 / plays rounded half up to 4 decimals, null when plays is 0.

    Both sides are exact decimals, so the quotient keeps 19 decimal places and
    the final cast rounds exactly once.
    """
    w = F.col(wins) if isinstance(wins, str) else wins
    p = F.col(plays) if isinstance(plays, str) else plays
    quotient = F.try_divide((w * 100).cast("decimal(18,0)"), p.cast("decimal(18,0)"))
    return quotient.cast("decimal(7,4)")


def percent_label(rate: str | Column) -> Column:
    """A 0-100 decimal rate as text with two decimals and '%', rounded half up."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.concat(r.cast("decimal(5,2)").cast("string"), F.lit("%"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
