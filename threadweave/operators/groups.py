"""Operators over labelled conversations: singletons, mentions, target join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_singletons(df: DataFrame, col: str = "component") -> DataFrame:
    """Keep rows whose ``col`` value is shared by another row; add ``count``.

    The per-key counts are a partial (map-side) aggregate joined back, so a
    key holding a large share of all rows is never gathered in one task.
    NULL keys never count as shared.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))
    return df.join(counts, on=col, how="inner")


def keep_mentioning(df: DataFrame, component: str = "component", match: str = "match") -> DataFrame:
    """Keep every row of components holding at least one mention, once."""
    hits = df.where(F.col(match) != "").select(component).distinct()
    return df.join(hits, on=component, how="left_semi")


def group_by_target(df: DataFrame, component: str = "component", match: str = "match") -> DataFrame:
    """The target join: each component repeated once per distinct target.

    Distinct (component, target) pairs are joined back to all rows of the
    component, so a component linking to k targets appears k times, repeated
    links to one target do not multiply it and linkless components vanish.
    Columns: component, match_group, then the input columns.
    """
    pairs = (df.where(F.col(match) != "")
             .select(component, F.col(match).alias("match_group")).distinct())
    rest = [c for c in df.columns if c != component]
    return pairs.join(df, on=component, how="inner").select(component, "match_group", *rest)
