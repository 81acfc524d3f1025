"""Ordered text aggregation that does not gather a whole group in one sort.

A keyed document (all rows of a group as JSON lines, or a group's DOT text)
is one value per key, and one key may hold a large share of all rows. The
rows are first concatenated in chunks keyed by a prefix of the order key; a
prefix preserves order (if two prefixes differ, so do the keys, the same
way), so the chunks are sorted and joined in parallel and the final step only
joins a few pre-built strings per key in chunk order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_PREFIX = 3


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def ordered_concat(df: DataFrame, keys: Sequence[str], order: str, text: str, sep: str,
                   out: str = "document", prefix: int = CHUNK_PREFIX) -> DataFrame:
    """One row per ``keys``: ``text`` values joined by ``sep`` in ``order`` order.

    ``order`` must be a string column; ties keep an arbitrary order.
    """
    keys = list(keys)
    s = _sql_string(sep)
    chunked = df.select(*keys, F.col(order).alias("_o"), F.col(text).alias("_t"),
                        F.substring(F.col(order), 1, prefix).alias("_chunk"))
    parts = chunked.groupBy(*keys, "_chunk").agg(
        F.expr(f"listagg(_t, {s}) WITHIN GROUP (ORDER BY _o)").alias("_part"))
    return parts.groupBy(*keys).agg(
        F.expr(f"listagg(_part, {s}) WITHIN GROUP (ORDER BY _chunk)").alias(out))
