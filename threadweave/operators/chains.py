"""Mention chains: the exchanges that lead up to each link, leaf first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.operators.walk import ParentWalk

CHAIN_COLUMNS = ["match_group", "start_id", "hop", "id", "parent_id", "subreddit"]


def mention_chains(rows: DataFrame, min_len: int = 2, key: str = "match_group") -> DataFrame:
    """Within each group, follow parents up from every link to the group's target.

    ``rows`` holds one row per (key, id) with ``parent_id``, ``match`` and
    ``subreddit``. A chain starts at each row whose match equals the key and
    follows parent_id while the parent is an id of the same group, stopping
    before an id already on the chain; it need not reach a top-level comment.
    Chains of at least ``min_len`` comments are kept, one row per comment per
    chain: (match_group, start_id, hop, id, parent_id, subreddit).

    All groups are walked together by one keyed pointer-doubling walk.
    """
    nodes = rows.select(key, "id", "parent_id")
    walk = ParentWalk(nodes, keys=[key], id="id", parent="parent_id")
    starts = (rows.where(F.col("match") == F.col(key)).select(key, "id")
              .join(walk.tops.select(key, "id", F.col("reach").alias("n")), on=[key, "id"])
              .where(F.col("n") >= min_len))
    listed = walk.expand(starts)
    return (listed.join(rows.select(key, "id", "parent_id", "subreddit"), on=[key, "id"])
            .select(F.col(key).alias("match_group"), "start_id", F.col("hop").cast("int").alias("hop"),
                    "id", "parent_id", "subreddit"))


def chains_from_paths(groups: DataFrame, walk: ParentWalk, min_len: int = 2) -> DataFrame:
    """Mention chains of the flagship groups, read off the reply walk.

    A flagship group holds whole trimmed conversations, so every ancestor of
    a row is in the same group and the chain from a start is its root path:
    the reply walk's jump tables list it without a second walk.
    """
    starts = (groups.where(F.col("match") == F.col("match_group")).select("match_group", "id")
              .join(walk.tops.select("id", F.col("reach").alias("n"), "status"), on="id")
              .where((F.col("status") == "root") & (F.col("n") >= min_len)))
    listed = walk.expand(starts.select("id", "n").distinct())
    starts_by_id = starts.select(F.col("id").alias("start_id"), "match_group")
    return (listed.join(starts_by_id, on="start_id")
            .join(groups.select("match_group", "id", "parent_id", "subreddit"), on=["match_group", "id"])
            .select("match_group", "start_id", F.col("hop").cast("int").alias("hop"), "id",
                    "parent_id", "subreddit"))
