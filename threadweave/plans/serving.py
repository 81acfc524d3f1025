"""Keyed-store results: documents, publishing, loading, catalog, chains.

Each function takes ``(spark, data_dir)``; store results read the folder's
``group_store`` table, publishing results also its ``raw_comments``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.labels import comment_label
from threadweave.operators import export as X
from threadweave.operators.chains import mention_chains
from threadweave.plans.conversations import Conversations
from threadweave.session import scratch_path
from threadweave.sources import store as S
from threadweave.sources.comments import latest_by
from threadweave.sources.tables import group_store, raw_comments


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Conversations.profile(raw_comments(spark, data_dir), "default").groups


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagship group as one keyed document of JSON lines."""
    return S.group_documents(_groups(spark, data_dir))


def publish_groups(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Publish the flagship groups into a copy of the folder's store; return the store.

    The copy is written as a bucketed keyed table at ``store_path`` (a new
    folder under the shared checkpoint folder by default), then upserted.
    """
    path = store_path or scratch_path(spark, "store")
    S.publish_groups(group_store(spark, data_dir), path)
    S.publish_groups(S.group_documents(_groups(spark, data_dir)), path)
    return S.read_store(spark, path).select("match_group", "document")


def load_groups(spark: SparkSession, data_dir: str, keys: Iterable[str] | None = None) -> DataFrame:
    """Stored groups read back into rows; all keys unless ``keys`` is given."""
    return S.load_groups(group_store(spark, data_dir), keys)


def group_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 stored keys in code-point order, numbered from 0."""
    return S.group_catalog(group_store(spark, data_dir))


def catalog_search(spark: SparkSession, data_dir: str, contains: str = "ka") -> DataFrame:
    """Stored keys containing ``contains`` (ASCII case ignored), numbered."""
    return S.group_catalog(group_store(spark, data_dir), contains=contains)


def stored_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and spread of every stored group."""
    rows = S.load_groups(group_store(spark, data_dir))
    return rows.groupBy("match_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_comments"),
        F.countDistinct("component").alias("n_components"),
        F.count(F.when(F.col("match") == F.col("match_group"), True)).alias("n_mentions"),
        F.countDistinct("subreddit").alias("n_sources"),
        F.max("count").alias("max_count"))


def store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys a publish of the flagship groups would add, keep, change or leave."""
    return S.store_diff(group_store(spark, data_dir), S.group_documents(_groups(spark, data_dir)))


def stored_rows(store: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """One row per (key, id): the first object of that id in document order."""
    rows = S.load_groups(store, keys, with_position=True)
    return latest_by(rows, ["match_group", "id"], [-F.col("pos")])


def stored_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention chains of every stored group."""
    return mention_chains(stored_rows(group_store(spark, data_dir)))


def stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored group's chain comments bucketed by source community."""
    return X.source_clusters(stored_chains(spark, data_dir))


def render_groups(store: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """DOT text for stored groups: load, find chains, cluster, draw.

    ``keys`` limits the work to those groups (one key for one picture); all
    stored groups are drawn in one job otherwise.
    """
    rows = stored_rows(store, keys)
    chains = mention_chains(rows)
    nodes = X.graph_nodes(rows, chains, rows)
    return X.graph_documents(nodes, X.graph_edges(chains))


def render_group_graph(spark: SparkSession, data_dir: str, keys: Iterable[str] | None = None) -> DataFrame:
    """The comment graph of stored groups as DOT text, one row per key."""
    return render_groups(group_store(spark, data_dir), keys)


def stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of stored comments, score shown as stored."""
    rows = stored_rows(group_store(spark, data_dir))
    return rows.select("match_group", "id", comment_label("author", "score", "body").alias("label"))
