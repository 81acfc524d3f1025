"""Serving-side results of the flagship groups: chains, clusters, pictures.

Each function takes ``(spark, data_dir)``, runs the flagship grouping over the
folder's ``raw_comments`` and derives one table of the group pictures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.labels import comment_label
from threadweave.operators import export as X
from threadweave.plans.conversations import Conversations
from threadweave.sources.comments import latest_clean
from threadweave.sources.tables import raw_comments


def _conv(spark: SparkSession, data_dir: str) -> Conversations:
    return Conversations.profile(raw_comments(spark, data_dir), "default")


def mention_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchanges leading up to each link to a group's community, leaf first."""
    return _conv(spark, data_dir).chains


def source_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who arrives where from where: chain comments by source community."""
    return X.source_clusters(_conv(spark, data_dir).chains)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of each group's comment graph, parent to child, with chain counts."""
    return X.graph_edges(_conv(spark, data_dir).chains)


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of each group's comment graph: chain comments and the anchor."""
    conv = _conv(spark, data_dir)
    return X.graph_nodes(conv.groups, conv.chains, conv.groups)


def graph_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One DOT text per group, all groups in one job."""
    conv = _conv(spark, data_dir)
    nodes = X.graph_nodes(conv.groups, conv.chains, conv.groups)
    return X.graph_documents(nodes, X.graph_edges(conv.chains))


def comment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every comment: author, score and wrapped body."""
    clean = latest_clean(raw_comments(spark, data_dir))
    return clean.select("id", "author", "score", comment_label("author", "score", "body").alias("label"))


def exchange_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of each chain from its top comment down to the link."""
    conv = _conv(spark, data_dir)
    return transcripts(conv.chains, conv.groups)


def transcripts(chains: DataFrame, groups: DataFrame) -> DataFrame:
    """(match_group, start_id, n_comments, authors, transcript) per chain.

    Authors and bodies run from the chain's top comment down to the link;
    bodies are joined by a line of three dashes, NULL as ''.
    """
    rows = chains.join(groups.select("match_group", "id", "author", "body"), on=["match_group", "id"])
    return rows.groupBy("match_group", "start_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.transform(F.sort_array(F.collect_list(F.struct(-F.col("hop"), F.col("author")))),
                    lambda x: x.getField("author")).alias("authors"),
        F.expr("listagg(coalesce(body, ''), '\\n---\\n') WITHIN GROUP (ORDER BY hop DESC)").alias("transcript"))
