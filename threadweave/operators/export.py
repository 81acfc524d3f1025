"""Graph export as tables: clusters, edges, nodes and DOT text per group.

One picture per group shows the target community as an anchor node, and
every chain comment as a box inside a shaded cluster of the community it was
written in, with edges drawn parent to child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.functions.labels import LABEL_WIDTH, comment_label
from threadweave.operators.concat import ordered_concat

# Id of the anchor node that stands for the linked community in each picture.
ANCHOR_ID = "subreddit_name"


def source_clusters(chains: DataFrame) -> DataFrame:
    """Each group's chain comments bucketed by the community they were written in.

    (match_group, subreddit, cluster_label, comment_ids, n_comments, n_chains);
    ids are distinct and ascending, NULL subreddit is its own bucket. One
    aggregate with map-side partial sets, so NULL buckets are never lost to a
    join.
    """
    return (chains.groupBy("match_group", "subreddit")
            .agg(F.sort_array(F.collect_set("id")).alias("comment_ids"),
                 F.countDistinct("start_id").alias("n_chains"))
            .select("match_group", "subreddit", F.concat(F.lit("/r/"), F.col("subreddit")).alias("cluster_label"),
                    "comment_ids", F.size("comment_ids").cast("long").alias("n_comments"), "n_chains"))


def graph_edges(chains: DataFrame) -> DataFrame:
    """(match_group, subreddit, src, dst, n_chains), drawn parent to child.

    One row per distinct edge; the edge from a post or absent parent into the
    top of a chain is included; n_chains counts the chains holding the child.
    """
    return (chains.groupBy("match_group", "subreddit", F.col("parent_id").alias("src"), F.col("id").alias("dst"))
            .agg(F.countDistinct("start_id").alias("n_chains")))


def graph_nodes(groups: DataFrame, chains: DataFrame, comments: DataFrame,
                width: int = LABEL_WIDTH) -> DataFrame:
    """(match_group, id, shape, label): a box per chain comment, one anchor per group.

    ``comments`` supplies author, score and body by (match_group, id); every
    match_group of ``groups`` gets an anchor, chains or not.
    """
    boxes = (chains.select("match_group", "id").distinct()
             .join(comments.select("match_group", "id", "author", "score", "body"), on=["match_group", "id"])
             .select("match_group", "id", F.lit("box").alias("shape"),
                     comment_label("author", "score", "body", width).alias("label")))
    anchors = groups.select("match_group").distinct().select(
        "match_group", F.lit(ANCHOR_ID).alias("id"), F.lit("doublecircle").alias("shape"),
        F.col("match_group").alias("label"))
    return boxes.unionByName(anchors)


def _quote(c) -> F.Column:
    escaped = F.regexp_replace(F.regexp_replace(c, "\\\\", "\\\\\\\\"), "\"", "\\\\\"")
    return F.concat(F.lit("\""), escaped, F.lit("\""))


def graph_documents(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One DOT text per group: (match_group, document).

    Title at font size 50, one filled light-grey ``cluster_<community>``
    subgraph of edges per source community, then the anchor and the boxes.
    All groups are rendered in one job; ids and labels are quoted.
    """
    edge_lines = edges.select("match_group", F.coalesce("subreddit", F.lit("")).alias("subreddit"),
                              F.concat(F.col("dst"), F.lit(" "), F.col("src")).alias("_o"),
                              F.concat(F.lit("\t\t"), _quote(F.col("src")), F.lit(" -> "),
                                       _quote(F.col("dst"))).alias("_line"))
    clusters = ordered_concat(edge_lines, ["match_group", "subreddit"], "_o", "_line", "\n", out="_edges")
    cluster_text = clusters.select(
        "match_group", F.col("subreddit").alias("_o"),
        F.concat(F.lit("\tsubgraph "), _quote(F.concat(F.lit("cluster_"), F.col("subreddit"))), F.lit(" {\n"),
                 F.lit("\t\tstyle=filled\n\t\tcolor=lightgrey\n\t\tlabel="),
                 _quote(F.concat(F.lit("/r/"), F.col("subreddit"))), F.lit("\n"),
                 F.col("_edges"), F.lit("\n\t}")).alias("_line"))
    node_lines = nodes.select(
        "match_group",
        F.concat(F.when(F.col("id") == ANCHOR_ID, F.lit("0")).otherwise(F.lit("1")), F.col("id")).alias("_o"),
        F.concat(F.lit("\t"), _quote(F.col("id")), F.lit(" [label="), _quote(F.col("label")),
                 F.lit(" shape="), F.col("shape"), F.lit("]")).alias("_line"))
    body_clusters = ordered_concat(cluster_text, ["match_group"], "_o", "_line", "\n", out="_clusters")
    body_nodes = ordered_concat(node_lines, ["match_group"], "_o", "_line", "\n", out="_nodes")
    return (body_nodes.join(body_clusters, on="match_group", how="left")
            .select("match_group", F.concat(
                F.lit("digraph "), _quote(F.col("match_group")), F.lit(" {\n\tlabel="),
                _quote(F.concat(F.lit("Comment graph for /r/"), F.col("match_group"))),
                F.lit("\n\tfontsize=50\n"),
                F.when(F.col("_clusters").isNotNull(), F.concat(F.col("_clusters"), F.lit("\n"))).otherwise(F.lit("")),
                F.col("_nodes"), F.lit("\n}\n")).alias("document")))
