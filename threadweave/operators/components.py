"""General graphs: vertex and edge tables, connected components.

Reply graphs give each comment one parent and are labelled faster by
:func:`threadweave.operators.replies.reply_components`; these operators take
any graph. Components use the alternating large-star and small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouped minimum and a join, the edge set shrinks to one star
per component, and the number of rounds grows with the log of the vertex
count, not the diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.session import checkpoint


def to_graph(df: DataFrame, id: str = "id", src: str = "id", dst: str = "parent_id"
             ) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges): every row as a vertex keyed ``id``, one (src, dst) edge per row.

    Nothing is deduplicated and edges to absent vertices stay.
    """
    vertices = df.withColumnRenamed(id, "id") if id != "id" else df
    edges = df.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return vertices, edges


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("mv"))
    return (both.join(lowest, on="u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "mv").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = down.groupBy("u").agg(F.min("v").alias("mv"))
    joined = down.join(lowest, on="u").select("u", "v", F.least("u", "mv").alias("m"))
    out = (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(joined.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(e: DataFrame) -> tuple[int, int]:
    """Number of edges and a sum of their hashes, to tell whether a round changed the edge set."""
    row = e.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")).first()
    return row["n"], int(row["sum"] or 0)


def connected_components(vertices: DataFrame, edges: DataFrame, id: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertices`` with ``component``: the smallest vertex id of its connected set.

    Edge direction is ignored, edges touching an absent vertex are dropped and
    an isolated vertex is its own component. Each round is checkpointed.
    """
    ids = vertices.select(F.col(id).alias("u")).distinct()
    e = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
         .join(ids, on="u", how="left_semi")
         .join(ids.withColumnRenamed("u", "v"), on="v", how="left_semi")
         .where(F.col("u") != F.col("v"))
         .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    e, before = checkpoint(e), None
    while (now := _fingerprint(e)) != before and now[0]:
        e, before = checkpoint(_small_star(_large_star(e))), now
    # After convergence every non-minimal vertex has one edge, to its minimum.
    label = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("component"))
    label = label.groupBy("u").agg(F.min("component").alias("component"))
    return (vertices.join(label.withColumnRenamed("u", id), on=id, how="left")
            .withColumn("component", F.coalesce(F.col("component"), F.col(id))))
