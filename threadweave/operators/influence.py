"""Influence in a weighted graph: where a walker ends up who keeps following links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.session import checkpoint

#: The walker follows a link with this chance, else starts anew anywhere.
DAMPING = 0.85
#: Steps that are computed in one job.
STEPS = 4


def influence(links: DataFrame, nodes: DataFrame, precision: float = 1e-7) -> DataFrame:
    """(node, score): the share of time a walker spends at each node. Scores sum to 1.

    ``links`` has source, target and weight, once for each pair; ``nodes`` has every node once.
    A walker at a node without links starts anew anywhere. Starting anew is the same for
    all nodes, so it suffices to follow the first starts until nobody is left
    walking, and to scale the visits to 1. What is left then can't change a score by more
    than ``precision`` of it.
    """
    n = nodes.count()
    if not n:
        return nodes.select(F.col(nodes.columns[0]).alias("node"), F.lit(0.0).alias("score"))
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    chances = checkpoint(links.join(out, "source").select(
        "source", "target", (F.col("weight") * DAMPING / F.col("out")).alias("chance")))
    here = nodes.select(F.col(nodes.columns[0]).alias("node"), F.lit(1.0).alias("visits"))
    visits = [here]
    while True:
        steps = []
        for _ in range(STEPS):
            here = (here.join(chances, here["node"] == chances["source"]).groupBy(F.col("target").alias("node"))
                    .agg(F.sum(F.col("visits") * F.col("chance")).alias("visits")))
            steps.append(here.withColumn("step", F.lit(len(steps))))
        done = steps[0]
        for step in steps[1:]:
            done = done.unionByName(step)
        done = checkpoint(done)
        visits.append(done.drop("step"))
        here = done.where(F.col("step") == STEPS - 1).drop("step")
        # Each node has at least one visit, its start, and those still to come are a geometric series.
        left = here.agg(F.sum("visits")).first()[0] or 0.0
        if left * DAMPING / (1 - DAMPING) <= precision:
            break
    total = visits[0]
    for more in visits[1:]:
        total = total.unionByName(more)
    total = checkpoint(total.groupBy("node").agg(F.sum("visits").alias("visits")))
    everything = total.agg(F.sum("visits")).first()[0]
    return total.select("node", (F.col("visits") / everything).alias("score"))
