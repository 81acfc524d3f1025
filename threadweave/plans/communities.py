"""Reports on communities: how influential they are, and whether links move people.

Each function takes ``(spark, data_dir)`` and reads ``raw_comments``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.links import ascii_lower
from threadweave.operators.influence import influence
from threadweave.plans.conversations import Conversations
from threadweave.plans.reports import DELETED, flows
from threadweave.session import checkpoint
from threadweave.sources.comments import clean_comments, latest_by
from threadweave.sources.tables import raw_comments


def rank_communities(links: DataFrame) -> DataFrame:
    """(community, score, n_in, n_out) from links between communities: source, target, n_mentions.

    Letter case (ASCII) makes no difference. A community's links to itself don't count, but
    it is ranked. n_in and n_out are the numbers of other communities on either side.
    """
    folded = checkpoint(links.groupBy(ascii_lower("source").alias("source"), ascii_lower("target").alias("target"))
                        .agg(F.sum("n_mentions").alias("weight")))
    nodes = folded.select("source").union(folded.select("target")).distinct()
    others = folded.where("source <> target")
    n_in = others.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("n_in"))
    n_out = others.groupBy(F.col("source").alias("node")).agg(F.count("*").alias("n_out"))
    return (influence(others, nodes).join(n_in, "node", "left").join(n_out, "node", "left").na.fill(0, ["n_in", "n_out"])
            .select(F.col("node").alias("community"), "score", "n_in", "n_out"))


def community_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities by influence: where readers end up who keep following links."""
    return rank_communities(flows(Conversations.profile(raw_comments(spark, data_dir)).linked))


def unix_seconds(text: Column | str) -> Column:
    """Integer Unix seconds in ``text``; NULL for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def followers(raw: DataFrame, chains: DataFrame) -> DataFrame:
    """(source, target, n_exposed, n_known, n_arrived): who came to a community after a link to it.

    Everyone who took part in an exchange of ``chains`` is exposed to its target when its link
    was posted, from the community where that was; the earliest time counts. Some of them had
    commented in the target by then (known), others did so later for the first time (arrived).
    """
    comments = checkpoint(latest_by(
        clean_comments(raw.where(F.col("id").isNotNull()), keep=["retrieved_on", "created_utc"]), "id", ["retrieved_on"],
        columns=["author", "subreddit", "created_utc"]).select(
        "id", F.when(F.col("author") != DELETED, F.col("author")).alias("author"),
        ascii_lower("subreddit").alias("community"), unix_seconds("created_utc").alias("time")))
    starts = comments.where("time IS NOT NULL").select(
        F.col("id").alias("start_id"), F.col("community").alias("source"), F.col("time").alias("at"))
    people = comments.where("author IS NOT NULL")
    exposed = (chains.select("start_id", "id", ascii_lower("match_group").alias("target")).join(starts, "start_id")
               .where("source <> target").join(people.select("id", "author"), "id")
               .groupBy("source", "target", "author").agg(F.min("at").alias("at")))
    first = (people.where("time IS NOT NULL").groupBy("author", F.col("community").alias("target"))
             .agg(F.min("time").alias("first")))
    return (exposed.join(first, ["author", "target"], "left").groupBy("source", "target")
            .agg(F.count("*").alias("n_exposed"), F.count(F.when(F.col("first") <= F.col("at"), 1)).alias("n_known"),
                 F.count(F.when(F.col("first") > F.col("at"), 1)).alias("n_arrived")))


def link_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether people who met a link to another community later commented there for the first time."""
    raw = raw_comments(spark, data_dir)
    return followers(raw, Conversations.profile(raw).chains)
