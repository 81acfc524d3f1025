"""Reports over the flagship conversations and the links they contain.

Each function takes ``(spark, data_dir)`` and reads ``raw_comments``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadweave.functions.links import ascii_lower
from threadweave.operators import replies as R
from threadweave.operators.numbering import numbered
from threadweave.plans.conversations import Conversations
from threadweave.session import checkpoint
from threadweave.sources.comments import latest_by
from threadweave.sources.tables import raw_comments, raw_posts

DELETED = "[deleted]"


def _conv(spark: SparkSession, data_dir: str, profile: str = "default") -> Conversations:
    return Conversations.profile(raw_comments(spark, data_dir), profile)


def _mentions(df: DataFrame) -> DataFrame:
    return df.where(F.col("match") != "")


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    salts: int = 16, salt_by: str | None = None) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order``, with a ``rank`` column.

    A first window over (group, salt) keeps each salt's top k, so the final
    window per group sees at most ``salts * k`` rows however large the group.
    """
    salt_col = F.abs(F.hash(F.col(salt_by or group), *[F.col(c) for c in df.columns if c != group])) % salts
    salted = df.withColumn("_salt", salt_col)
    pre = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
           .where(F.col("_r") <= k).drop("_r", "_salt"))
    return (pre.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("rank") <= k))


def community_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-to-target matrix of linking comments, conversations and authors."""
    return flows(_conv(spark, data_dir).linked)


def flows(linked: DataFrame) -> DataFrame:
    return (_mentions(linked).groupBy(F.col("subreddit").alias("source"), F.col("match").alias("target"))
            .agg(F.count(F.lit(1)).alias("n_mentions"),
                 F.countDistinct("component").alias("n_conversations"),
                 F.countDistinct("author").alias("n_authors")))


def top_sources_per_target(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each linked community, the k communities sending it the most links."""
    f = flows(_conv(spark, data_dir).linked)
    ranked = top_k_per_group(f, "target", [F.col("n_mentions").desc(), F.col("source").asc()], k)
    return ranked.select("target", F.col("rank").cast("int").alias("rank"), "source", "n_mentions",
                         "n_conversations")


def target_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked communities ranked by the number of conversations leading to them."""
    g = _conv(spark, data_dir).groups
    per = g.groupBy("match_group").agg(
        F.countDistinct("component").alias("n_conversations"),
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("match") == F.col("match_group"), True)).alias("n_mentions"),
        F.countDistinct("subreddit").alias("n_sources"))
    order = [F.col("n_conversations").desc(), F.col("n_comments").desc(), F.col("match_group").asc()]
    return numbered(per, order).withColumn("rank", (F.col("number") + 1).cast("int")).drop("number")


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each community links to itself rather than elsewhere."""
    m = _mentions(_conv(spark, data_dir).clean)
    return (m.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("match") == F.col("subreddit"), True)).alias("n_self_links"))
        .withColumn("self_share", F.col("n_self_links").cast("double") / F.col("n_links")))


def multi_target_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations leading to more than one community."""
    linked = _conv(spark, data_dir).linked
    target = F.when(F.col("match") != "", F.col("match"))
    return (linked.groupBy("component").agg(
        F.countDistinct(target).alias("n_targets"),
        F.sort_array(F.collect_set(target)).alias("targets"),
        F.count(F.lit(1)).alias("n_comments"))
        .where(F.col("n_targets") >= 2))


def conversation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and mix of each linked conversation."""
    conv = _conv(spark, data_dir)
    rows = conv.linked.join(conv.trimmed.select("id", "root_id"), on="id").join(
        conv.walk.tops.select("id", F.col("steps").alias("depth")), on="id")
    target = F.when(F.col("match") != "", F.col("match"))
    per = rows.groupBy("component", "root_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.max("depth").cast("int").alias("depth"),
        F.countDistinct("author").alias("n_authors"),
        F.count(target).alias("n_mentions"),
        F.countDistinct(target).alias("n_targets"),
        F.countDistinct("subreddit").alias("n_sources"))
    roots = conv.linked.select(F.col("id").alias("root_id"), "post_id")
    return per.join(roots, on="root_id").select(
        "component", "root_id", "post_id", "n_comments", "depth", "n_authors", "n_mentions", "n_targets",
        "n_sources")


def _path_starts(conv: Conversations) -> DataFrame:
    starts = R.valid_starts(conv.walk, conv.clean, conv.min_edges, conv.max_edges)
    return starts.join(conv.clean.select("id", F.col("match").alias("target")), on="id")


def mention_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far below the top of a thread the links to each community sit."""
    s = _path_starts(_conv(spark, data_dir))
    return (s.groupBy("target", F.col("n_edges").cast("int").alias("n_edges"))
            .agg(F.count(F.lit(1)).alias("n_paths")))


def approx_path_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of link depth per community."""
    s = _path_starts(_conv(spark, data_dir))
    return s.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.max("n_edges").cast("int").alias("max_edges"),
        F.percentile_approx("n_edges", 0.5, 10000).cast("int").alias("p50"),
        F.percentile_approx("n_edges", 0.9, 10000).cast("int").alias("p90"))


def post_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each thread: size, top-level count, depth, broken walks, links."""
    conv = _conv(spark, data_dir)
    rows = conv.clean.select("id", "post_id", "match").join(R.comment_depths(conv.walk), on="id")
    return rows.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("depth") == 0, True)).alias("n_top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(F.col("depth").isNull(), True)).alias("n_unrooted"),
        F.count(F.when(F.col("match") != "", True)).alias("n_mentions"))


def author_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose links send conversations to several communities."""
    m = _mentions(_conv(spark, data_dir).linked).where(
        F.col("author").isNotNull() & (F.col("author") != DELETED))
    return (m.groupBy("author").agg(
        F.countDistinct("match").alias("n_targets"),
        F.sort_array(F.collect_set("match")).alias("targets"),
        F.count(F.lit(1)).alias("n_mentions"))
        .where(F.col("n_targets") >= 2))


def mention_authors_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact reach of each linked community: linking comments and authors."""
    m = _mentions(_conv(spark, data_dir).clean)
    return m.groupBy(F.col("match").alias("target")).agg(
        F.count(F.lit(1)).alias("n_mentions"), F.countDistinct("author").alias("n_authors"))


def approx_target_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors linking to each community (HyperLogLog++)."""
    m = _mentions(_conv(spark, data_dir).clean)
    return m.groupBy(F.col("match").alias("target")).agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.approx_count_distinct("author", 0.01).cast("double").alias("approx_authors"))


def approx_top_targets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most linked communities with their counts, in one aggregation.

    Counts are partial sums per input partition merged in one shuffle of one
    row per target and partition, then the k largest are taken with a
    distributed top-k; the counts are exact, so within any error bound.
    """
    m = _mentions(_conv(spark, data_dir).clean)
    counts = m.groupBy(F.col("match").alias("target")).agg(F.count(F.lit(1)).alias("est_mentions"))
    return counts.orderBy(F.col("est_mentions").desc(), F.col("target").asc()).limit(k)


def target_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that differ only by letter case."""
    m = _mentions(_conv(spark, data_dir).clean)
    return (m.groupBy(ascii_lower("match").alias("folded")).agg(
        F.sort_array(F.collect_set("match")).alias("variants"), F.count(F.lit(1)).alias("n_mentions"))
        .where(F.size("variants") >= 2))


def posts_of_exchanges(groups: DataFrame, posts: DataFrame) -> DataFrame:
    """The posts under which the conversations of each group took place.

    ``posts`` may hold several records of a post, of which the newest counts; a post without
    a record keeps its row, with ``found`` false. Texts stay as they are.
    """
    per = groups.groupBy("match_group", "post_id").agg(
        F.countDistinct("component").alias("n_conversations"),
        F.count(F.when(F.col("match") == F.col("match_group"), True)).alias("n_mentions"))
    wanted = posts.join(per.select(F.expr("regexp_replace(post_id, '^t3_', '')").alias("id")).distinct(), "id", "left_semi")
    newest = latest_by(wanted, "id", ["retrieved_on"], columns=["title", "author", "subreddit"]).select(
        F.concat(F.lit("t3_"), "id").alias("post_id"), F.lit(True).alias("found"), "title", F.col("author").alias("post_author"),
        F.col("subreddit").alias("post_subreddit"))
    return per.join(newest, "post_id", "left").select(
        "match_group", "post_id", "n_conversations", "n_mentions", F.coalesce("found", F.lit(False)).alias("found"),
        "title", "post_author", "post_subreddit")


def exchange_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and author of every post whose discussion leads to a community."""
    return posts_of_exchanges(checkpoint(_conv(spark, data_dir).groups.select(
        "match_group", "post_id", "component", "match")), raw_posts(spark, data_dir))
