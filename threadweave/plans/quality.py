"""Data-quality and landing reports over the comment records.

Each function takes ``(spark, data_dir)`` and reads ``raw_comments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.links import is_store_key, link_candidates
from threadweave.functions.months import archive_month, created_month, months_between_names
from threadweave.sources.comments import latest_by, latest_clean
from threadweave.session import scratch_path
from threadweave.sources.tables import raw_comments


def latest_comment_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One current row per comment, written as a table keyed by id and read back."""
    target = path or scratch_path(spark, "latest-versions")
    write_latest_versions(latest_versions(raw_comments(spark, data_dir)), target)
    return spark.read.parquet(target).drop("bucket")


def write_latest_versions(merged: DataFrame, path: str, buckets: int = 64) -> None:
    """Write merged comments keyed by id, in hash buckets of the id.

    The rows and their placement depend only on the records, so writing the
    same records again leaves the table unchanged.
    """
    (merged.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
     .hint("rebalance", "bucket").sortWithinPartitions("bucket", "id")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def latest_versions(raw: DataFrame) -> DataFrame:
    """(id, retrieved_on, n_records, n_versions, score, body, edited, archive_file)."""
    current = F.max_by(F.struct("score", "body", "edited", "archive_file"), F.col("retrieved_on"))
    return (raw.groupBy("id").agg(
        F.max("retrieved_on").alias("retrieved_on"),
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("retrieved_on").alias("n_versions"),
        current.alias("_c"))
        .select("id", "retrieved_on", "n_records", "n_versions", "_c.score", "_c.body", "_c.edited",
                "_c.archive_file"))


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once: (id, retrieved_on, copies)."""
    return (raw_comments(spark, data_dir).groupBy("id", "retrieved_on")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records landed in a later monthly archive than their creation month."""
    raw = raw_comments(spark, data_dir)
    once = raw.groupBy("id", "retrieved_on").agg(
        F.min("archive_file").alias("archive_file"), F.min("created_utc").alias("created_utc"))
    rows = once.select("id", "retrieved_on", "archive_file",
                       created_month("created_utc").alias("created_month"),
                       archive_month("archive_file").alias("_archive_month"))
    late = months_between_names(F.col("_archive_month"), F.col("created_month"))
    return (rows.where(F.col("created_month").isNotNull() & F.col("_archive_month").isNotNull())
            .withColumn("months_late", late.cast("int")).where(F.col("months_late") >= 1)
            .drop("_archive_month"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, comments and authors per monthly archive and community."""
    return raw_comments(spark, data_dir).groupBy("archive_file", "subreddit").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"),
        F.countDistinct("author").alias("n_authors"))


def cross_month_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies by the creation months of parent and child."""
    clean = latest_clean(raw_comments(spark, data_dir), keep=("created_utc",))
    months = clean.select("id", "parent_id", created_month("created_utc").alias("m"))
    child = months.where(F.col("m").isNotNull()).select("id", F.col("parent_id").alias("pid"),
                                                        F.col("m").alias("child_month"))
    parent = months.where(F.col("m").isNotNull()).select(F.col("id").alias("pid"), F.col("m").alias("parent_month"))
    return (child.join(parent, on="pid").groupBy("parent_month", "child_month")
            .agg(F.count(F.lit(1)).alias("n_replies")))


def valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose link candidates found in bodies, and whether each is a usable store key."""
    raw = raw_comments(spark, data_dir)
    found = raw.select(F.explode(link_candidates("body")).alias("candidate")).distinct()
    return found.select("candidate", is_store_key("candidate").alias("valid"))
