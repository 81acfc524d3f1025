"""Invariants on the odd folder: NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from threadweave.plans import conversations, graphs, jobs, quality, serving, staging


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_flagship_invariants(spark, odd):
    groups = jobs.build_groups(spark, odd)
    assert groups.where(F.col("id").isNull() | F.col("match_group").isNull() | (F.col("match_group") == "")).count() == 0
    assert groups.groupBy("match_group", "id").count().where("count > 1").count() == 0
    assert groups.where(F.col("count") < 2).count() == 0
    per_comp = groups.groupBy("match_group", "component").agg(F.count(F.lit(1)).alias("n"), F.max("count").alias("c"))
    assert per_comp.where(F.col("n") != F.col("c")).count() == 0
    mentions = groups.where(F.col("match") == F.col("match_group")).select("match_group", "component").distinct()
    assert mentions.count() == groups.select("match_group", "component").distinct().count()


def test_integrity_and_depths(spark, odd):
    status = {r.status for r in conversations.reply_integrity(spark, odd).select("status").distinct().collect()}
    assert status <= {"root", "reply", "orphan", "cycle", "invalid_parent"}
    ids = conversations.reply_integrity(spark, odd)
    assert ids.count() == ids.select("id").distinct().count()
    depths = conversations.comment_depths(spark, odd)
    assert depths.where(F.col("root_id").isNull() != F.col("depth").isNull()).count() == 0


def test_store_and_lines(spark, odd):
    rows = serving.load_groups(spark, odd)
    assert rows.where(F.col("match_group").isNull()).count() == 0
    sizes = serving.stored_group_sizes(spark, odd)
    assert sizes.agg(F.sum("n_rows")).first()[0] == rows.count()
    bad = staging.bad_archive_lines(spark, odd)
    recs = staging.ingest_archives(spark, odd)
    lines = spark.read.parquet(os.path.join(odd, "archive_lines.parquet"))
    assert bad.count() + recs.count() == lines.count()


def test_reports_run(spark, odd):
    assert graphs.exchange_transcripts(spark, odd).where(F.col("n_comments") < 2).count() == 0
    late = quality.late_comments(spark, odd)
    assert late.where(F.col("months_late") < 1).count() == 0
