import os

from threadweave.plans.conversations import Conversations
from threadweave.plans.jobs import StageStore, build_groups_from_lines, run_build_groups
from threadweave.sources import archives as A
from threadweave.sources import store as S


def test_job_publishes_and_resumes(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001", "raw_comments.parquet")
    work, store = os.path.join(tmp_dir, "work"), os.path.join(tmp_dir, "store")
    groups = run_build_groups(spark, source, store, work)
    want = Conversations(spark.read.parquet(source)).groups
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, want.collect()))
    stages = StageStore(spark, work)
    assert all(stages.done(n) for n in ["clean", "walk", "trimmed", "groups", "documents", "publish"])
    published = {r.match_group for r in S.read_store(spark, store).collect()}
    assert published == {r.match_group for r in want.select("match_group").distinct().collect()}
    again = run_build_groups(spark, source, store, work)
    assert again.count() == groups.count()


def test_job_resumes_after_a_failed_stage(spark, data_root, tmp_dir, monkeypatch):
    import pytest

    from threadweave.plans import jobs

    source = os.path.join(data_root, "sf0.001", "raw_comments.parquet")
    work, store = os.path.join(tmp_dir, "work"), os.path.join(tmp_dir, "store")

    def broken(*args, **kwargs):
        raise RuntimeError("stopped")

    want = sorted(map(tuple, Conversations(spark.read.parquet(source)).groups.collect()))
    real_trim = jobs.R.trim_to_mentions
    monkeypatch.setattr(jobs.R, "trim_to_mentions", broken)
    with pytest.raises(RuntimeError):
        run_build_groups(spark, source, store, work)
    stages = StageStore(spark, work)
    assert stages.done("clean") and stages.done("walk") and not stages.done("trimmed")
    monkeypatch.setattr(jobs.R, "trim_to_mentions", real_trim)
    monkeypatch.setattr(jobs.R, "reply_walk", broken)
    groups = run_build_groups(spark, source, store, work)
    assert sorted(map(tuple, groups.collect())) == want


def test_lines_are_grouped_published_and_set_aside(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.01")
    work, store = os.path.join(tmp_dir, "work"), os.path.join(tmp_dir, "store")
    groups = build_groups_from_lines(spark, folder, work, store)
    lines = spark.read.parquet(os.path.join(folder, "archive_lines.parquet"))
    want = Conversations(A.records(lines), order=("retrieved_on", "line_id")).groups
    assert sorted(map(str, groups.collect())) == sorted(map(str, want.collect()))
    assert {r.match_group for r in S.read_store(spark, store).collect()} == {r.match_group for r in groups.collect()}
    aside = spark.read.parquet(os.path.join(work, "quarantine"))
    assert aside.count() == A.bad_lines(lines).count() > 0
