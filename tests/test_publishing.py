import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from threadweave.operators.numbering import numbered
from threadweave.plans import jobs, reports
from threadweave.plans.jobs import StageStore
from threadweave.sources import store as S


def test_numbers_follow_the_order(spark):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") * 7919 % 5000).cast("string").alias("key"))
    found = numbered(rows.repartition(5), [F.col("key").desc()]).collect()
    assert [r["key"] for r in sorted(found, key=lambda r: r["number"])] == sorted(map(str, range(5000)), reverse=True)
    assert sorted(r["number"] for r in found) == list(range(5000))
    assert numbered(rows.limit(0), [F.col("key")]).count() == 0


def _comments(spark, folder, rows):
    """A raw_comments table of made-up comments: id, parent, body."""
    table = spark.createDataFrame([(i, parent, "t3_p", "ann", body, 1, "home", 5) for i, parent, body in rows],
                                  "id string, parent_id string, link_id string, author string, body string, score int, "
                                  "subreddit string, retrieved_on bigint")
    table.write.parquet(f"{folder}/raw_comments.parquet")


def test_custom_links_refuse_bad_keys(spark, tmp_dir):
    _comments(spark, tmp_dir, [("a", "t3_p", "x"), ("b", "t1_a", "see r/a-b, ok"), ("c", "t1_a", "r/good one"),
                               ("d", "t3_p", "y"), ("e", "t1_d", "(r/good"), ("f", "t3_p", "or/none"), ("g", "t1_f", None)])
    rows = {r["match_group"]: r for r in jobs.publish_custom_links(
        spark, tmp_dir, work_dir=tmp_dir + "/work", store=tmp_dir + "/store").collect()}
    assert {key: (r["published"], r["n_comments"]) for key, r in rows.items()} == {"a-b,": (False, 3), "good": (True, 5)}
    ids = [json.loads(line)["id"] for line in rows["good"]["document"].split("\n")]
    assert ids == ["a", "b", "c", "d", "e"] and rows["a-b,"]["document"] is None
    assert [r["match_group"] for r in S.read_store(spark, tmp_dir + "/store").collect()] == ["good"]
    refused = spark.read.parquet(StageStore(spark, tmp_dir + "/work").path("refused")).collect()
    assert [tuple(r) for r in refused] == [("a-b,", 3)]


def test_posts_of_exchanges_equal_plain_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    posts = {}
    for r in spark.read.parquet(f"{folder}/raw_posts.parquet").collect():
        if r["id"] not in posts or r["retrieved_on"] > posts[r["id"]]["retrieved_on"]:
            posts[r["id"]] = r
    components, mentions = defaultdict(set), Counter()
    for r in reports._conv(spark, folder).groups.collect():
        key = r["match_group"], r["post_id"]
        components[key].add(r["component"])
        mentions[key] += r["match"] == r["match_group"]
    found = {(r["match_group"], r["post_id"]): tuple(r)[2:] for r in reports.exchange_posts(spark, folder).collect()}
    assert found.keys() == components.keys()
    for (target, post_id), row in found.items():
        post = posts.get(post_id.removeprefix("t3_"))
        about = (True, post["title"], post["author"], post["subreddit"]) if post else (False, None, None, None)
        assert row == (len(components[target, post_id]), mentions[target, post_id], *about)


def test_site_serves_every_key(spark, tmp_dir):
    # Archive lines made up for the test; the last file is outside the range.
    def line(i, parent, body, name="RC_2006-01.bz2"):
        return name, json.dumps({"id": i, "parent_id": parent, "link_id": "t3_p", "body": body, "subreddit": "home",
                                 "retrieved_on": 5, "author": "ann", "score": 1})

    lines = [line("a", "t3_p", "x"), line("b", "t1_a", "r/Zed"), line("c", "t1_a", "r/abc"), ("RC_2006-01.bz2", "{cut"),
             line("d", "t1_a", "r/other", "RC_2006-02.bz2")]
    lines = spark.createDataFrame([(n, *x) for n, x in enumerate(lines)], "line_id bigint, file_name string, line string")
    files = spark.createDataFrame([(f"RC_2006-0{m}.bz2", 1, dt.datetime(2007, 1, 1)) for m in (1, 2)],
                                  "path string, size_bytes bigint, modified timestamp")
    run = lambda: jobs.run_publish_site(spark, lines, files, "2006-01", "2006-02", tmp_dir + "/store", tmp_dir + "/work")
    site = run().orderBy("id").collect()
    assert [(r["id"], r["match_group"]) for r in site] == [(0, "Zed"), (1, "abc")]
    assert all(r["dot"].startswith(f'digraph "{r["match_group"]}"') for r in site)
    assert [json.loads(x)["id"] for x in site[0]["document"].split("\n")] == ["a", "b", "c"]
    assert run().orderBy("id").collect() == site
    assert spark.read.parquet(tmp_dir + "/work/quarantine").count() == 1
    with pytest.raises(ValueError):
        jobs.run_publish_site(spark, lines, files, "2006-02", "2006-01", tmp_dir + "/store", tmp_dir + "/other")
