import json

import pytest
from pyspark.sql import functions as F

from threadweave.sources import store as S


def docs_df(spark, pairs):
    return spark.createDataFrame(pairs, "match_group string, document string")


def test_group_documents_format(spark):
    rows = [("c1", "g", "b", "t3_p", None, "xé", 5, "s", "t3_p", "", 2),
            ("c1", "g", "a", "b", "u", "", 3, "s", "t3_p", "g", 2)]
    cols = ("component string, match_group string, id string, parent_id string, author string, body string, "
            "score int, subreddit string, post_id string, match string, count bigint")
    doc = S.group_documents(spark.createDataFrame(rows, cols)).first().document
    objs = [json.loads(line) for line in doc.split("\n")]
    assert [o["id"] for o in objs] == ["a", "b"]
    assert "author" not in objs[1] and objs[1]["body"] == "xé" and objs[0]["body"] == ""
    assert objs[0]["score"] == 3 and objs[0]["count"] == 2
    assert list(objs[0]) == ["component", "match_group", "id", "parent_id", "author", "body", "score",
                             "subreddit", "post_id", "match", "count"]
    assert not doc.endswith("\n")


def test_ordered_documents_for_many_chunks(spark):
    ids = [f"{i:05d}" for i in range(3000)]
    rows = [("g", i, "t3_p", "", 1) for i in ids[::-1]]
    df = spark.createDataFrame(rows, "match_group string, id string, parent_id string, match string, score int")
    doc = S.group_documents(df, columns=("id",)).first().document
    assert [json.loads(x)["id"] for x in doc.split("\n")] == ids


def test_publish_keeps_other_keys(spark, tmp_dir):
    path = tmp_dir + "/store"
    S.publish_groups(docs_df(spark, [("a", '{"id":"1"}'), ("b", '{"id":"2"}')]), path)
    S.publish_groups(docs_df(spark, [("b", '{"id":"3"}'), ("007", '{"id":"4"}')]), path)
    first = {r.match_group: r.document for r in S.read_store(spark, path).collect()}
    assert first == {"a": '{"id":"1"}', "b": '{"id":"3"}', "007": '{"id":"4"}'}
    S.publish_groups(docs_df(spark, [("b", '{"id":"3"}'), ("007", '{"id":"4"}')]), path)
    again = {r.match_group: r.document for r in S.read_store(spark, path).collect()}
    assert again == first
    S.publish_groups(docs_df(spark, [("Name", '{"id":"5"}')]), path, remove=docs_df(spark, [("a", "")]).select("match_group"))
    after = {r.match_group for r in S.read_store(spark, path).collect()}
    assert after == {"b", "007", "Name"}
    one = S.load_groups(S.read_store(spark, path), ["007"]).collect()
    assert [(r.match_group, r.id) for r in one] == [("007", "4")]
    assert S.load_groups(S.read_store(spark, path), ["name"]).count() == 0


def test_stopped_publish_changes_nothing(spark, tmp_dir, monkeypatch):
    path = tmp_dir + "/store"
    S.publish_groups(docs_df(spark, [("a", "1"), ("b", "2"), ("c", "3")]), path)
    before = {r.match_group: r.document for r in S.read_store(spark, path).collect()}
    reader = S.read_store(spark, path)
    for stage in "_write_version", "_switch":
        with monkeypatch.context() as stopped:
            whole = getattr(S, stage)

            def stop(*args):
                if stage == "_switch" or args[3] == "kept":
                    raise KeyboardInterrupt
                return whole(*args)

            stopped.setattr(S, stage, stop)
            with pytest.raises(KeyboardInterrupt):
                S.publish_groups(docs_df(spark, [("a", "9"), ("d", "4")]), path)
        assert {r.match_group: r.document for r in S.read_store(spark, path).collect()} == before
    S.publish_groups(docs_df(spark, [("a", "9"), ("d", "4")]), path, remove=docs_df(spark, [("b", "")]))
    assert {r.match_group: r.document for r in S.read_store(spark, path).collect()} == {"a": "9", "c": "3", "d": "4"}
    assert {r.match_group: r.document for r in reader.collect()} == before


def test_emptied_and_missing_stores(spark, tmp_dir):
    path = tmp_dir + "/store"
    assert S.read_store(spark, path).count() == 0
    S.publish_groups(docs_df(spark, [("a", "1")]), path)
    S.publish_groups(docs_df(spark, []), path, remove=docs_df(spark, [("a", "")]))
    assert S.read_store(spark, path).count() == 0


def test_large_buckets_are_written_by_several_tasks(spark, tmp_dir):
    path, size = tmp_dir + "/store", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        docs = spark.range(4000, numPartitions=8).select(F.col("id").cast("string").alias("match_group"),
                                                        F.repeat(F.sha2(F.col("id").cast("string"), 512), 4).alias("document"))
        S.publish_groups(docs, path, buckets=1)
    finally:
        spark.conf.set(size, before)
    assert len(S.read_store(spark, path).inputFiles()) > 4


def test_load_groups_is_lossless(spark):
    doc = '{"id":"1","score":12,"body":"caf\\u00e9"}\n\n{"id":"2","score":"12","count":3,"author":null}\n{"id":"1"}'
    rows = S.load_groups(docs_df(spark, [("k", doc)])).collect()
    assert [(r.id, r.score, r.body, r["count"], r.author) for r in rows] == [
        ("1", "12", "café", None, None), ("2", "12", None, 3, None), ("1", None, None, None, None)]
    assert all(r.match_group == "k" for r in rows)


def test_store_diff(spark):
    old = docs_df(spark, [("same", '{"a":1,"b":"x"}'), ("chg", '{"a":1}'), ("kept", '{"a":1}'),
                          ("typ", '{"a":12}')])
    new = docs_df(spark, [("same", '{"b": "x", "a": 1}'), ("chg", '{"a":1}\n{"a":2}'), ("add", '{"a":1}'),
                          ("typ", '{"a":"12"}')])
    got = {r.match_group: (r.status, r.old_rows, r.new_rows) for r in S.store_diff(old, new).collect()}
    assert got == {"same": ("same", 1, 1), "chg": ("changed", 1, 2), "kept": ("kept", 1, None),
                   "add": ("added", None, 1), "typ": ("changed", 1, 1)}


def test_catalog(spark):
    keys = ["b", "B", "a_ka", "KAt", "zz", "b"]
    store = docs_df(spark, [(k, "{}") for k in keys])
    cat = [(r.id, r.text) for r in S.group_catalog(store).collect()]
    assert cat == [(0, "B"), (1, "KAt"), (2, "a_ka"), (3, "b"), (4, "zz")]
    assert [(r.id, r.text) for r in S.group_catalog(store, limit=2).collect()] == [(0, "B"), (1, "KAt")]
    low = [(r.id, r.text) for r in S.group_catalog(store, contains="ka").collect()]
    up = [(r.id, r.text) for r in S.group_catalog(store, contains="KA").collect()]
    assert low == up == [(0, "KAt"), (1, "a_ka")]
