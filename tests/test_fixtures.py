"""Small fixtures for each operator and the edge cases around them."""

from pyspark.sql import functions as F

from threadweave.operators import groups as G
from threadweave.operators import replies as R
from threadweave.operators.chains import mention_chains
from threadweave.operators.export import graph_edges, graph_nodes, source_clusters
from threadweave.plans.conversations import Conversations
from threadweave.schemas import RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw records, made up for the test, from (id, parent_id, body[, subreddit, retrieved_on]) tuples."""
    full = []
    for r in rows:
        rid, parent, body = r[:3]
        sub = r[3] if len(r) > 3 else "s"
        ret = r[4] if len(r) > 4 else 1
        rec = {f.name: None for f in RAW_SCHEMA}
        rec.update(id=rid, parent_id=parent, body=body, subreddit=sub, retrieved_on=ret, link_id="t3_p",
                   author="u" + (rid or ""), score=1)
        full.append(rec)
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_singletons_and_components(spark):
    # Ids 1 and 2 name each other, 3 hangs under a missing parent.
    df = spark.createDataFrame([("1", "2", "post1"), ("2", "1", "post1"), ("3", "4", "post2")],
                               "id string, parent_id string, post_id string")
    kept = G.drop_singletons(df, "post_id").collect()
    assert sorted((r.id, r["count"]) for r in kept) == [("1", 2), ("2", 2)]
    walk = R.reply_walk(df)
    comps = {r.id: r.component for r in R.reply_components(walk).collect()}
    assert comps == {"1": "1", "2": "1", "3": "3"}
    nulls = spark.createDataFrame([(None, "a"), (None, "b"), ("k", "c")], "key string, v string")
    assert G.drop_singletons(nulls, "key").count() == 0


def test_group_by_target(spark):
    # Four two-row components, component 2 links to two targets.
    rows = [(1, "1", "sub"), (1, "2", ""), (2, "4", "sub"), (2, "3", "subOther"),
            (3, "5", "subOther"), (3, "6", ""), (4, "7", "subOther"), (4, "8", "")]
    df = spark.createDataFrame(rows, "component bigint, id string, match string")
    out = G.group_by_target(df).collect()
    assert len(out) == 10
    by = {}
    for r in out:
        by.setdefault(r.match_group, set()).add(r.id)
    assert by == {"sub": {"1", "2", "3", "4"}, "subOther": {"3", "4", "5", "6", "7", "8"}}
    assert G.group_by_target(df).columns[:2] == ["component", "match_group"]


def test_keep_mentioning(spark):
    # Components of 2, 2, 3, 2 and 1 rows; one mention each in 2 and 4.
    rows = [("1", ""), ("1", ""), ("2", "x"), ("2", ""), ("3", ""), ("3", ""), ("3", ""),
            ("4", ""), ("4", "y"), ("5", "")]
    df = spark.createDataFrame(rows, "component string, match string")
    assert sorted(r.component for r in G.keep_mentioning(df).collect()) == ["2", "2", "4", "4"]


def test_trim(spark):
    # Two trees; mentions at 3 (one step below root 1) and 7 (two below root 4).
    rows = [("1", "t3_100", ""), ("2", "t1_1", ""), ("3", "t1_1", "r/match1"), ("4", "t3_2", ""),
            ("5", "t1_4", ""), ("6", "t1_4", ""), ("7", "t1_6", "r/match2")]
    raw = raw_rows(spark, rows)
    default = {r.id for r in Conversations(raw).trimmed.collect()}
    assert default == {"1", "3", "4", "6", "7"}
    as_coded = {r.id for r in Conversations.profile(raw, "as_coded").trimmed.collect()}
    assert as_coded == {"4", "6", "7"}


def test_edge_cases(spark):
    rows = [
        ("a1", "t5_x", "r/z"),            # unusable parent: dropped
        ("b1", "t1_t3abc", "r/q"),        # reply to comment t3abc, which is absent
        ("c1", "t3_p", "r/top"),          # top-level mention without replies
        ("d1", "t3_p", "r/a"), ("d2", "t1_d1", "r/b"),
        ("e1", "t1_e2", "r/loop"), ("e2", "t1_e1", ""),
        ("f1", "t3_p", ""), ("f2", "t1_f1", "/r/same"), ("f3", "t1_f1", "r/same"),
    ]
    raw = raw_rows(spark, rows)
    conv = Conversations(raw)
    trimmed = {r.id for r in conv.trimmed.collect()}
    assert trimmed == {"d1", "d2", "f1", "f2", "f3"}
    groups = conv.groups.collect()
    by = {}
    for r in groups:
        by.setdefault(r.match_group, []).append(r.id)
    assert sorted(by["a"]) == sorted(by["b"]) == ["d1", "d2"]
    assert sorted(by["same"]) == ["f1", "f2", "f3"]
    chains = conv.chains.collect()
    starts_a = {r.start_id for r in chains if r.match_group == "a"}
    assert starts_a == set()
    same = [r for r in chains if r.match_group == "same"]
    assert sorted({r.start_id for r in same}) == ["f2", "f3"]
    edges = {(r.src, r.dst): r.n_chains for r in graph_edges(conv.chains).collect() if r.match_group == "same"}
    assert edges == {("f1", "f2"): 1, ("f1", "f3"): 1, ("t3_p", "f1"): 2}


def test_deep_mentions_and_limits(spark):
    rows = [("n0", "t3_p", "")]
    for i in range(1, 151):
        rows.append((f"n{i}", f"t1_n{i - 1}", "r/deep" if i in (11, 150) else ""))
    raw = raw_rows(spark, rows)
    paths = Conversations(raw).root_paths().collect()
    assert {r.start_id: r.n_edges for r in paths} == {"n11": 11, "n150": 150}
    assert len(paths) == 12 + 151
    capped = Conversations.profile(raw, "as_coded").root_paths().collect()
    assert capped == []


def test_stored_group_chains(spark):
    # Two chains of two, in two source communities; parents 3 and 6 are absent.
    rows = [("match1", "1", "2", "match1", "test_sub_1", "a", "x", "1"),
            ("match1", "2", "3", "", "test_sub_1", "b", "y", "2"),
            ("match1", "4", "5", "match1", "test_sub_2", "c", "z", "3"),
            ("match1", "5", "6", "", "test_sub_2", "d", "w", "4")]
    df = spark.createDataFrame(rows, "match_group string, id string, parent_id string, match string, "
                                     "subreddit string, author string, body string, score string")
    chains = mention_chains(df)
    got = sorted((r.start_id, r.hop, r.id) for r in chains.collect())
    assert got == [("1", 0, "1"), ("1", 1, "2"), ("4", 0, "4"), ("4", 1, "5")]
    clusters = {r.subreddit: (r.cluster_label, r.comment_ids, r.n_chains) for r in source_clusters(chains).collect()}
    assert clusters == {"test_sub_1": ("/r/test_sub_1", ["1", "2"], 1), "test_sub_2": ("/r/test_sub_2", ["4", "5"], 1)}
    edges = sorted((r.src, r.dst) for r in graph_edges(chains).collect())
    assert edges == [("2", "1"), ("3", "2"), ("5", "4"), ("6", "5")]
    nodes = graph_nodes(df, chains, df).collect()
    assert sorted((r.id, r.shape) for r in nodes) == [
        ("1", "box"), ("2", "box"), ("4", "box"), ("5", "box"), ("subreddit_name", "doublecircle")]
    alone = mention_chains(df.where("id = '1'"))
    assert alone.count() == 0


def test_chains_stop_before_repeats(spark):
    rows = [("g", "a", "b", "g", "s"), ("g", "b", "c", "", "s"), ("g", "c", "b", "", "s")]
    df = spark.createDataFrame(rows, "match_group string, id string, parent_id string, match string, subreddit string")
    got = sorted((r.hop, r.id) for r in mention_chains(df).collect())
    assert got == [(0, "a"), (1, "b"), (2, "c")]


def test_chains_from_paths_match_keyed_walk(spark):
    rows = [("r1", "t3_p", ""), ("r2", "t1_r1", "r/t"), ("r3", "t1_r2", ""), ("r4", "t1_r3", "r/t"),
            ("r5", "t1_r1", "r/u"), ("r6", "t1_r5", "r/t")]
    conv = Conversations(raw_rows(spark, rows))
    fast = sorted(tuple(r) for r in conv.chains.collect())
    keyed = sorted(tuple(r) for r in mention_chains(conv.groups).collect())
    assert fast == keyed and len(fast) > 0


def test_clusters_keep_null_source(spark):
    rows = [("k", "a", "b", "k", None), ("k", "b", "t3_p", "", None), ("k", "c", "b", "k", "s")]
    df = spark.createDataFrame(rows, "match_group string, id string, parent_id string, match string, subreddit string")
    got = {r.subreddit: (r.cluster_label, r.comment_ids, r.n_comments, r.n_chains)
           for r in source_clusters(mention_chains(df)).collect()}
    assert got == {None: (None, ["a", "b"], 2, 2), "s": ("/r/s", ["c"], 1, 1)}


def test_records_without_id_name_no_comment(spark):
    rows = [("r1", "t3_p", ""), ("m1", "t1_r1", "r/x")]
    raw = raw_rows(spark, rows).unionByName(raw_rows(spark, [(None, "t1_r1", "r/x")]))
    groups = Conversations(raw).groups.collect()
    assert sorted(r.id for r in groups) == ["m1", "r1"]
