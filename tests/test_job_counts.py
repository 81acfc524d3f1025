"""The number of Spark jobs depends on thread depth, not on how many links there are."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadweave.operators.walk import ParentWalk
from threadweave.plans.conversations import Conversations
from threadweave.schemas import RAW_SCHEMA


def forest(n_threads, depth=6):
    """Comment records made up for the test: n_threads chains, a link at each bottom."""
    recs = []
    for t in range(n_threads):
        for d in range(depth):
            rec = {f.name: None for f in RAW_SCHEMA}
            parent = f"t3_p{t}" if d == 0 else f"t1_c{t}x{d - 1}"
            rec.update(id=f"c{t}x{d}", parent_id=parent, retrieved_on=1, subreddit="s", link_id=f"t3_p{t}",
                       body=f"r/target{t % 7}" if d == depth - 1 else "text")
            recs.append(rec)
    return recs


def jobs_for(spark, recs, group):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    Conversations(spark.createDataFrame(recs, RAW_SCHEMA)).chains.count()
    n = len(sc.statusTracker().getJobIdsForGroup(group))
    sc.setJobGroup("", "")
    return n


def test_jobs_do_not_grow_with_links(spark):
    few = jobs_for(spark, forest(3), "few-links")
    many = jobs_for(spark, forest(60), "many-links")
    # A loop per link would add at least one job per added link (57 here);
    # adaptive execution may plan a stage or two differently as sizes change.
    assert abs(many - few) <= 3


def brute(par, v):
    seen = [v]
    while True:
        p = par[seen[-1]]
        if p.startswith("t3_"):
            return seen[-1], len(seen) - 1, "root"
        if p not in par:
            return seen[-1], len(seen) - 1, "end"
        if p in seen:
            return min(seen[seen.index(p):]), None, "cycle"
        seen.append(p)


parents = st.dictionaries(
    st.sampled_from([f"v{i}" for i in range(12)]),
    st.one_of(st.sampled_from([f"v{i}" for i in range(12)]), st.just("t3_p"), st.just("gone")),
    min_size=1, max_size=12)


@settings(max_examples=5, deadline=None)
@given(parents)
def test_walk_property(spark, par):
    df = spark.createDataFrame(list(par.items()), "id string, parent_id string")
    w = ParentWalk(df, root=F.col("parent_id").startswith("t3_"))
    got = {r.id: (r.top, r.steps, r.status) for r in w.tops.collect()}
    assert got == {v: brute(par, v) for v in par}
