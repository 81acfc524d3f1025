from collections import defaultdict

import numpy as np
import pytest

from threadweave.plans import communities as C
from threadweave.plans import graphs
from threadweave.plans.conversations import Conversations
from threadweave.sources.tables import raw_comments


def _solved(links):
    """Scores by one direct solution of the linear equations."""
    nodes = sorted({x.lower() for s, t, _ in links for x in (s, t)})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    w = np.zeros((n, n))
    for source, target, weight in links:
        if source.lower() != target.lower():
            w[at[source.lower()], at[target.lower()]] += weight
    out = w.sum(axis=1)
    step = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    return {x: (scores[i], int((w[:, i] > 0).sum()), int((w[i] > 0).sum())) for x, i in at.items()}


@pytest.mark.parametrize("links", [
    [("a", "b", 3), ("B", "a", 1), ("b", "C", 2), ("c", "c", 5), ("d", "A", 1), ("lone", "Lone", 4)],
    [("a", "b", 1), ("b", "a", 1), ("c", "d", 7), ("d", "e", 2), ("e", "c", 2)],
    [(f"n{i}", f"n{(i * i + 7) % 50}", i % 5 + 1) for i in range(200)],
])
def test_rank_equals_a_direct_solution(spark, links):
    merged = defaultdict(int)
    for source, target, weight in links:
        merged[source, target] += weight
    rows = C.rank_communities(spark.createDataFrame([(*pair, n) for pair, n in merged.items()],
                                                    "source string, target string, n_mentions bigint")).collect()
    expected = _solved(links)
    assert len(rows) == len(expected) and sum(r["score"] for r in rows) == pytest.approx(1)
    for r in rows:
        score, n_in, n_out = expected[r["community"]]
        assert r["score"] == pytest.approx(score, rel=1e-6) and (r["n_in"], r["n_out"]) == (n_in, n_out)


def test_rank_without_links(spark):
    assert C.rank_communities(spark.createDataFrame([], "source string, target string, n_mentions bigint")).count() == 0


def test_followers_equal_plain_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    best = {}
    for r in raw_comments(spark, folder).select("id", "parent_id", "retrieved_on", "author", "subreddit", "created_utc").collect():
        if (r["parent_id"] or "").startswith(("t1_", "t3_")) and r["retrieved_on"] >= best.get(r["id"], r)["retrieved_on"]:
            best[r["id"]] = r
    time = {i: int(r["created_utc"]) for i, r in best.items() if (r["created_utc"] or "").lstrip("-").isdigit()}
    author = {i: r["author"] for i, r in best.items() if r["author"] not in (None, "[deleted]")}
    seen, exposed = defaultdict(list), {}
    for i, name in author.items():
        if i in time:
            seen[name, best[i]["subreddit"].lower()].append(time[i])
    for row in graphs.mention_chains(spark, folder).collect():
        start, target = row["start_id"], row["match_group"].lower()
        source = best[start]["subreddit"].lower()
        if start in time and source != target and row["id"] in author:
            key = source, target, author[row["id"]]
            exposed[key] = min(time[start], exposed.get(key, time[start]))
    expected = defaultdict(lambda: [0, 0, 0])
    for (source, target, name), at in exposed.items():
        times = seen[name, target]
        expected[source, target][0] += 1
        expected[source, target][1] += any(t <= at for t in times)
        expected[source, target][2] += bool(times) and all(t > at for t in times)
    found = {(r["source"], r["target"]): [r["n_exposed"], r["n_known"], r["n_arrived"]]
             for r in C.link_followers(spark, folder).collect()}
    assert found == dict(expected) and found


def test_arrivals_after_a_link(spark):
    # Comments made up for the test: ann and bob meet a link to "new"; bob knew it, ann comes later, cat never does.
    rows = [("top", "t3_p", "ann", "old", "hello", "10"), ("link", "t1_top", "bob", "Old", "r/New", "20"),
            ("x", "t3_q", "bob", "new", "", "20"), ("y", "t3_q", "ann", "NEW", "", "21"), ("z", "t1_link", "cat", "old", "", "30"),
            ("w", "t3_q", "ann", "new", "", "1x")]
    table = spark.createDataFrame([(*r, "t3_p", 1, 5) for r in rows],
                                  "id string, parent_id string, author string, subreddit string, body string, "
                                  "created_utc string, link_id string, score int, retrieved_on bigint")
    found = C.followers(table, Conversations(table).chains).collect()
    assert [tuple(r) for r in found] == [("old", "new", 2, 1, 1)]
