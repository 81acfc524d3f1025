"""Queries without reference SQL, against plain pandas computations at sf0.01.

Inputs such as the flagship groups come from the reference SQL (itself
checked against the Spark jobs in test_reference_sql); every aggregate and
walk on top of them is recomputed here in plain Python.
"""

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd
import pytest

from threadweave.plans import graphs, quality, reports, serving, staging
from threadweave.plans.reference_sql import reference_sql

TABLES = ["raw_comments", "archive_lines", "archive_files", "group_store"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def groups(duck):
    return duck.sql(reference_sql("build_groups")).df()


@pytest.fixture(scope="module")
def linked(duck):
    return duck.sql(reference_sql("linked_conversations")).df()


def nn(v):
    return None if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)) else v


def as_set(df, cols):
    out = set()
    for row in df[cols].astype(object).itertuples(index=False):
        out.add(tuple(tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else nn(v) for v in row))
    return out


def spark_set(df, cols):
    return as_set(df.toPandas(), cols)


def walk_chains(rows):
    """Plain chain walk per group: (match_group, start_id, hop, id, parent_id, subreddit)."""
    out = []
    for g, part in rows.groupby("match_group"):
        listed = list(part.itertuples(index=False))
        by_id, first = {}, {}
        for i, r in enumerate(listed):
            if r.id not in by_id:
                by_id[r.id], first[r.id] = r, i
        for i, r in enumerate(listed):
            if r.match != g or first[r.id] != i:
                continue
            chain, cur = [], r
            while cur is not None and cur.id not in {c.id for c in chain}:
                chain.append(cur)
                cur = by_id.get(cur.parent_id)
            if len(chain) >= 2:
                out += [(g, r.id, h, c.id, c.parent_id, nn(c.subreddit)) for h, c in enumerate(chain)]
    return out


def test_mention_chains_and_exports(spark, folder, groups):
    want = walk_chains(groups)
    got = spark_set(graphs.mention_chains(spark, folder), ["match_group", "start_id", "hop", "id", "parent_id", "subreddit"])
    assert got == set(want) and len(want) > 0
    chains = pd.DataFrame(want, columns=["match_group", "start_id", "hop", "id", "parent_id", "subreddit"])
    clusters = set()
    for (g, s), part in chains.groupby(["match_group", "subreddit"]):
        ids = tuple(sorted(set(part.id)))
        clusters.add((g, s, "/r/" + s, ids, len(ids), part.start_id.nunique()))
    got = spark_set(graphs.source_clusters(spark, folder),
                    ["match_group", "subreddit", "cluster_label", "comment_ids", "n_comments", "n_chains"])
    assert got == clusters
    edges = set()
    for (g, s, p, i), part in chains.groupby(["match_group", "subreddit", "parent_id", "id"]):
        edges.add((g, s, p, i, part.start_id.nunique()))
    assert spark_set(graphs.graph_edges(spark, folder), ["match_group", "subreddit", "src", "dst", "n_chains"]) == edges
    body = {(r.match_group, r.id): (nn(r.author), nn(r.body)) for r in groups.itertuples(index=False)}
    trans = set()
    for (g, s), part in chains.groupby(["match_group", "start_id"]):
        part = part.sort_values("hop", ascending=False)
        authors = tuple(body[(g, i)][0] for i in part.id)
        text = "\n---\n".join(body[(g, i)][1] or "" for i in part.id)
        trans.add((g, s, len(part), authors, text))
    got = spark_set(graphs.exchange_transcripts(spark, folder),
                    ["match_group", "start_id", "n_comments", "authors", "transcript"])
    assert got == trans
    nodes = graphs.graph_nodes(spark, folder).toPandas()
    boxes = set(zip(chains.match_group, chains.id))
    assert set(zip(nodes[nodes["shape"] == "box"].match_group, nodes[nodes["shape"] == "box"].id)) == boxes
    anchors = nodes[nodes["shape"] == "doublecircle"]
    assert set(anchors.match_group) == set(groups.match_group) and set(anchors.id) == {"subreddit_name"}
    assert (anchors.label == anchors.match_group).all()
    docs = {r.match_group: r.document for r in graphs.graph_documents(spark, folder).collect()}
    assert set(docs) == set(groups.match_group)
    for g, doc in docs.items():
        assert doc.startswith("digraph") and doc.count(" -> ") == sum(1 for e in edges if e[0] == g)


def test_approximate_reports(spark, folder, duck):
    exact = duck.sql(reference_sql("mention_authors_per_target")).df()
    approx = reports.approx_target_authors(spark, folder).toPandas().merge(exact, on="target", suffixes=("", "_x"))
    assert len(approx) == len(exact)
    assert (approx.n_mentions == approx.n_mentions_x).all()
    assert ((approx.approx_authors - approx.n_authors).abs() <= 0.05 * approx.n_authors).all()

    counts = exact.set_index("target").n_mentions
    n, k = counts.sum(), 20
    e = 0.001 * n
    kth = sorted(counts, reverse=True)[min(k, len(counts)) - 1]
    top = reports.approx_top_targets(spark, folder).toPandas()
    assert len(top) == min(k, len(counts))
    for r in top.itertuples():
        assert abs(r.est_mentions - counts[r.target]) <= e and counts[r.target] >= kth - 2 * e

    lengths = duck.sql(reference_sql("mention_path_lengths")).df()
    q = reports.approx_path_length_quantiles(spark, folder).toPandas()
    for r in q.itertuples():
        vals = sorted(v for row in lengths[lengths.target == r.target].itertuples() for v in [row.n_edges] * row.n_paths)
        assert r.n_paths == len(vals) and r.max_edges == vals[-1]
        for qq, got in ((0.5, r.p50), (0.9, r.p90)):
            want_rank = math.ceil(qq * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - want_rank) for x in ranks) <= 0.01 * len(vals) + 1


def test_store_reports(spark, folder, duck):
    store = duck.sql("SELECT * FROM group_store").df()
    objs = []
    for r in store.itertuples(index=False):
        for pos, line in enumerate(x for x in r.document.split("\n") if x):
            o = json.loads(line)
            score = o.get("score")
            objs.append({"match_group": r.match_group, "pos": pos, "id": o.get("id"), "parent_id": o.get("parent_id"),
                         "match": o.get("match"), "subreddit": o.get("subreddit"), "component": o.get("component"),
                         "count": o.get("count"), "score": None if score is None else str(score)})
    rows = pd.DataFrame(objs)
    loaded = serving.load_groups(spark, folder).toPandas()
    assert len(loaded) == len(rows)
    assert as_set(loaded, ["match_group", "id", "score", "count"]) == as_set(rows, ["match_group", "id", "score", "count"])
    sizes = set()
    for g, part in rows.groupby("match_group"):
        mc = part["count"].dropna()
        sizes.add((g, len(part), part.id.nunique(), part.component.nunique(), int((part.match == g).sum()),
                   part.subreddit.dropna().nunique(), None if mc.empty else int(mc.max())))
    got = spark_set(serving.stored_group_sizes(spark, folder),
                    ["match_group", "n_rows", "n_comments", "n_components", "n_mentions", "n_sources", "max_count"])
    assert got == sizes
    want = set(walk_chains(rows))
    got = spark_set(serving.stored_chains(spark, folder), ["match_group", "start_id", "hop", "id", "parent_id", "subreddit"])
    assert got == want


def test_documents_round_trip(spark, folder, groups):
    docs = serving.group_documents(spark, folder).toPandas()
    assert set(docs.match_group) == set(groups.match_group)
    for r in docs.itertuples(index=False):
        objs = [json.loads(x) for x in r.document.split("\n")]
        part = groups[groups.match_group == r.match_group].sort_values("id", key=lambda s: s.map(str.encode))
        assert [o["id"] for o in objs] == list(part.id)
        assert all(o["match_group"] == r.match_group for o in objs)


def test_late_comments(spark, folder, duck):
    raw = duck.sql("SELECT DISTINCT id, retrieved_on, archive_file, created_utc FROM raw_comments").df()
    want = set()
    for r in raw.itertuples(index=False):
        c = nn(r.created_utc)
        if c is None or not str(c).lstrip("-").isdigit():
            continue
        d = dt.datetime.fromtimestamp(int(c), dt.timezone.utc)
        y, m = int(r.archive_file[3:7]), int(r.archive_file[8:10])
        late = (y * 12 + m) - (d.year * 12 + d.month)
        if late >= 1:
            want.add((r.id, r.retrieved_on, r.archive_file, d.strftime("%Y-%m"), late))
    got = spark_set(quality.late_comments(spark, folder), ["id", "retrieved_on", "archive_file", "created_month", "months_late"])
    assert got == want and len(want) > 0


def test_lines_against_python_json(spark, folder, duck):
    lines = duck.sql("SELECT * FROM archive_lines").df()
    bad = set()
    good = {}
    for r in lines.itertuples(index=False):
        t = r.line.strip(" \t\r\n")
        if t == "":
            bad.add((r.line_id, r.file_name, "blank"))
            continue
        try:
            o = json.loads(t)
        except ValueError:
            o = None
        if not isinstance(o, dict):
            bad.add((r.line_id, r.file_name, "malformed"))
        else:
            good[r.line_id] = o
    assert spark_set(staging.bad_archive_lines(spark, folder), ["line_id", "file_name", "kind"]) == bad
    got = staging.ingest_archives(spark, folder).toPandas()
    assert set(got.line_id) == set(good)
    for r in got.itertuples(index=False):
        o = good[r.line_id]
        assert r.id == o.get("id") and nn(r.body) == o.get("body")
        s = o.get("score")
        assert nn(r.score) == (s if isinstance(s, int) and not isinstance(s, bool) else None)
