"""Whole-graph results at sf0.01 against plain Python: union-find, loops, patterns."""

import os
import re

import duckdb
from pyspark.sql import functions as F
import pytest

from threadweave.plans import conversations, quality
from threadweave.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def latest(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_comments AS SELECT * FROM read_parquet('{folder}/raw_comments.parquet')")
    rows = con.sql(reference_sql("mentions").replace(
        "SELECT id, subreddit, post_id, match FROM latest WHERE match <> ''",
        "SELECT id, parent_id, match FROM latest")).fetchall()
    return {i: (p, m) for i, p, m in rows}, con


def components(par):
    uf = {v: v for v in par}

    def find(x):
        while uf[x] != x:
            uf[x] = uf[uf[x]]
            x = uf[x]
        return x

    for v, p in par.items():
        if p in par:
            a, b = find(v), find(p)
            if a != b:
                uf[max(a, b)] = min(a, b)
    members = {}
    for v in par:
        members.setdefault(find(v), []).append(v)
    return {v: min(m) for m in members.values() for v in m}


def test_untrimmed_graph_queries(spark, folder, latest):
    rows, _ = latest
    par = {i: p for i, (p, _) in rows.items()}
    comp = components(par)
    got = {r.id: r.component for r in conversations.reply_components(spark, folder).collect()}
    assert got == comp
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    single = {(r.id, r.component, r["count"]) for r in conversations.drop_singletons(spark, folder).collect()}
    assert single == {(v, c, size[c]) for v, c in comp.items() if size[c] >= 2}
    hit = {c for v, c in comp.items() if rows[v][1]}
    keep = {(r.id, r.component, r.match) for r in conversations.keep_mentioning(spark, folder).collect()}
    assert keep == {(v, c, rows[v][1]) for v, c in comp.items() if c in hit}
    targets = {}
    for v, c in comp.items():
        if rows[v][1]:
            targets.setdefault(c, set()).add(rows[v][1])
    want = {(c, t, v, rows[v][1]) for v, c in comp.items() for t in targets.get(c, ())}
    got = {(r.component, r.match_group, r.id, r.match) for r in conversations.group_by_target(spark, folder).collect()}
    assert got == want


def test_cycle_members(spark, folder, latest):
    rows, _ = latest
    par = {i: p for i, (p, _) in rows.items()}
    want = set()
    for v in par:
        seen, cur = [v], v
        while par.get(cur) in par and not par[cur].startswith("t3_"):
            cur = par[cur]
            if cur in seen:
                loop = seen[seen.index(cur):]
                if v in loop:
                    want.add((v, min(loop), len(loop)))
                break
            seen.append(cur)
    got = {(r.id, r.cycle_id, r.cycle_length) for r in conversations.cycle_members(spark, folder).collect()}
    assert got == want and len(want) > 0


def test_valid_keys(spark, folder, latest):
    _, con = latest
    bodies = [b for (b,) in con.sql("SELECT body FROM raw_comments WHERE body IS NOT NULL").fetchall()]
    found = set()
    for body in bodies:
        for i in range(len(body) - 1):
            if body[i:i + 2] == "r/" and (i == 0 or not re.match(r"[A-Za-z0-9_]", body[i - 1])):
                run = re.match(r"[^ \t\n\r\f\v]+", body[i + 2:])
                if run:
                    found.add(run.group(0))
    want = {(c, bool(re.fullmatch(r"[A-Za-z0-9_]+", c))) for c in found}
    got = {(r.candidate, r.valid) for r in quality.valid_keys(spark, folder).collect()}
    assert got == want and any(not v for _, v in want)


def test_general_components_equal_reply_components(spark, folder):
    from threadweave.operators.components import connected_components
    from threadweave.sources.comments import latest_clean
    from threadweave.sources.tables import raw_comments

    clean = latest_clean(raw_comments(spark, folder))
    general = connected_components(clean.select("id"), clean.select(F.col("id").alias("src"),
                                                                    F.col("parent_id").alias("dst")))
    fast = conversations.reply_components(spark, folder)
    assert sorted(map(tuple, general.select("id", "component").collect())) == sorted(map(tuple, fast.collect()))
