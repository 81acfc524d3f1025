import random

from pyspark.sql import functions as F

from threadweave.operators.walk import ParentWalk


def random_forest(seed, n=120):
    rnd = random.Random(seed)
    par = {}
    for i in range(n):
        r = rnd.random()
        if r < 0.1:
            p = "t3_post"
        elif r < 0.15:
            p = f"gone{i}"
        elif r < 0.75 and i > 0:
            p = f"v{rnd.randrange(i):03d}"
        else:
            p = f"v{rnd.randrange(n):03d}"
        par[f"v{i:03d}"] = p
    return par


def brute(par, v):
    seen = [v]
    while True:
        p = par[seen[-1]]
        if p.startswith("t3_"):
            return {"top": seen[-1], "steps": len(seen) - 1, "status": "root", "path": seen}
        if p not in par:
            return {"top": seen[-1], "steps": len(seen) - 1, "status": "end", "missing": p, "path": seen}
        if p in seen:
            loop = seen[seen.index(p):]
            return {"top": min(loop), "steps": None, "status": "cycle", "path": seen,
                    "on_cycle": v in loop, "cycle_length": len(loop)}
        seen.append(p)


def test_walk_matches_brute_force(spark):
    for seed in (1, 2):
        par = random_forest(seed)
        df = spark.createDataFrame(list(par.items()), "id string, parent_id string")
        w = ParentWalk(df, root=F.col("parent_id").startswith("t3_"))
        got = {r.id: r for r in w.tops.collect()}
        assert set(got) == set(par)
        for v in par:
            b, g = brute(par, v), got[v]
            assert (g.top, g.steps, g.status) == (b["top"], b["steps"], b["status"]), v
            assert g.reach == len(b["path"])
            if b["status"] == "cycle":
                assert g.on_cycle == b["on_cycle"] and g.cycle_length == b["cycle_length"]
            if b["status"] == "end":
                assert g.missing == b["missing"]

        starts = [v for v in par if brute(par, v)["status"] == "root"][::7]
        marked = {r.id for r in w.mark_up(spark.createDataFrame([(s,) for s in starts], "id string")).collect()}
        assert marked == {x for s in starts for x in brute(par, s)["path"]}

        every = spark.createDataFrame([(v, len(brute(par, v)["path"])) for v in par], "id string, n int")
        listed = {(r.start_id, r.hop): r.id for r in w.expand(every).collect()}
        want = {(v, h): x for v in par for h, x in enumerate(brute(par, v)["path"])}
        assert listed == want


def test_keyed_walks_are_separate(spark):
    rows = [("g1", "a", "b"), ("g1", "b", "t3_p"), ("g2", "a", "x"), ("g2", "b", "a"), ("g2", "c", "c")]
    df = spark.createDataFrame(rows, "g string, id string, parent_id string")
    w = ParentWalk(df, keys=["g"], root=F.col("parent_id").startswith("t3_"))
    got = {(r.g, r.id): (r.status, r.steps, r.top) for r in w.tops.collect()}
    assert got == {("g1", "a"): ("root", 1, "b"), ("g1", "b"): ("root", 0, "b"),
                   ("g2", "a"): ("end", 0, "a"), ("g2", "b"): ("end", 1, "a"),
                   ("g2", "c"): ("cycle", None, "c")}


def test_components_match_union_find(spark):
    from threadweave.operators.replies import reply_components, reply_walk

    par = random_forest(3, 150)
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
    groups = {}
    for v in par:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    df = spark.createDataFrame(list(par.items()), "id string, parent_id string")
    got = {r.id: r.component for r in reply_components(reply_walk(df)).collect()}
    assert got == want


def test_general_components_match_union_find(spark):
    from threadweave.operators.components import connected_components, to_graph

    rnd = random.Random(7)
    names = [f"n{i:03d}" for i in range(120)]
    pairs = [(rnd.choice(names), rnd.choice(names)) for _ in range(90)] + [("n000", "absent")]
    uf = {v: v for v in names}

    def find(x):
        while uf[x] != x:
            uf[x] = uf[uf[x]]
            x = uf[x]
        return x

    for a, b in pairs:
        if a in uf and b in uf:
            ra, rb = find(a), find(b)
            if ra != rb:
                uf[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in names:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(m) for m in groups.values() for v in m}
    vertices = spark.createDataFrame([(v,) for v in names], "id string")
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == want
    df = spark.createDataFrame([("a", "b"), ("b", "t3_p")], "id string, parent_id string")
    v, e = to_graph(df)
    assert v.count() == 2 and sorted(map(tuple, e.collect())) == [("a", "b"), ("b", "t3_p")]


def test_walk_of_tops_only(spark):
    df = spark.createDataFrame([("a", "t3_p"), ("b", "gone")], "id string, parent_id string")
    w = ParentWalk(df, root=F.col("parent_id").startswith("t3_"))
    assert sorted((r.id, r.status, r.steps, r.reach) for r in w.tops.collect()) == [
        ("a", "root", 0, 1), ("b", "end", 0, 1)]
