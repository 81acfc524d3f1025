import numpy as np
import pytest
from pyspark.sql import functions as F

from threadweave.llm import neighbours
from threadweave.llm.embeddings import group_embeddings
from threadweave.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, id string"
ODD = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [])]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 24))
    near = base[rng.integers(0, 12, 140)] + rng.normal(size=(140, 24)) * 0.15
    return np.concatenate([base, near, base[:3]]).astype(np.float32)


def _table(spark, vectors, odd=ODD):
    return spark.createDataFrame([(i, v, "x") for i, v in [*enumerate(vectors.tolist()), *odd]], SCHEMA)


def test_links_equal_a_comparison_of_all_pairs(spark, vectors):
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    lowest = np.arange(len(unit))
    for _ in range(len(unit)):
        lowest = np.where(linked, lowest[None, :], len(unit)).min(axis=1)
    found = {r["vec_id"]: r for r in group_embeddings(_table(spark, vectors)).collect()}
    assert len(found) == len(vectors) + len(ODD)
    assert [found[i]["n_links"] for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(unit))] == lowest.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in ODD)


def test_search_finds_the_nearest(spark, vectors):
    found = nearest(_table(spark, vectors), F.col("id") % 20 == 0, k=5).collect()
    scores = vectors.astype(float) @ vectors.T.astype(float)
    expected = set()
    for q in range(0, len(vectors), 20):
        best = sorted((-scores[q, i], i) for i in range(len(vectors)) if i != q)[:5]
        expected |= {(q, i) for _, i in best}
    assert len({(r["query_id"], r["vec_id"]) for r in found} & expected) >= 0.9 * len(expected)
    assert all(r["score"] == pytest.approx(scores[r["query_id"], r["vec_id"]]) for r in found)


def test_copies_are_found_by_smallest_id(spark, vectors):
    equal = np.concatenate([vectors[:50], np.repeat(vectors[50:51], 300, axis=0)])
    found = nearest(_table(spark, equal), F.col("id") % 20 == 0, k=5).collect()
    of = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(0, 350, 20)}
    assert all(of[q] == [i for i in range(50, 56) if i != q][:5] for q in range(60, 350, 20))
    scores = equal.astype(float) @ equal[:41:20].T.astype(float)
    for column, q in enumerate((0, 20, 40)):
        assert of[q] == sorted((i for i in range(350) if i != q), key=lambda i: (-round(scores[i, column], 9), i))[:5]


def test_graph_of_split_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    rows = np.random.default_rng(5).normal(size=(4000, 24))
    rows[:500] = rows[0] + rows[:500] * 0.1
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "id long, vector array<double>")
    scores = rows @ rows.T
    np.fill_diagonal(scores, -2)
    best = np.argsort(-scores, axis=1)[:, :10]
    found = {r["id"]: {x["id"] for x in r["found"]} for r in neighbours.neighbour_graph(table).collect()}
    assert np.mean([len(found[i] & set(best[i].tolist())) / 10 for i in range(len(rows))]) >= 0.95


def test_many_equal_vectors_are_counted_exactly(spark, vectors):
    equal = [(i, v) for i, v in enumerate(vectors[:40].tolist())] + [(i, vectors[7].tolist()) for i in range(1000, 21000)]
    found = {r["vec_id"]: r for r in group_embeddings(_table(spark, vectors[:0], equal)).collect()}
    unit = vectors[:40].astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit[7] >= 0.9).sum() - 1
    assert len(found) == 20040
    assert found[7]["n_links"] == found[1000]["n_links"] == found[20999]["n_links"] == 20000 + near
    assert {found[i]["component_id"] for i in range(1000, 21000)} == {found[7]["component_id"]}


def test_search_leaves_small_clusters(spark):
    rng = np.random.default_rng(9)
    centres = np.eye(24)[:8] * 10
    rows = (np.repeat(centres, 15, axis=0) + rng.normal(size=(120, 24)) * 0.01).astype(np.float32)
    for n in (30, 120):
        found = nearest(_table(spark, rows[:n]), F.col("id") % 20 == 0).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == {q: 20 for q in range(0, n, 20)}
    found = nearest(_table(spark, rows[:9]), F.col("id") % 20 == 0).collect()
    assert sorted(r["vec_id"] for r in found) == list(range(1, 9))


def test_no_usable_rows(spark, vectors):
    assert group_embeddings(_table(spark, vectors[:0], [])).count() == 0
    assert nearest(_table(spark, vectors[:0]), F.col("id") % 20 == 0).count() == 0
