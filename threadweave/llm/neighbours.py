"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

Vectors are first compared within the cells of a few cross-polytope hashes, whose
number follows the size of the table. This gives each some neighbours. Then NN-descent improves the lists: the
neighbours of a vector, in both directions, meet in a join and are compared with
each other, again and again until few lists change. A query starts from its own
list and keeps looking at the neighbours of the best vectors it has found, until
those have all been looked at. One more link leads from each vector to another at
random, through all of them in turn, so a search can leave a cluster that is too
small for it. Equal vectors are one in the graph, and each one found stands for all
its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadweave.llm.blocks import pieces, together
from threadweave.llm.embeddings import as_matrix, rotate, usable
from threadweave.operators.numbering import numbered
from threadweave.session import checkpoint
from threadweave.sources.tables import read_table

#: Neighbours in a vector's list.
LINKS = 32
#: Cells that a vector is in, one of each table of hashes.
TABLES = 4
#: Vectors of a cell compared at once. A cell of the usual size fills an eighth of it.
BLOCK = 4000
#: Descent ends with a round that renews no more than this share of all links.
FEW_NEW = 0.05
#: Best vectors that a search looks at the neighbours of.
WIDTH = 128
LISTS = "id long, found array<struct<score:float,id:long>>"


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, n: int, least: np.ndarray | None = None
          ) -> pa.RecordBatch:
    """For each row of ``scores``, the ``n`` highest with the ids of their columns, not below ``least``."""
    scores = np.where(own[:, None] == ids[None, :], -np.inf, scores)
    n = min(n, len(ids))
    at = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    top = np.take_along_axis(scores, at, 1)
    keep = top > (-np.inf if least is None else least[:, None])
    pairs = pa.StructArray.from_arrays([pa.array(top[keep].astype(np.float32)), pa.array(ids[at[keep]])], ["score", "id"])
    ends = pa.array(np.concatenate([[0], np.cumsum(keep.sum(axis=1))]), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(own), pa.ListArray.from_arrays(ends, pairs)], ["id", "found"])


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        ids, codes = piece["id"].to_numpy(), _codes(piece["code"])
        for start in range(0, len(ids), 1000):
            yield _best(codes[start:start + 1000] @ codes.T, ids, ids[start:start + 1000], LINKS)


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        ids, codes = piece["id"].to_numpy(), _codes(piece["code"])
        yield _best(codes @ codes.T, ids, ids, LINKS // 2, piece["least"].to_numpy())


def _merged(lists: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One list for each id, the best of all its lists, and how many of its links are not in ``before``."""
    lists = lists.withColumn("old", F.lit(False))
    if before is not None:
        lists = lists.union(before.select("id", "found", F.lit(True)))
    both = F.array_distinct(F.flatten(F.collect_list("found")))
    old = F.flatten(F.collect_list(F.when(F.col("old"), F.col("found.id"))))
    return (lists.groupBy("id").agg(F.slice(F.sort_array(both, asc=False), 1, LINKS).alias("found"), old.alias("old"))
            .select("id", "found", F.size(F.array_except("found.id", "old")).alias("new")))


def _cells(codes: np.ndarray, n_cells: int) -> np.ndarray:
    """The cell of each row in every table: the coordinate that is largest after a rotation, for as many as it takes."""
    size = 1 << max(1, (codes.shape[1] - 1).bit_length())
    padded, out = np.zeros((len(codes), size)), []
    padded[:, :codes.shape[1]] = codes
    for table in range(TABLES):
        cell, open_, seed = np.full(len(codes), table, np.int64), n_cells, table
        while open_ > 1:
            turned = rotate(padded, seed)
            best = np.abs(turned).argmax(axis=1)
            parts = min(open_, 2 * size)
            cell = cell * parts + (2 * best + (turned[np.arange(len(turned)), best] > 0)) % parts
            open_, seed = -(-open_ // parts), seed + TABLES
        out.append(cell * TABLES + table)
    return np.stack(out, axis=1)


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """For each id of ``vectors`` (id, vector), its list ``found`` of near vectors, best first.

    One more coordinate gives all vectors the same length, so that those of the
    largest inner product are also the nearest.
    """
    total, longest = vectors.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    longest = longest or 0.0
    n_cells = 1 + 8 * total // BLOCK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = as_matrix(batch.column(1))
            rest = np.sqrt(np.maximum(0, longest - (rows * rows).sum(axis=1, keepdims=True)))
            codes = np.concatenate([rows, rest], axis=1).astype(np.float32)
            cells = _cells(codes, n_cells)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x.tobytes() for x in codes], pa.binary()),
                pa.array(list(cells), pa.list_(pa.int64()))], ["id", "code", "cells"])

    placed = checkpoint(vectors.select("id", "vector").mapInArrow(place, "id long, code binary, cells array<long>"))
    cells = placed.select("id", F.explode("cells").alias("group"))
    sizes = cells.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (placed.select("id", "code", F.explode("cells").alias("group")).join(sizes, "group")
             .select("group", F.pmod(F.xxhash64("id", "group"), "blocks").alias("low"), F.lit(0).alias("high"), "id", "code"))
    graph = checkpoint(_merged(together(dealt).mapInArrow(_in_cells, LISTS)))
    while True:
        links = graph.select("id", F.explode("found").alias("to")).select("id", F.col("to.id").alias("to"))
        few = Window.partitionBy("id").orderBy(F.xxhash64("id", "to"))
        back = (links.select(F.col("to").alias("id"), F.col("id").alias("to"))
                .withColumn("n", F.row_number().over(few)).where(F.col("n") <= LINKS).drop("n"))
        around = links.union(back).distinct().select(F.col("id").alias("group"), F.col("to").alias("id"))
        known = placed.join(graph, "id").select("id", "code", F.when(
            F.size("found") >= LINKS, F.element_at("found", -1)["score"]).otherwise(float("-inf")).alias("least"))
        meeting = around.join(known, "id").withColumns({"low": F.lit(0), "high": F.lit(0)})
        graph = checkpoint(_merged(together(meeting).mapInArrow(_around, LISTS), graph))
        new, links = graph.agg(F.sum("new"), F.sum(F.size("found"))).first()
        if (new or 0) <= FEW_NEW * (links or 0):
            return graph.select("id", "found")


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            score = (as_matrix(batch.column(2)) * as_matrix(batch.column(3))).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)],
                                             ["query", "id", "score"])


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: query_id, rank, vec_id, score.

    Needs vec_id and embedding; other columns are ignored. ``queries`` selects rows
    by vec_id; every other row is a candidate. Equal scores go to the smaller
    vec_id. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than most. Rows that repeat a vec_id
    are one vector.
    """
    rows = checkpoint(usable(vectors))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common["n"] if common else 0))
    # No result needs more than the k + 1 smallest ids of equal vectors, one of which may be the query's own.
    alike = Window.partitionBy("vector").orderBy("id")
    distinct = checkpoint(rows.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
                          .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("copies"))
                          .select(F.col("copies")[0].alias("id"), "vector", "copies"))
    ring = checkpoint(numbered(distinct.select("id"), [F.xxhash64("id"), F.col("id")]))
    after = ring.select(F.col("id").alias("next"), (F.col("number") - 1).alias("number")).union(
        ring.where("number = 0").select("id", F.lit(ring.count() - 1)))
    links = checkpoint(neighbour_graph(distinct.select("id", "vector")).join(ring.join(after, "number"), "id").select(
        "id", F.array_union("found.id", F.array("next")).alias("links")))
    wanted = rows.where(queries).select(F.col("id").alias("query_id"), F.col("vector").alias("asked"))
    asked = checkpoint(distinct.join(wanted.select(F.col("asked").alias("vector")).distinct(), "vector", "left_semi")
                       .select(F.col("id").alias("query"), F.col("vector").alias("asked")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.join(asked, "query").join(distinct, "id").select("query", "id", "asked", "vector").mapInArrow(
            _scored, "query long, id long, score double")

    pool = checkpoint(score(asked.select("query", F.col("query").alias("id"))).withColumn("open", F.lit(True)))
    while pool.where("open").limit(1).count():
        new = (pool.where("open").select("query", "id").join(links, "id").select("query", F.explode("links").alias("id"))
               .distinct().join(pool, ["query", "id"], "left_anti"))
        pool = checkpoint(pool.withColumn("open", F.lit(False)).union(score(new).withColumn("open", F.lit(True)))
                          .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= max(WIDTH, k + 1))
                          .drop("rank"))
    near = (pool.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
            .join(distinct.select("id", "copies"), "id").select("query", "score", F.explode("copies").alias("id"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (wanted.join(asked.join(near, "query"), "asked").select("query_id", F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("vec_id"), "one.score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
