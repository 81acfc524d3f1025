"""Near-duplicate embeddings by cross-polytope hashing.

A hash turns a vector by random signs and fast Hadamard transforms, three times,
and takes the coordinate of the largest absolute value, with its sign. Three
hashes make a bucket of one table. Besides its own bucket, a vector also enters
those where one of the hashes takes its second choice. Vectors that share a
bucket are compared by cosine. Equal vectors are compared once, for all their copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.blocks import in_block_pairs, lowest_linked, pieces, together
from threadweave.operators.components import connected_components
from threadweave.session import checkpoint
from threadweave.sources.tables import read_table

MIN_COSINE = 0.9
TABLES, HASHES = 8, 3
#: Vectors compared at once.
BLOCK = 1000


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudorandom rotation of the rows, whose length is a power of two."""
    n, size = vectors.shape
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        vectors, step = vectors * sign, 1
        while step < size:
            pairs = vectors.reshape(n, size // (2 * step), 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            step *= 2
    return vectors


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each row: for each table its own and one for every second choice."""
    n, length = vectors.shape
    size = 1 << max(1, (length - 1).bit_length())
    padded, out = np.zeros((n, size)), []
    padded[:, :length] = vectors
    for table in range(TABLES):
        choices = []
        for k in range(HASHES):
            turned = rotate(padded, table * HASHES + k)
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            values = np.take_along_axis(turned, best, 1)
            order = np.argsort(-np.abs(values), axis=1, kind="stable")
            choices.append(np.take_along_axis(best * 2 + (values > 0), order, 1))
        for second in (None, *range(HASHES)):
            code = np.full(n, length * TABLES + table, np.int64)
            for k in range(HASHES):
                code = code * (2 * size) + choices[k][:, int(k == second)]
            out.append(code)
    return np.stack(out, axis=1)


def usable(vectors: DataFrame) -> DataFrame:
    """id and vector (doubles) of the vectors that have a direction: not null, finite throughout, not all zero.

    Rows that repeat an id count once, with the largest of their vectors.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where("vec_id IS NOT NULL").groupBy(F.col("vec_id").cast("long").alias("id"))
            .agg(F.max("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            found = buckets(as_matrix(rows.column(1)))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*batch.schema.names, "buckets"])


def _linked(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            ids, own = piece["id"].to_numpy(), piece["own"].to_numpy()
            vectors, entered = as_matrix(piece["vector"]), as_matrix(piece["buckets"])
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
            if piece["low"][0].as_py() != piece["high"][0].as_py():
                a, b = a[own[a] != own[b]], b[own[a] != own[b]]
            if not len(a):
                continue
            # A pair counts in the first bucket that it shares, and only there.
            first = np.full(len(a), True)
            for column in range(entered.shape[1]):
                table = slice(column - column % (HASHES + 1), column - column % (HASHES + 1) + HASHES + 1)
                value = entered[a, column]
                first &= ~((entered[b, table] == value[:, None]).any(axis=1) & (value < piece["group"][0].as_py()))
            n, copies = np.zeros(len(ids), np.int64), piece["copies"].to_numpy()
            np.add.at(n, a[first], copies[b[first]])
            np.add.at(n, b[first], copies[a[first]])
            lowest = lowest_linked(ids, a, b)
            some = np.flatnonzero((n > 0) | (lowest != ids))
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, n, lowest)], ["id", "n", "lowest"])
    return compare


def group_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of a cosine of at least ``min_cosine`` and group them.

    Needs vec_id and embedding; other columns are ignored. Returns for every
    vec_id n_links (other vectors linked to it), component_id (the smallest
    vec_id that links lead to) and kept (whether that is its own). Vectors that are
    null, zero or hold null or non-finite components, and those of other lengths,
    link with nothing. Rows that repeat a vec_id are one vector; rows without one
    are left out.
    """
    rows = checkpoint(usable(vectors))
    # The smallest id of equal vectors stands for all.
    distinct = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    hashed = checkpoint(distinct.select("id", "vector", "copies").mapInArrow(
        _hashed, "id long, vector array<double>, copies long, buckets array<long>"))
    entries = hashed.select("id", F.explode("buckets").alias("group"))
    shared = entries.groupBy("group").agg(F.count("*").alias("total")).where("total > 1")
    members = in_block_pairs(entries.join(shared, "group"), F.lit(1), F.col("total"), BLOCK)
    found = checkpoint(together(members.drop("total").join(hashed, "id")).select(
        "group", "low", "high", "own", "id", "vector", "copies", "buckets").mapInArrow(
        _linked(min_cosine), "id long, n long, lowest long"))

    ids = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("id")).distinct()
    others = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = hashed.join(others, "id", "left").select(
        "vector", F.col("id").alias("lowest"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    links = checkpoint(rows.join(known, "vector").select("id", "lowest", "n"))
    edges = found.select("id", "lowest").union(links.where("lowest < id").select("id", "lowest"))
    grouped = connected_components(ids, edges, src="id", dst="lowest")
    return grouped.join(links.select("id", "n"), "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return group_embeddings(read_table(spark, data_dir, "embeddings"))
