"""Comparing all members of a group with each other, however large the group is.

A group is dealt into blocks of a bounded size, and each pair of its blocks is one
piece of work: two blocks' rows, sorted next to each other, read in one go. So no
task holds more than two blocks, and only what a comparison finds leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(members: DataFrame, weight: Column, total: Column, limit: int) -> DataFrame:
    """One row of ``members`` (with the columns group and id) for each pair of blocks that its block is in.

    ``weight`` is a row's size, ``total`` that of its group and ``limit`` about the most
    that a block holds. Adds low and high, the numbers of the two blocks, and
    own, the row's block.
    """
    blocks = F.greatest(F.lit(1), F.ceil(total / limit)).cast("int")
    return (members.withColumn("own", F.pmod(F.xxhash64("id", "group"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other"))


def together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each pair of blocks next to each other."""
    return rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one pair of blocks after another, from rows in the order of :func:`together`."""
    held: list[pa.RecordBatch] = []

    def key(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(name)[row].as_py() for name in ("group", "low", "high"))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name).to_numpy() for name in ("group", "low", "high")]
        cuts = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if held and start == 0 and key(held[-1], 0) != key(batch, 0) or held and start > 0:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(int(start), int(end - start)))
    if held:
        yield pa.Table.from_batches(held)


def lowest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position of ``ids``, the smallest id that it reaches over the links (a[i], b[i])."""
    lowest = ids.copy()
    while len(a):
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        if (lowest == before).all():
            break
    return lowest
