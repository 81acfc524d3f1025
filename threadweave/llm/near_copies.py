"""Near copies among documents: MinHash bands, odd sketches and full shingle sets.

Texts with equal shingle sets are one class. Classes whose MinHash samples agree
on a whole band are gathered into clusters, through one link for each class and
band, never one for each pair. Within a cluster, in blocks of bounded size,
classes are compared by odd sketches: bitmaps of the parity of their samples'
hashes, whose XOR has few bits for similar sets. Pairs that pass are compared on
their full sets, unless they are known to be in one group already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.batches import small_batches
from threadweave.llm.blocks import in_block_pairs, pieces, together
from threadweave.llm.shingles import mix, shingles
from threadweave.operators.components import connected_components
from threadweave.session import checkpoint
from threadweave.sources.tables import read_table

#: With these bands, two sets of similarity 0.85 share none with a chance of 1 in 10 million, of 0.8 of 1 in 70,000.
BANDS, ROWS = 28, 5
SKETCH_BITS = 512
#: Shingles in a block of a cluster.
BLOCK = 500_000
#: A link's sketch may differ by this many standard deviations more than expected.
DEVIATIONS = 6


@cache
def _seeds() -> tuple[np.ndarray, np.ndarray]:
    numbers = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
    return numbers[::2], numbers[1::2] | np.uint64(1)


def minhash(found: np.ndarray) -> np.ndarray:
    """BANDS * ROWS samples of a set of shingles that is not empty."""
    add, times = _seeds()
    lowest = np.full(len(add), np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        part = (found[start:start + 4096] ^ add[:, None]) * times[:, None]
        lowest = np.minimum(lowest, part.min(axis=1))
    return lowest


def bands(samples: np.ndarray) -> np.ndarray:
    """A bucket for each band of the samples."""
    rows, out = samples.reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out + rows[:, k])
    return out.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bit i is set if an odd number of samples hash to i."""
    bits = mix(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(x) for x in found], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in found], pa.binary()),
            pa.array([bands(minhash(x)) if len(x) else [] for x in found], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "content", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(text.as_py()).view(np.int64) for text in batch.column("text")]
        columns = [batch.column(name) for name in ("group", "low", "high", "own", "id")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.int64()))],
                                         ["group", "low", "high", "own", "id", "shingles"])


def _linked(percent: int):
    def groups(ids: np.ndarray, flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The smallest id in the group of each set."""
        sizes, lowest = np.diff(ends), ids.copy()
        samples = [minhash(flat[a:b].view(np.uint64)) for a, b in zip(ends, ends[1:])]
        sketches = np.stack([odd_sketch(x) for x in samples])
        share, k = percent / 100, BANDS * ROWS
        most_bits = 2 * (k * (1 - share) + DEVIATIONS * np.sqrt(k * share * (1 - share)))
        vocabulary, words = np.unique(flat, return_inverse=True)
        mine, open_ = np.zeros(len(vocabulary), bool), np.full(len(ids), True)
        for first in range(len(ids)):
            if not open_[first]:
                continue
            open_[first], group, at = False, [first], 0
            while at < len(group):
                i, at = group[at], at + 1
                others = np.flatnonzero(open_)
                small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                others = others[small * 100 >= large * percent]
                bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
                others = others[bits <= most_bits]
                if not len(others):
                    continue
                mine[words[ends[i]:ends[i + 1]]] = True
                n = sizes[others]
                starts = np.cumsum(n) - n
                places = np.arange(n.sum()) + np.repeat(ends[others] - starts, n)
                common = np.add.reduceat(mine[words[places]].astype(np.int64), starts)
                mine[words[ends[i]:ends[i + 1]]] = False
                linked = others[common * 100 >= (sizes[i] + n - common) * percent]
                open_[linked] = False
                group.extend(linked.tolist())
            lowest[group] = ids[group].min()
        return lowest

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            ids, sets = piece["id"].to_numpy(), piece["shingles"].combine_chunks()
            lowest = groups(ids, sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths())]))
            moved = lowest != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(lowest[moved])], ["id", "lowest"])
    return compare


def group_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` % of their sets of 5-word shingles.

    Needs doc_id and text; other columns are ignored. Returns doc_id, n_shingles
    (distinct), component_id (the smallest doc_id that links lead to) and kept
    (whether that is its own). A text of fewer than five words is one shingle; a
    text that is null or has no words links with nothing. Rows that share a doc_id
    are in one group; rows without a doc_id are left out.
    """
    texts = small_batches(documents).where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpoint(texts.mapInArrow(_signed, "doc_id long, n_shingles long, content binary, bands array<long>"))
    classes = (signed.where("n_shingles > 0").groupBy("content")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))
    entries = classes.select("id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    near = checkpoint(entries.join(shared, "band").where("id > leader").select("id", "leader").distinct())

    members = near.select("id").union(near.select(F.col("leader").alias("id"))).distinct()
    clusters = connected_components(members, near, src="id", dst="leader").withColumnRenamed("component", "group")
    sized = checkpoint(clusters.join(classes.select("id", "size").groupBy("id").agg(F.max("size").alias("size")), "id"))
    totals = sized.groupBy("group").agg(F.sum("size").alias("total"))
    blocks = in_block_pairs(sized.join(totals, "group"), F.col("size"), F.col("total"), BLOCK)
    sets = (blocks.join(texts, blocks["id"] == texts["doc_id"])
            .select("group", "low", "high", "own", "id", "text")
            .mapInArrow(_with_sets, "group long, low int, high int, own int, id long, shingles array<long>"))
    links = together(sets).mapInArrow(_linked(percent), "id long, lowest long")

    # Members of a class share its group, and rows of one doc_id too.
    same = (signed.where("n_shingles > 0").join(classes.select("content", "id"), "content")
            .where("doc_id > id").select(F.col("doc_id").alias("id"), F.col("id").alias("lowest")))
    ids = signed.select(F.col("doc_id").alias("id")).distinct()
    grouped = connected_components(ids, links.union(same), src="id", dst="lowest")
    return signed.join(grouped, signed["doc_id"] == grouped["id"]).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def keep_one_of_each(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all columns: the one with the smallest doc_id."""
    kept = group_documents(documents, percent).where("kept").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return group_documents(read_table(spark, data_dir, "documents"), percent=85)
