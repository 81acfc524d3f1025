"""Byte-level BPE: encoding texts by a rank file, and decoding.

Spark's regular expressions cut each text into words. Every batch of documents
keeps its distinct words once, as byte tokens, and merges neighbours in all of
them at the same time: in each step, every word merges its pair of lowest rank.
The documents then take the tokens of their words. No step shuffles, and no
document is cut.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.batches import small_batches
from threadweave.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word takes a step for each merge, so longer ones go to the library's own heap-based merge.
LONG_WORD_BYTES = 200
#: Documents are encoded together up to this many words.
BATCH_WORDS = 500_000
#: Distinct words that are merged at the same time.
MERGED_WORDS = 20_000
NO_MERGE = np.int64(1) << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token, space, rank on each line) with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merger(ranks: dict[bytes, int]) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from the bytes and sizes of many words to their token ids and numbers of tokens."""
    pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank for token, rank in ranks.items()
             for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
    keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
    made = np.array([*(pairs[key] for key in keys[:-1].tolist()), NO_MERGE])
    byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def merge(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens, word = byte_tokens[data], np.repeat(np.arange(len(sizes)), sizes)
        done = []
        while len(tokens):
            pair = np.append(tokens[:-1] << 32 | tokens[1:], -1)
            at = np.searchsorted(keys, pair)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            last = np.append(starts[1:], len(word)) - 1
            rank = np.where(keys[at] == pair, made[at], NO_MERGE)
            rank[last] = NO_MERGE
            lengths = last - starts + 1
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_ = lowest < NO_MERGE
            done.append((word[~open_], tokens[~open_]))
            here = np.flatnonzero(open_ & (rank == lowest))
            here = here[np.diff(word[here], prepend=-1) != 0]
            tokens[here] = rank[here]
            open_[here + 1] = False
            tokens, word = tokens[open_], word[open_]
        word, tokens = (np.concatenate([x[i] for x in done] or [np.empty(0, np.int64)]) for i in (0, 1))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    return merge


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and token_ids (array of int) of every row's whole text.

    The same ids as the tiktoken library gives with this rank file and
    ``PATTERN``, without special tokens. A null or empty text has no ids. Other
    columns are ignored and repeated rows stay.
    """
    ranks = read_ranks(rank_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = merger(ranks)
        encoder = cache(lambda: tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))

        def word_tokens(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The words' token ids, one after another, and where each word's begin and how many they are."""
            ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
            data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
            sizes = np.diff(ends)
            long = sizes > LONG_WORD_BYTES
            tokens, counts = [], np.zeros(len(sizes), np.int64)
            for lo in range(0, len(sizes), MERGED_WORDS):
                part = slice(lo, lo + MERGED_WORDS)
                mine = data[ends[lo] - ends[0]:ends[min(lo + MERGED_WORDS, len(sizes))] - ends[0]]
                made, counts[part] = merge(mine[~np.repeat(long[part], sizes[part])], np.where(long, 0, sizes)[part])
                tokens.append(made.astype(np.int32))
            starts, end = np.cumsum(counts) - counts, int(counts.sum())
            for i in np.flatnonzero(long):
                own = np.array(encoder().encode_ordinary(words[int(i)].as_py()), np.int32)
                starts[i], counts[i], end = end, len(own), end + len(own)
                tokens.append(own)
            return np.concatenate([np.empty(0, np.int32), *tokens]), starts, counts

        for batch in batches:
            counts = np.diff(batch.column(1).offsets.to_numpy())
            # A new part begins where the words so far pass a multiple of the limit.
            part = np.cumsum(counts, dtype=np.int64) // BATCH_WORDS
            for rows in np.split(np.arange(len(counts)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                docs = batch.slice(int(rows[0]), len(rows))
                coded = docs.column(1).flatten().dictionary_encode()
                tokens, starts, sizes = word_tokens(coded.dictionary)
                word, end = coded.indices.to_numpy(), np.cumsum(counts[rows])
                for lo in range(0, len(rows), 500):
                    mine = word[end[lo] - counts[rows[lo]]:end[min(lo + 500, len(rows)) - 1]]
                    n = sizes[mine]
                    before = np.concatenate([[0], np.cumsum(n)])
                    ids = tokens[np.arange(before[-1]) + np.repeat(starts[mine] - before[:-1], n)]
                    doc_ends = before[np.concatenate([[0], np.cumsum(counts[rows[lo:lo + 500]])])]
                    yield pa.RecordBatch.from_arrays([docs.column(0).slice(lo, 500), pa.ListArray.from_arrays(
                        pa.array(doc_ends, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "token_ids"])

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?U){PATTERN}"), F.lit(0))
    return small_batches(documents).select(F.col("doc_id").cast("long"), words.alias("words")).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>")


def _decoder(rank_file: str) -> Callable[[np.ndarray], bytes]:
    """A function from token ids to the bytes that they stand for."""
    ranks = read_ranks(rank_file)
    pieces = np.full(max(ranks.values()) + 1, b"", object)
    for token, rank in ranks.items():
        pieces[rank] = token
    return lambda ids: b"".join(pieces[ids])


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, token_ids and ``decoded``: the bytes that each row's token ids stand for."""
    decoded = _decoder(rank_file)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decoded(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(join, "doc_id long, token_ids array<int>, decoded binary")


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode all texts: doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit integers), decoded_sha256."""
    decoded = _decoder(rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in (x.values.to_numpy() for x in batch.column(1)):
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(decoded(ids)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[i] for row in rows], kind)
                                    for i, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(documents, rank_file).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, by the rank file in the folder TOKENIZER_DIR."""
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
