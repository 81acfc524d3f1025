"""Packing tokenized documents into sequences of a fixed length, by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost, the sum of its
documents' squared lengths. All three depend on the lengths alone, so the plan needs
only the number of pieces of each length, which the sequence length bounds. From the
longest to the shortest, pieces go to the sequence whose remaining capacities suit
them best, many equal sequences at a time. Every piece then finds its place
by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadweave.llm.batches import small_batches
from threadweave.llm.words import gathered, words
from threadweave.session import checkpoint
from threadweave.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
#: Ends each document.
END_ID = 0
#: Distinct words encoded at once.
ENCODED = 20_000
#: Pieces of one length that are put in order together.
RUN_ROWS = 20_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most. Without a limit of documents or attention cost, only tokens bind."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2])

    @property
    def longest(self) -> int:
        """The longest piece that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.limits[2])))


@dataclass
class Plan:
    """Runs of pieces of one length: one after another, they go to one sequence after another, all to one offset."""

    #: Length and number of the first piece of each run, in order.
    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    @staticmethod
    def key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 43 | number

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, from their lengths and their numbers among those of that length."""
        key = self.key(length, number)
        run = np.searchsorted(self.keys, key, "right") - 1
        return self.sequence[run] + key - self.keys[run], self.offset[run]


def best_fit(counts: dict[int, int], capacity: Capacity, by: str = "norm", weights: tuple[float, ...] = (1, 1, 1)) -> Plan:
    """A plan for ``counts[length]`` pieces of each length.

    Among the sequences with room for a piece under every limit, ``norm`` takes the one
    whose weighted remaining capacities would be the smallest vector, ``dot`` the one whose
    remaining capacities have the largest weighted dot product with the piece's needs.
    """
    limits = capacity.limits
    scale = np.array(weights) / limits.astype(float) ** 2
    # Groups of sequences with equal remaining capacities: these, the first sequence and the number of sequences.
    left, first, size = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        needs, open_, number = np.array([length, 1, length**2]), counts[length], 0
        useful = left[:, 0] >= min(counts)
        left, first, size = left[useful], first[useful], size[useful]
        while open_:
            fits = np.flatnonzero((left >= needs).all(axis=1))
            if not len(fits):
                new = -(-open_ // int((limits // needs).min()))
                left, first, size = np.vstack([left, limits]), np.append(first, sequences), np.append(size, new)
                sequences += new
                continue
            worth = -(left[fits] * needs) @ scale if by == "dot" else (left[fits] - needs).astype(float) ** 2 @ scale
            best = fits[np.argmin(worth)]
            taken = min(open_, int(size[best]))
            if taken < size[best]:
                left, first = np.vstack([left, left[best]]), np.append(first, first[best] + taken)
                size = np.append(size, size[best] - taken)
                size[best] = taken
            runs.append((length, number, first[best], limits[0] - left[best, 0]))
            left[best] -= needs
            open_, number = open_ - taken, number + taken
    length, number, sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(Plan.key(length, number), sequence, offset, sequences)


#: Rules that are tried; the plan with the fewest sequences is used.
RULES = (("norm", (1, 1, 1)), ("norm", (1, 0, 0)), ("dot", (1, 1, 1)))


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Give every row of ``pieces`` a place in as few sequences as the rules find: adds sequence_id and offset.

    Needs doc_id, piece and length, which is from 1 to ``capacity.longest``; other
    columns stay, except for those of the added names. Within a sequence, offsets leave
    no gaps. No rows need no sequence.
    """
    rows = checkpoint(pieces.drop("sequence_id", "offset"))
    counts = {row["length"]: row["n"] for row in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity.longest:
        raise ValueError(f"pieces must have 1 to {capacity.longest} tokens")
    plan = min((best_fit(counts, capacity, *rule) for rule in RULES), key=lambda plan: plan.sequences)

    # Pieces of one length are numbered in independent parts.
    parts = rows.sparkSession.createDataFrame([(length, 1 + n // RUN_ROWS) for length, n in counts.items()],
                                              "length long, parts long")
    dealt = (rows.select(F.struct("*").alias("row"), "doc_id", "piece", "length").join(F.broadcast(parts), "length")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts")))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (dealt.withColumn("number", F.row_number().over(within) - 1).join(before, ["length", "part"])
            .select("row.*", place("length", F.col("before") + F.col("number")).alias("place"))
            .select(*rows.columns, "place.*"))


def _encoded(tokenizer: Tokenizer, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, one after another, and each word's number of tokens."""
    ids, sizes, model = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], tokenizer.model
    for at in range(0, len(distinct), ENCODED):
        some = distinct.slice(at, ENCODED)
        # Words of ASCII letters need no further splitting; the model shows their space as another character.
        plain = pc.match_substring_regex(some, "^ ?[A-Za-z]+$").to_numpy(zero_copy_only=False)
        letters = pc.replace_substring(some.filter(pa.array(plain)), " ", "\u0120").to_pylist()
        other = tokenizer.encode_batch_fast(some.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        of_letters, of_others = ([token.id for token in model.tokenize(word)] for word in letters), (x.ids for x in other)
        found = [next(of_letters if here else of_others) for here in plain]
        sizes.append(np.array([len(word) for word in found]))
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
    return np.concatenate(ids), np.concatenate(sizes)


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every row's text, then ``END_ID``, cut into pieces of at most ``longest``.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and
    token_ids (little-endian unsigned 32-bit integers). Only a document's first piece
    may be shorter than ``longest``. A null or empty text is the end token alone.
    Other columns are ignored and repeated rows stay.
    """
    names = ["doc_id", "piece", "start", "length", "token_ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        for batch in batches:
            # Added tokens are found in a whole text, so punctuation in them must not be cut off.
            whole = any(pc.any(pc.match_substring(batch.column(1), token)).as_py() for token in added)
            for part in words(batch.column(1), marks=not whole):
                ids, sizes = _encoded(tokenizer, part.distinct)
                rows, stops = [], np.cumsum(sizes)
                for doc_id, first, last in zip(batch.column(0)[part.rows].to_pylist(), part.starts, part.starts[1:]):
                    tokens = np.append(gathered(ids, stops, sizes, part.index[first:last]), np.uint32(END_ID)).astype("<u4")
                    cuts = [0, *range((len(tokens) - 1) % longest + 1, len(tokens) + 1, longest)]
                    rows += [(doc_id, i, a, b - a, tokens[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    texts = small_batches(documents).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, token_ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens, by the tokenizer in the folder TOKENIZER_DIR, with a checksum of each piece's ids."""
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
