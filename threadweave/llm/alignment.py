"""Aligning the tokens of two tokenizers: a byte-level BPE and a piece model.

Both libraries report which characters a token spans. These spans are the coarse
cuts, and exact for plain text. Where a character takes several bytes, or a piece is
a single byte, the bytes that the tokens decode to give the exact ends. Both
tokenizers always end a token before a single space, so each distinct word is
aligned once for all its occurrences. How often two ids are linked in the whole corpus
is counted first; there are few such pairs, since of two tokens that end together the
shorter one is the end of the longer one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadweave.llm.batches import small_batches
from threadweave.llm.words import gathered, words
from threadweave.session import materialize
from threadweave.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct words encoded at once.
ENCODED = 4_000
#: Words whose alignment a worker remembers.
REMEMBERED = 200_000


def _byte_alphabet() -> dict[str, int]:
    """The bytes that the characters of byte-level tokens stand for: printable ones themselves, the rest from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass
class Tokens:
    """The tokens of many words, one word after another."""

    ids: np.ndarray
    #: Tokens of each word.
    sizes: np.ndarray
    #: Where each token ends in its word, by the library's span.
    ends: np.ndarray


class Vocabulary:
    """What a tokenizer's tokens stand for."""

    def __init__(self, decoded: list[bytes], last: bytes) -> None:
        self.bytes, self.lengths = np.array(decoded, object), np.array([len(x) for x in decoded])
        #: Each id as text, within its side of a group and at the end of it.
        self.shown = np.array([[str(i).encode() + end for end in (b",", last)] for i in range(len(decoded))], object)

    def exact_ends(self, tokens: Tokens, coarse: np.ndarray) -> np.ndarray:
        """Where tokens end in their words: as spanned in words marked ``coarse``, else by the decoded bytes."""
        total = np.cumsum(self.lengths[tokens.ids])
        starts = np.concatenate([[0], total])[np.cumsum(tokens.sizes) - tokens.sizes]
        return np.where(np.repeat(coarse, tokens.sizes), tokens.ends, total - np.repeat(starts, tokens.sizes))

    def spells(self, tokens: Tokens, wanted: list[bytes]) -> np.ndarray:
        """Whether the tokens of each word decode to it."""
        stops = np.cumsum(tokens.sizes)
        sizes = np.bincount(np.repeat(np.arange(len(wanted)), tokens.sizes), self.lengths[tokens.ids], len(wanted))
        if (sizes == [len(word) for word in wanted]).all() and b"".join(self.bytes[tokens.ids]) == b"".join(wanted):
            return np.full(len(wanted), True)
        return np.array([b"".join(self.bytes[tokens.ids[stop - n:stop]]) == word
                         for word, stop, n in zip(wanted, stops, tokens.sizes)], bool)


@dataclass
class AlignedWords:
    """What alignment finds for each word, and its links, one word after another."""

    good: np.ndarray
    a_tokens: np.ndarray
    b_tokens: np.ndarray
    #: The groups: ids of one tokenizer, ``|``, ids of the other, ``;``.
    groups: np.ndarray
    #: Ids that end together, the first in the upper 32 bits.
    links: np.ndarray
    n_links: np.ndarray

    def take(self, some: np.ndarray) -> AlignedWords:
        return AlignedWords(self.good[some], self.a_tokens[some], self.b_tokens[some], self.groups[some],
                            gathered(self.links, np.cumsum(self.n_links), self.n_links, some), self.n_links[some])

    @staticmethod
    def joined(parts: list[AlignedWords]) -> AlignedWords:
        return AlignedWords(*(np.concatenate([getattr(x, field.name) for x in parts]) for field in fields(AlignedWords)))


class Aligner:
    """Aligns words, each beginning with a space, by both tokenizers."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.byte_level = Tokenizer.from_file(byte_file)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        alphabet, n = _byte_alphabet(), self.byte_level.get_vocab_size()
        self.a = Vocabulary([bytes(alphabet.get(c, 0) for c in self.byte_level.id_to_token(i)) for i in range(n)], b"|")
        n = self.pieces.get_piece_size()
        self.single = np.array([self.pieces.is_byte(i) for i in range(n)])
        names = [self.pieces.id_to_piece(i) for i in range(n)]
        self.b = Vocabulary([bytes([int(name[3:5], 16)]) if single else name.replace("\u2581", " ").encode()
                             for name, single in zip(names, self.single)], b";")
        none = np.empty(0, np.int64)
        self.known = pa.array([], pa.string())
        self.remembered = AlignedWords(none.astype(bool), none, none, none.astype(object), none, none)

    def byte_tokens(self, some: list[str]) -> Tokens:
        found = self.byte_level.encode_batch(some, add_special_tokens=False)
        sizes = np.array([len(word) for word in found])
        spans = chain.from_iterable(word.offsets for word in found)
        return Tokens(np.fromiter(chain.from_iterable(word.ids for word in found), np.int64, sizes.sum()), sizes,
                      np.fromiter((end for _, end in spans), np.int64, sizes.sum()))

    def piece_tokens(self, some: list[str]) -> Tokens:
        # The model adds the first space itself.
        found = [word.pieces for word in self.pieces.encode([word[1:] for word in some], return_type="proto", num_threads=1)]
        sizes = np.array([len(word) for word in found])
        both = np.fromiter((piece.id << 32 | piece.end + 1 for word in found for piece in word), np.int64, sizes.sum())
        return Tokens(both >> 32, sizes, both & 0xFFFFFFFF)

    def align(self, some: list[str]) -> AlignedWords:
        """The alignment of each word; one that either tokenizer changes is not good and has no tokens."""
        a, b, encoded = self.byte_tokens(some), self.piece_tokens(some), [word.encode() for word in some]
        lengths = np.array([len(word) for word in encoded])
        plain = np.array([word.isascii() for word in some])
        plain &= np.bincount(np.repeat(np.arange(len(some)), b.sizes), self.single[b.ids], len(some)) == 0
        good = self.a.spells(a, encoded) & self.b.spells(b, encoded)
        before = np.cumsum(lengths) - lengths

        def kept(tokens: Tokens, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
            mine = np.repeat(good, tokens.sizes)
            return tokens.ids[mine], (vocabulary.exact_ends(tokens, plain) + np.repeat(before, tokens.sizes))[mine]

        (a_ids, a_ends), (b_ids, b_ends) = kept(a, self.a), kept(b, self.b)
        cuts, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        word = np.searchsorted(before, cuts - 1, "right") - 1
        links = a_ids[a_last] << 32 | b_ids[b_last]

        # A group's own tokens, then those of the other side.
        a_shown, b_shown = (v.shown[ids, np.isin(np.arange(len(ids)), last).astype(int)]
                            for v, ids, last in ((self.a, a_ids, a_last), (self.b, b_ids, b_last)))
        group = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(group, kind="stable")
        shown = np.concatenate([a_shown, b_shown])[order]
        stops = np.cumsum(np.where(good, a.sizes + b.sizes, 0))
        texts = np.array([b"".join(shown[start:stop]) for start, stop in zip([0, *stops], stops)] + [b""], object)[:-1]
        return AlignedWords(good, a.sizes, b.sizes, texts, links, np.bincount(word, minlength=len(some)))

    def look_up(self, distinct: pa.Array, index: np.ndarray) -> tuple[AlignedWords, np.ndarray]:
        """Alignments of at least the words ``distinct``, and where those of the occurrences ``index`` are among them.

        Words that occur again are remembered for later texts, as long as there is room.
        """
        place, n = pc.index_in(distinct, value_set=self.known), len(self.known)
        new = np.flatnonzero(place.is_null())
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[new] = n + np.arange(len(new))
        fresh = distinct.take(pa.array(new))
        found = AlignedWords.joined([self.remembered, *(self.align(fresh.slice(at, ENCODED).to_pylist())
                                                        for at in range(0, len(fresh), ENCODED))])
        again = np.flatnonzero(np.bincount(index, minlength=len(distinct))[new] > 1)[:REMEMBERED - n]
        if len(again):
            self.known = pa.concat_arrays([self.known, fresh.take(pa.array(again))])
            self.remembered = AlignedWords.joined([self.remembered, found.take(n + again)])
        return found, place[index]


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner that a worker uses for all its tasks."""
    return Aligner(byte_file, piece_file)


def align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every row's whole text, a space before it, by both tokenizers.

    Returns doc_id, n_a and n_b (tokens), groups and links. Each place where tokens of
    both end cuts off a group, written ``a1,a2|b1;a3|b2,b3``; its last two tokens are
    linked, as id of the first tokenizer << 32 | id of the second. Special tokens in a text
    are plain text. A text that is null or empty, or that a tokenizer changes, has no
    tokens. Other columns are ignored and repeated rows stay.
    """
    names = ["doc_id", "n_a", "n_b", "groups", "links"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        both = aligner(byte_file, piece_file)
        for batch in batches:
            for part in words(batch.column(1)):
                found, index = both.look_up(part.distinct, part.index)
                rows, stops = [], np.cumsum(found.n_links)
                for doc_id, first, last in zip(batch.column(0)[part.rows].to_pylist(), part.starts, part.starts[1:]):
                    word = index[first:last]
                    if not found.good[word].all():
                        word = word[:0]
                    rows.append((doc_id, found.a_tokens[word].sum(), found.b_tokens[word].sum(),
                                 b"".join(found.groups[word])[:-1], gathered(found.links, stops, found.n_links, word)))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")
    return small_batches(documents).select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of a corpus in order, how often each occurs, and whether no link of its second id occurs more often.

    They fit on one machine however large the corpus is: two linked tokens end together, so
    there are no more links than ends of tokens.
    """
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toPandas()
    found = found.sort_values("link")
    links, counts = found["link"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    most = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, links & 0xFFFFFFFF, counts)
    return links, counts, counts == most[links & 0xFFFFFFFF]


def alignment_digests(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Figures of every document's alignment, and how common its links are in the corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the most frequent of
    their second id), count_sum (the corpus-wide counts of all links) and groups_sha256,
    which is '' for a document without tokens.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = materialize(align(documents, byte_file, piece_file).select("doc_id", "n_a", "n_b", digest, "links"), "alignment")
    links, counts, best = link_counts(found)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = np.searchsorted(links, batch.column("links").flatten().to_numpy())
            stops = np.cumsum(batch.column("links").value_lengths().to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[mine])])[np.concatenate([[0], stops])].astype(np.int64))
                    for x in (best, counts)]
            n = batch.column("links").value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n, n, *map(pa.array, sums), batch.column("groups_sha256")],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return found.mapInArrow(total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents by the two tokenizers in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_FILE),
                             os.path.join(folder, PIECE_FILE))
