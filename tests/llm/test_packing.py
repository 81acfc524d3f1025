import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadweave.llm.packing import TOKENIZER_FILE, Capacity, best_fit, pack, tokenized_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
#: Made up to reach odd white space, punctuation next to words, several scripts, an added token and texts of many pieces.
TEXTS = ["", None, " ", "a", "It's 12 o'clock,  isn't it?\n\n  yes\t", "x.\nYou, é,\n\nA1b!? 's I've\n \n b!\n", "日本 語 x　 y  z",
         "one two " * 5000, "word " * 2046 + "end", "same", "same", "<|endoftext|> and <|endoftext|>", "x" * 30000]


@pytest.mark.parametrize("added", [True, False])
def test_pieces_are_the_documents_tokens(documents, added):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [t for t in TEXTS if added or "<|" not in (t or "")]
    table = documents([(i, text, None, None) for i, text in enumerate(texts)])
    found = defaultdict(list)
    for row in tokenized_pieces(table, TOKENIZER, 512).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert row["start"] == len(found[row["doc_id"]]) and row["length"] == len(ids) <= 512
        assert row["piece"] == 0 or len(ids) == 512
        found[row["doc_id"]] += ids
    assert dict(found) == {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}


@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, attention=4000),
                                      Capacity(100, documents=5, attention=2500)])
def test_every_limit_holds(spark, capacity):
    lengths = [1 + (i * i) % min(capacity.longest, 97) for i in range(3000)] + [7] * 2000
    table = spark.createDataFrame([(i % 4000, i // 4000, n, "x", -1) for i, n in enumerate(lengths)],
                                  "doc_id long, piece int, length long, part string, offset int")
    packed = pack(table, capacity)
    assert packed.columns == ["doc_id", "piece", "length", "part", "sequence_id", "offset"]
    sequences = defaultdict(list)
    for row in packed.collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert sorted(n for rows in sequences.values() for _, n in rows) == sorted(lengths)
    for rows in sequences.values():
        sizes = [n for _, n in sorted(rows)]
        assert [at for at, _ in sorted(rows)] == [sum(sizes[:i]) for i in range(len(sizes))]
        assert ([sum(sizes), len(sizes), sum(n * n for n in sizes)] <= capacity.limits).all()


@pytest.mark.parametrize("by", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, 5, 4000)])
def test_plan_is_that_of_one_piece_at_a_time(by, capacity):
    lengths = sorted((1 + i * i % 60 for i in range(1500)), reverse=True)
    left, limits = np.empty((0, 3)), capacity.limits
    for length in lengths:
        needs = np.array([length, 1, length**2])
        after = (left - needs) / limits
        worth = np.where((after >= 0).all(axis=1), (after**2).sum(axis=1) if by == "norm"
                         else -(left * needs / limits**2).sum(axis=1), np.inf)
        if not len(left) or worth.min() == np.inf:
            left, worth = np.vstack([left, limits]), np.append(worth, -np.inf)
        left[np.argmin(worth)] -= needs
    counts = {length: lengths.count(length) for length in set(lengths)}
    assert abs(best_fit(counts, capacity, by).sequences - len(left)) <= 0.01 * len(left)


def test_few_sequences_are_wasted():
    counts = {n: 1 + 5000 // n for n in range(1, 2049)}
    tokens = sum(n * k for n, k in counts.items())
    for by in "norm", "dot":
        assert best_fit(counts, Capacity(), by).sequences <= 1.01 * tokens / 2048 + 1


def test_pieces_that_cannot_fit(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 11)], "doc_id long, piece int, length long"), Capacity(10))


def test_no_rows(documents):
    pieces = tokenized_pieces(documents([]), TOKENIZER)
    assert pack(pieces.select("doc_id", "piece", "length", F.crc32("token_ids"))).count() == 0
