import re
from collections import defaultdict

import pytest

from threadweave.llm.mixing import SourceMix


def _rows():
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i % 97)) + "\n", "en", f"s{i % 3}") for i in range(300)]
    return rows + [(900, None, None, "s0"), (901, "lone", None, None), (902, " \t", "en", "s1"), (5, "again and again", "en", "s9")]


def test_sources_reach_their_targets(documents):
    shares = SourceMix(documents(_rows()), block_words=16).shares().collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text, *_ in _rows()]
    assert sorted(r["size"] for r in shares) == sorted(sizes)
    taken, target = defaultdict(int), {}
    for r in shares:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in taken)
    assert sum(target.values()) == pytest.approx(sum(sizes))
    assert target[3] == 9 and target[1] == 3  # the two small sources stop at three times their size


def test_texts_hold_the_words_taken(documents):
    table = documents(_rows())
    mix = SourceMix(table, block_words=16)
    texts = mix.texts()
    assert texts.columns == table.columns
    words = defaultdict(int)
    for r in texts.collect():
        words[r["doc_id"]] += len(r["text"].split())
        assert r["n_chars"] == len(r["text"])
    expected = defaultdict(int)
    for r in mix.shares().collect():
        expected[r["doc_id"]] += r["taken"]
    assert dict(words) == {i: n for i, n in expected.items() if n}
    again = SourceMix(table.repartition(7), block_words=16).shares()
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.shares().collect()))


def test_no_rows(documents):
    mix = SourceMix(documents([]))
    assert mix.shares().count() == mix.texts().count() == 0
