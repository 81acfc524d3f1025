import random

from threadweave.llm.near_copies import group_documents, keep_one_of_each
from threadweave.llm.shingles import shingles


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    lowest = {i: i for i, *_ in rows}
    sets = [(i, _set(text)) for i, text, *_ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and lowest[j] < lowest[i]:
                    lowest[i], changed = lowest[j], True
    return lowest


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for start in range(0, 120, 12):
        words = rng.choices(vocabulary, k=120)
        for i in range(start, start + 12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = "changed"
            rows.append((i, (" " if i % 2 else "\n").join(copy).upper(), "en", "s"))
    rows += [(200, None, None, None), (201, "", None, None), (202, " \t", None, None), (203, "two words", None, None),
             (204, "Two  WORDS", None, None), (205, "two", None, None), (206, "é É", None, None), (207, "é é", None, None)]
    for percent in (80, 85):
        found = group_documents(documents(rows), percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == _expected(rows, percent)
        assert all(r["n_shingles"] == len(_set(dict((i, t) for i, t, *_ in rows)[r["doc_id"]])) for r in found)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_row_of_repeats_stays(documents):
    table = documents([(1, "a b c d e f", "en", "s")] * 3 + [(2, "A b c d e f", None, None), (None, "x", None, None)])
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert [r["doc_id"] for r in kept.collect()] == [1]
    assert group_documents(documents([])).count() == 0


def test_shingles_of_long_texts_depend_on_words_only():
    assert len(shingles("a b c d e " * 50_000)) == 5
    assert (shingles("One two  three four five six") == shingles("one TWO three\tfour five six\n")).all()
