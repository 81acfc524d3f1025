import re
from collections import Counter, defaultdict

import pytest

from threadweave.llm.divergence import source_divergence


def _plain(rows, min_documents, top):
    """The same audit by dense counting."""
    terms = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
                                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for _, text, lang, source in rows]
    out = set()
    for lang in {x[0] for x in terms}:
        docs, counts = Counter(), defaultdict(Counter)
        for _, source, found in (x for x in terms if x[0] == lang):
            docs.update(set(found))
            counts[source].update(found)
        kept = [t for t, n in docs.items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {source: shares(count) for source, count in counts.items()}
        q = shares(sum(counts.values(), Counter()))
        for s in p:
            far = sorted((-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in p if o != s)
            more = sorted((-((p[s][t] - q[t])**2 // (p[s][t] + q[t])), t.encode())
                          for t in kept if counts[s][t] and p[s][t] > q[t])
            for part, items in ("pair", far), ("term", more[:top]):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


#: Made up: languages with and without kept terms, sources without terms, nulls, ties, repeated rows.
ROWS = [(i, f"The word{'abcdefg'[i % 7]} É日本 of-{'xyz'[i % 3]} THE " * (i % 5) + "tie tied", ("en", "de", None, "zh TW")[i % 4],
         ("a", "b", "c d", None, "é", "")[i % 6]) for i in range(120)]
ROWS += [(200, None, "en", "silent"), (201, "12 34 !", "en", "numbers"), (202, "rare words", "xx", "a"),
         (203, None, "xx", "b"), ROWS[5], ROWS[5], (204, "long " * 20000, "de", "a")]


@pytest.mark.parametrize("min_documents, top", [(1, 3), (4, 10), (10**6, 10)])
def test_equals_dense_counting(documents, min_documents, top):
    found = source_divergence(documents(ROWS), min_documents, top).collect()
    assert {tuple(row) for row in found} == _plain(ROWS, min_documents, top)
    assert len(found) == len({tuple(row) for row in found})


def test_no_rows(documents):
    assert source_divergence(documents([])).count() == 0
