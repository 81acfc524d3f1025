from collections import defaultdict
from random import Random

from threadweave.operators.changes import changed_threads

#: Archives made up for the test: late parents, edits, moved replies, older crawls, copies, a loop and an orphan.
ROWS = [
    ("m1", "a", "t3_p", "text", 5), ("m1", "b", "t1_a", "text", 5), ("m1", "c", "t1_late", "text", 5), ("m1", "d", "t3_p", "", 5),
    ("m1", "x", "t1_y", "", 5), ("m1", "k", "t3_p", None, 5),
    ("m2", "a", "t3_p", "text", 5), ("m2", "b", "t1_a", "older", 4), ("m2", "late", "t1_d", "", 6), ("m2", "y", "t1_x", "", 6),
    ("m3", "b", "t1_a", "edited", 7), ("m3", "d", "t3_p", "", 8), ("m3", "e", "t5_q", "", 8), ("m3", "x", "t3_p", "", 9),
    ("m4", "d", "t1_a", "", 9), ("m4", "k", "t3_p", "", 9), ("m4", "gone", "t1_gone2", "", 9),
]


def _plain(rows):
    """Two full walks for each archive."""
    def threads(records):
        best = {}
        for _, i, parent, *values, crawl in records:
            if parent.startswith(("t1_", "t3_")) and (i not in best or crawl > best[i][-1]):
                best[i] = (parent, *values, crawl)
        found = defaultdict(dict)
        for i, (parent, *values, _) in best.items():
            at, seen = i, set()
            while at in best and at not in seen and not best[at][0].startswith("t3_"):
                seen.add(at)
                at = best[at][0].removeprefix("t1_")
            if at in best and at not in seen:
                found[at][i] = (parent, *values)
        return found

    out = set()
    for month in sorted({r[0] for r in rows}):
        before, after = threads([r for r in rows if r[0] < month]), threads([r for r in rows if r[0] <= month])
        for top in before.keys() | after.keys():
            if before.get(top) != after.get(top):
                status = "new" if top not in before else "gone" if top not in after else "changed"
                out.add((month, top, status, len(before.get(top, ())), len(after.get(top, ()))))
    return out


def _table(spark, rows):
    return spark.createDataFrame([(*r, None, 1, "s", "t3_p") for r in rows],
                                 "archive_file string, id string, parent_id string, body string, retrieved_on bigint, "
                                 "author string, score int, subreddit string, link_id string")


def test_equals_two_full_walks_for_each_archive(spark):
    rows = changed_threads(_table(spark, ROWS)).collect()
    assert {tuple(r) for r in rows} == _plain(ROWS) and len(rows) == len(_plain(ROWS))


def test_random_archives(spark):
    random = Random(1)
    names = [f"c{i}" for i in range(25)]
    rows = [(f"m{random.randrange(6)}", i, random.choice(["t3_p", "t5_q", *(f"t1_{x}" for x in names)]), random.choice("xy"), crawl)
            for crawl, i in enumerate(random.choices(names, k=120))]
    assert {tuple(r) for r in changed_threads(_table(spark, rows)).collect()} == _plain(rows)


def test_no_archives(spark):
    assert changed_threads(_table(spark, [])).count() == 0
