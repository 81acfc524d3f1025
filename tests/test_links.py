from pyspark.sql import functions as F

from threadweave.functions.links import EMBEDDED, EXACT, is_store_key, link_candidates, link_target

CASES = [
    ("/r/pics", "pics", "pics"),
    ("r/pics", "pics", "pics"),
    ("r/Pics", "Pics", "Pics"),
    ("r/pics\n", "pics", "pics"),
    ("r/pics\r\n", "pics", "pics"),
    ("r/pics\r", "pics", "pics"),
    ("r/pics\u0085", "pics", "pics"),
    ("r/pics\u2028", "pics", "pics"),
    ("r/pics\n\n", "", "pics"),
    ("r/pics ", "", "pics"),
    ("/r/pics/", "", "pics"),
    (" /r/pics", "", "pics"),
    ("see /r/pics", "", "pics"),
    ("/r/a /r/b", "", "a"),
    ("r/a-b", "", "a"),
    ("/R/pics", "", ""),
    ("for/ever", "", ""),
    ("xr/pics", "", ""),
    ("ér/pics", "", "pics"),
    ("", "", ""),
    (None, None, None),
]


def test_link_patterns(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(CASES)], "i int, body string")
    got = {r.i: (r.e, r.m) for r in df.select("i", link_target("body", EXACT).alias("e"),
                                               link_target("body", EMBEDDED).alias("m")).collect()}
    for i, (body, exact, embedded) in enumerate(CASES):
        assert got[i] == (exact, embedded), body


def test_candidates_and_keys(spark):
    df = spark.createDataFrame([("(r/a)r/b x",), ("r/x/ r/x, r/y\tz",), ("r/été",), (None,)], "body string")
    found = sorted(r.c for r in df.select(F.explode(link_candidates("body")).alias("c")).collect())
    assert found == sorted(["a)r/b", "b", "x/", "x,", "y", "été"])
    keys = spark.createDataFrame([("ok_1",), ("x-y",), ("",), ("a ",), ("é",)], "k string")
    assert {r.k: r.v for r in keys.select("k", is_store_key("k").alias("v")).collect()} == {
        "ok_1": True, "x-y": False, "": False, "a ": False, "é": False}
