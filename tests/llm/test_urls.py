from threadweave.llm.urls import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "block"), ("/x", "block")]
CASES = [
    (1, "https://www.Example.ORG/es/1?q#f", "www.example.org", "/es/1", "example.org/es/", "block"),
    (2, "http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    (3, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (4, "http://example.org", "example.org", "", None, "allow"),
    (5, "http://example.org?u=http://a.org/x", "example.org", "", None, "allow"),
    (6, None, "", "", None, "allow"), (7, "example.org/es/", "", "", None, "allow"), (8, "", "", "", None, "allow"),
    (9, "http://example.net/" + "a" * 10000, "example.net", "/" + "a" * 10000, None, "allow"),
    (10, "http://" + "a." * 100_000 + "example.org/es/", "a." * 100_000 + "example.org", "/es/", "example.org/es/", "block"),
]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(i, url, "x") for i, url, *_ in CASES * 2], "page_id long, url string, host string")
    found = sorted((tuple(r) for r in judge_urls(pages, rules).collect()), key=lambda r: r[0])
    assert found == sorted([(i, *rest) for i, _, *rest in CASES * 2], key=lambda r: r[0])
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
