import textwrap

from threadweave.functions.labels import comment_label


def test_label_example(spark):
    df = spark.createDataFrame([("u1", 3, "It's /r/pics, ok?"), (None, None, None),
                                ("ü2", -1, "   indented\n   text")], "author string, score int, body string")
    got = [r.l for r in df.select(comment_label("author", "score", "body").alias("l")).collect()]
    assert got == ["u1\n3\nIts /r/pics ok", "\n\n", "2\n-1\nindented text"]


def test_wrap_matches_textwrap(spark):
    body = "word " * 40 + "averyveryverylongwordthatkeepsgoingandgoingpastsixtycharacterswithoutanybreak-here end"
    df = spark.createDataFrame([("a", 1, body)], "author string, score int, body string")
    label = df.select(comment_label("author", "score", "body").alias("l")).first().l
    want = textwrap.fill(body.strip(), width=60).replace("-", "")
    assert label == "a\n1\n" + want
