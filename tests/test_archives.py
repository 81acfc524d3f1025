import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadweave.sources import archives as A

# Archive lines made up for the test, including damaged ones.
LINES = [
    (1, "RC_2006-01.bz2", '{"id":"a","score":3,"created_utc":1136073600,"parent_id":"t3_p","body":"caf\\u00e9"}'),
    (2, "RC_2006-01.bz2", '{"id":"b","score":"3","ups":"n/a","extra":[1,2],"body":"café"}\r'),
    (3, "RC_2006-01.bz2", ""),
    (4, "RC_2006-01.bz2", "  \t"),
    (5, "RC_2006-01.bz2", '{"id":"c","body":"cut'),
    (6, "RC_2006-01.bz2", '{"id":"d"} trailing'),
    (7, "RC_2006-01.bz2", '[1,2]'),
    (8, "RC_2006-02.bz2", '{"id":"e","archived":"yes","retrieved_on":5}'),
    (9, "RS_2006-01.bz2", '{"id":"f"}'),
    (10, "RC_2006-01.bz2", '{"id":"g"}{"id":"h"}'),
]

FILES = [("RC_2006-01.bz2", 10), ("RC_2006-02.bz2", 20), ("RC_2006-02", 30), ("rc_2006-03.bz2", 5),
         ("RC_2006-13.bz2", 7), ("RC_2006-3.bz2", 8), ("RS_2006-01.bz2", 9)]


def frames(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, file_name string, line string")
    files = spark.createDataFrame([(p, s, dt.datetime(2007, 1, 1)) for p, s in FILES],
                                  "path string, size_bytes bigint, modified timestamp")
    return lines, files


def test_parse_lines(spark):
    lines, _ = frames(spark)
    got = {r.line_id: r for r in A.parse_lines(lines).collect()}
    assert {i: got[i].kind for i in got} == {1: "record", 2: "record", 3: "blank", 4: "blank", 5: "malformed",
                                             6: "malformed", 7: "malformed", 8: "record", 9: "record",
                                             10: "malformed"}
    assert (got[1].score, got[1].created_utc, got[1].body) == (3, "1136073600", "café")
    assert (got[2].score, got[2].ups, got[2].body) == (None, None, "café")
    assert got[8].archived is None and got[8].retrieved_on == 5


def test_values_keep_their_json_type(spark):
    # Values of every JSON type in text fields, made up for the test.
    long = 'x, 7 \\" 1.5e3' * 3000
    line = ('{"created_utc": 1.50e3, "edited":false,"author":{"n":1},"id" :[1, 2.0],"name":-0,"link_id":12E+2 ,'
            '"body":"' + long + '","author_flair_text":"-0.50","subreddit":null,"score":1.5,"ups":12,"gilded":"3",'
            '"distinguished":123456789012345678901234567890,"subreddit_id":"\\u00e9 {\\"a\\": 1.0}"}')
    row = A.parse_lines(spark.createDataFrame([(1, line)], "line_id bigint, line string")).first()
    assert row["kind"] == "record"
    assert (row["created_utc"], row["name"], row["link_id"]) == ("1.50e3", "-0", "12E+2")
    assert (row["edited"], row["author"], row["id"], row["subreddit"], row["parent_id"]) == (None,) * 5
    assert row["body"] == long.replace("\\", "") and row["author_flair_text"] == "-0.50"
    assert row["distinguished"] == "123456789012345678901234567890" and row["subreddit_id"] == 'é {"a": 1.0}'
    assert (row["score"], row["ups"], row["gilded"]) == (None, 12, None)


def test_archive_plan_and_ranges(spark):
    _, files = frames(spark)
    plan = A.archive_plan(files, "2006-01", "2006-03").collect()
    assert [(r.month, r.path, r.size_bytes) for r in plan] == [
        (dt.date(2006, 1, 1), "RC_2006-01.bz2", 10), (dt.date(2006, 2, 1), "RC_2006-02.bz2", 20)]
    assert A.archive_plan(files, "2006-02", "2006-02").count() == 0
    with pytest.raises(ValueError):
        A.archive_plan(files, "2006-03", "2006-01")
    with pytest.raises(FileNotFoundError):
        A.archive_plan(files, "2006-01", "2006-04")
    assert A.month_range(spark, "2005-12", "2007-01").count() == 13


def test_ingest_and_quarantine(spark, tmp_dir):
    lines, files = frames(spark)
    dst, bad = tmp_dir + "/landing", tmp_dir + "/quarantine"
    out = A.ingest_archives(lines, files, "2006-01", "2006-03", dst=dst, quarantine=bad)
    assert sorted(r.line_id for r in out.collect()) == [1, 2, 8]
    landed = spark.read.parquet(dst)
    assert sorted((r.line_id, str(r.month)) for r in landed.select("line_id", "month").collect()) == [
        (1, "2006-01-01"), (2, "2006-01-01"), (8, "2006-02-01")]
    assert sorted(r.line_id for r in spark.read.parquet(bad).collect()) == [3, 4, 5, 6, 7, 10]
    again = lines.where("line_id <> 2")
    A.ingest_archives(again, files, "2006-01", "2006-02", dst=dst)
    relanded = sorted(r.line_id for r in spark.read.parquet(dst).collect())
    assert relanded == [1, 8]


def test_bad_lines_cover_all_files(spark):
    lines, _ = frames(spark)
    got = sorted((r.line_id, r.kind) for r in A.bad_lines(lines).collect())
    assert got == [(3, "blank"), (4, "blank"), (5, "malformed"), (6, "malformed"), (7, "malformed"),
                   (10, "malformed")]


def test_land_compressed_archive_files(spark, tmp_dir):
    import bz2
    import os

    folder = os.path.join(tmp_dir, "archives")
    os.makedirs(folder)
    # Two archives made up for the test, with one damaged line.
    content = {
        "RC_2006-01.bz2": ['{"id":"a","parent_id":"t3_p","body":"r/x","score":1}', '{"id":"b"',
                           '{"id":"c","parent_id":"t1_a","retrieved_on":7}'],
        "RC_2006-02.bz2": ['{"id":"d","parent_id":"t3_q","body":null}'],
    }
    for name, lines in content.items():
        with bz2.open(os.path.join(folder, name), "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    files = spark.createDataFrame([(n, 1, dt.datetime(2007, 1, 1)) for n in content] + [
        ("RC_2006-02", 1, dt.datetime(2007, 1, 1))], "path string, size_bytes bigint, modified timestamp")
    dst, bad = os.path.join(tmp_dir, "landed"), os.path.join(tmp_dir, "bad")
    A.land_archive_files(spark, folder, files, "2006-01", "2006-03", dst=dst, quarantine=bad)
    landed = spark.read.parquet(dst)
    assert sorted((r.id, str(r.month)) for r in landed.select("id", "month").collect()) == [
        ("a", "2006-01-01"), ("c", "2006-01-01"), ("d", "2006-02-01")]
    assert [r.kind for r in spark.read.parquet(bad).collect()] == ["malformed"]

    from threadweave.sources.comments import read_comments
    recs = read_comments(spark, os.path.join(folder, "RC_2006-01.bz2"))
    assert sorted(r.id for r in recs.where("id IS NOT NULL").collect()) == ["a", "c"]
    assert recs.where("parent_id = 't1_a'").first().retrieved_on == 7


def test_empty_range_writes_nothing(spark, tmp_dir):
    import os

    lines, files = frames(spark)
    dst = os.path.join(tmp_dir, "landing")
    out = A.ingest_archives(lines, files, "2006-02", "2006-02", dst=dst)
    assert out.count() == 0 and not os.path.exists(dst)


def test_only_one_whole_object_is_a_record(spark):
    # Deliberately damaged lines.
    bad = ['{"id":"a"},"y":1', '{"id":"a"},"x":{"id":"b"}', "{'id':'a'}", '{"id":"a","score":NaN}', '{"id":"a"} z']
    lines = spark.createDataFrame([(i, "f", x) for i, x in enumerate([*bad, ' {"id":"a"}\r'])],
                                  "line_id long, file_name string, line string")
    assert [r["line_id"] for r in A.records(lines).collect()] == [len(bad)]


def test_creation_month_is_utc_and_safe(spark):
    from threadweave.functions.months import created_month

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = ["1136073600", "99999999999999", "00000000001136073600", "9" * 40, "-1", "x", None]
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(created_month("t").alias("m")).collect()
        assert [r["m"] for r in rows] == ["2006-01", None, "2006-01", None, "1969-12", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
