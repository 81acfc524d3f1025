import os

from pyspark.sql import functions as F

from threadweave.plans.conversations import Conversations
from threadweave.plans.refresh import refresh_groups
from threadweave.schemas import RAW_SCHEMA
from threadweave.sources import store as S


def records(spark):
    """Comment records made up for the test: three archives, a late parent and a re-crawl."""
    rows = [
        ("RC_2006-01", "r1", "t3_p", "", 1), ("RC_2006-01", "x2", "t1_x1", "r/late", 1),
        ("RC_2006-02", "r1c", "t1_r1", "r/one", 1), ("RC_2006-02", "x1", "t3_q", "", 1),
        ("RC_2006-03", "r1c", "t1_r1", "[deleted]", 2), ("RC_2006-03", "r1d", "t1_r1", "r/two", 1),
        ("RC_2006-03", "y1", "t3_q", "", 1), ("RC_2006-03", "y2", "t1_y1", "r/one", 1),
    ]
    recs = []
    for arch, rid, parent, body, ret in rows:
        rec = {f.name: None for f in RAW_SCHEMA}
        rec.update(id=rid, parent_id=parent, body=body, retrieved_on=ret, subreddit="s", link_id="t3_p")
        rec["archive_file"] = arch
        recs.append(rec)
    schema = RAW_SCHEMA.add("archive_file", "string")
    return spark.createDataFrame(recs, schema)


def test_refresh_equals_full_build(spark, tmp_dir):
    raw = records(spark)
    work, store = os.path.join(tmp_dir, "work"), os.path.join(tmp_dir, "store")
    got = refresh_groups(raw, work, store)
    want = Conversations(raw).groups
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    stored = {r.match_group for r in S.read_store(spark, store).collect()}
    assert stored == {r.match_group for r in want.select("match_group").distinct().collect()}
    assert "one" in stored and "late" in stored
    again = refresh_groups(raw, work, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def _bytes_in(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_small_archive_writes_little(spark, tmp_dir):
    # Made up for the test: 5,000 threads of one comment in the first archive, one reply in the second.
    text = F.concat(*[F.sha2(F.concat("id", F.lit(str(i))), 256) for i in range(8)])
    first = (spark.range(5000).select(F.concat(F.lit("c"), "id").alias("id")).withColumn("body", text)
             .withColumns({"parent_id": F.lit("t3_p"), "archive_file": F.lit("RC_2006-01")}))
    reply = spark.createDataFrame([("d", "r/one", "t1_c7", "RC_2006-02")],
                                  "id string, body string, parent_id string, archive_file string")
    raw = first.unionByName(reply).withColumns({
        "author": F.lit("a"), "score": F.lit(1), "subreddit": F.lit("s"), "link_id": F.lit("t3_p"), "retrieved_on": F.lit(1).cast("long")})
    work, store = os.path.join(tmp_dir, "work"), os.path.join(tmp_dir, "store")
    assert refresh_groups(raw.where("archive_file = 'RC_2006-01'"), work, store).count() == 0
    before = _bytes_in(work)
    assert {r["id"] for r in refresh_groups(raw, work, store).collect()} == {"c7", "d"}
    assert _bytes_in(work) - before < before / 10
