"""Streaming jobs against their batch counterparts, with a stop and restart."""

import datetime as dt
import json
import os
import re

from threadweave.sources import archives as A
from threadweave.streaming.counts import run_mention_counts
from threadweave.streaming.ingest import run_archive_ingest

EXACT = re.compile(r"^/?r/([A-Za-z0-9_]+)(?:\r\n|[\n\r\u0085  ])?\Z")


def made_up_lines():
    """Archive lines made up for the test: repeats, later crawls, deletions, damage."""
    rows = []
    lid = 0

    def add(file_name, rec):
        nonlocal lid
        lid += 1
        rows.append((lid, file_name, rec if isinstance(rec, str) else json.dumps(rec)))

    base = 1136073600  # 2006-01-01
    for i in range(30):
        add("RC_2006-01.bz2", {"id": f"a{i}", "body": f"/r/t{i % 4}", "created_utc": str(base + i),
                               "retrieved_on": 100, "parent_id": "t3_p"})
    add("RC_2006-01.bz2", "")
    add("RC_2006-01.bz2", '{"id": "cut"')
    for i in range(0, 30, 3):
        add("RC_2006-02.bz2", {"id": f"a{i}", "body": "[deleted]", "created_utc": base + i, "retrieved_on": 200})
    for i in range(1, 30, 5):
        add("RC_2006-02.bz2", {"id": f"a{i}", "body": "r/moved", "created_utc": str(base + 3000000),
                               "retrieved_on": 50})
    add("RC_2006-02.bz2", {"id": "n1", "body": "r/t1", "created_utc": "oops", "retrieved_on": 300})
    add("RC_2006-02.bz2", {"id": "n2", "body": "r/t1", "created_utc": str(base), "retrieved_on": None})
    add("RC_2006-02.bz2", {"id": "n2", "body": "r/t2", "created_utc": str(base)})
    return rows


def expected_counts(rows):
    best = {}
    for lid, _, line in rows:
        try:
            rec = json.loads(line)
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        ret = rec.get("retrieved_on")
        rank = (ret is not None, ret or 0, lid)
        if rec["id"] not in best or rank > best[rec["id"]][0]:
            best[rec["id"]] = (rank, rec)
    counts = {}
    for _, rec in best.values():
        c = rec.get("created_utc")
        if c is None or not re.fullmatch(r"-?[0-9]+", str(c)):
            continue
        m = dt.datetime.fromtimestamp(int(c), dt.timezone.utc).strftime("%Y-%m")
        hit = EXACT.match(rec.get("body") or "")
        if hit:
            counts[(m, hit.group(1))] = counts.get((m, hit.group(1)), 0) + 1
    return counts


def write_parts(spark, rows, folder, start, stop, parts):
    df = spark.createDataFrame(rows[start:stop], "line_id bigint, file_name string, line string")
    df.repartitionByRange(parts, "line_id").write.mode("append").parquet(folder)


def test_ingest_survives_restart(spark, tmp_dir):
    rows = made_up_lines()
    src, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "work")
    files = spark.createDataFrame([(f"RC_2006-0{m}.bz2", 1, dt.datetime(2007, 1, 1)) for m in (1, 2)],
                                  "path string, size_bytes bigint, modified timestamp")
    write_parts(spark, rows, src, 0, 20, 2)
    first = run_archive_ingest(spark, src, files, work, files_per_batch=1, start="2006-01", end="2006-03")
    assert first.count() == 20
    write_parts(spark, rows, src, 20, len(rows), 3)
    landed = run_archive_ingest(spark, src, files, work, files_per_batch=1, start="2006-01", end="2006-03")
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    batch = A.ingest_archives(lines, files, "2006-01", "2006-03")
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, batch.collect()))
    bad = spark.read.parquet(os.path.join(work, "quarantine"))
    assert sorted(r.kind for r in bad.collect()) == ["blank", "malformed"]


def test_mention_counts_survive_restart(spark, tmp_dir):
    rows = made_up_lines()
    src, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "work")
    write_parts(spark, rows, src, 0, 25, 2)
    run_mention_counts(spark, src, work, files_per_batch=1)
    write_parts(spark, rows, src, 25, len(rows), 4)
    got = {(r.created_month, r.target): r.n_mentions for r in run_mention_counts(spark, src, work, 1).collect()}
    assert got == expected_counts(rows)


def test_streams_read_tables_of_several_files(spark, data_root, tmp_dir):
    from threadweave.plans import staging
    from threadweave.streaming.counts import stream_mention_counts
    from threadweave.streaming.ingest import stream_archive_ingest

    source = os.path.join(data_root, "sf0.001")
    for name in ("archive_lines", "archive_files"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    for job in (stream_mention_counts, stream_archive_ingest):
        found = sorted(map(str, job(spark, tmp_dir).collect()))
        assert found and found == sorted(map(str, job(spark, source).collect()))
    assert found == sorted(map(str, staging.ingest_archives(spark, source).collect()))
    assert staging.ingest_archives(spark, source, "2006-01", "2006-01").count() == 0
