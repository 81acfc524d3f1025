"""The keyed store of groups: documents, keyed upsert, lossless reads.

A stored group is one document: the group's rows as JSON objects, ordered by
id and joined by line feeds. The store itself is a Parquet table of
``(match_group, document)`` rows in hash buckets of the key, so publishing
rewrites only the buckets that hold produced keys and reading a key opens
one bucket. A bucket is never changed in place: each publish writes a new version
of it, and a manifest names the current version of every bucket. Keys are
compared exactly (case-sensitive).
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadweave.functions.links import ascii_lower
from threadweave.operators.concat import ordered_concat
from threadweave.schemas import GROUP_COLUMNS, STORED_ROW_SCHEMA

KEY = "match_group"
BUCKETS = 64
_STORED = f"{KEY} string, document string, bucket int"


def bucket_of(key: Column | str, buckets: int = BUCKETS) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def group_documents(groups: DataFrame, key: str = KEY,
                    columns: Sequence[str] = tuple(GROUP_COLUMNS)) -> DataFrame:
    """One ``(key, document)`` row per group.

    Each row becomes a JSON object with ``columns`` in order (NULL fields left
    out, '' kept, numbers as JSON numbers, non-ASCII kept); objects are
    ordered by id and joined by a single line feed.
    """
    lines = groups.select(key, "id", F.to_json(F.struct(*[F.col(c) for c in columns])).alias("_json"))
    return ordered_concat(lines, [key], "id", "_json", "\n", out="document")


def _path(spark: SparkSession, path: str):
    """``path`` as the file system client knows it, and its file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _manifests(spark: SparkSession, path: str) -> list[str]:
    """The store's manifests, oldest first; none where no store is."""
    folder, fs = _path(spark, os.path.join(path, "manifests"))
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in names if name.endswith(".json"))


def current_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The version folder that holds each bucket, by the newest manifest. Empty buckets have none."""
    names = _manifests(spark, path)
    if not names:
        return {}
    text = spark.read.text(os.path.join(path, "manifests", names[-1]), wholetext=True).first()["value"]
    return {int(bucket): version for bucket, version in json.loads(text)["versions"].items()}


def _switch(spark: SparkSession, path: str, number: int, versions: dict[int, str], buckets: int) -> None:
    """Make ``versions`` current: a manifest is written aside and appears by one rename."""
    target, fs = _path(spark, os.path.join(path, "manifests", f"{number:012d}.json"))
    aside, _ = _path(spark, os.path.join(path, "manifests", f".{uuid.uuid4().hex}"))
    out = fs.create(aside, False)
    out.write(bytearray(json.dumps({"buckets": buckets, "versions": versions}).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(aside, target):
        fs.delete(aside, False)
        raise RuntimeError(f"{path} was published to by another job at the same time; publish again")


def _write_version(docs: DataFrame, path: str, version: str, part: str, key: str, buckets: int) -> DataFrame:
    """Write rows into a new version folder, large buckets in several tasks, and read them back."""
    target = os.path.join(path, "data", f"version={version}", f"part={part}")
    (docs.select(F.col(key).alias(KEY), "document", bucket_of(key, buckets).alias("bucket"))
     .hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(target))
    return docs.sparkSession.read.schema(_STORED).parquet(target)


def publish_groups(docs: DataFrame, path: str, key: str = KEY, buckets: int = BUCKETS,
                   remove: DataFrame | None = None) -> None:
    """Keyed upsert of ``(key, document)`` rows into the store at ``path``.

    Every produced key replaces its previous document; every other key keeps
    its document byte for byte, except the keys listed in ``remove``, which
    are deleted. Buckets with a produced or removed key are written anew, beside
    the old ones, and become current together by one small manifest. So a job that
    stops halfway changes nothing, readers never see a half-published store, and
    publishing the same rows twice leaves it unchanged. Version folders that the
    newest manifest doesn't name may be deleted once nobody reads them.
    """
    spark = docs.sparkSession
    names, current = _manifests(spark, path), current_versions(spark, path)
    version = uuid.uuid4().hex
    new = _write_version(docs, path, version, "new", key, buckets)
    gone = new.select(KEY)
    if remove is not None:
        gone = gone.union(remove.select(F.col(remove.columns[0]))).distinct()
    written = {row["bucket"] for row in new.select("bucket").distinct().collect()}
    touched = written | {row["bucket"] for row in gone.select(bucket_of(KEY, buckets).alias("bucket")).distinct().collect()}
    old = _read(spark, path, {bucket: current[bucket] for bucket in touched if bucket in current})
    kept = _write_version(old.join(gone, on=KEY, how="left_anti"), path, version, "kept", KEY, buckets)
    written |= {row["bucket"] for row in kept.select("bucket").distinct().collect()}
    versions = {bucket: at for bucket, at in current.items() if bucket not in touched} | {b: version for b in written}
    _switch(spark, path, int(names[-1].removesuffix(".json")) + 1 if names else 0, versions, buckets)


def _read(spark: SparkSession, path: str, versions: dict[int, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], _STORED)
    data = os.path.join(path, "data")
    # A version has a folder for new and one for kept documents, of which either may lack a bucket.
    folders = [f"{data}/version={version}/part=*/bucket={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.schema(_STORED).option("basePath", data).parquet(*folders).select(KEY, "document", "bucket")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store at ``path`` as ``(key, document, bucket)`` rows, as the newest manifest has it."""
    return _read(spark, path, current_versions(spark, path))


def lookup(store: DataFrame, keys: Iterable[str] | DataFrame | None, key: str = KEY,
           buckets: int | None = BUCKETS) -> DataFrame:
    """Rows of ``store`` for the requested keys (all when ``keys`` is None).

    A short key list becomes an exact ``IN`` filter (and a bucket filter when
    the store is bucketed, pruning the scan); a DataFrame of keys is a semi
    join. Unknown keys give no rows.
    """
    if keys is None:
        return store
    if isinstance(keys, DataFrame):
        return store.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), on=key, how="left_semi")
    wanted = sorted(set(keys))
    cond = F.col(key).isin(wanted)
    if buckets and "bucket" in store.columns:
        # The bucket of a literal key folds to a constant, so the scan is
        # pruned to the buckets holding the requested keys.
        cond = cond & F.col("bucket").isin(*[bucket_of(F.lit(k), buckets) for k in wanted])
    return store.where(cond)


def stored_lines(store: DataFrame, key: str = KEY) -> DataFrame:
    """Each document's objects: (key, pos, line), pos from 0 in document order.

    Empty lines are not objects and take no position.
    """
    objects = F.filter(F.split(F.col("document"), "\n"), lambda x: x != "")
    return store.select(key, F.posexplode(objects).alias("pos", "line"))


def load_groups(store: DataFrame, keys: Iterable[str] | DataFrame | None = None,
                key: str = KEY, with_position: bool = False) -> DataFrame:
    """Stored groups back as rows, losslessly.

    One row per JSON object, with the row's store key as match_group. Text
    fields read as strings, ``score`` as the text of its JSON value (12 and
    "12" both give '12'), ``count`` as bigint; a missing field or JSON null
    gives NULL. ``with_position`` adds ``pos``, the object's place in its
    document.
    """
    lines = stored_lines(lookup(store, keys, key), key)
    parsed = lines.select(key, "pos", F.from_json("line", STORED_ROW_SCHEMA).alias("r"))
    cols = [F.col(key).alias("match_group")] + [F.col("r")[c].alias(c) for c in STORED_ROW_SCHEMA.fieldNames()
                                                 if c != "match_group"]
    if with_position:
        cols.append(F.col("pos"))
    return parsed.select(*cols)


def canonical_lines(store: DataFrame, key: str = KEY) -> DataFrame:
    """(key, pos, canon): each object as JSON with sorted keys and typed values."""
    lines = stored_lines(store, key)
    canon = F.coalesce(F.to_json(F.expr("try_parse_json(line)")), F.col("line"))
    return lines.select(key, "pos", canon.alias("canon"))


def store_diff(old: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """Compare two stores key by key: added, kept, same or changed.

    Objects are compared in document order by their canonical JSON (values
    keep their JSON type; key order and spacing do not matter) with a full
    outer join on (key, position), so no document is compared whole in one
    task. old_rows and new_rows count objects, NULL where a side is absent.
    """
    o = canonical_lines(old.select(key, "document"), key).withColumnRenamed("canon", "o")
    n = canonical_lines(new.select(key, "document"), key).withColumnRenamed("canon", "n")
    per = (o.join(n, on=[key, "pos"], how="full_outer")
           .groupBy(key).agg(F.count("o").alias("_o"), F.count("n").alias("_n"),
                             F.max((~F.col("o").eqNullSafe(F.col("n"))).cast("int")).alias("_diff")))
    keys_old = old.select(key).distinct().withColumn("_in_old", F.lit(True))
    keys_new = new.select(key).distinct().withColumn("_in_new", F.lit(True))
    both = keys_old.join(keys_new, on=key, how="full_outer").join(per, on=key, how="left")
    status = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("kept"))
              .when(F.coalesce(F.col("_diff"), F.lit(0)) == 0, F.lit("same"))
              .otherwise(F.lit("changed")))
    return both.select(key, status.alias("status"),
                       F.when(F.col("_in_old"), F.coalesce("_o", F.lit(0))).cast("long").alias("old_rows"),
                       F.when(F.col("_in_new"), F.coalesce("_n", F.lit(0))).cast("long").alias("new_rows"))


def group_catalog(store: DataFrame, limit: int = 1000, contains: str | None = None,
                  key: str = KEY) -> DataFrame:
    """Stored keys numbered for a picker: (id, text), ascending code-point order.

    ``contains`` keeps keys holding that text, ignoring ASCII letter case. At
    most ``limit`` keys are listed; the limit is a distributed top-k.
    """
    keys = store.select(F.col(key).alias("text")).distinct()
    if contains is not None:
        keys = keys.where(F.instr(ascii_lower("text"), ascii_lower(F.lit(contains))) > 0)
    first = keys.orderBy("text").limit(limit)
    return first.select((F.row_number().over(Window.orderBy("text")) - 1).cast("int").alias("id"), "text")
