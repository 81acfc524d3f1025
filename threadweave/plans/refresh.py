"""Incremental rebuild: fold monthly archives in and republish changed keys.

The job keeps what each archive adds, and never rewrites what earlier ones left:

* ``comments``: the records that are newer than what was known of their ids,
* ``places``: the tree top of every comment in the reply trees it changed,
* ``trees``: the same trees whole, by their tops,
* ``grouped``: the group rows of these trees,
* ``replaced``: the versions of trees that these ones take the place of.

Each new archive, in month order, rebuilds only the reply trees it touches:

* the old tree of every comment whose record changed or arrived,
* the old tree of the new parent of such a comment,
* every orphaned tree whose missing parent has just arrived.

Walks of comments in those trees stay inside them (an untouched tree points
only into itself), so walking, trimming and grouping just that part gives the
same rows as a full rebuild, while groups of untouched trees are kept as they
are. A touched tree is written whole, so its newest version has all of it. The
tables are bucketed by what they are joined on: a month's few rows move to them,
and the texts of comments are read only for those that lead to a link.

Only keys whose rows changed get new documents; vanished keys are deleted. A
completion marker per archive lets a rerun resume after the last completed archive.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.links import link_target
from threadweave.operators import groups as G
from threadweave.operators import replies as R
from threadweave.operators.changes import changed_threads
from threadweave.operators.concat import _sql_string
from threadweave.operators.walk import END
from threadweave.schemas import GROUP_COLUMNS
from threadweave.session import checkpoint, materialize, scratch_path
from threadweave.sources import store as S
from threadweave.sources.comments import clean_comments, latest_by
from threadweave.sources.tables import raw_comments

#: Of every table. Files of earlier runs rely on it.
BUCKETS = 32
_GROUP_ROW = ("component string, match_group string, id string, parent_id string, author string, body string, score int, "
              "subreddit string, post_id string, match string, count bigint")
#: Columns of each table and the one it is bucketed by.
TABLES = {
    "comments": ("id string, parent_id string, author string, body string, score int, subreddit string, post_id string, "
                 "retrieved_on bigint, match string", "id"),
    "places": ("id string, top string, status string, missing string", "id"),
    "trees": ("top string, id string, parent_id string, match string", "top"),
    "grouped": (f"top string, {_GROUP_ROW}", "match_group"),
    "replaced": ("top string, old string", "top"),
}


class _State:
    """The tables in ``work_dir``, known to the session by names of their own until closed.

    Each archive adds a version, numbered in the order of work. Only completed versions
    and the current one are read, so what a stopped run left of its last one does no harm.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work_dir, self.run = spark, work_dir, uuid.uuid4().hex
        folder, fs = S._path(spark, os.path.join(work_dir, "done"))
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
        #: The version of each completed archive.
        self.done = {unquote(archive): version for version, _, archive in (name.partition("=") for name in names)}
        self.current = ""

    def __enter__(self) -> "_State":
        for table, (columns, key) in TABLES.items():
            path, fs = S._path(self.spark, os.path.join(self.work_dir, table))
            self.spark.sql(f"CREATE TABLE {self._name(table)} ({columns}, version string) USING parquet "
                           f"OPTIONS (compression 'zstd') PARTITIONED BY (version) CLUSTERED BY ({key}) INTO {BUCKETS} BUCKETS "
                           f"LOCATION {_sql_string(fs.makeQualified(path).toString())}")
            if self.done:
                self.spark.sql(f"ALTER TABLE {self._name(table)} RECOVER PARTITIONS")
        return self

    def __exit__(self, *_) -> None:
        for table in TABLES:
            # The files stay, as the table only names their place.
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def _name(self, table: str) -> str:
        return f"refresh_{table}_{self.run}"

    def begin(self) -> None:
        self.current = f"{len(self.done):06d}-{self.run}"

    def complete(self, archive: str) -> None:
        path, fs = S._path(self.spark, os.path.join(self.work_dir, "done", f"{self.current}={quote(archive, safe='')}"))
        fs.create(path, False).close()
        self.done[archive] = self.current

    def before(self, table: str) -> DataFrame:
        """What completed archives added."""
        return self.spark.table(self._name(table)).where(F.col("version").isin(*self.done.values()))

    def now(self, table: str) -> DataFrame:
        """The same with what the current archive added."""
        return self.spark.table(self._name(table)).where(F.col("version").isin(*self.done.values(), self.current))

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write what the current archive adds, and read it back."""
        columns, key = TABLES[table]
        names = [column.split()[0] for column in columns.split(", ")]
        (rows.repartition(BUCKETS, key).select(*names, F.lit(self.current).alias("version"))
         .write.insertInto(self._name(table)))
        return self.spark.table(self._name(table)).where(F.col("version") == self.current).drop("version")

    def groups(self) -> DataFrame:
        """The present group rows: those of trees that no later version replaced."""
        replaced = self.now("replaced").select("top", F.col("old").alias("version"))
        return self.now("grouped").join(replaced, ["top", "version"], "left_anti")


def _news(state: _State, records: DataFrame) -> DataFrame:
    """The newest usable record of each id, where it is newer than those of earlier archives."""
    clean = clean_comments(records.where("id IS NOT NULL"), keep=["retrieved_on"]).repartition(BUCKETS, "id")
    known = state.before("comments").groupBy("id").agg(F.max("retrieved_on").alias("held"), F.lit(True).alias("known"))
    return (latest_by(clean, "id", ["retrieved_on"]).join(known, "id", "left")
            .where("known IS NULL OR retrieved_on > held OR (held IS NULL AND retrieved_on IS NOT NULL)")
            .withColumn("match", link_target("body")))


def _touched(state: _State, news: DataFrame) -> DataFrame:
    """(top, old) of the trees that new records change: their tops and present versions."""
    places = state.before("places")
    orphans = places.where((F.col("status") == END) & (F.col("id") == F.col("top"))).join(
        news.select(F.col("id").alias("missing")), "missing", "left_semi").select("id")
    asked = news.select("id").union(news.select("parent_id")).union(orphans).distinct()
    return latest_by(places.join(asked, "id", "left_semi"), "id", ["version"], ["top", "version"]).select(
        "top", F.col("version").alias("old")).distinct()


def _group_rows(state: _State, walk: R.ParentWalk, scope: DataFrame) -> DataFrame:
    """The groups of the trees in ``scope``, each row with the top of its tree."""
    trimmed = checkpoint(R.trim_to_mentions(walk, scope))
    labels = R.label_by_top(trimmed, "root_id").select("id", F.col("root_id").alias("top"), "component", "count")
    texts = latest_by(state.now("comments").join(trimmed.select("id"), "id", "left_semi"), "id", ["version"])
    return G.group_by_target(texts.join(labels, "id"))


def _changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """The keys whose rows differ."""
    def digests(rows: DataFrame, n: int) -> DataFrame:
        return rows.select("match_group", F.sha2(F.to_json(F.struct(*GROUP_COLUMNS)), 256).alias("row"), F.lit(n).alias("n"))

    return (digests(old, -1).union(digests(new, 1)).groupBy("match_group", "row").agg(F.sum("n").alias("n"))
            .where("n <> 0").select("match_group").distinct())


def _fold(state: _State, records: DataFrame, store_path: str) -> None:
    """Add one archive and publish the keys that it changes."""
    news = state.add("comments", _news(state, records)).select("id", "parent_id", "match")
    touched = state.add("replaced", _touched(state, news))
    old = state.before("trees").join(touched, "top").where("version = old").select("id", "parent_id", "match")
    scope = checkpoint(old.join(news, "id", "left_anti").union(news))
    walk = R.reply_walk(scope)
    state.add("places", walk.tops)
    state.add("trees", walk.tops.select("id", "top").join(scope, "id"))

    new = state.add("grouped", _group_rows(state, walk, scope))
    gone = state.before("grouped").join(touched, "top").where("version = old")
    keys = checkpoint(_changed_keys(gone, new))
    rows = state.groups().join(keys, "match_group", "left_semi")
    vanished = keys.join(rows.select("match_group"), "match_group", "left_anti")
    S.publish_groups(S.group_documents(rows), store_path, remove=vanished)


def refresh_groups(raw: DataFrame, work_dir: str, store_path: str) -> DataFrame:
    """Fold ``raw`` one ``archive_file`` at a time; return the final groups.

    ``work_dir`` keeps what each completed archive added and is the restart
    point; ``store_path`` is the keyed store being maintained.
    """
    spark = raw.sparkSession
    archives = [r[0] for r in raw.select("archive_file").distinct().orderBy("archive_file").collect()]
    with _State(spark, work_dir) as state:
        for archive in archives:
            if archive not in state.done:
                state.begin()
                _fold(state, raw.where(F.col("archive_file") == archive), store_path)
                state.complete(archive)
        return materialize(state.groups().select(*GROUP_COLUMNS), "groups")


def monthly_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    store_path: str | None = None) -> DataFrame:
    """Rebuild the groups archive by archive over the folder's raw_comments."""
    work = work_dir or scratch_path(spark, "refresh")
    store = store_path or os.path.join(work, "store")
    return refresh_groups(raw_comments(spark, data_dir), work, store)


def thread_refresh_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thread tops that each monthly archive changes, and so must be recomputed after it."""
    return changed_threads(raw_comments(spark, data_dir))
