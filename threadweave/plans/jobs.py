"""The flagship batch job as one resumable entry point.

    python -m threadweave.plans.jobs --source /data/landed --store /data/store \\
        --work /shared/work/run-2006 [--profile default] [--source-kind records]

Stages: merge records to one clean row per id, resolve the parent walks,
trim to mention paths, label and group by target, render documents, publish.
Every stage is written as a Parquet table with a completion marker under the
work folder, so a rerun after a stop starts at the first unfinished stage.
"""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.links import is_store_key, link_target
from threadweave.operators import export as X
from threadweave.operators import groups as G
from threadweave.operators import replies as R
from threadweave.operators.chains import chains_from_paths
from threadweave.operators.numbering import numbered
from threadweave.operators.walk import load_walk, save_walk
from threadweave.plans.conversations import LINKED_COLUMNS, PROFILES
from threadweave.plans.staging import END, START
from threadweave.schemas import ARCHIVE_LINE_SCHEMA, GROUP_COLUMNS, LANDED_SCHEMA
from threadweave.session import build_session, checkpoint, scratch_path
from threadweave.sources import archives as A
from threadweave.sources import comments as C
from threadweave.sources import store as S
from threadweave.sources.tables import archive_files, archive_lines, table_path


class StageStore:
    """Completed stages of one run, kept as tables under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def bind(self, settings: str) -> None:
        """Tie the work folder to the settings of its first run; refuse any others."""
        if not self.done("settings"):
            self.spark.createDataFrame([(settings,)], "value string").write.mode("overwrite").text(self.path("settings"))
            self.mark("settings")
        made_with = self.spark.read.text(self.path("settings")).first()["value"]
        if made_with != settings:
            raise ValueError(f"{self.work_dir} holds the stages of another run: {made_with}")

    def done(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), "_STAGE_DONE"))
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def mark(self, name: str) -> None:
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), "_STAGE_DONE"))
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.create(marker, True).close()

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's table, built and written only if not already complete."""
        if not self.done(name):
            build().write.mode("overwrite").parquet(self.path(name))
            self.mark(name)
        return self.spark.read.parquet(self.path(name))

    def step(self, name: str, run: Callable[[], None]) -> None:
        """Run a side-effecting stage once."""
        if not self.done(name):
            run()
            self.mark(name)


def read_source(spark: SparkSession, source: str, kind: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Comment records and the order that picks among an id's repeats."""
    if kind == "records":
        return spark.read.parquet(source), ("retrieved_on",)
    if kind == "json":
        return C.read_comments(spark, source), ("retrieved_on",)
    if kind == "lines":
        return A.records(spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(source)), ("retrieved_on", "line_id")
    raise ValueError(f"unknown source kind: {kind}")


@dataclass
class Groups:
    """The last stages of a run."""

    walk: R.ParentWalk
    groups: DataFrame
    documents: DataFrame


def _grouped(stages: StageStore, raw: DataFrame, order: tuple[str, ...], rule: dict, store: str) -> Groups:
    """Group the comments of ``raw`` by a link rule and publish the groups whose key the store takes.

    Groups with other keys are reported in the stage ``refused`` and never stored.
    """
    clean = stages.table("clean", lambda: C.latest_clean(raw, order=order)
                         .withColumn("match", link_target("body", rule["pattern"], rule.get("group", 1))))

    def walk_stage():
        save_walk(R.reply_walk(clean), stages.path("walk"))

    stages.step("walk", walk_stage)
    walk = load_walk(stages.spark, stages.path("walk"))
    trimmed = stages.table("trimmed", lambda: R.trim_to_mentions(walk, clean, rule["min_edges"], rule["max_edges"]))
    groups = stages.table("groups", lambda: G.group_by_target(
        R.label_by_top(trimmed, "root_id").select(*LINKED_COLUMNS)).select(*GROUP_COLUMNS))
    stages.table("refused", lambda: groups.where(~is_store_key("match_group")).groupBy("match_group").agg(
        F.count("*").alias("n_comments")))
    documents = stages.table("documents", lambda: S.group_documents(groups.where(is_store_key("match_group"))))
    stages.step("publish", lambda: S.publish_groups(documents, store))
    return Groups(walk, groups, documents)


def run_build_groups(spark: SparkSession, source: str, store: str, work_dir: str, profile: str = "default",
                     source_kind: str = "records", pattern: str | None = None, group: int = 1) -> DataFrame:
    """Build the groups of ``source`` and publish them into ``store``.

    Returns the groups table of the run. Rerunning with the same ``work_dir``
    resumes after the last completed stage. Archive lines that give no record
    are set aside in the stage ``quarantine``, and groups whose key the store doesn't take
    in the stage ``refused``. A ``pattern`` finds links instead of the profile's; its
    numbered ``group`` is the link's target.
    """
    settings = {"source": source, "source_kind": source_kind, "store": store, "profile": profile}
    rule = PROFILES[profile]
    if pattern is not None:
        settings |= {"pattern": pattern, "group": group}
        rule = {**rule, "pattern": pattern, "group": group}
    stages = StageStore(spark, work_dir)
    stages.bind(json.dumps(settings))
    if source_kind == "lines":
        stages.table("quarantine", lambda: A.bad_lines(spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(source)))
    return _grouped(stages, *read_source(spark, source, source_kind), rule, store).groups


def _run_over_table(spark: SparkSession, data_dir: str, work_dir: str | None, store: str | None,
                    profile: str = "default", table: str = "raw_comments", kind: str = "records") -> DataFrame:
    """The job over a table of ``data_dir``; by default in a new work folder that also holds the store."""
    work = work_dir or scratch_path(spark, "build-groups")
    return run_build_groups(spark, table_path(data_dir, table), store or os.path.join(work, "store"), work, profile, kind)


def build_groups(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 store: str | None = None) -> DataFrame:
    """Conversations ending in a bare link, grouped by the linked community and published."""
    return _run_over_table(spark, data_dir, work_dir, store)


def build_groups_as_coded(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          store: str | None = None) -> DataFrame:
    """The flagship job with root paths of 2 to 10 steps."""
    return _run_over_table(spark, data_dir, work_dir, store, "as_coded")


def build_groups_embedded(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          store: str | None = None) -> DataFrame:
    """The flagship job with links found anywhere in a body."""
    return _run_over_table(spark, data_dir, work_dir, store, "embedded")


def build_groups_from_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            store: str | None = None) -> DataFrame:
    """The flagship job straight from raw archive lines of all files.

    Among repeats, an id is its record of greatest retrieved_on (NULL lowest),
    ties to the greatest line_id.
    """
    return _run_over_table(spark, data_dir, work_dir, store, table="archive_lines", kind="lines")


#: A link with everything up to the next white space, which needn't be a key that the store takes.
LOOSE_LINK, LOOSE_GROUP = "(^|[^A-Za-z0-9_])r/([^ \\t\\n\\r\\f\\x0B]+)", 2


def publish_custom_links(spark: SparkSession, data_dir: str, pattern: str = LOOSE_LINK, group: int = LOOSE_GROUP,
                         work_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Groups by a link pattern of one's own: what was published under which key, and what was refused.

    Returns match_group, published, n_comments and the stored document, NULL for a refused key.
    """
    work = work_dir or scratch_path(spark, "custom-links")
    groups = run_build_groups(spark, table_path(data_dir, "raw_comments"), store or os.path.join(work, "store"), work,
                              pattern=pattern, group=group)
    documents = spark.read.parquet(StageStore(spark, work).path("documents"))
    return (groups.groupBy("match_group").agg(F.count("*").alias("n_comments"))
            .join(documents.withColumn("published", F.lit(True)), "match_group", "left")
            .select("match_group", F.coalesce("published", F.lit(False)).alias("published"), "n_comments", "document"))


def run_publish_site(spark: SparkSession, lines: DataFrame, files: DataFrame, start: str, end: str, store: str,
                     work_dir: str) -> DataFrame:
    """From archive lines to what a search page serves: (id, match_group, document, dot).

    Lands the archives of the months [start, end), groups their comments, publishes the groups,
    numbers their keys in code-point order and draws each group. All stages stay in
    ``work_dir``, where a stopped run resumes.
    """
    stages = StageStore(spark, work_dir)
    stages.bind(json.dumps({"start": start, "end": end, "store": store}))
    landed = stages.path("landed")
    stages.step("landing", lambda: A.ingest_archives(lines, files, start, end, dst=landed, quarantine=stages.path("quarantine")))
    raw = spark.read.schema(LANDED_SCHEMA).parquet(landed) if start != end else spark.createDataFrame([], LANDED_SCHEMA)
    run = _grouped(stages, raw, ("retrieved_on", "line_id"), PROFILES["default"], store)
    catalog = stages.table("catalog", lambda: numbered(run.documents.select("match_group"), [F.col("match_group")], "id"))

    def draw() -> DataFrame:
        chains = checkpoint(chains_from_paths(run.groups, run.walk))
        drawn = X.graph_documents(X.graph_nodes(run.groups, chains, run.groups), X.graph_edges(chains))
        return drawn.withColumnRenamed("document", "dot")

    drawn = stages.table("graphs", draw)
    return catalog.join(run.documents, "match_group").join(drawn, "match_group").select(
        F.col("id").cast("int").alias("id"), "match_group", "document", "dot")


def publish_site(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                 work_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Catalog number, stored group and drawn graph of each linked community, from monthly archives."""
    work = work_dir or scratch_path(spark, "site")
    return run_publish_site(spark, archive_lines(spark, data_dir), archive_files(spark, data_dir), start, end,
                            store or os.path.join(work, "store"), work)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="landed records, JSON archives or archive lines")
    parser.add_argument("--source-kind", default="records", choices=["records", "json", "lines"])
    parser.add_argument("--store", required=True, help="keyed store to publish into")
    parser.add_argument("--work", required=True, help="shared folder for stages and restarts")
    parser.add_argument("--profile", default="default", choices=sorted(PROFILES))
    parser.add_argument("--link-pattern", help="finds links instead of the profile's pattern")
    parser.add_argument("--link-group", type=int, default=1, help="the pattern's group that holds the target")
    args = parser.parse_args(argv)
    spark = build_session("threadweave-build-groups")
    groups = run_build_groups(spark, args.source, args.store, args.work, args.profile, args.source_kind,
                              args.link_pattern, args.link_group)
    print(groups.groupBy().agg(F.count(F.lit(1)).alias("rows"),
                               F.countDistinct("match_group").alias("groups")).first().asDict())


if __name__ == "__main__":
    main()
