"""Threads as they change from archive to archive, all archives in one walk.

Every comment holds a parent for a span of archives, until a newer record names
another one. The walk to the thread tops joins these spans: each round doubles the
steps that a row stands for, and a row holds for the archives in which all of its steps
do. So rows split only where something on the way changes, and the number of rounds
depends on the depth of the threads, not on the number of archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from threadweave.schemas import CLEAN_COLUMNS
from threadweave.session import checkpoint
from threadweave.sources.comments import clean_comments, is_root_parent, latest_by

#: After all archives.
END = "\U0010ffff"


def _spans(rows: DataFrame, value: str) -> DataFrame:
    """(id, since, until, value): how long each id keeps a value, from rows that say when it gets one."""
    timeline = Window.partitionBy("id").orderBy("since")
    news = rows.select("id", "since", value, F.lag(value).over(timeline).alias("before")).where(f"NOT (before <=> {value})")
    return news.select("id", "since", F.coalesce(F.lead("since").over(timeline), F.lit(END)).alias("until"), value)


def _memberships(parents: DataFrame) -> DataFrame:
    """(id, since, until, top): when each comment belongs to the thread of which top-level comment."""
    is_top = is_root_parent("parent_id")
    found = parents.where(is_top).select("id", "since", "until", F.col("id").alias("top"))
    open_ = checkpoint(parents.where(~is_top).select("id", "since", "until", F.col("parent_id").alias("up")))
    while True:
        above = found.withColumn("next", F.lit(None).cast("string")).unionByName(
            open_.withColumnRenamed("up", "next").withColumn("top", F.lit(None).cast("string"))).select(
            F.col("id").alias("up"), F.col("since").alias("from"), F.col("until").alias("to"), "next", "top")
        seen = Observation()
        step = checkpoint(open_.join(above, "up").where("since < to AND from < until").select(
            "id", F.greatest("since", "from").alias("since"), F.least("until", "to").alias("until"), F.col("next").alias("up"),
            "top").observe(seen, F.count("top").alias("found")))
        # Where no walk ends any more, the open ones run in loops.
        if not seen.get["found"]:
            return found
        found = found.unionByName(step.where("top IS NOT NULL").drop("up"))
        open_ = step.where("top IS NULL").drop("top")


def changed_threads(raw: DataFrame) -> DataFrame:
    """The threads that each archive changes: (archive_file, root_id, status, n_before, n_after).

    Archives arrive in the order of their names. A thread is a top-level comment with all comments
    whose parents lead to it; it changes with its ids or with any of their clean values, for
    which a digest stands. ``status`` is new, gone or changed.
    """
    records = clean_comments(raw.where("id IS NOT NULL"), keep=["retrieved_on", "archive_file"]).select(
        "id", F.col("archive_file").alias("since"), "retrieved_on", "parent_id",
        F.sha2(F.to_json(F.struct(*CLEAN_COLUMNS)), 256).alias("digest"))
    earlier = Window.partitionBy("id").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    held = checkpoint(latest_by(records, ["id", "since"], ["retrieved_on"])
                      .withColumn("held", F.max("retrieved_on").over(earlier)).where("held IS NULL OR retrieved_on > held"))
    members = _memberships(_spans(held, "parent_id"))
    values = _spans(held, "digest").select("id", F.col("since").alias("from"), F.col("until").alias("to"), "digest")
    contents = members.join(values, "id").where("since < to AND from < until").select(
        "id", F.greatest("since", "from").alias("since"), F.least("until", "to").alias("until"), "top", "digest")

    # A comment that leaves a thread and enters it again at once, unchanged, makes no difference.
    came = contents.select(F.col("since").alias("archive_file"), "top", "id", "digest", F.lit(1).alias("n"))
    went = contents.where(F.col("until") != END).select(F.col("until").alias("archive_file"), "top", "id", "digest", F.lit(-1))
    moves = came.union(went).groupBy("archive_file", "top", "id", "digest").agg(F.sum("n").alias("n")).where("n <> 0")
    so_far = Window.partitionBy("top").orderBy("archive_file")
    sizes = (moves.groupBy("archive_file", "top").agg(F.sum("n").alias("more"))
             .withColumn("n_after", F.sum("more").over(so_far)).withColumn("n_before", F.col("n_after") - F.col("more")))
    status = F.when(F.col("n_before") == 0, "new").when(F.col("n_after") == 0, "gone").otherwise("changed")
    return sizes.select("archive_file", F.col("top").alias("root_id"), status.alias("status"), "n_before", "n_after")
