"""Reply-graph operators: edges, depths, loops, components, root paths, trims.

All of them start from clean comments with one row per id (see
:func:`threadweave.sources.comments.latest_clean`) and share one
:class:`~threadweave.operators.walk.ParentWalk`, so the graph is resolved
once however many of these results a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.operators.walk import CYCLE, END, ROOT, ParentWalk
from threadweave.sources.comments import is_root_parent


def reply_edges(clean: DataFrame) -> DataFrame:
    """One edge per comment, child to parent: (src, dst).

    Edges to posts and to absent parents are kept, and nothing is reversed,
    so two comments naming each other give two edges.
    """
    return clean.select(F.col("id").alias("src"), F.col("parent_id").alias("dst"))


def reply_walk(clean: DataFrame) -> ParentWalk:
    """Resolve every comment's walk to its top-level comment."""
    return ParentWalk(clean.select("id", "parent_id"), id="id", parent="parent_id",
                      root=is_root_parent("parent_id"))


def comment_depths(walk: ParentWalk) -> DataFrame:
    """(id, root_id, depth): depth below the top-level comment, NULL if none."""
    reached = F.col("status") == ROOT
    return walk.tops.select("id", F.when(reached, F.col("top")).alias("root_id"),
                            F.when(reached, F.col("steps")).cast("int").alias("depth"))


def reply_integrity(raw: DataFrame, walk: ParentWalk) -> DataFrame:
    """(id, status, missing_parent) for every distinct raw id.

    'root' for a top-level comment, 'reply' when its walk reaches one,
    'orphan' when the walk meets an absent parent (named in missing_parent),
    'cycle' when it meets an id again and 'invalid_parent' when the id has no
    usable parent in any record.
    """
    status = (F.when(F.col("w.status").isNull(), F.lit("invalid_parent"))
              .when(F.col("w.status") == CYCLE, F.lit("cycle"))
              .when(F.col("w.status") == END, F.lit("orphan"))
              .when(F.col("w.steps") == 0, F.lit("root"))
              .otherwise(F.lit("reply")))
    ids = raw.select("id").distinct().alias("r")
    return (ids.join(walk.tops.alias("w"), on="id", how="left")
            .select("id", status.alias("status"),
                    F.when(F.col("w.status") == END, F.col("w.missing")).alias("missing_parent")))


def cycle_members(walk: ParentWalk) -> DataFrame:
    """(id, cycle_id, cycle_length) for comments whose walk returns to them."""
    return walk.tops.where("on_cycle").select(
        "id", F.col("top").alias("cycle_id"), F.col("cycle_length").cast("int").alias("cycle_length"))


def reply_components(walk: ParentWalk) -> DataFrame:
    """(id, component): the smallest id of each connected conversation.

    Each comment has one parent, so a connected conversation is exactly the
    set of comments whose walks end at the same top (a top-level comment, the
    comment below an absent parent, or a loop). Labelling is one aggregate
    with map-side partial minimums and one join back, instead of a general
    connected-components iteration.
    """
    return label_by_top(walk.tops.select("id", "top"), "top").select("id", "component")


def label_by_top(rows: DataFrame, top: str = "top") -> DataFrame:
    """Add component (smallest id sharing ``top``) and count (rows sharing it)."""
    stats = rows.groupBy(top).agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("count"))
    return rows.join(stats, on=top, how="inner")


def root_paths(walk: ParentWalk, matched: DataFrame, min_edges: int = 1,
               max_edges: int | None = None) -> DataFrame:
    """(start_id, id, hop, root_id, n_edges): each mention's path to its root.

    A mention (non-empty match) has a path when its walk reaches a top-level
    comment; n_edges is its length and must lie in [min_edges, max_edges].
    One row per comment per path, hop 0 at the mention.
    """
    starts = valid_starts(walk, matched, min_edges, max_edges)
    rows = walk.expand(starts.withColumn("n", F.col("n_edges") + 1))
    return (rows.join(starts.select(F.col("id").alias("start_id"), "root_id", "n_edges"), on="start_id")
            .select("start_id", "id", F.col("hop").cast("int").alias("hop"), "root_id",
                    F.col("n_edges").cast("int").alias("n_edges")))


def valid_starts(walk: ParentWalk, matched: DataFrame, min_edges: int = 1,
                 max_edges: int | None = None) -> DataFrame:
    """Mentions whose walk reaches a root within the edge limits: (id, root_id, n_edges)."""
    cond = (F.col("status") == ROOT) & (F.col("steps") >= min_edges)
    if max_edges is not None:
        cond = cond & (F.col("steps") <= max_edges)
    mentions = matched.where(F.col("match") != "").select("id")
    return (walk.tops.where(cond).join(mentions, on="id", how="left_semi")
            .select("id", F.col("top").alias("root_id"), F.col("steps").alias("n_edges")))


def trim_to_mentions(walk: ParentWalk, matched: DataFrame, min_edges: int = 1,
                     max_edges: int | None = None) -> DataFrame:
    """Rows of ``matched`` lying on at least one valid root path, each once.

    Only parent links decide membership: side branches, replies below the
    last mention, top-level mentions without a path, orphans and loops go.
    The result carries ``root_id`` for labelling.
    """
    starts = valid_starts(walk, matched, min_edges, max_edges)
    marked = walk.mark_up(starts.select("id"))
    return (matched.join(marked, on="id", how="left_semi")
            .join(walk.tops.select("id", F.col("top").alias("root_id")), on="id"))
