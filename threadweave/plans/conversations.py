"""The flagship job: conversations that end in a link, grouped by target.

    records -> clean -> one row per id -> link target -> parent walk
      -> trim to root paths of mentions -> label by root -> target join

Profiles fix the link pattern and the path limits:

* ``default``   whole-body links, root paths of at least one step
* ``as_coded``  whole-body links, root paths of 2 to 10 steps
* ``embedded``  the first link anywhere in the body, at least one step

Functions named after a result take ``(spark, data_dir)`` and read the
``raw_comments`` table of that folder; :class:`Conversations` is the same work
over any DataFrame of comment records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.links import EMBEDDED, EXACT, link_target
from threadweave.operators import groups as G
from threadweave.operators.chains import chains_from_paths
from threadweave.operators import replies as R
from threadweave.schemas import GROUP_COLUMNS
from threadweave.session import checkpoint
from threadweave.sources import comments as C
from threadweave.sources.tables import raw_comments

PROFILES = {
    "default": {"pattern": EXACT, "min_edges": 1, "max_edges": None},
    "as_coded": {"pattern": EXACT, "min_edges": 2, "max_edges": 10},
    "embedded": {"pattern": EMBEDDED, "min_edges": 1, "max_edges": None},
}

LINKED_COLUMNS = ["id", "parent_id", "author", "body", "score", "subreddit", "post_id",
                  "match", "component", "count"]


class Conversations:
    """The stages of the flagship job over one DataFrame of comment records.

    Each stage is computed once, when first used. ``order`` picks the record
    that represents an id among its repeats: the greatest in that order.
    """

    def __init__(self, raw: DataFrame, pattern: str = EXACT, min_edges: int = 1,
                 max_edges: int | None = None, order: Sequence[str] = ("retrieved_on",)):
        self.raw = raw
        self.pattern = pattern
        self.min_edges = min_edges
        self.max_edges = max_edges
        self.order = tuple(order)

    @classmethod
    def profile(cls, raw: DataFrame, name: str = "default", **kw) -> "Conversations":
        return cls(raw, **{**PROFILES[name], **kw})

    @cached_property
    def clean(self) -> DataFrame:
        """One clean row per id, with its link target in ``match``."""
        latest = C.latest_clean(self.raw, order=self.order)
        return checkpoint(latest.withColumn("match", link_target("body", self.pattern)))

    @cached_property
    def walk(self) -> R.ParentWalk:
        return R.reply_walk(self.clean)

    @cached_property
    def trimmed(self) -> DataFrame:
        return checkpoint(R.trim_to_mentions(self.walk, self.clean, self.min_edges, self.max_edges))

    def root_paths(self) -> DataFrame:
        return R.root_paths(self.walk, self.clean, self.min_edges, self.max_edges)

    @cached_property
    def linked(self) -> DataFrame:
        """Trimmed rows labelled with their component and its size."""
        return R.label_by_top(self.trimmed, "root_id").select(*LINKED_COLUMNS)

    @cached_property
    def groups(self) -> DataFrame:
        """The target join of the trimmed conversations, in store column order."""
        return G.group_by_target(self.linked).select(*GROUP_COLUMNS)

    @cached_property
    def chains(self) -> DataFrame:
        """Mention chains of every group, leaf first."""
        return checkpoint(chains_from_paths(self.groups, self.walk))

    @cached_property
    def components(self) -> DataFrame:
        """Labels of the whole, untrimmed reply graph: (id, component)."""
        return R.reply_components(self.walk)


def _conv(spark: SparkSession, data_dir: str, profile: str = "default") -> Conversations:
    return Conversations.profile(raw_comments(spark, data_dir), profile)


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records projected to the seven graph columns, unusable parents dropped."""
    return C.clean_comments(raw_comments(spark, data_dir))


def _mentions(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    conv = Conversations(raw_comments(spark, data_dir), pattern=pattern)
    return conv.clean.where(F.col("match") != "").select("id", "subreddit", "post_id", "match")


def mentions_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose whole body is a bare link, with the linked name."""
    return _mentions(spark, data_dir, EXACT)


def mentions_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with a link anywhere in the body, with the first linked name."""
    return _mentions(spark, data_dir, EMBEDDED)


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One child-to-parent edge per comment id, dangling edges kept."""
    return R.reply_edges(C.latest_clean(raw_comments(spark, data_dir)))


def root_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention's ancestor chain up to its top-level comment."""
    return _conv(spark, data_dir).root_paths()


def root_paths_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root paths of 2 to 10 steps only."""
    return _conv(spark, data_dir, "as_coded").root_paths()


def _trim_columns(df: DataFrame) -> DataFrame:
    return df.select("id", "parent_id", "author", "body", "score", "subreddit", "post_id", "match")


def trim_to_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply trees cut to the branches leading from a top-level comment to a link."""
    return _trim_columns(_conv(spark, data_dir).trimmed)


def trim_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed reply trees under the 2-to-10-step path limits."""
    return _trim_columns(_conv(spark, data_dir, "as_coded").trimmed)


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected conversation of every comment in the whole reply graph."""
    return _conv(spark, data_dir).components


def drop_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments sharing their conversation with another, with its size."""
    return G.drop_singletons(_conv(spark, data_dir).components, "component").select("id", "component", "count")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    conv = _conv(spark, data_dir)
    return conv.components.join(conv.clean.select("id", "match"), on="id")


def keep_mentioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole conversations holding at least one link, each comment once."""
    return G.keep_mentioning(_labelled(spark, data_dir)).select("id", "component", "match")


def group_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole conversations repeated once per distinct community they link to."""
    return G.group_by_target(_labelled(spark, data_dir)).select("component", "match_group", "id", "match")


def linked_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, labelled conversations that lead to links, before grouping."""
    return _conv(spark, data_dir).linked


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of every comment below its top-level comment, and which one that is."""
    return R.comment_depths(_conv(spark, data_dir).walk)


def reply_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply-structure report: roots, replies, orphans, loops, unusable parents."""
    raw = raw_comments(spark, data_dir)
    return R.reply_integrity(raw, Conversations(raw).walk)


def cycle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments caught in reply loops, with their loop's smallest id and length."""
    return R.cycle_members(_conv(spark, data_dir).walk)
