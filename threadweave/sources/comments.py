"""Comment records: scanning, cleaning and merging repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.schemas import CLEAN_COLUMNS, RAW_SCHEMA


def read_comments(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan JSON-lines comment records with the fixed 21-field schema.

    ``path`` may be a file, a folder or a list of them; compressed archives
    such as ``.bz2`` are decompressed by the reader. A malformed line reads as
    an all-NULL row and a mistyped field as NULL, so the parent test of
    :func:`clean_comments` drops what cannot be used.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(RAW_SCHEMA).option("mode", "PERMISSIVE").json(paths)


def parent_is_valid(parent_id: Column | str = "parent_id") -> Column:
    """The literal parent prefix test: a comment (t1_) or a post (t3_)."""
    p = F.col(parent_id) if isinstance(parent_id, str) else parent_id
    return p.startswith("t1_") | p.startswith("t3_")


def clean_parent(parent_id: Column | str = "parent_id") -> Column:
    """Strip one leading t1_; a post's t3_ and any later t1_ stay."""
    p = F.col(parent_id) if isinstance(parent_id, str) else parent_id
    return F.when(p.startswith("t1_"), F.substring(p, 4, 1 << 30)).otherwise(p)


def is_root_parent(parent_id: Column | str = "parent_id") -> Column:
    """A cleaned parent naming a post marks a top-level comment."""
    p = F.col(parent_id) if isinstance(parent_id, str) else parent_id
    return p.startswith("t3_")


def clean_comments(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project records to the seven graph columns and drop unusable parents.

    Keeps rows whose ``parent_id`` begins with the literal ``t1_`` or ``t3_``
    (NULL and ``t5_`` parents go), strips one leading ``t1_`` and renames
    ``link_id`` to ``post_id``. Repeated records stay repeated; ``keep`` names
    extra columns to carry along, such as ``retrieved_on``.
    """
    return (raw.where(parent_is_valid("parent_id"))
            .select("id", clean_parent("parent_id").alias("parent_id"), "author", "body",
                    "score", "subreddit", F.col("link_id").alias("post_id"), *keep))


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (NULL lowest).

    A hash-partitioned ``groupBy`` with a map-side partial ``max_by``: a key
    delivered many times is reduced inside each input partition before the
    shuffle, so a hot key never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def latest_clean(raw: DataFrame, order: Sequence[str] = ("retrieved_on",),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows, one per id: the clean row of greatest ``order``.

    The parent test runs first, so an id whose newest record has an unusable
    parent is represented by its newest usable one. Records without an id
    name no comment and are dropped.
    """
    extra = [c for c in order if c not in CLEAN_COLUMNS] + [c for c in keep if c not in order]
    clean = clean_comments(raw.where(F.col("id").isNotNull()), keep=extra)
    return latest_by(clean, "id", list(order), columns=[c for c in CLEAN_COLUMNS if c != "id"] + list(keep))
