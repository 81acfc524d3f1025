"""Parent walks over reply graphs by pointer doubling.

A reply graph gives every comment at most one parent, so walking up from any
comment either reaches a top (a comment that answers a post, or one whose
parent is absent) or runs into a loop. A naive walk needs one join per step,
and threads can be hundreds of replies deep. Here each round instead joins the
table of 2^k-th ancestors with itself, so the whole graph is resolved in
O(log depth) rounds, every vertex at once and no matter how many walks start.

Each round's table is a reliable checkpoint in the shared folder, which keeps
plans short and lets a lost executor recompute from the last round. The tables of all rounds are
kept: :meth:`ParentWalk.mark_up` uses them to collect every vertex above a set
of starts, and :meth:`ParentWalk.expand` to list each start's path hop by hop,
both in O(log depth) further rounds.

Vertices may be scoped by key columns (for instance one walk per stored
group); all joins then include the keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from threadweave.session import checkpoint

ROOT = "root"
END = "end"
CYCLE = "cycle"


def _persist(df: DataFrame) -> DataFrame:
    """Checkpoint one round in the shared folder, cutting its lineage."""
    return checkpoint(df)


def _persist_counted(df: DataFrame, **conditions: Column) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``df`` and count rows meeting each condition in the same job."""
    seen = Observation()
    out = _persist(df.observe(seen, *[F.count(F.when(c, True)).alias(n) for n, c in conditions.items()]))
    return out, dict(seen.get)


class ParentWalk:
    """Resolved parent walks of a graph where each vertex has one parent.

    ``nodes`` holds one row per vertex (unique in ``keys`` + ``id``) with its
    parent. ``root`` is a predicate over the node columns marking a vertex as
    a top in its own right (a top-level comment); a vertex whose parent is not
    a vertex ends its walk as well.

    After construction ``tops`` has, per vertex: ``top`` (the vertex where the
    walk ends, or the smallest id of the loop it runs into), ``steps`` (edges
    to that top, NULL for loops), ``status`` ('root', 'end' or 'cycle'),
    ``missing`` (the absent parent at an 'end'), ``reach`` (distinct vertices
    on the walk, the vertex included), ``on_cycle`` and ``cycle_length``.
    """

    def __init__(self, nodes: DataFrame, keys: Sequence[str] = (), id: str = "id",
                 parent: str = "parent_id", root: Column | None = None):
        self.keys = list(keys)
        K = self.keys
        is_root = root if root is not None else F.lit(False)
        base = nodes.select(*K, F.col(id).alias("v"), F.col(parent).alias("p"),
                            F.coalesce(is_root, F.lit(False)).alias("is_root"))
        present = nodes.select(*K, F.col(id).alias("p")).withColumn("has_parent", F.lit(True))
        base = _persist(base.join(present, on=[*K, "p"], how="left"))

        tops0 = base.where(F.col("is_root") | F.col("has_parent").isNull()).select(
            *K, "v", F.col("v").alias("top"), F.lit(0).alias("steps"),
            F.when(F.col("is_root"), F.lit(ROOT)).otherwise(F.lit(END)).alias("status"),
            F.when(F.col("is_root"), F.lit(None).cast("string")).otherwise(F.col("p").cast("string")).alias("missing"))
        level0 = base.where(~F.col("is_root") & F.col("has_parent")).select(
            *K, "v", F.col("p").alias("a"), F.lit(1).alias("span"))

        resolved, jumps, open_rest = self._resolve(level0, tops0)
        self.jumps: list[DataFrame] = jumps
        self._next = level0

        tops = resolved.select(*K, "v", "top", "steps", "status", "missing",
                               (F.col("steps") + 1).alias("reach"),
                               F.lit(False).alias("on_cycle"),
                               F.lit(None).cast("int").alias("cycle_length"))
        if open_rest is not None:
            tops = tops.unionByName(self._resolve_cycles(open_rest))
        self.tops = _persist(tops.withColumnRenamed("v", id))
        self.id = id

    # -- resolution -------------------------------------------------------
    def _resolve(self, level: DataFrame, terminals: DataFrame):
        """Pointer-jump ``level`` (vertex -> parent) until tops are known.

        Each round is one join of the open vertices' pointers against a lookup
        of every vertex, resolved or open, and one checkpoint. A vertex whose
        pointer lands on a resolved vertex takes its top; any other pointer
        doubles. Returns the resolved rows (``terminals`` included), the jump
        tables (entry k: vertex -> 2^k-th ancestor) and the rows still open,
        which are exactly the vertices whose walk runs into a loop (None when
        there are none).
        """
        K = self.keys
        pieces = [terminals]
        jumps = [level]
        while True:
            resolved = pieces[0]
            for piece in pieces[1:]:
                resolved = resolved.unionByName(piece)
            # Pointer rows carry their span (2^k) as data, so every round runs
            # the same generated code instead of one compiled per literal.
            lookup = resolved.select(*K, F.col("v").alias("a"), F.lit(None).cast("string").alias("a2"),
                                     F.lit(None).cast("int").alias("span2"), "top", F.col("steps").alias("s2"),
                                     "status", "missing").unionByName(
                level.select(*K, F.col("v").alias("a"), F.col("a").alias("a2"), F.col("span").alias("span2"),
                             F.lit(None).cast("string").alias("top"), F.lit(None).cast("int").alias("s2"),
                             F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("missing")))
            hit = F.col("top").isNotNull()
            joined = level.join(lookup, on=[*K, "a"], how="inner").select(
                *K, "v", F.col("a2").alias("a"), (F.col("span") + F.col("span2")).alias("span"), "top",
                F.when(hit, F.col("span") + F.col("s2")).alias("steps"), "status", "missing")
            sizes = Observation()
            step = _persist(joined.observe(sizes, F.count(F.when(hit, True)).alias("found"),
                                           F.count(F.when(~hit, True)).alias("open")))
            found, still_open = sizes.get["found"], sizes.get["open"]
            if found == 0:
                return resolved, jumps, (level if still_open else None)
            pieces.append(step.where(hit).select(*K, "v", "top", "steps", "status", "missing"))
            if still_open == 0:
                return resolved.unionByName(pieces[-1]), jumps, None
            level = step.where(~hit).select(*K, "v", "a", "span")
            jumps.append(level)

    def _resolve_cycles(self, open_rest: DataFrame) -> DataFrame:
        """Find loop members, their loop's smallest id and length, and tails."""
        K = self.keys
        nxt = self._next.join(open_rest.select(*K, "v"), on=[*K, "v"], how="left_semi")
        nxt = _persist(nxt.select(*K, "v", "a", "span"))
        # Images of the vertex set under ever longer jumps shrink to the loop
        # members; once a jump maps the image onto a set of the same size it
        # is a permutation of it, so every vertex left lies on a loop. Starting
        # from the last round's 2^k pointers usually settles this at once.
        step = open_rest.select(*K, "v", "a")
        image, sizes = _persist_counted(open_rest.select(*K, F.col("a").alias("v")).distinct(), n=F.lit(True))
        size = sizes["n"]
        while True:
            moved, sizes = _persist_counted(
                image.join(step, on=[*K, "v"]).select(*K, F.col("a").alias("v")).distinct(), n=F.lit(True))
            n = sizes["n"]
            if n == size:
                break
            image, size = moved, n
            up = step.select(*K, F.col("v").alias("a"), F.col("a").alias("a2"))
            step = _persist(step.join(up, on=[*K, "a"]).select(*K, "v", F.col("a2").alias("a")))
        members = image
        ring = nxt.select(*K, "v", "a").join(members, on=[*K, "v"], how="left_semi")
        # Smallest id on each loop: windows of 2^j + 1 vertices double per round.
        state = _persist(ring.select(*K, "v", "a", F.least("v", "a").alias("m")))
        while True:
            ahead = state.select(*K, F.col("v").alias("a"), F.col("a").alias("a2"), F.col("m").alias("m2"))
            new = (state.join(ahead, on=[*K, "a"])
                   .select(*K, "v", F.col("a2").alias("a"), F.least("m", "m2").alias("m"),
                           (F.col("m2") < F.col("m")).alias("changed")))
            new, sizes = _persist_counted(new, changed=F.col("changed"))
            if sizes["changed"] == 0:
                state = new
                break
            state = new.drop("changed")
        lengths = state.groupBy(*K, "m").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
        on_loop = _persist(state.select(*K, "v", "m").join(lengths, on=[*K, "m"]))
        terminals = on_loop.select(*K, "v", F.col("m").alias("top"), F.lit(0).alias("steps"),
                                   F.lit(CYCLE).alias("status"), F.lit(None).cast("string").alias("missing"))
        tails = nxt.join(members, on=[*K, "v"], how="left_anti")
        resolved, _, _ = self._resolve(_persist(tails), _persist(terminals))
        loop_len = on_loop.select(*K, F.col("m").alias("top"), "cycle_length").distinct()
        return (resolved.join(loop_len, on=[*K, "top"])
                .join(members.withColumn("on_cycle", F.lit(True)), on=[*K, "v"], how="left")
                .select(*K, "v", "top", F.lit(None).cast("int").alias("steps"), "status", "missing",
                        (F.col("steps") + F.col("cycle_length")).alias("reach"),
                        F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"), "cycle_length"))

    # -- using the jump tables ---------------------------------------------
    def jump(self, k: int) -> DataFrame:
        """Table of (keys, v, a): a is the 2^k-th vertex above v, where it exists."""
        K = self.keys
        while len(self.jumps) <= k:
            last = self.jumps[-1]
            up = last.select(*K, F.col("v").alias("a"), F.col("a").alias("a2"))
            self.jumps.append(_persist(last.join(up, on=[*K, "a"]).select(
                *K, "v", F.col("a2").alias("a"), (F.col("span") * 2).alias("span"))))
        return self.jumps[k]

    def _levels_for(self, longest: int | None) -> int:
        return 0 if not longest or longest <= 1 else math.ceil(math.log2(longest))

    def mark_up(self, starts: DataFrame) -> DataFrame:
        """Every vertex on the walks from ``starts`` (keys + id), each once.

        The set doubles its reach each round: after round k it holds every
        vertex fewer than 2^k steps above a start. Sets stay distinct, so the
        work is bounded by the number of marked vertices, not by starts times
        depth.
        """
        K, id = self.keys, self.id
        marked = _persist(starts.select(*K, F.col(id).alias("v")).distinct())
        longest = (self.tops.join(marked.withColumnRenamed("v", id), on=[*K, id], how="left_semi")
                   .agg(F.max("reach")).first()[0])
        for k in range(self._levels_for(longest)):
            above = marked.join(self.jump(k).select(*K, "v", "a"), on=[*K, "v"]).select(*K, F.col("a").alias("v"))
            marked = _persist(marked.unionByName(above).distinct())
        return marked.withColumnRenamed("v", id)

    def expand(self, starts: DataFrame, length: str = "n") -> DataFrame:
        """List each start's walk: rows (keys, start_id, hop, id) for hops 0..n-1.

        ``starts`` has the keys, the id and a column ``length`` with the number
        of vertices to list, at most the start's ``reach``. Round k adds the
        vertices 2^k hops beyond those already listed, so every (start, hop)
        is produced exactly once.
        """
        K, id = self.keys, self.id
        rows = _persist(starts.select(*K, F.col(id).alias("start_id"), F.col(id).alias("v"),
                                      F.lit(0).alias("hop"), F.col(length).alias("n")))
        longest = rows.agg(F.max("n")).first()[0]
        for k in range(self._levels_for(longest)):
            # The jump table's span column is 2^k, so no per-round literal
            # enters the generated code.
            more = (rows.join(self.jump(k), on=[*K, "v"])
                    .where(F.col("hop") + F.col("span") < F.col("n"))
                    .select(*K, "start_id", F.col("a").alias("v"), (F.col("hop") + F.col("span")).alias("hop"), "n"))
            rows = _persist(rows.unionByName(more))
        return rows.select(*K, "start_id", "hop", F.col("v").alias(id))


def save_walk(walk: ParentWalk, path: str) -> None:
    """Write a walk's vertex table and jump tables under ``path``."""
    walk.tops.write.mode("overwrite").parquet(f"{path}/tops")
    for k, level in enumerate(walk.jumps):
        level.write.mode("overwrite").parquet(f"{path}/jump-{k:02d}")
    walk._next.write.mode("overwrite").parquet(f"{path}/next")
    walk.tops.sparkSession.createDataFrame([(len(walk.jumps),)], "levels int").write.mode("overwrite").parquet(
        f"{path}/levels")


def load_walk(spark, path: str, keys: Sequence[str] = (), id: str = "id") -> ParentWalk:
    """A walk written by :func:`save_walk`, ready for marking and expansion."""
    walk = ParentWalk.__new__(ParentWalk)
    walk.keys, walk.id = list(keys), id
    levels = spark.read.parquet(f"{path}/levels").first()[0]
    walk.jumps = [spark.read.parquet(f"{path}/jump-{k:02d}") for k in range(levels)]
    walk._next = spark.read.parquet(f"{path}/next")
    walk.tops = spark.read.parquet(f"{path}/tops")
    return walk
