"""Mixing sources to target weights, with DataFrame operations only.

The documents of a source form one long stream of words, cut into blocks of a
fixed length. The mix is a set of slots, each holding one block. A source has as
many slots as its target needs; each slot draws its output shard at random, so
every shard's counts by source are multinomial while the totals keep to the
targets. A slot's number leads through a pseudorandom permutation of the
source's block numbers to its block: a pass over a source takes each of its
blocks once, in an order of its own, before the next pass begins. Slots and blocks
meet in a join on the block number. Nothing depends on partitions or task order,
so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadweave.session import checkpoint
from threadweave.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Source weights by order of the source names, repeating.
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 256
SLOTS_PER_SHARD = 4096
#: A source's stream is put in order in this many independent parts.
STREAM_PARTS = 1024
ROUNDS = 20
#: Slots made from one row.
RUN = 4096
#: A document's place in the stream of its source.
PLACE = ["source_no", "part", "row"]


def _permuted(x: Column, n: Column, key: tuple[Column, ...], backwards: bool = False) -> Column:
    """Where ``x`` goes in a pseudorandom permutation of 0..n-1, or with ``backwards`` where it came from.

    A swap-or-not shuffle: each round pairs the numbers and swaps a pair or not,
    by a hash. Each round undoes itself, so the reverse order inverts the whole.
    """
    def swap(at: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, i), n) - at, n)
        return F.when(F.xxhash64(*key, i, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(F.reverse(rounds) if backwards else rounds, x, swap)


def _sized_columns() -> list[Column]:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
            size.alias("size")]


def _sized(documents: DataFrame) -> DataFrame:
    return documents.select(*_sized_columns())


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source with its size and its target, in words.

    Sources take the weights in order of their names, null last, and share
    ``share`` of all words by weight. A target stops at ``max_passes`` times the
    source's size; what is left over goes to the others by weight. The windows
    here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", "source_no")
    all_sources = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_cap.rowsBetween(0, Window.unboundedFollowing)
    words = F.sum("source_size").over(all_sources) * share
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]),
                                               F.col("source_no") % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * float(max_passes))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("full", (words - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(from_here) >= F.col("full_at"))
            .withColumn("rate", (words - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(all_sources))
                        / F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_sources))
            .select("source", "source_no", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("rate") * F.col("weight")).alias("target")))


def _placed(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document with the word of its source's stream at which it starts."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(STREAM_PARTS)).alias("part")
    docs = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "source_no", "source_size", "target", part)
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (docs.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
             .select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("part_start")))
    order = Window.partitionBy("source_no", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
    copy = Window.partitionBy("source_no", "part", "doc_id", "size").orderBy("row")
    return (docs.join(parts, ["source_no", "part"])
            .withColumn("row", F.row_number().over(order))
            .withColumn("mix_copy", F.row_number().over(copy))
            .withColumn("start", F.col("part_start") + F.sum("size").over(
                order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))


def _slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, source_no, slot, pass, block and the words it takes of its block."""
    last_length = F.col("source_size") - (F.col("blocks") - 1) * block_words
    sources = (targets.where("source_size > 0").select(
        "source_no", "source_size", F.round("target").cast("long").alias("wanted"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"))
        .withColumn("passes", F.expr("wanted div source_size"))
        .withColumn("rest", F.col("wanted") % F.col("source_size"))
        .withColumn("n", F.col("passes") * F.col("blocks")
                    + F.least(F.col("blocks"), F.ceil(F.col("rest") / block_words) + 1))
        .withColumn("last_length", last_length)
        .withColumn("last_at", _permuted(F.col("blocks") - 1, F.col("blocks"),
                                         (F.lit(seed), F.col("source_no"), F.col("passes")), backwards=True))
        .withColumn("shards", F.ceil(F.sum("n").over(Window.partitionBy()) / SLOTS_PER_SHARD)))
    # A given number of partitions stays: each small row becomes RUN slots, so merging partitions by size would be wrong.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (sources.where("n > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {RUN}"))))
            .repartition(tasks, "source_no", "run"))
    slots = runs.withColumn("slot", F.explode(F.sequence(
        F.col("run") * RUN, F.least(F.col("n"), (F.col("run") + 1) * RUN) - 1)))
    at = F.col("slot") % F.col("blocks")
    this = F.expr("slot div blocks")
    block = _permuted(at, F.col("blocks"), (F.lit(seed), F.col("source_no"), this))
    # The last pass ends in the middle: it takes what is still wanted after the slots before.
    taken_before = at * block_words - F.when(at > F.col("last_at"), block_words - F.col("last_length")).otherwise(0)
    left = F.when(this < F.col("passes"), F.lit(block_words)).otherwise(F.col("rest") - taken_before)
    shard = F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("shards"))
    return slots.select(shard.alias("shard"), "source_no", "slot", this.alias("pass"), block.alias("block"),
                        F.least(left, F.lit(block_words)).alias("takes")).where("takes > 0")


def _mix(placed: DataFrame, targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    pieces = (placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
              .withColumn("from", F.greatest("start", F.col("block") * block_words)))
    # Slots grow with the corpus, which Spark's estimate from one row per source misses; so they are never broadcast.
    slots = _slots(targets, block_words, seed).hint("merge")
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("takes"))
    return (pieces.join(slots, ["source_no", "block"]).withColumn("to", end).where(F.col("to") > F.col("from"))
            .select("shard", "slot", *PLACE, "pass", "doc_id", (F.col("from") - F.col("start")).alias("from_word"),
                    (F.col("to") - F.col("start")).alias("to_word")))


class SourceMix:
    """A mix of the sources of ``documents`` by weight.

    Needs doc_id, source and text; other columns are ignored. Words are runs
    without ASCII white space. Each source gives its target (see
    :func:`source_targets`) to the word, and no word is taken more than
    ``max_passes`` times. Null and empty texts have no words and are not taken.
    Repeated rows count as documents of their own.
    """

    def __init__(self, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                 max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS, seed: int = 17):
        self.documents = documents
        sized = checkpoint(_sized(documents))
        self.targets = checkpoint(source_targets(sized, weights, share, max_passes))
        self.placed = checkpoint(_placed(sized, self.targets))
        self.spans = _mix(self.placed, self.targets, block_words, seed)

    def slots(self) -> DataFrame:
        """Which words of which document go where: shard, slot, source_no, pass, doc_id, from_word, to_word."""
        return self.spans.drop("part", "row")

    def shares(self) -> DataFrame:
        """How much of each document is taken: doc_id, size, source_size, target, taken, all but the first in words."""
        taken = self.spans.groupBy(*PLACE).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
        return self.placed.join(taken, PLACE, "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self) -> DataFrame:
        """The documents as the mix takes them, one row for each pass that takes words of one, with all its columns.

        A document taken whole keeps its text; otherwise the text holds the words
        taken, each with the white space after it. A column ``n_chars`` follows.
        """
        same = ["mix_id", "mix_source", "mix_size"]
        rows = _sized(self.documents).columns
        spans = (self.spans.groupBy(*PLACE, "pass")
                 .agg(F.array_sort(F.collect_list(F.struct("from_word", "to_word"))).alias("mix_spans"))
                 .join(self.placed, PLACE)
                 .select(F.coalesce("doc_id", F.lit(0)).alias("mix_id"),
                         F.struct("doc_id", "source").alias("mix_source"), F.col("size").alias("mix_size"),
                         "mix_copy", "mix_spans"))
        identity = dict(zip(rows, _sized_columns()))
        texts = (self.documents.withColumns({
            "mix_id": F.coalesce(identity["doc_id"], F.lit(0)),
            "mix_source": F.struct(identity["doc_id"], identity["source"]), "mix_size": identity["size"]})
            .withColumn("mix_copy", F.row_number().over(Window.partitionBy(*same).orderBy("text"))))
        words = F.regexp_extract_all("text", F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
        cut = F.array_join(F.flatten(F.transform("mix_spans", lambda x: F.slice(
            words, x["from_word"].cast("int") + 1, (x["to_word"] - x["from_word"]).cast("int")))), "")
        whole = F.aggregate("mix_spans", F.lit(0).cast("long"), lambda n, x: n + x["to_word"] - x["from_word"])
        out = texts.join(spans, [*same, "mix_copy"]).withColumn(
            "text", F.when(whole == F.col("mix_size"), F.col("text")).otherwise(cut))
        if "n_chars" in out.columns:
            out = out.withColumn("n_chars", F.length("text").cast(self.documents.schema["n_chars"].dataType))
        return out.select(*self.documents.columns)


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return SourceMix(read_table(spark, data_dir, "documents")).shares()
