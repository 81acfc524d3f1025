"""Audit of how the sources of a language differ in their words.

Terms are counted for each source within batches of documents, together with the number of
documents that have them, and Spark adds the batches up. A language keeps the terms in enough
of its documents. Counts are never made dense: a term that a source lacks has the same smoothed
share as every other such term, so two sources are compared term by term only where both have
the term, and by counts of equal shares elsewhere. All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadweave.llm.batches import small_batches
from threadweave.session import checkpoint, materialize
from threadweave.sources.tables import read_table

#: For each byte of UTF-8, what it is in a term: lower-case letters a-z and everything beyond ASCII; 0 is no part of one.
IN_TERMS = np.array([b if chr(b).islower() or b > 127 else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Shares are counted in parts of this many.
PARTS = 10**9


def _share(count: Column) -> Column:
    """1 + floor(PARTS * (count + 2) / (total + 2 * kept)), in decimals that hold it exactly."""
    over = F.lit(PARTS).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", over, (F.col("total") + 2 * F.col("kept")).cast("decimal(19,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of ``texts``, which hold no null, and the row of each."""
    ends = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = IN_TERMS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = np.concatenate([[False], data != 0, [False]])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A term ends with its text, even if the next text goes on with a letter.
    filled = ends[:-1] < ends[1:]
    first[ends[:-1][filled]] = inside[1:-1][ends[:-1][filled]]
    last[ends[1:][filled] - 1] = inside[1:-1][ends[1:][filled] - 1]
    begins = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - begins)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]]))
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(begins, ends)))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, count and docs, the number of documents with the term, for each batch alone."""
    for batch in batches:
        terms, rows = _terms(batch["text"])
        size = max(1, len(terms.dictionary))
        # Once for each document and term, then for each group and term.
        found, counts = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
        langs, sources = (batch[name].dictionary_encode() for name in ("lang", "source"))
        _, row, group = np.unique(langs.indices.to_numpy().astype(np.int64) * len(batch) + sources.indices.to_numpy(),
                                  return_index=True, return_inverse=True)
        found, place = np.unique(group[found // size] * size + found % size, return_inverse=True)
        row = pa.array(row[found // size])
        yield pa.record_batch({
            "lang": batch["lang"].take(row), "source": batch["source"].take(row),
            "term": terms.dictionary.take(pa.array(found % size)),
            "count": np.bincount(place, counts, len(found)).astype(np.int64), "docs": np.bincount(place, minlength=len(found))})


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """How often each source has each term that its language keeps: lang, source, term and count, which is above 0."""
    texts = documents.select(*_group(), F.coalesce("text", F.lit("")).alias("text"))
    batches = small_batches(texts).mapInArrow(_count_batches, "lang string, source string, term string, count long, docs long")
    found = (batches.repartition("term", "lang").groupBy("term", "lang", "source")
             .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    return (found.withColumn("docs", F.sum("docs").over(Window.partitionBy("term", "lang")))
            .where(F.col("docs") >= min_documents).drop("docs"))


def _lang() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _group() -> list[Column]:
    return [_lang().alias("lang"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")]


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far apart the sources of each language are, and which terms set a source apart from its language.

    Needs text, lang and source, where null counts as ''; other columns are ignored and
    repeated rows count each time. Returns lang, source, part, item, value and rank:
    for part ``pair``, item is every other source of the language and value the sum of
    (p - q)² / (p + q) over all its kept terms, rounded down for each, where p and q
    are the smoothed shares of the term in billionths; for part ``term``, item is
    one of the ``top_terms`` terms that the source uses more than its language, valued
    alike. Ranks go by value, then by item. A source without terms has even shares; a
    language without kept terms has pairs of value 0. No rows give no rows.
    """
    counts = materialize(term_counts(documents, min_documents), "term-counts")
    whole = checkpoint(counts.groupBy("term", "lang").agg(F.sum("count").alias("count")))
    kept = whole.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("count").alias("total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("terms"))
    groups = checkpoint(documents.select(*_group()).distinct().join(totals, ["lang", "source"], "left")
                        .join(kept.drop("total"), "lang", "left")
                        .na.fill(0, ["total", "terms", "kept"])
                        .withColumn("absent", F.when(F.col("kept") > 0, _share(F.lit(0)))))
    shares = materialize(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count")).alias("p"), "absent"), "term-shares")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = checkpoint(_pair_distances(groups, shares))
    distances = (pairs.unionByName(pairs.withColumns({"source": F.col("item"), "item": F.col("source")}))
                 .withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best)))

    usual = whole.join(kept, "lang").select("lang", "term", _share(F.col("count")).alias("q"))
    telling = (shares.join(usual, ["term", "lang"]).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"),
                       _distance(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return distances.select(columns).union(telling.select(columns))


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item and value for each two sources of a language, once, with source < item.

    The value adds up what the terms of each source are apart from the other's share of absent
    terms, from the number of terms of each share; how the terms of both differ from that; and
    the terms of neither.
    """
    one, two = groups.alias("a"), groups.alias("b")
    pairs = one.join(two, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))).select(
        F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item"),
        F.col("a.absent").alias("absent"), F.col("b.absent").alias("other"),
        (F.col("a.kept") - F.col("a.terms") - F.col("b.terms")).alias("rest"))
    neither = pairs.where("source < item").select(
        "lang", "source", "item", (F.col("rest") * _distance(F.col("absent"), F.col("other"))).alias("value"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    apart = pairs.join(alike, ["lang", "source"]).select(
        "lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
        (F.col("n") * _distance(F.col("p"), F.col("other"))).alias("value"))
    a, b = F.struct("source", "p", "absent").alias("a"), F.struct("source", "p", "absent").alias("b")
    both = (shares.select("lang", "term", a).join(shares.select("lang", "term", b), ["term", "lang"])
            .where("a.source < b.source").select(
                "lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"),
                (_distance(F.col("a.p"), F.col("b.p")) - _distance(F.col("a.p"), F.col("b.absent"))
                 - _distance(F.col("a.absent"), F.col("b.p")) + _distance(F.col("a.absent"), F.col("b.absent"))).alias("value")))
    return (neither.union(apart).union(both).groupBy("lang", "source", "item")
            .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value")))


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents table differ in their words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
