"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.batches import small_batches
from threadweave.llm.ngrams import hashed_ngrams
from threadweave.sources.tables import read_table

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
#: Each language is learned from about this many documents at most, taken by a hash of their id.
DOCS_PER_LANGUAGE = 3000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of the n-gram buckets, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train(documents: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns doc_id, text and lang. Rows with a null text or lang teach nothing."""
    labelled = small_batches(documents).where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)]),
                         F.col("lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(hashed_ngrams(text.lower(), ORDERS, BUCKETS), minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = (labelled.where(chance < share).select("text", "lang")
              .mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[counts["lang"].map(languages.index).to_numpy(int), counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def language_of(text: str, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of lang_pred and score for the column named ``text``.

    ``score`` is the probability of the language among those learned. A text that
    is null or has no letter is ``und`` with score 0, as is every text if no
    language was learned. Equal scores go to the language first in order.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.log_probabilities.T.copy()))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        languages, weights = shared.value
        found = []
        for text in texts:
            if not languages or text is None or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0))
                continue
            counts = np.bincount(hashed_ngrams(text.lower(), ORDERS, BUCKETS), minlength=BUCKETS)
            seen = np.flatnonzero(counts)
            scores = counts[seen] @ weights[seen]
            best = int(scores.argmax())
            found.append((languages[best], 1 / np.exp(scores - scores[best]).sum()))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify(text)


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from those that are not held out."""
    model = train(documents.where(~held_out))
    return (documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                             language_of("text", model, documents.sparkSession).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with all their columns; a null ``lang`` takes the one found."""
    found = language_of("text", train(documents), documents.sparkSession)
    rows = documents.select(F.struct(*documents.columns).alias("row"), found.alias("found")).where(
        (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= min_score))
    return rows.select(*((F.coalesce("row.lang", "found.lang_pred") if name == "lang" else F.col("row")[name]).alias(name)
                         for name in documents.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. One third, by a checksum of the id, is held out of learning."""
    return identify_languages(read_table(spark, data_dir, "documents"),
                              F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
