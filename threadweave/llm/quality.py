"""Quality classifier by co-training of two views of a document.

One classifier reads the text's character trigrams, the other its metadata:
source, language and figures of its layout. Both begin with a sample of labelled
documents. In each round both judge all documents, and what one is sure of
becomes training data of the other. Finally each view is calibrated on labelled
documents kept apart from training, and their log-odds are added.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.batches import small_batches
from threadweave.llm.ngrams import hashed_ngrams
from threadweave.session import checkpoint
from threadweave.sources.tables import read_table

#: Labelled documents used, at most. They are few enough to send to every task.
LABELLED = 10_000
ROUNDS = 2
#: A view labels a document for the other one if it is at least so sure.
SURE = 0.98
TEXT_BUCKETS, META_BUCKETS = 1 << 15, 1 << 12
VIEWS = ("text", "meta")


@cache
def _kinds() -> np.ndarray:
    """1 for upper-case letters, 2 for marks, 0 for all else, by UTF-16 code unit."""
    return np.array([1 if c.isupper() else 0 if c.isalnum() or c.isspace() else 2 for c in map(chr, range(1 << 16))])


def _features(text: str | None, source: str | None, lang: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of both views, each a set of numbers below its number of buckets."""
    text = text or ""
    words, size = text.split(), len(text) + 1
    kinds = np.bincount(_kinds()[np.frombuffer(text.encode("utf-16-le", "replace"), np.uint16)], minlength=3)
    upper, marks = int(kinds[1]), int(kinds[2])
    layout = [int(np.log2(size)), 20 * len(set(words)) // (len(words) + 1), 20 * upper // size, 40 * marks // size,
              int(np.log2(1 + size / (text.count("\n") + 1))), min(60, 2 * size // (len(words) + 1))]
    named = [zlib.crc32(f"{kind}:{value}".encode()) % (META_BUCKETS // 2)
             for kind, value in (("source", source), ("lang", lang))]
    meta = [META_BUCKETS // 2 + 64 * i + min(63, figure) for i, figure in enumerate(layout)]
    return np.unique(hashed_ngrams(text, (3,), TEXT_BUCKETS)), np.array(named + meta)


@dataclass
class View:
    """A naive Bayes classifier of one view, with its calibration."""

    weights: np.ndarray
    mean: bool
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, features: np.ndarray) -> float:
        found = self.weights[features]
        return float(found.mean() if self.mean and len(found) else found.sum())

    def log_odds(self, features: np.ndarray) -> float:
        return self.slope * self.raw(features) + self.offset

    def calibrate(self, features: list[np.ndarray], good: np.ndarray) -> None:
        """Logistic regression from the raw score to the label, slightly drawn to zero."""
        raw = np.array([self.raw(x) for x in features])
        scale = raw.std() or 1.0
        x, b = np.stack([raw / scale, np.ones(len(raw))], axis=1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (p - good) + 0.1 * b)
        self.slope, self.offset = float(max(b[0], 0) / scale), float(b[1])


def _views(counts: dict[str, np.ndarray], documents: dict[str, np.ndarray]) -> dict[str, View]:
    """counts: by view, documents with each feature in each class; documents: their number."""
    share = {v: (counts[v] + 0.5) / (documents[v][:, None] + 1.0) for v in VIEWS}
    return {v: View(np.log(share[v][1] / share[v][0]), mean=v == "text") for v in VIEWS}


def _taught(documents: DataFrame, views: dict[str, View]) -> pd.DataFrame:
    """Feature counts by view and class over all documents, labelled by the other view where it is sure."""
    limit = np.log(SURE / (1 - SURE))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last column counts documents.
        totals = {"text": np.zeros((2, TEXT_BUCKETS + 1), np.int64), "meta": np.zeros((2, META_BUCKETS + 1), np.int64)}
        for batch in batches:
            for row in zip(batch["text"], batch["source"], batch["lang"]):
                features = dict(zip(VIEWS, _features(*row)))
                for teacher, learner in (VIEWS, VIEWS[::-1]):
                    odds = views[teacher].log_odds(features[teacher])
                    if abs(odds) >= limit:
                        totals[learner][int(odds > 0), features[learner]] += 1
                        totals[learner][int(odds > 0), -1] += 1
        for view, total in totals.items():
            label, feature = np.nonzero(total)
            yield pd.DataFrame({"view": view, "label": label, "feature": feature, "n": total[label, feature]})

    return (documents.select("text", "source", "lang").mapInPandas(count, "view string, label int, feature int, n long")
            .groupBy("view", "label", "feature").agg(F.sum("n").alias("n")).toPandas())


def train(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> dict[str, View]:
    """Co-train both views. ``labels`` has doc_id and quality (1 good, 0 bad); null labels are ignored.

    If one class has no labelled document, the views give no evidence for any document.
    """
    documents = small_batches(documents)
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(labelled))
    sample = (documents.select("doc_id", "text", "source", "lang").join(F.broadcast(checkpoint(known)), "doc_id")
              .mapInPandas(_labelled_features, "text array<int>, meta array<int>, good int, fold int").toPandas())
    good, apart = sample["good"].to_numpy(), sample["fold"].to_numpy() == 0
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        return {v: View(np.zeros(n), mean=False) for v, n in (("text", TEXT_BUCKETS), ("meta", META_BUCKETS))}

    counts = {"text": np.zeros((2, TEXT_BUCKETS + 1)), "meta": np.zeros((2, META_BUCKETS + 1))}
    for v in VIEWS:
        for label, features in zip(good[~apart], sample[v][~apart]):
            counts[v][label, features] += 1
            counts[v][label, -1] += 1

    def fit(extra: dict[str, np.ndarray]) -> dict[str, View]:
        views = _views({v: extra[v][:, :-1] for v in VIEWS}, {v: extra[v][:, -1] for v in VIEWS})
        for v in VIEWS:
            views[v].calibrate(list(sample[v][apart]), good[apart])
        return views

    views = fit(counts)
    for _ in range(rounds):
        taught, total = _taught(documents, views), {v: counts[v].copy() for v in VIEWS}
        for v, rows in taught.groupby("view"):
            total[v][rows["label"], rows["feature"]] += rows["n"]
        views = fit(total)
    return views


def _labelled_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [_features(*row) for row in zip(batch["text"], batch["source"], batch["lang"])]
        yield pd.DataFrame({"text": [x[0] for x in made], "meta": [x[1] for x in made],
                            "good": (batch["quality"] > 0).astype(int),
                            "fold": [zlib.crc32(str(i).encode()) % 4 for i in batch["doc_id"]]})


def quality_of(views: dict[str, View], spark: SparkSession) -> Column:
    """A struct of score, text_score and meta_score (each from 0 to 1) from the columns text, source and lang.

    A text that is null or holds only white space has score 0.
    """
    shared = spark.sparkContext.broadcast(views)

    @F.pandas_udf("score double, text_score double, meta_score double")
    def judge(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        rows = []
        for row in zip(text, source, lang):
            odds = [shared.value[v].log_odds(x) for v, x in zip(VIEWS, _features(*row))]
            rows.append((sum(odds) if (row[0] or "").strip() else -np.inf, *odds))
        table = np.array(rows).reshape(-1, 3)
        chances = np.where(np.isneginf(table), 0.0, 1 / (1 + np.exp(-np.clip(table, -700, 700))))
        return pd.DataFrame(chances, columns=["score", "text_score", "meta_score"])

    return judge("text", "source", "lang")


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score, text_score, meta_score and kept (score of 0.5 or more) of every document."""
    found = quality_of(train(documents, labels), documents.sparkSession)
    return (documents.select(F.col("doc_id").cast("long"), found.alias("found"))
            .select("doc_id", "found.*", (F.col("found.score") >= 0.5).alias("kept")))


def keep_good(documents: DataFrame, labels: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    found = quality_of(train(documents, labels), documents.sparkSession)
    return documents.where(found["score"] >= min_score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels table."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
