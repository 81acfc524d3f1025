"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before
kept and ``sf_dir`` the folder of the tables, and returns a DataFrame. All but the
last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadweave.llm import language, mixing, near_copies, quality, tokens
from threadweave.session import materialize
from threadweave.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier, learned from the labels table, rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles."""
    return near_copies.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some in part or repeatedly, so that the sources have their target weights."""
    return mixing.SourceMix(docs).texts()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document: doc_id, token_ids."""
    return tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language identification", keep_identified_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written to the shared folder before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
