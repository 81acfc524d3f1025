"""Licence scan: an exact set-similarity join of text blocks with licence templates.

Every text is cut into overlapping blocks of words, so that any run of words as
long as a template lies within one block. A template is found where a block
holds at least ``CONTAINMENT`` of its distinct words. Words are ordered by how
often they occur in all texts, rarest first. A block that holds enough of a
template must share a word with its first few, its prefix; so blocks and
templates meet in a join on the prefix words. Pairs whose block has too few
words, or too few left after the shared one, are dropped before the words are
compared. None of these filters loses a pair. Names of licences must stand word for
word, as one licence's name may hold all words of another's.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.text import LOWER, UPPER
from threadweave.sources.tables import read_table


class Template(NamedTuple):
    label: str
    text: str
    #: Whether the places where it stands word for word are counted.
    phrase: bool = False
    #: Whether it is found only where it stands word for word.
    exact: bool = False
    #: Words that make an exact template another licence's name when they follow it.
    unless: tuple[str, ...] = ()


NAMES = {
    "gpl": ["gnu general public", "gnu gpl", "gpl", "gplv2", "gplv3"],
    "lgpl": ["lesser general public", "library general public", "lgpl", "lgplv2", "lgplv3"],
    "agpl": ["affero general public", "agpl", "agplv3"],
    "bsd": ["bsd license", "bsd licence", "bsd licensed", "clause bsd", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause"],
    "mpl": ["mozilla public license", "mozilla public licence", "mpl 2 0", "mpl 1 1", "mplv2"],
    "isc": ["isc license", "isc licence", "isc licensed"],
    "epl": ["eclipse public license", "eclipse public licence"],
    "cc0": ["cc0", "creative commons zero"],
    "cc-by-sa": ["cc by sa", "licenses by sa", "creative commons attribution sharealike",
                 "creative commons attribution share alike"],
    "cc-by-nd": ["cc by nd", "licenses by nd", "creative commons attribution noderivatives",
                 "creative commons attribution noderivs", "creative commons attribution no derivatives"],
}
#: Passages have one of a few lengths, as texts are cut into blocks once for each length.
TEMPLATES = [
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "you may not use this file except in compliance with the license"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("gpl", "general public license does not permit incorporating your program into proprietary programs"),
    Template("lgpl", "designed to work with the library by being compiled or linked with it is called a"),
    Template("lgpl", "makes use of an interface provided by the library but which is not otherwise based on"),
    Template("agpl", "modified version must prominently offer all users interacting with it remotely through"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification"),
    Template("bsd", "names of its contributors may be used to endorse or promote products"),
    Template("mpl", "copy of the mpl was not distributed with this file you can"),
    Template("isc", "with or without fee is hereby granted provided that the above copyright", exact=True),
    *(Template(label, text, exact=True) for label, texts in NAMES.items() for text in texts),
    *(Template("cc-by", text, exact=True, unless=("nc", "sa", "nd")) for text in (
        "creativecommons org licenses by", *(f"cc by {version}" for version in (1, 2, 3, 4)))),
    Template("cc-by", "creative commons attribution", exact=True, unless=(
        "noncommercial", "sharealike", "noderivatives", "noderivs", "non", "share", "no")),
]
CONTAINMENT = 0.8
#: Digits, a-z and everything beyond ASCII, after lower-casing A-Z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def _word_counts(documents: DataFrame, known: set[bytes]) -> dict[bytes, int]:
    """How often each of the templates' words occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(known.__contains__, _words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in total], pa.string()),
                                          pa.array(list(total.values()), pa.int64())], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"].encode(): row["n"] for row in rows.collect()}


def _blocks(documents: DataFrame, orders: dict[int, list[bytes]], needed: dict[int, int],
            prefixes: dict[bytes, set[int]]) -> DataFrame:
    """Blocks that hold enough words of the templates of one length, one of them a prefix word.

    ``prefixes`` gives for each prefix word the lengths of its templates.

    Returns key, length, start, at and found (places and words in order of text)
    and words (distinct, rarest first). A block begins at every multiple of the
    templates' length and is twice as long.
    """
    ranks = {length: {word: i for i, word in enumerate(order)} for length, order in orders.items()}

    kinds = [("key", pa.int64()), ("length", pa.int32()), ("start", pa.int64()), ("at", pa.list_(pa.int64())),
             ("found", pa.list_(pa.string())), ("words", pa.list_(pa.string()))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _words(text.as_py())
                blocks = {(length, block) for i, word in enumerate(words) if word in prefixes
                          for length in prefixes[word] for block in (i // length, max(0, i // length - 1))}
                for length, block in blocks:
                    start, rank = block * length, ranks[length]
                    at = [i for i, word in enumerate(words[start:start + 2 * length], start) if word in rank]
                    distinct = {words[i] for i in at}
                    if len(distinct) >= needed[length]:
                        rows.append((key, length, start, at, [words[i].decode() for i in at],
                                     [w.decode() for w in sorted(distinct, key=rank.__getitem__)]))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind)
                                              for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])

    return documents.select("key", "text").mapInArrow(
        cut, "key long, length int, start long, at array<long>, found array<string>, words array<string>")


def scan_licences(documents: DataFrame, templates: list[Template] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licences named or quoted in every document.

    Needs doc_id and text; other columns are ignored. Returns doc_id, n_words,
    n_base (places where a phrase stands word for word), first_word and last_word
    (the first and last such place, in words from 0, else null), base_labels (of
    those phrases), labels (of all templates found), both distinct, sorted and
    joined by commas, and score, the largest containment found, else 0. A null text
    counts as empty. Repeated rows stay.
    """
    spark = documents.sparkSession
    split = [(template, [w.decode() for w in _words(template.text)]) for template in templates]
    counts = _word_counts(documents, {w.encode() for _, words in split for w in words})
    orders: dict[int, list[bytes]] = {}
    least: dict[int, int] = {}
    lengths: dict[bytes, set[int]] = {}
    rows = []
    for number, (template, words) in enumerate(split):
        ordered = sorted(set(words), key=lambda w: (counts.get(w.encode(), 0), w.encode()))
        needed = len(ordered) if template.exact else math.ceil(containment * len(ordered) - 1e-9)
        orders[len(words)] = sorted({*orders.get(len(words), []), *(w.encode() for w in (*words, *template.unless))},
                                    key=lambda w: (counts.get(w, 0), w))
        least[len(words)] = min(least.get(len(words), needed), needed)
        for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
            lengths.setdefault(word.encode(), set()).add(len(words))
            rows.append((len(words), word, number, template.label, template.phrase, template.exact, words,
                         list(template.unless), ordered, needed, len(ordered) - place))
    prefixes = spark.createDataFrame(
        rows, "length int, word string, template int, label string, counted boolean, exact boolean, phrase array<string>, "
              "unless array<string>, ordered array<string>, needed int, left int")

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key"))
    pairs = (_blocks(texts, orders, least, lengths)
             .select("*", F.posexplode("words").alias("place", "word")).join(prefixes, ["length", "word"])
             .where((F.col("left") >= F.col("needed")) & (F.size("words") - F.col("place") >= F.col("needed")))
             .dropDuplicates(["key", "length", "start", "template"]))
    shared = F.size(F.array_intersect("words", "ordered"))
    n = F.size("phrase")
    places = F.filter(F.transform("at", lambda x, i: F.when(
        (F.slice("found", i + 1, n) == F.col("phrase")) & (F.get("at", i + n - 1) == x + n - 1)
        & (x < F.col("start") + F.col("length"))
        & ~F.coalesce((F.get("at", i + n) == x + n) & F.array_contains("unless", F.get("found", i + n)), F.lit(False)),
        x)), lambda x: x.isNotNull())
    none = F.array().cast("array<long>")
    found = (pairs.where(shared >= F.col("needed"))
             .withColumn("places", F.when(F.col("counted") | F.col("exact"), places).otherwise(none))
             .where(~F.col("exact") | (F.size("places") > 0))
             .select("key", "label", (shared / F.size("ordered")).alias("contained"),
                     F.when(F.col("counted"), F.col("places")).otherwise(none).alias("places"))
             .groupBy("key").agg(
                 F.sum(F.size("places")).cast("long").alias("n_base"), F.min(F.array_min("places")).alias("first_word"),
                 F.max(F.array_max("places")).alias("last_word"),
                 F.collect_set(F.when(F.size("places") > 0, F.col("label"))).alias("base"),
                 F.collect_set("label").alias("all"), F.max("contained").alias("score")))
    n_words = F.regexp_count(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD.pattern.decode()))
    return texts.select("doc_id", "key", n_words.cast("long").alias("n_words")).join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(name)
          for c, name in (("base", "base_labels"), ("all", "labels"))],
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan_licences(read_table(spark, data_dir, "documents"))
