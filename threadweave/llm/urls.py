"""URL filter: host and path rules, found through a blocked Bloom filter and an exact join.

A rule such as ``example.org/es/`` covers its host and all subdomains where the
URL's path starts with the rule's path. A URL has one possible key for each
suffix of its host and each path length that occurs among the rules. A blocked
Bloom filter of the rules' keys turns most URLs away at once; the few possible
hits are joined with the rule table, which removes the filter's false positives.
The longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.text import LOWER, UPPER
from threadweave.sources.tables import read_table

#: (rule, verdict) of the standing policy on crawled pages.
PAGE_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
]

BLOCK_BITS = 512
#: One block holds about 40 keys at 12 bits a key, where false positives are about 1 %.
KEYS_PER_BLOCK = 40
#: The filter goes to every task, so its size has a limit: 64 MB, or 40 million rules.
MAX_BLOCKS = 1 << 20

#: After the first ``://``: the host, then the path.
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _host_and_path(url: str) -> list[Column]:
    part = [F.coalesce(F.regexp_extract(url, HOST_AND_PATH, i), F.lit("")) for i in (1, 2)]
    return [F.translate(part[0], UPPER, LOWER).alias("host"), part[1].alias("path")]


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block and the six bits within it that stand for each 64-bit hash."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = ((h >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64)
    low, high = h & np.uint64(0xFFFF), (h >> np.uint64(16)) & np.uint64(0xFFFF) | np.uint64(1)
    steps = np.arange(6, dtype=np.uint64)
    return block, ((low[:, None] + steps * high[:, None]) % np.uint64(BLOCK_BITS)).astype(np.int64)


def bloom_filter(keys: DataFrame, n_keys: int) -> np.ndarray:
    """A blocked Bloom filter, one row of bits per block, over the column ``key``."""
    blocks = max(1, -(-n_keys // KEYS_PER_BLOCK))
    if blocks > MAX_BLOCKS:
        raise ValueError(f"{n_keys} rules need a filter above its size limit")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, bits = _bits(batch["h"].to_numpy(), blocks)
            yield pd.DataFrame({"bit": np.unique(block[:, None] * BLOCK_BITS + bits)})

    words = (keys.select(F.xxhash64("key").alias("h")).mapInPandas(fill, "bit long")
             .groupBy(F.expr("bit div 32").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toPandas())
    table = np.zeros(blocks * BLOCK_BITS // 32, dtype=np.uint32)
    table[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").reshape(blocks, BLOCK_BITS)


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", default: str = "allow") -> DataFrame:
    """The column ``id`` of every row of ``pages`` with host, path, rule and verdict of its ``url``.

    ``rules`` has the columns rule (``host/path``) and verdict. The host is what
    stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    in lower case; the path goes on to ``?`` or ``#``. A null URL or one without
    ``://`` has an empty host and path. Of several rules that fit, the longest
    decides, then the one with the longer host; without one, ``rule`` is null and
    the verdict is ``default``. Null rules and rules without a host fit nothing; of
    equal rules with several verdicts, ``block`` wins. Repeated rows stay.
    """
    spark = pages.sparkSession
    known = (rules.where(F.instr("rule", "/") > 1).groupBy(F.col("rule").alias("key"))
             .agg(F.max("verdict").alias("listed")))
    shape = known.agg(F.count("*").alias("n"), F.collect_set(
        F.length("key") - F.instr("key", "/")).alias("lengths"),
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))).alias("labels")).first()
    filter_bits = spark.sparkContext.broadcast(bloom_filter(known.select("key"), shape["n"]))

    @F.pandas_udf("array<boolean>")
    def possible(hashes: pd.Series) -> pd.Series:
        sizes = hashes.map(len).to_numpy()
        block, bits = _bits(np.concatenate([np.empty(0, np.int64), *hashes]), len(filter_bits.value))
        found = filter_bits.value[block[:, None], bits].all(axis=1)
        ends = np.cumsum(sizes)
        return pd.Series([found[end - size:end] for size, end in zip(sizes, ends)], dtype=object)

    labels = F.split("host", r"\.")
    # No rule has a host of more labels.
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - (shape["labels"] or 1) + 1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.lit([n + 1 for n in sorted(shape["lengths"])]).cast("array<int>")
    starts = F.transform(F.filter(lengths, lambda n: F.length("path") >= n),
                         lambda n: F.substring("path", F.lit(1), n))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(starts, lambda path: F.concat(host, path))))
    hits = (pages.select(F.col("url").alias("hit_url")).where("hit_url IS NOT NULL").distinct()
            .select("hit_url", *_host_and_path("hit_url")).select("hit_url", keys.alias("keys"))
            .withColumn("possible", possible(F.transform("keys", lambda k: F.xxhash64(k))))
            .select("hit_url", F.explode(F.arrays_zip("keys", "possible")).alias("k"))
            .where("k.possible").select("hit_url", F.col("k.keys").alias("key")))
    longest = (hits.join(known, "key").groupBy("hit_url").agg(F.max_by(
        F.struct("key", "listed"), F.struct(F.length("key"), F.instr("key", "/"))).alias("best")))
    return (pages.select(id, "url").join(longest, F.col("url") == F.col("hit_url"), "left")
            .select(id, *_host_and_path("url"), F.col("best.key").alias("rule"),
                    F.coalesce("best.listed", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict: page_id, host, path, rule, verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
