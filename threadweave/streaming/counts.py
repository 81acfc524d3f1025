"""Running counts of bare links per target and creation month.

Every id counts once, as its record of greatest retrieved_on (NULL lowest,
ties to the greatest line_id). A later crawl can change or remove a link, and
a late record can belong to an earlier month. A streaming aggregate keeps the
best record of each id; the ids that a batch touches go to a change log, in a
folder of that batch, so a batch repeated after a stop replaces what it wrote.
The counts take the best logged record of each id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.links import EXACT, link_target
from threadweave.functions.months import created_month
from threadweave.session import scratch_path
from threadweave.sources import archives as A
from threadweave.sources.tables import table_files
from threadweave.streaming.ingest import line_stream

CHANGE_SCHEMA = "id string, retrieved_on long, line_id long, created_month string, target string"


def _best_by_id(rows: DataFrame) -> DataFrame:
    """(id, best). Structs compare field by field with NULL lowest, and line_id is unique."""
    return rows.groupBy("id").agg(
        F.max(F.struct("retrieved_on", "line_id", "created_month", "target")).alias("best"))


def start_mention_counts(spark: SparkSession, source_dir: str, changes: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming query that logs the best record of every touched id under ``changes``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    recs = A.records(line_stream(spark, source_dir, files_per_batch)).where(F.col("id").isNotNull())
    rows = recs.select("id", "line_id", "retrieved_on", created_month("created_utc").alias("created_month"),
                       link_target("body", EXACT).alias("target"))

    def log(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "best.*").write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))

    w = (_best_by_id(rows).writeStream.foreachBatch(log)
         .option("checkpointLocation", checkpoint_dir).outputMode("update"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_counts(spark: SparkSession, changes: str) -> DataFrame:
    """Current counts from the change log: (created_month, target, n_mentions)."""
    best = _best_by_id(spark.read.schema(CHANGE_SCHEMA).parquet(changes)).select("best.*")
    return (best.where(F.col("created_month").isNotNull() & (F.col("target") != ""))
            .groupBy("created_month", "target").agg(F.count(F.lit(1)).alias("n_mentions")))


def run_mention_counts(spark: SparkSession, source_dir: str, work_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process every line available under ``source_dir`` and return the counts."""
    changes = os.path.join(work_dir, "changes")
    q = start_mention_counts(spark, source_dir, changes, os.path.join(work_dir, "checkpoint"), files_per_batch)
    q.awaitTermination()
    return read_counts(spark, changes)


def stream_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's archive lines and return the running link counts."""
    work = scratch_path(spark, "stream-counts")
    return run_mention_counts(spark, table_files(data_dir, "archive_lines"), work)
