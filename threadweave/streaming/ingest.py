"""Continuous landing of archive lines.

Lines arrive as Parquet files of ``(line_id, file_name, line)``. Two
structured-streaming queries read them with the same rules as batch staging:
records of the month range's archives go to a month-partitioned landing, and
lines that give no record go to a quarantine. Both use the file sink, whose
commit log makes each batch land exactly once, so a stop and restart at any
point neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadweave.schemas import ARCHIVE_LINE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from threadweave.session import scratch_path
from threadweave.sources import archives as A
from threadweave.sources.tables import archive_files, table_files


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive lines arriving as Parquet files in ``source_dir``.

    ``files_per_batch`` caps the files taken per micro-batch.
    """
    reader = spark.readStream.schema(ARCHIVE_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_archive_ingest(spark: SparkSession, source_dir: str, files: DataFrame, landing: str,
                         quarantine: str, checkpoint_dir: str, start: str = "2005-12",
                         end: str = "2007-01", files_per_batch: int | None = None,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Start the landing and quarantine queries; returns both handles.

    The month plan is computed once from the archive listing (a static table
    of one row per month) and joined to every batch.
    """
    plan = A.archive_plan(files, start, end).select(F.col("path").alias("file_name"), "month")
    parsed = A.parse_lines(line_stream(spark, source_dir, files_per_batch))
    recs = (parsed.where(F.col("kind") == "record").join(F.broadcast(plan), on="file_name")
            .select("line_id", "month", *RAW_COLUMNS))
    bad = parsed.where(F.col("kind") != "record").select("line_id", "file_name", "kind")

    def sink(df: DataFrame, path: str, name: str, partition: str | None):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", os.path.join(checkpoint_dir, name)).outputMode("append"))
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return [sink(recs, landing, "landing", "month"), sink(bad, quarantine, "quarantine", None)]


LANDING_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), *RAW_SCHEMA.fields,
                               T.StructField("month", T.DateType())])


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landed records: (line_id, month, 21 fields)."""
    landed = spark.read.schema(LANDING_SCHEMA).parquet(landing)
    return landed.select("line_id", F.col("month").cast("date").alias("month"), *RAW_COLUMNS)


def run_archive_ingest(spark: SparkSession, source_dir: str, files: DataFrame, work_dir: str,
                       files_per_batch: int | None = None,
                       start: str = "2005-12", end: str = "2007-01") -> DataFrame:
    """Process every line available under ``source_dir`` and return the landing."""
    landing = os.path.join(work_dir, "landing")
    queries = start_archive_ingest(spark, source_dir, files, landing, os.path.join(work_dir, "quarantine"),
                                   os.path.join(work_dir, "checkpoints"), start=start, end=end,
                                   files_per_batch=files_per_batch)
    for q in queries:
        q.awaitTermination()
    return read_landing(spark, landing)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's archive lines into a month-partitioned landing."""
    work = scratch_path(spark, "stream-ingest")
    return run_archive_ingest(spark, table_files(data_dir, "archive_lines"), archive_files(spark, data_dir), work)
