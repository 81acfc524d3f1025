"""Staging results: the archive plan, landed records, quarantined lines.

Each function takes ``(spark, data_dir)`` and reads the folder's
``archive_files`` and ``archive_lines`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.schemas import RAW_COLUMNS
from threadweave.session import scratch_path
from threadweave.sources import archives as A
from threadweave.sources.tables import archive_files, archive_lines

START, END = "2005-12", "2007-01"


def archive_plan(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """The one archive file to fetch for each month of [start, end)."""
    return A.archive_plan(archive_files(spark, data_dir), start, end)


def ingest_archives(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                    dst: str | None = None) -> DataFrame:
    """Stage [start, end): parse each month's archive and land it by month.

    Records land at ``dst`` (a new folder under the shared checkpoint folder
    by default) and bad lines in a quarantine beside it; the landed records
    are returned.
    """
    landing = dst or scratch_path(spark, "landing")
    A.ingest_archives(archive_lines(spark, data_dir), archive_files(spark, data_dir), start, end,
                      dst=landing, quarantine=landing + "-quarantine")
    if start == end:
        return A.ingest_archives(archive_lines(spark, data_dir), archive_files(spark, data_dir), start, end)
    landed = spark.read.parquet(landing).where(
        (F.col("month") >= F.lit(start + "-01").cast("date")) & (F.col("month") < F.lit(end + "-01").cast("date")))
    return landed.select("line_id", F.col("month").cast("date").alias("month"), *RAW_COLUMNS)


def bad_archive_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Archive lines that give no record, written to a quarantine table and read back."""
    target = quarantine or scratch_path(spark, "quarantine")
    A.bad_lines(archive_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
