"""Reading the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_files(data_dir: str, name: str) -> str:
    """The table as a pattern for streaming reads, which take a plain path for a folder but not for a file."""
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed comment records, one row per archive record, repeats included."""
    return read_table(spark, data_dir, "raw_comments")


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post records, the tops of the comment threads, repeats included."""
    return read_table(spark, data_dir, "raw_posts")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON lines of the monthly archives."""
    return read_table(spark, data_dir, "archive_lines")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the archive folder."""
    return read_table(spark, data_dir, "archive_files")


def group_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed store of published groups: (match_group, document)."""
    return read_table(spark, data_dir, "group_store")
