"""Monthly archives: choosing files, parsing JSON lines, landing by month.

Archives are named ``RC_YYYY-MM.bz2``, one per month. A staging run covers a
half-open month range ``[start, end)``: it picks the one file per month,
parses every line of it with the fixed 21-field schema and lands the records
partitioned by month. Lines that are not one JSON object are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadweave.schemas import RAW_COLUMNS, RAW_FIELDS, RAW_SCHEMA

# Sentinel field appended after each line. It parses only when the line
# before it is exactly one complete JSON value, which rejects cut-off objects
# and trailing text that a plain parse would silently ignore.
_SENTINEL = "__threadweave_line_end__"
_WRAPPED = T.StructType([T.StructField("x", RAW_SCHEMA), T.StructField(_SENTINEL, T.IntegerType())])

WHITESPACE = " \t\r\n"

_TEXT_COLUMNS = [name for name, kind in RAW_FIELDS if isinstance(kind, T.StringType)]
# A text field that holds an object, a list, true or false, or a number that is not a plain integer.
_ODD_TEXT = '"(?:' + "|".join(_TEXT_COLUMNS) + ')"\\s*:\\s*(?:[\\[{tf]|-?[0-9]+[.eE]|-0)'
# The next number outside strings, after all that precedes it.
_NUMBER = '\\G((?:[^"0-9-]|"(?:[^"\\\\]|\\\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'


def _text_values(line: Column) -> dict[str, Column]:
    """The text fields of a JSON object, exactly: strings, and numbers as written."""
    whole = F.try_parse_json(F.regexp_replace(line, _NUMBER, '$1"$2"'))
    fields = {name: F.try_variant_get(whole, f"$.{name}", "variant") for name in _TEXT_COLUMNS}
    return {name: F.when(F.schema_of_variant(field) == "STRING", field.cast("string")) for name, field in fields.items()}


def parse_month(text: str) -> tuple[int, int]:
    """'YYYY-MM' -> (year, month), rejecting anything else."""
    year, _, month = text.partition("-")
    if len(year) != 4 or len(month) != 2 or not (year + month).isdigit() or not 1 <= int(month) <= 12:
        raise ValueError(f"not a month: {text!r}")
    return int(year), int(month)


def month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Months of the half-open range [start, end) as first-of-month dates.

    A reversed range is an error; an empty range gives no rows.
    """
    if parse_month(start) > parse_month(end):
        raise ValueError(f"reversed month range: {start} > {end}")
    if start == end:
        return spark.createDataFrame([], "month date")
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start + "-01")), F.add_months(F.to_date(F.lit(end + "-01")), -1),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))


def archive_name(month) -> F.Column:
    return F.concat(F.lit("RC_"), F.date_format(month, "yyyy-MM"), F.lit(".bz2"))


def archive_plan(files: DataFrame, start: str, end: str) -> DataFrame:
    """(month, path, size_bytes): the archive to fetch for each month in range.

    Only the exact name ``RC_YYYY-MM.bz2`` counts; a month without one is an
    error.
    """
    spark = files.sparkSession
    months = month_range(spark, start, end)
    named = months.select("month", archive_name(F.col("month")).alias("path"))
    plan = named.join(files.select("path", "size_bytes"), on="path", how="left")
    missing = plan.where(F.col("size_bytes").isNull()).select("path").orderBy("path").limit(5).collect()
    if missing:
        raise FileNotFoundError("no archive for: " + ", ".join(r.path for r in missing))
    return plan.select("month", "path", "size_bytes")


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify and parse archive lines.

    Adds ``kind``: 'blank' for empty or white-space lines, 'malformed' when
    the trimmed line is not exactly one complete JSON object, else 'record';
    and the 21 comment fields (NULL unless a record). A missing field or JSON
    null gives NULL, a value of the wrong JSON type gives NULL, a number in a
    string field gives its JSON text, unknown fields are ignored.
    """
    trimmed = F.trim(F.col(line), F.lit(WHITESPACE))
    wrapped = F.concat(F.lit('{"x":'), F.col(line), F.lit(',"' + _SENTINEL + '":1}'))
    parsed = F.from_json(wrapped, _WRAPPED, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = F.json_object_keys(wrapped) == F.array(F.lit("x"), F.lit(_SENTINEL))
    whole = (parsed[_SENTINEL] == 1) & parsed["x"].isNotNull() & trimmed.startswith("{") & alone
    kind = (F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit("blank"))
            .when(F.coalesce(whole, F.lit(False)), F.lit("record"))
            .otherwise(F.lit("malformed")))
    staged = lines.withColumn("kind", kind).withColumn("_p", parsed)
    # The parser writes any value of a text field as text, and numbers in its own way; such lines are few.
    odd, exact = F.col(line).rlike(_ODD_TEXT), _text_values(F.col(line))
    values = {c: F.when(odd, exact[c]).otherwise(F.col("_p.x")[c]) if c in exact else F.col("_p.x")[c] for c in RAW_COLUMNS}
    return staged.select(*[c for c in lines.columns if c != line], "kind",
                         *[F.when(F.col("kind") == "record", value).alias(c) for c, value in values.items()])


def records(lines: DataFrame) -> DataFrame:
    """Parsed records of archive lines: line_id, file_name and the 21 fields."""
    return parse_lines(lines).where(F.col("kind") == "record").drop("kind")


def bad_lines(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, kind) of the lines that give no record."""
    return (lines.select("line_id", "file_name", "line").transform(parse_lines)
            .where(F.col("kind") != "record").select("line_id", "file_name", "kind"))


def ingest_archives(lines: DataFrame, files: DataFrame, start: str, end: str,
                    dst: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Stage the archives of [start, end): (line_id, month, 21 fields).

    Lines of each month's archive that hold one JSON object become records;
    repeated lines stay repeated. With ``dst`` the records are written
    partitioned by month, replacing only the months written; with
    ``quarantine`` the bad lines of those files are written there.
    """
    plan = archive_plan(files, start, end)
    if start == end:
        return parse_lines(lines.limit(0)).where(F.lit(False)).select(
            "line_id", F.lit(None).cast("date").alias("month"), *RAW_COLUMNS)
    chosen = lines.join(F.broadcast(plan.select(F.col("path").alias("file_name"), "month")),
                        on="file_name", how="inner")
    parsed = parse_lines(chosen)
    out = parsed.where(F.col("kind") == "record").select("line_id", "month", *RAW_COLUMNS)
    if dst is not None:
        (out.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(dst))
    if quarantine is not None:
        (parsed.where(F.col("kind") != "record").select("line_id", "file_name", "kind", "month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
         .parquet(quarantine))
    return out


def read_archive_files(spark: SparkSession, folder: str, files: DataFrame, start: str, end: str) -> DataFrame:
    """Lines of the planned archive files under ``folder``: (line_id, file_name, line).

    The plan has one row per month, so the list of paths is bounded by the
    range. Compressed archives are decompressed by the reader (bzip2 splits,
    so one archive is read by many tasks). ``line_id`` is unique and grows with
    the position inside a file.
    """
    plan = archive_plan(files, start, end).select("path").collect()
    paths = [f"{folder.rstrip('/')}/{r.path}" for r in plan]
    if not paths:
        return spark.createDataFrame([], "line_id bigint, file_name string, line string")
    text = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"),
                                         F.col("value").alias("line"))
    return text.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line")


def land_archive_files(spark: SparkSession, folder: str, files: DataFrame, start: str, end: str,
                       dst: str, quarantine: str | None = None) -> DataFrame:
    """Stage the archive files of [start, end) from ``folder`` into ``dst`` by month."""
    lines = read_archive_files(spark, folder, files, start, end)
    return ingest_archives(lines, files, start, end, dst=dst, quarantine=quarantine)
