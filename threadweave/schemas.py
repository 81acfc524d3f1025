"""Fixed schemas of comment records and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of one archived comment record, in archive key order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("archived", T.BooleanType()),
    ("author", T.StringType()),
    ("author_flair_css_class", T.StringType()),
    ("author_flair_text", T.StringType()),
    ("body", T.StringType()),
    ("controversiality", T.IntegerType()),
    ("created_utc", T.StringType()),
    ("distinguished", T.StringType()),
    ("downs", T.IntegerType()),
    ("edited", T.StringType()),
    ("gilded", T.IntegerType()),
    ("id", T.StringType()),
    ("link_id", T.StringType()),
    ("name", T.StringType()),
    ("parent_id", T.StringType()),
    ("retrieved_on", T.LongType()),
    ("score", T.IntegerType()),
    ("score_hidden", T.BooleanType()),
    ("subreddit", T.StringType()),
    ("subreddit_id", T.StringType()),
    ("ups", T.IntegerType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# Records as landed from archive lines, by month.
LANDED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), *RAW_SCHEMA, T.StructField("month", T.DateType())])

# Columns of a clean comment, the input of all graph work.
CLEAN_COLUMNS = ["id", "parent_id", "author", "body", "score", "subreddit", "post_id"]

# Columns of a grouped conversation row, the unit of the keyed store.
GROUP_COLUMNS = ["component", "match_group", "id", "parent_id", "author", "body",
                 "score", "subreddit", "post_id", "match", "count"]

# How one stored JSON object reads back: score as the text of its JSON value.
STORED_ROW_SCHEMA = T.StructType([
    T.StructField("component", T.StringType()),
    T.StructField("match_group", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("match", T.StringType()),
    T.StructField("count", T.LongType()),
])

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("match_group", T.StringType()),
    T.StructField("document", T.StringType()),
])
