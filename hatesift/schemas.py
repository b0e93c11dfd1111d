"""Declared schemas for every input the jobs read; nothing is inferred."""

from pyspark.sql import types as T

# One annotated post, in the shape the JSON corpus has after parsing.
POST_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("img_url", T.StringType()),
    T.StructField("labels", T.ArrayType(T.LongType())),
    T.StructField("tweet_url", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("labels_str", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
]
POST_SCHEMA = T.StructType(POST_FIELDS)
POST_COLUMNS = [f.name for f in POST_FIELDS]

# One landed line of the raw feed.
FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# The JSON types a feed line's fields may have besides null, as patterns over
# Spark's names for them. An id may be a number and is then read as its text.
FEED_JSON_TYPES = {
    "id": r"STRING|BIGINT|DECIMAL.*|DOUBLE",
    "img_url": "STRING",
    "labels": r"ARRAY<(BIGINT|VOID)>",
    "tweet_url": "STRING",
    "tweet_text": "STRING",
    "labels_str": r"ARRAY<(STRING|VOID)>",
    "created_at": "STRING",
}

ID_LIST_SCHEMA = T.StructType([T.StructField("id", T.StringType())])

SPLIT_IDS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("split", T.StringType()),
])

VOTE_CODES_SCHEMA = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])
