"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

KEY = ["post_date", "post_time", "post_id"]

LISTING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("num_comments", T.IntegerType()),
])

# The ten fields the producer sends for each post.
SENT_MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("num_comments", T.IntegerType()),
])

# A message as read from the topic.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The eight string fields the consumer reads from each message.
PARSED_FIELDS = ["title", "text", "author", "source", "url", "published_at", "category", "subreddit"]

STORED = T.StructType([
    T.StructField("post_date", T.DateType(), False),
    T.StructField("post_time", T.TimestampType(), False),
    T.StructField("post_id", T.StringType(), False),
    T.StructField("author", T.StringType()),
    T.StructField("last_checked", T.TimestampType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("prob_fake", T.FloatType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("url", T.StringType()),
])
STORED_COLUMNS = [f.name for f in STORED.fields]

# Position of the message that a stored row comes from, kept beside the declared columns; null for loaded rows.
POSITION = T.StructType([
    T.StructField("message_time", T.TimestampType()),
    T.StructField("message_partition", T.IntegerType()),
    T.StructField("message_offset", T.LongType()),
])
POSITION_COLUMNS = [f.name for f in POSITION.fields]

# Columns an ingest write sets; prediction and last_checked keep their stored values.
INGEST_WRITTEN = ["title", "text", "author", "subreddit", "upvotes", "url", "prob_fake"]

MODEL_OUTPUT = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("post_time", T.TimestampType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

FAKE_LABEL = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

SEEN_ID = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

COMMUNITY = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("allowed", T.BooleanType()),
    T.StructField("listed_since", T.DateType()),
])

WATCH_TERM = T.StructType([
    T.StructField("term_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

TABLES = {
    "post_listings": LISTING,
    "post_messages": MESSAGE,
    "stored_posts": STORED,
    "model_outputs": MODEL_OUTPUT,
    "fake_labels": FAKE_LABEL,
    "seen_ids": SEEN_ID,
    "communities": COMMUNITY,
    "watch_terms": WATCH_TERM,
}
