"""The producer's sweep: listings -> one cleaned message per newly seen post -> topic.

A sweep publishes its messages first and records their ids in the seen-id table
afterwards. A rerun of the same sweep finds the ids recorded and emits nothing;
a sweep stopped between the two steps is safe too, because publishing skips
values sent since the last sweep that ended. How far the topic had come then is
written beside the seen ids, so this depends on no clock.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.messages import encode
from ..schemas import SENT_MESSAGE, SEEN_ID
from ..sources import topic as tp
from ..workspace import path_exists
from . import listings as ls

SENT = SENT_MESSAGE.fieldNames()
DEFAULT_K = 10
# Folder within the seen-id table, which its readers skip: the topic's offsets at the end of each sweep.
ENDED = "_ended"
OFFSETS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("start_offset", T.LongType())])


def new_messages(listings: DataFrame, communities: DataFrame, seen_ids: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """One cleaned message per newly seen post.

    Allow-list, then the newest ``k`` per (poll, subreddit) as the listing call
    returns them, then drop ids already sent and keep each id's first sighting.
    Texts are put aside meanwhile, as most listings repeat those of an earlier poll.
    """
    allowed = ls.allowed_subreddits(communities)
    listed, contents = ls.without_content(ls.filter_subreddits(listings, allowed))
    newest = ls.newest_per_subreddit(listed, k).drop("rank")
    first = ls.with_content(ls.anti_join_seen(newest, seen_ids, "version"), contents)
    return ls.project_post_message(first).withColumn("value", encode(*SENT))


def read_seen(spark, seen_path: str) -> DataFrame:
    return spark.read.schema(SEEN_ID).parquet(seen_path)


def sweep(listings: DataFrame, communities: DataFrame, seen_path: str, topic_path: str, topic: str,
          k: int = DEFAULT_K, partitions: int = 3) -> DataFrame:
    """Publish the sweep's new messages, then add their ids to the seen-id table at ``seen_path``."""
    spark = listings.sparkSession
    seen = read_seen(spark, seen_path)
    # Only messages of sweeps that stopped before recording their ids can be sent again.
    ended, after = f"{seen_path}/{ENDED}", None
    if path_exists(spark, ended):
        after = spark.read.schema(OFFSETS).parquet(ended).groupBy("partition").agg(F.max("start_offset").alias("start_offset"))
    msgs = new_messages(listings, communities, seen, k).checkpoint(eager=True)
    tp.publish(msgs, topic_path, topic, partitions, after)
    msgs.select("id", F.current_timestamp().alias("first_seen")).write.mode("append").parquet(seen_path)
    tp.latest_offsets(tp.read_messages(spark, topic_path)).write.mode("append").parquet(ended)
    return msgs
