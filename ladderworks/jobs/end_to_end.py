"""End-to-end pipeline: publish stats files to a topic, consume them into the player store and compare tiers."""

import uuid

from pyspark.sql import DataFrame

from ladderworks.analytics.dashboard import compare_tiers
from ladderworks.jobs.publishing import publish_files
from ladderworks.sources.topics import FolderTopic
from ladderworks.streaming.consumers import GuardedConsumer


def run_pipeline(files_df: DataFrame, lines_df: DataFrame, base_path: str) -> DataFrame:
    """Publish the files, consume all pending messages and compare the tiers of the stored players.

    ``base_path`` holds the ``topic``, the ``store``, the consumer's ``checkpoint`` and a rejection report per run.
    Later runs with the same path resume from that state, and republishing the same files leaves the result unchanged.
    """
    spark = files_df.sparkSession
    topic = FolderTopic(spark, f"{base_path}/topic")
    publish_files(
        files_df, lines_df, topic, f"{base_path}/unpublished/{uuid.uuid4().hex}"
    )
    consumer = GuardedConsumer(spark, f"{base_path}/store")
    consumer.catch_up(topic.stream_all(), f"{base_path}/checkpoint")
    return compare_tiers(consumer.result(), rounded=False)
