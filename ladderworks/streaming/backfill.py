"""Backfill a streaming job from a stored table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ladderworks.sources.replay import ZERO_INTERVAL, ReplayTable, replay
from ladderworks.sources.topics import FolderTopic
from ladderworks.streaming.job import StreamJob, TopicJob


def backfill(
    job: StreamJob, df: DataFrame, order: str, work_dir: str, pieces: int | None = None
) -> DataFrame:
    """Replay ``df`` through a job in chunks, stopping and restarting it midway, and return its result.

    Landing files and the checkpoint are written under ``work_dir``.
    """
    input_df = df.select(*dict.fromkeys([*job.inputs, order])) if job.inputs else df
    table = ReplayTable(input_df, order, f"{work_dir}/landing", pieces)
    replay(
        [table],
        partial(job.start, table.stream(), f"{work_dir}/checkpoint", ZERO_INTERVAL),
    )
    return job.result()


def backfill_topic(
    job: TopicJob, messages: DataFrame, work_dir: str, since: datetime | None = None
) -> DataFrame:
    """Like ``backfill``, but replay stored messages to a new topic that the job subscribes to."""
    table = ReplayTable(messages, "broker_time", f"{work_dir}/topic")
    topic = FolderTopic(table.session, f"{work_dir}/topic")
    replay(
        [table],
        partial(job.subscribe, topic, f"{work_dir}/checkpoint", ZERO_INTERVAL, since),
    )
    return job.result()
