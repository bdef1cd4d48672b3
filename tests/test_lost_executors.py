"""Test that jobs recover when executors lose all cached blocks and shuffle output mid-run."""

import pytest
from pyspark.sql import functions as F

from ladderworks.plans import (
    history,
    history_sql,
    live_sql,
    players,
    players_sql,
    topic_sql,
)
from ladderworks.session import cached
from ladderworks.sources.tables import read_table
from ladderworks.streaming.backfill import backfill
from ladderworks.streaming.consumers import GuardedConsumer
from ladderworks.streaming.live_boards import EventTimeSnapshot
from ladderworks.streaming.traffic import HourlyTraffic
from tests.support import assert_same_rows, simulate_executor_loss, run_sql


def test_executor_loss_forces_recomputation_of_cached_and_shuffled_rows(spark):
    nondeterministic_df = (
        spark.range(1)
        .select(F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")))
        .repartition(2)
    )
    with cached(nondeterministic_df) as cached_df:
        first = cached_df.collect()
        second = cached_df.collect()
        simulate_executor_loss(spark)
        assert first == second != cached_df.collect()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (history.renamed_player_groups, history_sql.RENAMED_PLAYER_GROUPS),
        (history.player_version_history, history_sql.PLAYER_VERSION_HISTORY),
        (players.clipped_tier_baselines, players_sql.CLIPPED_TIER_BASELINES),
        (players.leaderboard_pareto_fronts, players_sql.LEADERBOARD_PARETO_FRONTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_recovers_from_executor_loss_after_every_checkpoint(
    spark, awkward_dir, monkeypatch, query, sql
):
    dataframe_cls = type(spark.range(0))
    checkpoints = []

    def checkpoint_with_executor_loss(df, original_checkpoint=dataframe_cls.checkpoint):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(
        query(spark, awkward_dir), run_sql(sql, awkward_dir), tolerance=1e-9
    )
    assert checkpoints


@pytest.mark.parametrize(
    ("job_type", "table", "order", "sql"),
    [
        (
            GuardedConsumer,
            "stat_messages",
            "broker_time",
            topic_sql.GUARDED_CONSUMER_JOB,
        ),
        (EventTimeSnapshot, "stat_updates", "seq", live_sql.STREAM_EVENT_TIME_SNAPSHOT),
        (
            HourlyTraffic,
            "stat_updates",
            "received_at",
            live_sql.STREAM_HOURLY_TIER_TRAFFIC,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_recovers_from_executor_loss_between_state_update_and_write(
    spark, awkward_dir, tmp_path, job_type, table, order, sql
):
    class JobWithExecutorLoss(job_type):
        def write(self, df, batch):
            simulate_executor_loss(spark)
            super().write(df, batch)

    result_df = backfill(
        JobWithExecutorLoss(spark, tmp_path),
        read_table(spark, awkward_dir, table),
        order,
        str(tmp_path),
    )
    assert_same_rows(result_df, run_sql(sql, awkward_dir))
