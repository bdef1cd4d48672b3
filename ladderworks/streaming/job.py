"""Base classes for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladderworks.session import cached
from ladderworks.sources.stores import Store
from ladderworks.sources.topics import Topic

DEFAULT_TRIGGER_INTERVAL = "10 seconds"

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming transformation and the tables that it maintains.

    A failed write fails its micro-batch. Spark then replays the same rows with the same batch ID, and the stores skip
    writes they have already committed. A job reads its own tables as they were ``before`` the batch, so it can write
    them concurrently and still read the same state on a retry.
    """

    output_mode = "append"
    # The required input columns; empty means all columns.
    inputs: tuple[str, ...] = ()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, which may be stateful."""
        return stream

    def condense(self, df: DataFrame) -> DataFrame:
        """Reduce a transformed batch to what ``write`` needs. Must consume every row, or streaming state is lost."""
        return df

    @abstractmethod
    def write(self, df: DataFrame, batch_id: str) -> None:
        """Write one reduced, cached batch to the job's tables. The batch is never empty."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def stores(self) -> list[Store]:
        """Return the stores that the job writes to, for maintenance."""
        return [value for value in vars(self).values() if isinstance(value, Store)]

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: str | None = DEFAULT_TRIGGER_INTERVAL,
        before_batch: Callable[[StreamingQuery], object] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. If ``interval`` is None, process the available data and stop."""
        query_future: Future[StreamingQuery] = Future()

        def process_batch(df: DataFrame, batch_no: int) -> None:
            if before_batch:
                before_batch(query_future.result())
            # Spark 4.1 cannot cache the output of a sorted streaming aggregate directly, only a projection of it.
            with cached(
                self.condense(df).withColumn("_batch_no", F.lit(batch_no))
            ) as cached_df:
                # Counting also forces a stateful batch to commit its state when a retry has nothing left to write.
                row_count = cached_df.count()
                log.info(
                    "%s: batch %d has %d rows", type(self).__name__, batch_no, row_count
                )
                if row_count:
                    # Batch numbers restart with each new checkpoint, so prefix the query ID to keep batch IDs unique.
                    self.write(
                        cached_df.drop("_batch_no"),
                        f"{query_future.result().id}.{batch_no}",
                    )

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        query = triggered_writer.option("checkpointLocation", checkpoint).start()
        query_future.set_result(query)
        return query

    def catch_up(self, stream: DataFrame, checkpoint: str) -> dict[int, int]:
        """Process the data available since the checkpoint, then stop and return each batch's input row count."""
        batch_sizes: dict[int, int] = {}
        # Spark retains progress only for recent batches, so collect the counts while the query runs.
        query = self.start(
            stream, checkpoint, None, lambda q: batch_sizes.update(get_batch_sizes(q))
        )
        query.awaitTermination()
        return batch_sizes | get_batch_sizes(query)


class TopicJob(StreamJob, ABC):
    """A streaming job that consumes a message topic."""

    takes_new_only = False

    def subscribe(
        self,
        topic: Topic,
        checkpoint: str,
        interval: str | None = DEFAULT_TRIGGER_INTERVAL,
        since: datetime | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint, or start at ``since`` or else the job's default offset (earliest or latest)."""
        skip_backlog = since is not None or self.takes_new_only
        stream = (
            topic.stream_new(checkpoint, since) if skip_backlog else topic.stream_all()
        )
        return self.start(stream, checkpoint, interval)


def get_batch_sizes(query: StreamingQuery) -> dict[int, int]:
    """Return the input row count of each recent non-empty batch."""
    return {
        progress.batchId: progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    }
