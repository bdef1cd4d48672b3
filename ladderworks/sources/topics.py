"""Message topics backed by Kafka or by a folder of Parquet files.

Both return the columns ``topic, partition_no, log_offset, broker_time, message_key, payload``.
"""

import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.functions.times import to_micros
from ladderworks.operators.skew import collection_literal
from ladderworks.operators.timeline import Timeline, sum_so_far
from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.session import materialize, task_count
from ladderworks.sources.files import Folder
from ladderworks.sources.stores import SnapshotStore
from ladderworks.sources.tables import (
    ROWS_PER_TASK,
    create_small_dataframe,
    read_table_stream,
)

_SCHEMA = TABLE_SCHEMAS["stat_messages"]
_END_OFFSETS_SCHEMA = "partition_no bigint, next_offset bigint"
_EPOCH = datetime.fromtimestamp(0, UTC)


def _get_or_init_setting(folder: Folder, setting: str, initial_value: int) -> int:
    """Return an integer setting stored in a marker file's name, persisting ``initial_value`` on first use."""
    prefix = f"_{setting}-"
    for name in folder.names():
        if name.startswith(prefix):
            return int(name.removeprefix(prefix))
    folder.mark(f"{prefix}{initial_value}")
    return initial_value


def _partition_hash(key: str, order: Sequence[str]) -> Column:
    """Hash the key for partitioning. Records with a null key hash their order columns instead, to avoid skew."""
    return F.nvl2(key, F.xxhash64(key), F.xxhash64(*order))


class Topic(Protocol):
    """The interface that jobs use to publish and consume messages."""

    def publish(
        self, records: DataFrame, key: str, payload: Column, order: Sequence[str]
    ) -> None:
        """Publish one message per record, sorted by ``order`` within each key. ``payload`` is a binary expression."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream_all(self) -> DataFrame:
        """Stream from the earliest retained message."""

    def stream_new(self, checkpoint: str, since: datetime | None = None) -> DataFrame:
        """Stream messages arriving from ``since`` onward, by default the time this checkpoint was first used."""


class FolderTopic:
    """A topic backed by a folder. Its partition count is fixed on the first publish."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 16,
        files_per_batch: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partitions = partitions
        self._files_per_batch = files_per_batch
        self.path = self._folder.path

    def publish(
        self, records: DataFrame, key: str, payload: Column, order: Sequence[str]
    ) -> None:
        """Append messages from each partition's end offset. The order columns are stored alongside the payload.

        Offsets are reserved before the messages are written, so a crash can leave gaps but never duplicate offsets.
        """
        partitions = _get_or_init_setting(self._folder, "partitions", self._partitions)
        partition_no = F.pmod(_partition_hash(key, order), F.lit(partitions)).alias(
            "partition_no"
        )
        message_cols = F.col(key).cast("binary").alias("message_key"), payload.alias(
            "payload"
        )
        df = materialize(records.select(partition_no, *message_cols, *order))
        counts = Counter(dict(df.groupBy("partition_no").count().collect()))
        first_offset = self._reserve_offsets(counts, partitions)
        numbered_df = Timeline(df, ["partition_no"], order, counts.total()).scan(
            df, _position=sum_so_far(F.lit(1))
        )
        messages = numbered_df.select(
            F.lit(self.path.rsplit("/", 1)[-1]).alias("topic"),
            "partition_no",
            (first_offset + F.col("_position") - 1).alias("log_offset"),
            F.current_timestamp().alias("broker_time"),
            "message_key",
            "payload",
            *order,
        )
        messages.write.mode("append").parquet(self.path)

    def _reserve_offsets(self, counts: Counter[int], partitions: int) -> Column:
        """Advance each partition's end offset by its count. Return the first reserved offset of a row's partition."""
        store = SnapshotStore(self._spark, self._folder / "_offsets")
        if store.names():
            offsets_df = store.read("ends", _END_OFFSETS_SCHEMA)
        else:
            # Messages with untracked offsets can exist only before the first publish.
            offsets_df = (
                self.read().groupBy("partition_no").agg(F.max("log_offset") + 1)
            )
        start_offsets = Counter(
            dict(
                offsets_df.filter(
                    F.col("partition_no").between(0, partitions - 1)
                ).collect()
            )
        )
        end_offsets = start_offsets + counts
        store.replace(
            {
                "ends": create_small_dataframe(
                    self._spark, _END_OFFSETS_SCHEMA, end_offsets.items()
                ).coalesce(1)
            },
            uuid.uuid4().hex,
        )
        offset_array = collection_literal(
            [start_offsets[index] for index in range(partitions)], "array<bigint>"
        )
        return F.get(offset_array, F.col("partition_no").cast("int"))

    def read(self, beside: str | None = None) -> DataFrame:
        """Read all messages. ``beside`` is the DDL schema of any order columns to include."""
        reader = self._spark.read.schema(f"{_SCHEMA}, {beside}" if beside else _SCHEMA)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream_all(self) -> DataFrame:
        """Stream from the earliest message."""
        self._folder.create()
        return read_table_stream(self._spark, self.path, _SCHEMA, self._files_per_batch)

    def stream_new(self, checkpoint: str, since: datetime | None = None) -> DataFrame:
        """Stream new messages. The subscription time is stored in the checkpoint, so none are missed on restart."""
        since_micros = to_micros((since or datetime.now(UTC)) - _EPOCH)
        subscribed_micros = _get_or_init_setting(
            Folder(self._spark, checkpoint), "subscribed", since_micros
        )
        return self.stream_all().filter(
            F.col("broker_time") >= F.timestamp_micros(F.lit(subscribed_micros))
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` connector; ``options`` are passed through to it."""

    def __init__(self, spark: SparkSession, servers: str, name: str, **options: str):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **options}

    @staticmethod
    def to_connector(
        records: DataFrame, key: str, payload: Column, order: Sequence[str]
    ) -> DataFrame:
        """Convert records to connector rows. Kafka preserves a key's order only if a single producer sends it."""
        sorted_df = records.repartition(
            _partition_hash(key, order)
        ).sortWithinPartitions(*order)
        return sorted_df.select(
            F.col(key).cast("binary").alias("key"), payload.alias("value")
        )

    @staticmethod
    def from_connector(df: DataFrame) -> DataFrame:
        """Convert connector rows to the message schema."""
        return df.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("key").alias("message_key"),
            F.col("value").alias("payload"),
        )

    def _load(self, reader, **start: str) -> DataFrame:
        return self.from_connector(
            reader.format("kafka").load(subscribe=self._name, **self._options, **start)
        )

    def _stream(self, **start: str) -> DataFrame:
        reader = self._spark.readStream.option(
            "maxOffsetsPerTrigger", task_count(self._spark) * ROWS_PER_TASK
        )
        return self._load(reader, **start)

    def publish(
        self, records: DataFrame, key: str, payload: Column, order: Sequence[str]
    ) -> None:
        """Publish keyed messages, so that those with the same key go to the same partition."""
        self.to_connector(records, key, payload, order).write.format("kafka").save(
            topic=self._name, **self._options
        )

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        return self._load(self._spark.read, startingOffsets="earliest")

    def stream_all(self) -> DataFrame:
        """Stream from the earliest retained message."""
        return self._stream(startingOffsets="earliest")

    def stream_new(self, checkpoint: str, since: datetime | None = None) -> DataFrame:
        """Stream new messages. The connector itself stores the starting offsets in the checkpoint."""
        if since is None:
            return self._stream(startingOffsets="latest")
        since_millis = to_micros(since - _EPOCH) // 1000
        return self._stream(
            startingTimestamp=str(since_millis),
            startingOffsetsByTimestampStrategy="latest",
        )


def open_topic(spark: SparkSession, uri: str, batch_limit: int | None = None) -> Topic:
    """Open the Kafka topic at ``kafka://<servers>/<name>?<connector options>``, or a folder topic at any other path.

    ``batch_limit`` overrides the default micro-batch size: in messages for Kafka, in files for a folder.
    """
    parsed = urlsplit(uri)
    if parsed.scheme != "kafka":
        return FolderTopic(spark, uri, files_per_batch=batch_limit)
    limit_options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    return KafkaTopic(
        spark,
        parsed.netloc,
        parsed.path.strip("/"),
        **(dict(parse_qsl(parsed.query)) | limit_options),
    )
