"""Sync each player's full live record to a collection of JSON documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.functions.json_text import encode_value
from ladderworks.ingest import messages
from ladderworks.ingest.messages import ARRIVAL_COLUMNS, ARRIVAL_TYPE
from ladderworks.operators.columns import explode_variants
from ladderworks.operators.latest import (
    LAST_ORDER,
    merge_latest_fields,
    with_field_orders,
)
from ladderworks.schema import METRICS, RECORD
from ladderworks.session import run_concurrently
from ladderworks.sources.stores import ReplaceStore
from ladderworks.streaming.consumers import (
    Quarantine,
    build_guarded_records,
    payload_if_rejected,
)
from ladderworks.streaming.job import TopicJob

_KNOWN_FIELDS = (*RECORD, *METRICS, "timestamp")


class DocumentCollection(ReplaceStore):
    """Schemaless documents keyed by player. Upserts have one row per updated field and leave other fields unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "player string, field_name string, value_json string"
        super().__init__(spark, path, schema, ["player", "field_name"], ARRIVAL_TYPE)

    def documents(self) -> DataFrame:
        """Return each ``player`` with their ``document`` as JSON text and its ``field_count``."""
        members = F.collect_list(
            F.concat(encode_value(F.col("field_name")), F.lit(":"), "value_json")
        )
        document = F.concat(
            F.lit("{"), F.array_join(F.sort_array(members), ","), F.lit("}")
        )
        field_count = F.count("*").cast("int")
        # Fields are unique within a store part and each document is built in a single task anyway, so one shuffle
        # by player serves both deduplication and aggregation.
        fields = self.read(lambda versions: versions.repartition("player"))
        return fields.groupBy("player").agg(
            document.alias("document"), field_count.alias("field_count")
        )


def _build_field_updates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpivot the fields present in a batch into ``player, field_name, value_json, order`` rows.

    Returns two DataFrames: known fields with only their latest value, and unknown keys with every value sent.
    """

    def build_field_columns(name: str) -> dict[str, Column]:
        value = F.col(f"{name}.value")
        value_json = value if name == "timestamp" else encode_value(value)
        return {
            "field_name": F.lit(name),
            "value_json": value_json,
            "order": F.col(f"{name}.order"),
        }

    arrival_order = F.struct(*ARRIVAL_COLUMNS)
    merged = merge_latest_fields(
        with_field_orders(messages.accepted(records), arrival_order, _KNOWN_FIELDS),
        ["player"],
        _KNOWN_FIELDS,
    )
    key_field = {
        "field_name": F.lit("player"),
        "value_json": encode_value(F.col("player")),
        "order": F.col(LAST_ORDER),
    }
    known_fields = merged.select(
        "player",
        explode_variants([key_field, *map(build_field_columns, _KNOWN_FIELDS)]),
    ).filter(F.isnotnull("order"))
    return known_fields, messages.extract_extra_fields(records).select(
        "player", "field_name", "value_json", arrival_order.alias("order")
    )


class RecordServer(TopicJob):
    """Cleans each message as ``GuardedConsumer`` does, and upserts its fields into the player's document.

    ``timestamp`` and unknown keys are passed through as sent. Fields missing from a message keep their stored values.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.collection = DocumentCollection(spark, f"{store}/documents")
        self.quarantine = Quarantine(spark, f"{store}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        records = build_guarded_records(messages.decode(stream))
        fields = ["player", *_KNOWN_FIELDS, "has_tier", "members"]
        return records.select(
            *ARRIVAL_COLUMNS, *fields, "reason", payload_if_rejected()
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        known_fields, extra_fields = _build_field_updates(df)
        run_concurrently(
            df.sparkSession,
            lambda: self.collection.upsert(
                extra_fields, batch_id, F.col("order"), unique=known_fields
            ),
            lambda: self.quarantine.add(df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.collection.documents()
