"""A player store that is initialised from existing records and upserts typed updates in batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderworks.functions.numbers import sum_of
from ladderworks.ingest.updates import filter_named_updates
from ladderworks.operators.latest import FIRST_ORDER, LAST_ORDER, replace_latest
from ladderworks.schema import RECORD, RECORD_DDL, TABLE_SCHEMAS
from ladderworks.session import run_concurrently
from ladderworks.sources.stores import MergeStore, ReplaceStore

STORED_FIELDS = (*RECORD, "sent_at")


class PlayerStore:
    """Stores player records with either ``MergeStore`` or ``ReplaceStore`` upsert semantics.

    Updates are ordered by ``seq`` and override the initial load, so batches may arrive out of order or be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        kind: type[MergeStore | ReplaceStore] = MergeStore,
    ):
        self._spark = spark
        self.players = kind(
            spark,
            f"{store}/players",
            f"player string, {RECORD_DDL}, sent_at timestamp",
            ["player"],
        )
        self.quarantine = ReplaceStore(
            spark, f"{store}/quarantine", TABLE_SCHEMAS["stat_updates"], ["seq"]
        )

    def load(self, initial_df: DataFrame) -> None:
        """Load the initial records. Loading again is a no-op."""
        self.players.load(initial_df)

    def apply(self, updates_df: DataFrame, batch_id: str) -> None:
        """Upsert a batch of updates, quarantining those with a null player."""
        run_concurrently(
            self._spark,
            lambda: self.players.upsert(
                filter_named_updates(updates_df), batch_id, F.col("seq")
            ),
            lambda: self.quarantine.put(
                updates_df.filter(F.isnull("player")).distinct(), batch_id
            ),
        )

    def changes_since(self, initial_df: DataFrame) -> DataFrame:
        """Return every record with its changes since the initial load and the ``seq`` range of its updates."""
        baseline_df = initial_df.select(
            "player", F.struct(*STORED_FIELDS).alias("loaded")
        )
        cleared_flags = (
            F.isnotnull(f"loaded.{name}") & F.isnull(name) for name in RECORD
        )
        return (
            self.players.read_with_orders()
            .join(baseline_df, "player", "left")
            .select(
                "player",
                *STORED_FIELDS,
                F.isnull("loaded").alias("is_inserted"),
                (~F.struct(*STORED_FIELDS).eqNullSafe(F.col("loaded"))).alias(
                    "differs"
                ),
                sum_of(flag.cast("int") for flag in cleared_flags).alias("cleared"),
                F.col(FIRST_ORDER).alias("first_seq"),
                F.col(LAST_ORDER).alias("last_seq"),
            )
        )


def compact_updates(updates_df: DataFrame) -> DataFrame:
    """Compact the log to the updates needed to rebuild every record under both merge and replace semantics.

    Keeps each player's latest update and the latest with a non-null value for each field; ``supplies`` counts the
    fields each one contributes. Among updates with the same non-null fields, only the latest can qualify. These
    candidates are selected map-side, and there are at most 1,024 per player regardless of update volume.
    """
    seq = F.col("seq")
    player_window = Window.partitionBy("player")
    non_null_mask = sum_of(
        F.isnotnull(name).cast("int") * 2**bit for bit, name in enumerate(STORED_FIELDS)
    )
    log_df = filter_named_updates(updates_df).withColumn("carried", non_null_mask)
    columns = [*STORED_FIELDS, "received_at"]
    candidates_df = replace_latest(
        log_df, ["player", "carried"], seq, columns
    ).withColumnRenamed(LAST_ORDER, "seq")
    latest_field_seqs = (
        F.max(F.when(F.isnotnull(name), seq)).over(player_window)
        for name in STORED_FIELDS
    )
    supplied_field_count = sum_of(
        seq.eqNullSafe(field_seq).cast("int") for field_seq in latest_field_seqs
    )
    return (
        candidates_df.withColumns(
            {
                "supplies": supplied_field_count,
                "is_last": seq == F.max(seq).over(player_window),
            }
        )
        .filter((F.col("supplies") > 0) | F.col("is_last"))
        .select("seq", "player", *columns, "supplies")
    )
