"""Spark session setup and helpers for the shared directory where jobs store intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# With an isolated class loader, a restarted streaming job would repeat all code generation and compilation.
_ARTIFACT_ISOLATION_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoints from iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_ARTIFACT_ISOLATION_SETTINGS,
}
# Use RocksDB because streaming state holds one row per player and would not fit on the heap for a large player base.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STATE_ROWS_PER_PARTITION = 500_000
# Spark's default INT96 timestamps have no Parquet statistics, so time filters could not skip any row groups.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library gives the same results on any other session."""
    builder = SparkSession.builder.appName("ladderworks").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_settings = spark.conf.getAll
    for name, value in {
        "spark.sql.session.timeZone": "UTC",
        **_PARQUET_TIMESTAMP_SETTINGS,
        **_ROCKSDB_STATE_SETTINGS,
    }.items():
        if name not in existing_settings:
            spark.conf.set(name, value)
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the shuffle task count: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def streaming_session(spark: SparkSession, rows: int) -> SparkSession:
    """Create a session with the same settings, but with state partitions sized for the row count ``rows``.

    Spark never coalesces the partitions of a stateful stream, and each one writes files in every micro-batch, so the
    partition count is capped at what the core count or row count requires. State is stored on disk in RocksDB unless
    another state store is configured.
    """
    target_partitions = max(
        -(-rows // _STATE_ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, task_count(spark))
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        # No job relies on its watermark to emit rows, so state eviction can wait for the next micro-batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **_ARTIFACT_ISOLATION_SETTINGS,
        **_PARQUET_TIMESTAMP_SETTINGS,
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        # SparkContext settings cannot be set on a session, but already apply because the context is shared.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ladderworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating lineage in a way that survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # Spark would otherwise keep the upstream shuffle files until the next garbage collection.
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. A failure is raised after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
