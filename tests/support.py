"""Test helpers for building inputs, inspecting Spark execution and comparing results."""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.sources.replay import chunk_filters
from ladderworks.sources.tables import create_small_dataframe, read_table_stream

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, which is a Monday."""
    return START + timedelta(**offset)


def create_dataframe(
    spark: SparkSession, schema: str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is DDL or a standard table name; fields missing from a dict are null."""
    ddl = TABLE_SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(ddl).names
    return create_small_dataframe(
        spark,
        ddl,
        (
            [*map(row.get, column_names)] if isinstance(row, dict) else row
            for row in rows
        ),
    )


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def message(offset: int, broker_time: datetime, **fields) -> dict:
    """Build a message topic row with ``fields`` as its JSON payload."""
    payload = json.dumps(fields).encode()
    return {
        "topic": "t",
        "partition_no": 0,
        "log_offset": offset,
        "broker_time": broker_time,
        "payload": payload,
    }


def run_batches(job, base_dir, *batches) -> dict[int, int]:
    """Append each batch to the landing directory and run the job from its checkpoint.

    Returns the batch sizes of the last run.
    """
    for batch_df in batches:
        batch_df.write.mode("append").parquet(f"{base_dir}/landing")
        stream_df = read_table_stream(
            batch_df.sparkSession, f"{base_dir}/landing", batch_df.schema.toDDL()
        )
        batch_sizes = job.catch_up(stream_df, f"{base_dir}/checkpoint")
    return batch_sizes


def split_into_batches(
    df: DataFrame, order: str, pieces: int | None = None
) -> list[DataFrame]:
    """Split a DataFrame into the batches that a replay would write."""
    return [
        df.filter(chunk_filter)
        for chunk_filter in chunk_filters(df, order, pieces, df.count())
    ]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop a local session's shuffle output and cached blocks, as if its only executor had been lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric_name: str
) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_metric_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(400)
            .toIndexedSeq()
        )
        return {
            stage.stageId(): getattr(stage, metric_name)()
            for stage in map(stages.apply, range(stages.size()))
        }

    baseline_stage_id = max(get_metric_by_stage(), default=-1)
    action()
    return sum(
        value
        for stage_id, value in get_metric_by_stage().items()
        if stage_id > baseline_stage_id
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files and caches."""
    return _sum_stage_metric(spark, action, "inputRecords")


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records its tasks wrote."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(directory.rglob("*.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a result to a list of tuples, casting timestamp columns to UTC."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in utc_columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [str(value) for value in row if not isinstance(value, float)]
    rounded_key, precise_key = (
        [f"{value + 0.0:.{n}e}" if isinstance(value, float) else "" for value in row]
        for n in (6, 17)
    )
    return non_float_key, rounded_key, precise_key


def values_equal(left: object, right: object, tolerance: float = 0.0) -> bool:
    """Compare two values, treating NaNs as equal and allowing floats a relative or absolute tolerance."""
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that both results contain the same rows, ignoring order."""
    actual_rows, expected_rows = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _type_name(data_type: pa.DataType) -> str:
    if data_type.num_fields:
        return str(
            [_type_name(data_type.field(i).type) for i in range(data_type.num_fields)]
        )
    return str(data_type).split("[")[0].removeprefix("large_")


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time zones, string offset widths and nested field names."""
    return [(field.name, _type_name(field.type)) for field in table.schema]
