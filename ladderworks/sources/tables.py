"""Read and write plain Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.session import task_count

# Default target size per task for each micro-batch when a stream processes a backlog.
BYTES_PER_TASK = 128 * 2**20
ROWS_PER_TASK = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the query plan and need no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for existing and new files, oldest first. A file is never split across batches."""
    # By default Spark ignores files over a week older than the newest one, which could skip copied files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", task_count(spark) * BYTES_PER_TASK)


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and new Parquet files in a folder and its subfolders."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )
