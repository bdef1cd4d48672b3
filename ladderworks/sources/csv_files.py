"""Read CSV files into the file and numbered-line tables that the ingest functions expect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderworks.operators.skew import salted_join
from ladderworks.schema import TABLE_SCHEMAS
from ladderworks.session import work_folder
from ladderworks.sources.tables import create_file_stream_reader, write_table

_SPLIT_KEYS = ["file_path", "split_start"]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("dropped_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a folder. Apply ``number_lines`` to each batch before any other step."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(folder)
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines that are still in scan order, returning ``file_id, file_path, dropped_at, line_no, line_text``.

    A large file is read in many splits. Lines are numbered within each split and offset by the line count of the
    preceding splits, so no task has to process a whole file. ``file_id`` is a hash of the file's path, and
    ``dropped_at`` is its modification time.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("_scanned")
    numbered_df = text_df.withColumn(
        "_scanned", F.monotonically_increasing_id()
    ).withColumn("_in_split", F.row_number().over(split_window) - 1)
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    line_offset = F.sum("count").over(file_window) - F.col("count")
    offsets_df = (
        text_df.groupBy(*_SPLIT_KEYS)
        .count()
        .select(*_SPLIT_KEYS, line_offset.alias("_earlier"))
    )
    return numbered_df.join(offsets_df, _SPLIT_KEYS).select(
        F.xxhash64("file_path").alias("file_id"),
        "file_path",
        "dropped_at",
        (F.col("_earlier") + F.col("_in_split")).alias("line_no"),
        "line_text",
    )


def read_csv_files(
    spark: SparkSession, path: str, manifest: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the UTF-8 files at a path into two DataFrames with the ``feed_files`` and ``feed_lines`` schemas.

    ``manifest`` is a CSV file with the ``feed_files`` columns. It lists the expected files, matched by file name,
    and supplies their ids and timestamps. A listed file that is missing has no lines.
    """
    # Jobs read the lines several times. Materialize them to avoid renumbering and to isolate jobs from file changes.
    lines = write_table(
        number_lines(_with_file_metadata(spark.read.text(path))),
        work_folder(spark, "lines"),
    )
    if manifest is None:
        files = lines.select("file_id", "file_path", "dropped_at").distinct()
    else:
        files = spark.read.csv(
            manifest,
            TABLE_SCHEMAS["feed_files"],
            header=True,
            escape='"',
            mode="FAILFAST",
        )
        file_name = F.substring_index("file_path", "/", -1)
        # Spark reports paths as URIs, where a plus sign is literal and must not be decoded as a space.
        named = lines.drop("file_id").withColumn(
            "name", F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
        )
        lines = salted_join(
            named,
            files.select("file_id", file_name.alias("name")),
            ["name"],
            spread_by=["line_no"],
        )
    return files, lines.select("file_id", "line_no", "line_text")
