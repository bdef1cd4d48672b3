"""Parse and validate CSV stats files. Each has a header and ten fields, mapped by position rather than by name.

``files_df`` has ``file_id`` and ``dropped_at``; ``lines_df`` has ``file_id``, ``line_no`` (0 is the header) and
``line_text``. ``ladderworks.sources.csv_files`` loads both from a directory.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions import csv_text
from ladderworks.functions.numbers import clean_number
from ladderworks.operators.columns import with_column_evaluated_once
from ladderworks.operators.latest import replace_latest
from ladderworks.operators.skew import salted_join
from ladderworks.schema import COUNTERS, FIELDS, RECORD
from ladderworks.session import materialize

FEED_ORDER = ("dropped_at", "file_id", "line_no")
FEED_ORDER_TYPE = "struct<dropped_at: timestamp, file_id: bigint, line_no: bigint>"
EXPECTED_COLUMN_COUNT = len(FIELDS)


def _is_header() -> Column:
    return F.col("line_no") == 0


def _is_data() -> Column:
    return (F.col("line_no") > 0) & (F.col("line_text") != "")


def _count_header_cells() -> Column:
    return csv_text.count_cells(csv_text.strip_bom(F.col("line_text")))


def _file_error() -> Column:
    return F.when(F.isnull("header_cells"), "missing").when(
        F.col("header_cells") != EXPECTED_COLUMN_COUNT, "wrong_width"
    )


@cache
def _fields_by_position() -> dict[str, Column]:
    cells = F.col("cells")
    parse_error = F.when(
        csv_text.has_unclosed_quote(F.col("line_text")), "unclosed_quote"
    )
    return {
        **{name: csv_text.cell_at(cells, index) for index, name in enumerate(FIELDS)},
        "fault": parse_error.when(
            F.size(cells) > EXPECTED_COLUMN_COUNT, "too_many_cells"
        ),
    }


def summarise_files(lines_df: DataFrame) -> DataFrame:
    """Summarise each file as its header and one row (null number and text) for all other lines. ``n`` counts lines."""
    header_columns = (
        F.when(_is_header(), F.col(name)).alias(name)
        for name in ("line_no", "line_text")
    )
    return lines_df.groupBy("file_id", *header_columns).agg(F.count("*").alias("n"))


def get_header_lines(summary_df: DataFrame) -> DataFrame:
    """Extract the header lines from a file summary, preserving any duplicates in the original input."""
    repeated_line_no = F.explode(F.array_repeat("line_no", F.col("n").cast("int")))
    return summary_df.filter(_is_header()).select(
        "file_id", repeated_line_no.alias("line_no"), "line_text"
    )


def parse_rows(
    lines_df: DataFrame,
    files_df: DataFrame | None = None,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Parse the data lines of files with a ten-column header into string fields, recording errors in ``fault``.

    Empty and missing cells are null. If ``files_df`` is given, only listed files are parsed and ``dropped_at`` is
    added. Pass a materialized ``summarise_files`` result as ``summary_df`` to avoid scanning the lines for headers
    and large files.
    """
    headers_df = lines_df if summary_df is None else get_header_lines(summary_df)
    valid_files_df = headers_df.filter(
        _is_header() & (_count_header_cells() == EXPECTED_COLUMN_COUNT)
    ).select("file_id")
    if files_df is not None:
        valid_files_df = valid_files_df.join(
            files_df.select("file_id", "dropped_at"), "file_id"
        )
    data_df = salted_join(
        lines_df.filter(_is_data()),
        valid_files_df,
        ["file_id"],
        spread_by=["line_no"],
        sample_from=lines_df,
        counts=summary_df,
    )
    split_df = with_column_evaluated_once(
        data_df, "cells", csv_text.split_cells(F.col("line_text"))
    )
    return split_df.withColumns(_fields_by_position()).drop("cells")


def find_rejected_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the listed files that ``parse_rows`` skips, with ``fault`` set to ``missing`` or ``wrong_width``."""
    headers_df = lines_df.filter(_is_header()).select(
        "file_id", _count_header_cells().alias("header_cells")
    )
    return (
        files_df.join(headers_df, "file_id", "left")
        .withColumn("fault", _file_error())
        .filter(F.isnotnull("fault"))
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed without errors."""
    return parsed_df.filter(F.isnull("fault")).drop("fault", "line_text")


def filter_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the file ID, line number, error and raw text of each malformed row."""
    return parsed_df.filter(F.isnotnull("fault")).select(
        "file_id", "line_no", "fault", "line_text"
    )


def parse_player_rows(
    lines_df: DataFrame, files_df: DataFrame | None = None
) -> DataFrame:
    """Parse the lines and return the valid rows with a non-null player."""
    return filter_valid_rows(parse_rows(lines_df, files_df)).filter(
        F.isnotnull("player")
    )


@cache
def _clean_counters() -> dict[str, Column]:
    return {name: clean_number(F.col(name)) for name in COUNTERS}


def with_clean_counters(df: DataFrame) -> DataFrame:
    """Convert string counters to numbers, using NaN for empty cells and 0 for unparseable values."""
    return df.withColumns(_clean_counters())


def validate_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each listed file's status, malformed row counts and the earlier file it duplicates, if any.

    Contents are compared using a 128-bit digest of line numbers and text. The digest is combined map-side, so a
    whole file never has to be shuffled to a single partition.
    """
    text = F.col("line_text")
    line_stats_df = lines_df.withColumns(
        {
            "cells": F.when(
                _is_data() & ~csv_text.has_unclosed_quote(text),
                csv_text.count_cells(text),
            ),
            "is_data": _is_data(),
        }
    )
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", text)).alias(seed)
        for seed in ("high", "low")
    )
    row_counts = {
        "data_rows": F.count_if("is_data"),
        "short_rows": F.count_if(F.col("cells") < EXPECTED_COLUMN_COUNT),
        "long_rows": F.count_if(F.col("cells") > EXPECTED_COLUMN_COUNT),
        "broken_rows": F.count_if(F.col("is_data") & F.isnull("cells")),
    }
    file_stats_df = line_stats_df.groupBy("file_id").agg(
        F.max(F.when(_is_header(), _count_header_cells())).alias("header_cells"),
        *(count.alias(name) for name, count in row_counts.items()),
        F.struct(F.count("*").alias("lines"), *digest_parts).alias("digest"),
    )
    listed_files_df = materialize(files_df.join(file_stats_df, "file_id", "left"))
    originals_df = (
        listed_files_df.filter(F.isnotnull("header_cells"))
        .groupBy("digest")
        .agg(
            F.min_by("file_id", F.struct("dropped_at", "file_id")).alias("original"),
            F.count("*").alias("sent"),
        )
        .filter(F.col("sent") > 1)
    )
    status = _file_error().when(F.col("data_rows") == 0, "empty").otherwise("ok")
    return salted_join(
        listed_files_df, originals_df, ["digest"], "left", spread_by=["file_id"]
    ).select(
        "file_id",
        status.alias("status"),
        "header_cells",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in row_counts),
        F.nullif("original", "file_id").alias("resend_of"),
    )


def find_duplicate_players(lines_df: DataFrame) -> DataFrame:
    """Return players that appear more than once in a file, with their total and distinct row counts."""
    versions_df = (
        parse_player_rows(lines_df)
        .groupBy("file_id", *FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    players_df = versions_df.groupBy("file_id", "player").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    )
    return players_df.filter(F.col("copies") > 1)


def reconcile(
    files_df: DataFrame, lines_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Compare each player's latest feed row with their stored record and list the fields that differ."""
    latest_df = with_clean_counters(
        replace_latest(
            parse_player_rows(lines_df, files_df),
            ["player"],
            F.struct(*FEED_ORDER),
            RECORD,
        )
    )
    joined_df = latest_df.select("player", F.struct(*RECORD).alias("feed")).join(
        stored_df.select("player", F.struct(*RECORD).alias("store")), "player", "full"
    )
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(f"feed.{name}", f"store.{name}"), name)
            for name in sorted(RECORD)
        ),
    )
    status = (
        F.when(F.isnull("store"), "only_feed")
        .when(F.isnull("feed"), "only_store")
        .when(changed_fields == "", "same")
        .otherwise("changed")
    )
    return joined_df.select(
        "player",
        status.alias("status"),
        F.when(status == "changed", changed_fields).alias("changed_fields"),
    )
