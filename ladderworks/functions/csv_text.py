"""Column expressions for parsing and formatting CSV lines.

Spark's CSV reader does not report cell counts or unclosed quotes, and it requires one schema for all files.
Validation and reports with differing headers cannot work within those limits, so lines are parsed here.

A cell that starts with a quote is quoted, and a doubled quote inside it is an escaped quote. An unclosed quote
extends to the end of the line. Backslashes are literal, not escape characters.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_CELL = rf'(?s)"({_INSIDE_QUOTES})"?(.*)'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL, 2)),
    ).otherwise(cell)


def _split_raw_cells(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA), 1)


def split_cells(line: Column) -> Column:
    """Split a line into an array of unquoted cells. An empty line yields one empty cell."""
    return F.when(
        line.contains('"'), F.transform(_split_raw_cells(line), _unquote)
    ).otherwise(F.split(line, ","))


def count_cells(line: Column) -> Column:
    """Count the cells in a line."""
    return F.size(_split_raw_cells(line))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted cell."""
    return line.rlike(_ENDS_INSIDE_QUOTES)


def strip_bom(header: Column) -> Column:
    """Remove the leading byte-order mark (BOM) from a header line, if present."""
    return F.regexp_replace(header, r"\A\x{FEFF}", "")


def cell_at(cells: Column, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or the index is out of range."""
    return F.nullif(F.get(cells, index), F.lit(""))


def join_cells(values: Iterable[Column]) -> Column:
    """Format values as a CSV record. Unlike Spark's writer, this also quotes cells with a lone carriage return."""

    def format_cell(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    return F.concat_ws(",", *(format_cell(value.cast("string")) for value in values))
