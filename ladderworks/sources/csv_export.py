"""A table exported as ordered CSV files, for tools that only read CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderworks.functions import csv_text
from ladderworks.operators.ranks import row_index_in_partition, with_row_numbers
from ladderworks.sources.stores import Store
from ladderworks.sources.tables import create_small_dataframe

_READER_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
}


class CsvExport(Store):
    """A set of UTF-8 CSV files, each with a header, that are ordered by file name and replaced atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self._schema = schema

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Replace the export with already sorted rows. Nulls and empty strings are both written as empty cells."""
        header = ",".join(self._schema.names)
        line = csv_text.join_cells(map(F.col, self._schema.names))
        if df.isEmpty():
            lines_df = create_small_dataframe(self._spark, "line string", [(header,)])
        else:
            lines_df = df.select(
                F.concat_ws("\n", F.when(row_index_in_partition() == 0, header), line)
            )
        self._add_part(
            batch_id, lambda path, part_no: lines_df.write.text(path), covers_from=0
        )

    def folder(self) -> str:
        """Return the path of the folder containing the current export."""
        return self._folder / self._current()[-1].name

    def read(self) -> DataFrame:
        """Read the current export, adding a 1-based ``row_no``."""
        df = self._spark.read.csv(self.folder(), self._schema, **_READER_OPTIONS)
        indexed_df = df.select(
            "*",
            "_metadata.file_name",
            F.monotonically_increasing_id().alias("_scanned"),
        )
        return with_row_numbers(indexed_df, ["file_name", "_scanned"], "row_no").select(
            "row_no", *df.columns
        )
