"""An append-only, deduplicated Parquet table partitioned by day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderworks.functions.times import utc_day
from ladderworks.operators.time_ranges import TimeRanges
from ladderworks.sources.files import Folder


class DailyLog:
    """A log of rows identified by ``keys`` and partitioned by the UTC date of the ``time`` column.

    Duplicates share a timestamp, so deduplication scans only the partitions that a batch touches. Duplicates are
    detected however late they arrive, without streaming state and at a cost that does not grow with the log's
    age. A retried batch appends only the rows that the failed attempt did not write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        time: str,
        day: str = "day",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{columns}, {day} date"
        self._columns = StructType.fromDDL(columns).names
        self._keys = list(keys)
        self._time = time
        self._day = day

    def _day_folders(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(f"{self._day}=")
        ]

    def _scan(self, partitions: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if partitions:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*(self._folder / name for name in partitions))

    def read(self) -> DataFrame:
        """Read all rows, including the day partition column."""
        return self._scan(self._day_folders())

    def _unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not already in the log."""
        distinct_df = df.distinct()
        existing_partitions = set(self._day_folders())
        if not existing_partitions:
            return distinct_df
        folder = F.concat(F.lit(f"{self._day}="), utc_day(self._time).cast("string"))
        micros = F.unix_micros(self._time)
        day_bounds = df.groupBy(folder).agg(F.min(micros), F.max(micros)).collect()
        scan_ranges = {
            name: (start, end)
            for name, start, end in day_bounds
            if name in existing_partitions
        }
        if not scan_ranges:
            return distinct_df
        existing_df = self._scan(list(scan_ranges)).filter(
            TimeRanges(list(scan_ranges.values())).cover(self._time)
        )
        return distinct_df.join(
            existing_df.select(*self._keys), self._keys, "left_anti"
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows of ``df`` that are not already in the log. Writes no data files if there are none."""
        new_df = self._unseen(df.select(*self._columns)).select(
            *self._columns, utc_day(self._time).alias(self._day)
        )
        # Rebalance so that a small partition gets one file and a large one is split across many tasks.
        new_df.hint("rebalance", self._day).write.mode("append").partitionBy(
            self._day
        ).parquet(self._folder.path)
