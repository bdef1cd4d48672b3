"""Parquet sinks with idempotent batch writes.

Every write goes to a new numbered folder, a *part*, and is visible only once a marker file commits it. Each part
records its batch id, and a batch that is already committed is not written again. Nothing is overwritten or deleted,
so concurrent readers are unaffected; ``superseded`` lists what a retention policy may delete. A store supports one
writer at a time.
"""

import copy
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderworks.operators import latest
from ladderworks.operators.skew import MAX_BROADCAST_IDS
from ladderworks.operators.time_ranges import merge_ranges
from ladderworks.session import run_concurrently
from ladderworks.sources.files import Folder

_COMPLETE = "_COMPLETE"
# A page is the smallest unit that a Parquet reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 256}
_KEY_HASH = "_key_hash"
_MAX_HASH_RANGES = 128
_HASH_BUCKET_BITS = 54
_PART_NAME_PATTERN = re.compile(r"(\d{10})-(\d{10})-([\w.-]+)")


class _Part(NamedTuple):
    """Metadata for a part, which supersedes all earlier parts numbered ``covers_from`` or higher."""

    number: int
    covers_from: int
    batch: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.covers_from:010d}-{self.batch}"

    @property
    def width(self) -> int:
        return self.number - self.covers_from + 1


class Store:
    """Base class for stores backed by a folder of parts."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._hidden_batch: str | None = None

    def _parts(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self._folder.names()))
        return [_Part(int(match[1]), int(match[2]), match[3]) for match in matches]

    def _is_complete(self, part: _Part) -> bool:
        return self._folder.has(f"{part.name}/{_COMPLETE}")

    def _holds(self, batch_id: str, parts: Sequence[_Part]) -> bool:
        return any(part.batch == batch_id and self._is_complete(part) for part in parts)

    def _current(self, parts: Sequence[_Part] | None = None) -> list[_Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        current: list[_Part] = []
        for part in reversed(self._parts() if parts is None else parts):
            if part.batch == self._hidden_batch:
                if self._is_complete(part):
                    current.clear()
            elif (
                not current or part.number < current[0].covers_from
            ) and self._is_complete(part):
                current.insert(0, part)
        return current

    def _add_part(
        self,
        batch_id: str,
        write: Callable[[str, int], object],
        covers_from: int | None = None,
    ) -> None:
        """Call ``write(path, part_no)`` for a new part, unless the batch is already committed."""
        if not self._holds(batch_id, parts := self._parts()):
            self._write_after(parts, batch_id, write, covers_from)

    def _write_after(
        self,
        parts: Sequence[_Part],
        batch_id: str,
        write: Callable[[str, int], object],
        covers_from: int | None = None,
    ) -> None:
        part_no = parts[-1].number + 1 if parts else 0
        part = _Part(part_no, part_no if covers_from is None else covers_from, batch_id)
        if not _PART_NAME_PATTERN.fullmatch(part.name):
            raise ValueError(
                f"a batch name may hold only letters, digits, dots, dashes and underscores: {batch_id!r}"
            )
        write(self._folder / part.name, part_no)
        self._folder.mark(f"{part.name}/{_COMPLETE}")

    def before(self, batch_id: str) -> Self:
        """Return a read view of the store as it was before a batch, even if an earlier attempt committed that batch."""
        view = copy.copy(self)
        view._hidden_batch = batch_id
        return view

    def superseded(self) -> list[str]:
        """List the folders that new readers will not open. Retain those of any batch that may still be retried."""
        current = self._current(parts := self._parts())
        latest_part_no = current[-1].number if current else -1
        return [
            self._folder / part.name
            for part in parts
            if part.number < latest_part_no and part not in current
        ]


class SnapshotStore(Store):
    """A set of named tables that are replaced atomically. Readers always see the latest committed snapshot."""

    def replace(self, tables: Mapping[str, DataFrame], batch_id: str) -> None:
        """Replace the entire contents of the store with ``tables``."""

        def write_tables(path: str, part_no: int) -> None:
            writes = (
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self._spark, *writes)

        self._add_part(batch_id, write_tables, covers_from=0)

    def names(self) -> list[str]:
        """Return the table names in the current snapshot."""
        folders = (
            Folder(self._spark, self._folder / part.name) for part in self._current()
        )
        return [
            name for folder in folders for name in folder.names() if name != _COMPLETE
        ]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from the current snapshot. If ``schema`` is given, a store with no snapshot reads as empty."""
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(
            *(self._folder / f"{part.name}/{name}" for part in self._current())
        )


class GrowingStore(Store):
    """A table that adds one part per batch, with tiered compaction.

    Whenever ``fan_in`` parts of similar ``width`` accumulate, they are compacted into one. Both the rewrites per row
    and the number of parts that a reader opens therefore grow only logarithmically with the number of batches.
    """

    fan_in = 8

    def __init__(
        self, spark: SparkSession, path: str, columns: str, sort_by: Sequence[str]
    ):
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(columns)
        self._sort_by = list(sort_by)
        self.columns = self._schema.fieldNames()

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple parts."""
        return rows

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder / part.name for part in parts)
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.select(self._schema.names).write.parquet(path)

    def _in_reading_order(self, rows: DataFrame) -> DataFrame:
        """Cluster rows for a part that will be read many times."""
        return rows.sortWithinPartitions(*self._sort_by)

    def _add_rows(self, batch_id: str, build_part: Callable[[int], DataFrame]) -> None:
        if self._holds(batch_id, parts := self._parts()):
            return
        # Compact before writing, so that the parts read by a retry of this batch are not yet superseded.
        while parts_to_compact := self._full_pile(parts):
            self._compact(parts_to_compact)
            parts = self._parts()
        self._write_after(
            parts, batch_id, lambda path, part_no: self._save(build_part(part_no), path)
        )

    def _full_pile(self, parts: Sequence[_Part]) -> list[_Part]:
        candidates = self._current(parts)[-self.fan_in :]
        return (
            candidates
            if len(candidates) == self.fan_in
            and candidates[0].width < 2 * candidates[-1].width
            else []
        )

    def _compact(self, parts: Sequence[_Part]) -> None:
        rows = self._in_reading_order(self._fold(self._scan(parts)))
        self._add_part(
            f"compacted.{parts[-1].number}",
            lambda path, _: self._save(rows, path),
            parts[0].covers_from,
        )

    def compact(self) -> None:
        """Rewrite the table as one part, sorted so that filters can skip row groups."""
        if len(parts := self._current()) > 1:
            self._compact(parts)


class AppendStore(GrowingStore):
    """An append-only table with exactly-once batch writes."""

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append a batch of rows without a shuffle."""
        self._add_rows(batch_id, lambda part_no: rows)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._current())


class CountStore(GrowingStore):
    """A table of row counts (``n``) per key, which batches increment and decrement.

    Parts are sorted by the first column, so a filter on it skips most non-matching data.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        super().__init__(
            spark,
            path,
            f"{key_schema}, n bigint",
            StructType.fromDDL(key_schema).names[:1],
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(self.columns[:-1]).agg(F.sum("n").alias("n")).filter("n != 0")
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.options(**_SMALL_PAGE_OPTIONS).parquet(path)

    def add(self, deltas: DataFrame, batch_id: str) -> None:
        """Apply a batch of count deltas, each with a positive or negative ``n``."""
        self._add_rows(
            batch_id, lambda part_no: self._in_reading_order(self._fold(deltas))
        )

    def read(self) -> DataFrame:
        """Read the count for each key, omitting zero counts."""
        return self._fold(self._scan(self._current()))


class KeyedStore(GrowingStore, ABC):
    """A merge-on-read table with one row per key. An upsert writes only the affected keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        order_type: str = "bigint",
    ):
        """``columns`` is the table's DDL schema, including keys; ``order_type`` is the type of the upsert ``order``."""
        order_schema = (
            f"{latest.FIRST_ORDER} {order_type}, {latest.LAST_ORDER} {order_type}"
        )
        super().__init__(spark, path, f"{columns}, {order_schema}", keys)
        self._order_type = self._schema[latest.LAST_ORDER].dataType
        self.columns = self.columns[:-2]
        self.keys = list(keys)
        self.fields = [name for name in self.columns if name not in keys]

    @abstractmethod
    def _stamp(self, rows: DataFrame, order: Column) -> DataFrame:
        """Convert rows to the storage format, adding the ordering metadata used to merge them."""

    def _unstamp(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def upsert(
        self,
        rows: DataFrame,
        batch_id: str,
        order: Column,
        unique: DataFrame | None = None,
    ) -> None:
        """Upsert a batch with any number of rows per key. The highest ``order`` across all batches takes precedence.

        ``unique`` holds additional rows whose keys occur only once in the entire batch, so they skip the shuffle.
        """
        with_order = partial(self._stamp, order=order.cast(self._order_type))

        def build_part(part_no: int) -> DataFrame:
            merged_df = self._fold(with_order(rows))
            return (
                merged_df
                if unique is None
                else merged_df.union(with_order(unique).select(merged_df.columns))
            )

        self._add_rows(batch_id, build_part)

    def load(self, rows: DataFrame) -> None:
        """Load initial rows, one per key, with lower precedence than any upsert. Subsequent loads are no-ops."""
        self._add_rows(
            "loaded",
            lambda part_no: self._stamp(rows, F.lit(None).cast(self._order_type)),
        )

    def read_with_orders(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``first_order`` and ``last_order`` of each key's upserts."""
        parts = self._current()
        rows = (
            prefilter(self._scan(parts)) if prefilter and parts else self._scan(parts)
        )
        return self._unstamp(self._fold(rows) if len(parts) > 1 else rows)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current row for each key.

        ``prefilter`` filters the stored versions before the shuffle. If it keeps any version of a key, it must keep
        every version that contributes to that key's current row.
        """
        return self.read_with_orders(prefilter).select(*self.columns)


class ReplaceStore(KeyedStore):
    """A keyed table where the latest row for a key replaces all fields except ``summed`` columns, which accumulate."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        order_type: str = "bigint",
        summed: Sequence[str] = (),
    ):
        super().__init__(spark, path, columns, keys, order_type)
        self._summed = summed

    def _stamp(self, rows: DataFrame, order: Column) -> DataFrame:
        return latest.with_row_order(rows, order)

    def _fold(self, rows: DataFrame) -> DataFrame:
        replaced_fields = [name for name in self.fields if name not in self._summed]
        return latest.merge_latest_rows(rows, self.keys, replaced_fields, self._summed)

    def put(self, rows: DataFrame, batch_id: str) -> None:
        """Write a batch with one row per key, without a shuffle. Last write wins; do not mix with ``upsert``."""
        self._add_rows(
            batch_id,
            lambda part_no: self._stamp(rows, F.lit(part_no).cast(self._order_type)),
        )


def _hash_in_ranges_sql(ranges: Sequence[tuple[int, ...]]) -> str:
    """Build a SQL predicate that binary-searches ascending ranges for the key hash and supports Parquet pushdown."""
    if len(ranges) < 2:
        return (
            "".join(
                f"{_KEY_HASH} >= {low}L AND {_KEY_HASH} <= {high}L"
                for low, high in ranges
            )
            or "false"
        )
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = f"{upper[0][0]}L"
    return f"({_KEY_HASH} < {pivot} AND {_hash_in_ranges_sql(lower)} OR {_KEY_HASH} >= {pivot} AND {_hash_in_ranges_sql(upper)})"


class LookupStore(ReplaceStore):
    """A ``ReplaceStore`` sorted by key hash, for jobs that look up the keys of each batch."""

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(_KEY_HASH, "long")
        )
        return reader.parquet(*(self._folder / part.name for part in parts))

    def _save(self, rows: DataFrame, path: str) -> None:
        hashed_df = rows.select(
            *self._schema.names, F.xxhash64(*self.keys).alias(_KEY_HASH)
        )
        hashed_df.sortWithinPartitions(_KEY_HASH).write.options(
            **_SMALL_PAGE_OPTIONS
        ).parquet(path)

    def _in_reading_order(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(F.xxhash64(*self.keys))

    def read_touched(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in a batch, plus any keys whose 64-bit hashes collide with them.

        For up to about a hundred keys, only the pages containing them are read, regardless of table size. Larger
        batches scan more data, but only matching rows are shuffled unless the batch is too large to broadcast.
        """
        hashes = batch_df.select(F.xxhash64(*self.keys).alias(_KEY_HASH))

        def filter_by_key_hash(versions: DataFrame) -> DataFrame:
            buckets = hashes.groupBy(F.shiftright(_KEY_HASH, _HASH_BUCKET_BITS))
            stats = buckets.agg(
                F.min(_KEY_HASH), F.max(_KEY_HASH), F.count("*")
            ).collect()
            ranges = merge_ranges(
                [(low, high) for _, low, high, _ in stats],
                _MAX_HASH_RANGES,
                2**_HASH_BUCKET_BITS,
            )
            can_broadcast = sum(count for *_, count in stats) <= MAX_BROADCAST_IDS
            candidates = versions.filter(_hash_in_ranges_sql(ranges))
            return candidates.join(
                F.broadcast(hashes) if can_broadcast else hashes.distinct(),
                _KEY_HASH,
                "left_semi",
            )

        return self.read(filter_by_key_hash)


class MergeStore(KeyedStore):
    """A keyed table with partial updates, where each field keeps its latest provided value.

    Nulls are treated as not provided. To set a field to null, include a ``has_<field>`` column set to true.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        order_type: str = "bigint",
    ):
        super().__init__(spark, path, columns, keys, order_type)
        for name in self.fields:
            field = self._schema[name]
            field.dataType = (
                StructType().add("order", self._order_type).add("value", field.dataType)
            )

    def _stamp(self, rows: DataFrame, order: Column) -> DataFrame:
        return latest.with_field_orders(rows, order, self.fields)

    def _fold(self, rows: DataFrame) -> DataFrame:
        return latest.merge_latest_fields(rows, self.keys, self.fields)

    def _unstamp(self, stored_df: DataFrame) -> DataFrame:
        return latest.unpack_ordered_fields(stored_df, self.fields)
