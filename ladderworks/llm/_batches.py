"""Utilities for vectorised text processing in chunks of bounded size.

A *ragged* array is a flat array together with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_PARTIAL_SUM = 1_000_000


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` to reduce executor memory use, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def normalise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to a ragged array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(
        zero_copy_only=False
    ), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged byte array. The input must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    yield from pairwise(run_offsets(byte_offsets // CHUNK_BYTES).tolist())
    # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        for start, stop in _chunk_bounds(batch["text"]):
            yield batch[start:stop]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF. It must return one value per text."""
    use_small_batches(spark)

    @F.arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in _chunk_bounds(texts):
                yield func(texts[start:stop])

    return map_chunks(normalise_text(text))


def compute_partial_sums(
    tables: Iterable[pa.Table], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of ``n`` by key, flushing periodically to bound memory. Spark does the final aggregation."""

    def sum_by_key(buffered_tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(buffered_tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()

    buffered_tables = []
    for table in tables:
        buffered_tables.append(table)
        if sum(map(len, buffered_tables)) >= _ROWS_PER_PARTIAL_SUM:
            yield from sum_by_key(buffered_tables)
            buffered_tables = []
    if buffered_tables:
        yield from sum_by_key(buffered_tables)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. Each new worker builds its own instance.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(*worker_cache["arguments"])
        return worker_cache["built"]

    return get_or_create
