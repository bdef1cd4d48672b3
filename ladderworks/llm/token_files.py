"""Parquet storage for token ids, supporting document lookups, token range reads and metadata-only reads."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderworks.llm._batches import (
    to_list_array,
    iter_chunks,
    use_small_batches,
    normalise_text,
)
from ladderworks.llm._joins import broadcast_if_small
from ladderworks.llm.tokenizer import make_encoder_provider

_TOKENS_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, end_in_shard bigint, n_tokens bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings. Readers skip row groups using their statistics and pages using the page index.

    Dictionary encoding suits natural-language token ids; delta encoding avoids reading a dictionary before a page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return Spark's Parquet writer options. Format version 2 delta-encodes integers that have no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Documents vary too much in length for the writer to estimate when a page is full.
            "parquet.page.size.check.estimate": False,
            "parquet.page.size.row.check.min": 8,
        }


def _encode_in_order(
    sorted_docs: DataFrame, vocabulary_path: str, end_id: int
) -> DataFrame:
    """Encode sorted documents as token file rows. Each partition is a shard with its own running token offset."""
    use_small_batches(sorted_docs.sparkSession)
    get_encoder = make_encoder_provider(sorted_docs.sparkSession, vocabulary_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in iter_chunks(batches):
            ids, offsets = get_encoder().encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "start_in_shard": token_offset + offsets[:-1],
                    "end_in_shard": token_offset + offsets[1:],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            token_offset += len(ids)

    return sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )


class TokenFiles:
    """A directory storing one stream of token ids in ascending ``doc_id`` order, on any file system Spark supports.

    ``tokens/`` has one file per ``doc_id`` range, in filename order, with one row per document. ``shards/`` has one row
    per file with its offset in the stream. It is written last, so an interrupted write cannot be read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.tokens_path = f"{path}/tokens"
        self._shards_path = f"{path}/shards"

    def write(
        self,
        docs: DataFrame,
        vocabulary_path: str,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
        shards: int | None = None,
    ) -> "TokenFiles":
        """Encode ``doc_id, text``, append ``end_id`` to each document and write the files, which must not exist yet.

        Texts are shuffled once, into ``shards`` range partitions (by default, as the session's settings determine),
        and encoded during the write. A null or empty text encodes to just ``end_id``, and long texts are never split.
        All rows are written, with null ids first and duplicate ids ordered by text. Other columns are ignored. Empty
        input produces files with no rows.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), normalise_text("text").alias("text")
        )
        partitioned = (
            texts.repartitionByRange(shards, "doc_id")
            if shards
            else texts.repartitionByRange("doc_id")
        )
        tokens = _encode_in_order(
            partitioned.sortWithinPartitions("doc_id", "text"), vocabulary_path, end_id
        )
        tokens.write.options(**layout.writer_options()).parquet(self.tokens_path)

        shard_sizes = (
            self._tokens().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.select(
            "shard", shard_start.alias("shard_start"), "shard_tokens"
        ).write.parquet(self._shards_path)
        return self

    def _tokens(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).parquet(self.tokens_path)

    def _shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(self._shards_path)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        start = F.col("shard_start") + F.col("start_in_shard")
        joined = tokens.join(broadcast_if_small(self._shards()), "shard")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def read(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, where ``start`` is the document's token offset in the stream.

        Filtering on ``doc_id`` skips files, row groups and pages. Omitting ``ids`` reads only the metadata.
        """
        return self._placed(self._tokens())

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of ``read`` that overlap the token range ``[start, stop)``, trimmed to that range."""
        shard_end = F.col("shard_start") + F.col("shard_tokens")
        overlapping_shards = self._shards().filter(
            (F.col("shard_start") < stop) & (shard_end > start)
        )
        shard_position = F.struct("shard", "shard_start")
        first, last = overlapping_shards.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None or stop <= start:
            return self.read().limit(0)
        shard = F.col("shard")
        after_start = (shard > first.shard) | (
            F.col("end_in_shard") > start - first.shard_start
        )
        before_stop = (shard < last.shard) | (
            F.col("start_in_shard") < stop - last.shard_start
        )
        rows = self._placed(
            self._tokens().filter(
                shard.between(first.shard, last.shard) & after_start & before_stop
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return rows.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )
