"""Packing documents into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002)."""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.binding import let
from ladderworks.llm.tokenizer import encode_token_bytes

CONTEXT_LENGTH = 4096
PIECES_PER_SHARD = 4096
_ID_BYTES = 4
# Used only to size shards. A token is at least one byte, so shards are at worst three times their target size.
_ESTIMATED_BYTES_PER_TOKEN = 3
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def solve_subset_sum(
    lengths: Sequence[int], available_counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the piece counts per length with the largest total within ``capacity``. ``lengths`` must be ascending.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Longer pieces are tried first and
    the search stops at an exact fit, which reserves short pieces for the gaps that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for idx in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[idx]
        history.append((length, reachable))
        remaining = min(available_counts[length], capacity // length)
        multiplier = 1
        while remaining > 0:
            reachable |= (
                reachable << min(multiplier, remaining) * length
            ) & capacity_mask
            remaining = remaining - multiplier
            multiplier = multiplier * 2
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def pack_windows(sizes: Sequence[int], window: int) -> Iterator[list[int]]:
    """Yield the piece indices of each window: the longest remaining piece plus the subset that best fills the rest."""
    indices_by_length = defaultdict(list)
    for piece_idx in reversed(range(len(sizes))):
        indices_by_length[sizes[piece_idx]].append(piece_idx)
    available_counts = Counter(sizes)
    lengths = sorted(indices_by_length)
    while lengths:
        longest = lengths[-1]
        available_counts[longest] -= 1
        selected = solve_subset_sum(lengths, available_counts, window - longest)
        available_counts.subtract(selected)
        yield [
            indices_by_length[length].pop()
            for length in (longest, *selected.elements())
        ]
        for length in {longest, *selected}:
            if not available_counts[length]:
                del lengths[bisect_right(lengths, length) - 1]


def place_pieces(
    sizes: Sequence[int], window: int, max_slack: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield placements as ``(piece index, offset in piece, length, sequence id, offset in sequence)``.

    Windows with more than ``max_slack`` unused tokens are instead concatenated and split at sequence boundaries.
    """
    sequence_id, deferred = 0, []
    for piece_indices in pack_windows(sizes, window):
        if window - sum(sizes[piece_idx] for piece_idx in piece_indices) > max_slack:
            deferred += piece_indices
            continue
        offset = 0
        for piece_idx in piece_indices:
            yield piece_idx, 0, sizes[piece_idx], sequence_id, offset
            offset += sizes[piece_idx]
        sequence_id += 1
    position = sequence_id * window
    for piece_idx in deferred:
        piece_offset = 0
        while piece_offset < sizes[piece_idx]:
            sequence_id, offset = divmod(position, window)
            length = min(sizes[piece_idx] - piece_offset, window - offset)
            yield piece_idx, piece_offset, length, sequence_id, offset
            piece_offset = piece_offset + length
            position = position + length


def _split_into_windows(tokens: DataFrame, window: int) -> DataFrame:
    """Split each document's tokens into full windows and a remainder."""

    def split_ids(ids: Column) -> Column:
        num_tokens = (F.length(ids) / _ID_BYTES).cast("bigint")
        return F.transform(
            F.sequence(
                F.lit(0).cast("bigint"), num_tokens - 1, F.lit(window).cast("bigint")
            ),
            lambda start: F.struct(
                start.alias("start"),
                num_tokens.alias("doc_tokens"),
                F.substring(ids, start * _ID_BYTES + 1, window * _ID_BYTES).alias(
                    "ids"
                ),
            ),
        )

    # An outer generator stops Spark from inferring a non-empty filter, which would split every document twice.
    return tokens.select("doc_id", F.inline_outer(let(F.col("ids"), split_ids)))


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    window: int = CONTEXT_LENGTH,
    max_slack: float = 0.01,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize ``doc_id, text``, append ``end_id`` to each document and pack the ids into sequences of ``window``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` ids,
    ``sequence_id``, ``offset`` within that sequence, and ``ids`` as little-endian 32-bit integers.

    Pieces of at most one window are hash-partitioned into shards of about ``pieces_per_shard`` and each shard is packed
    independently, so the ids are shuffled once and neither a long document nor a large source causes skew. Padding is
    at most the fraction ``max_slack`` of every sequence except the last in a shard; with 1.0, a document that fits in
    a window is never split.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Ties in length are broken by id. Other columns are ignored, and empty input produces empty output.
    """
    estimated_pieces = 1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (
        _ESTIMATED_BYTES_PER_TOKEN * window
    )
    num_shards = (
        int((docs.agg(F.sum(estimated_pieces)).first()[0] or 0) // pieces_per_shard) + 1
    )

    def pack_shard(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pieces, [(name, "ascending") for name in ("doc_id", "start", "ids")]
        ).to_numpy()
        sizes = pc.binary_length(pieces["ids"]).to_numpy()[order] // _ID_BYTES
        placements = np.array(
            [*place_pieces(sizes.tolist(), window, int(max_slack * window))]
        )
        piece_idx, piece_offset, length, sequence_id, offset = placements.T
        rows = order[piece_idx]
        spans = zip(
            rows.tolist(),
            (piece_offset * _ID_BYTES).tolist(),
            ((piece_offset + length) * _ID_BYTES).tolist(),
        )
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(rows),
                "start": pieces["start"].to_numpy()[rows] + piece_offset,
                "length": length,
                "doc_tokens": pieces["doc_tokens"].take(rows),
                "sequence_id": sequence_id * num_shards + key[0].as_py(),
                "offset": offset,
                "ids": pa.array(
                    [
                        pieces["ids"][row].as_py()[start:stop]
                        for row, start, stop in spans
                    ],
                    pa.binary(),
                ),
            }
        )

    ids = encode_token_bytes(docs.sparkSession, "text", vocabulary_path, end_id)
    pieces = _split_into_windows(
        docs.select(F.col("doc_id").cast("bigint"), ids.alias("ids")), window
    )
    sharded = pieces.withColumn(
        "shard",
        F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_shards)).cast("int"),
    )
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate the pieces from ``pack`` into ``sequence_id, n_tokens, doc_ids, offsets, ids`` for a data loader.

    ``ids`` is padded to ``window`` unless the sequence length is a power of two, which is already a valid batch shape.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.substring(
        F.lit(pad_id.to_bytes(_ID_BYTES, "little") * window), 1, pad_length * _ID_BYTES
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )
