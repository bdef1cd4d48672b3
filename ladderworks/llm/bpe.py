"""Byte-level BPE as a finite-state transducer (after Berglund and van der Merwe 2023), with a streaming decoder."""

import base64
from collections.abc import Callable, Iterator
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ladderworks.llm._batches import (
    to_list_array,
    from_binary_array,
    from_list_array,
    map_texts,
    cache_per_worker,
    use_small_batches,
)
from ladderworks.llm._pieces import PieceCache

# The standard pre-tokenization pattern for byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_MOVES = 400_000
_IDS_PER_FEED = 4096
_NO_MERGE = 2**62


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line. Lower ids merge first."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no id"
        )
    return ranks


class Transducer:
    """Consumes bytes and emits token ids as soon as no later byte can change them.

    A state is the pending bytes that have been consumed but not yet emitted. The token covering the next byte must
    start at a position where the remaining pending bytes are a prefix of some token. The common prefix of the
    encodings up to all such positions is therefore final, so the lookahead bound depends only on the vocabulary.

    The full automaton is very large, so transitions are computed lazily and cached, then cost a single lookup.
    The cache is cleared once it holds ``max_moves`` transitions.
    """

    def __init__(self, ranks: dict[bytes, int], max_moves: int = _MAX_MOVES):
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._max_moves = max_moves
        self._moves: list[dict[bytes, tuple[bytes, tuple[int, ...]]]] = [
            {} for _ in range(256)
        ]
        self._move_count = 0
        self._merged: dict[bytes, tuple[int, ...]] = {}

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a short byte string with standard BPE, repeatedly merging the leftmost lowest-rank pair."""
        if (cached := self._merged.get(data)) is not None:
            return cached
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return self._merged.setdefault(data, tuple(map(get_rank, parts)))

    def _determinise(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        if self._move_count >= self._max_moves:
            self._move_count = 0
            for table in (*self._moves, self._merged):
                table.clear()
        buffer = state + bytes([byte])
        emitted = commonprefix(
            [
                self._merge(buffer[:i])
                for i in range(len(buffer) + 1)
                if buffer[i:] in self._beginnings
            ]
        )
        self._move_count += 1
        transition = self._moves[byte][state] = (
            buffer[sum(map(self._sizes.get, emitted)) :],
            emitted,
        )
        return transition

    def feed(self, state: bytes, data: bytes, ids: list[int]) -> bytes:
        """Consume ``data``, append emitted tokens to ``ids`` and return the new state. The initial state is empty."""
        transitions = self._moves
        for byte in data:
            state, emitted = transitions[byte].get(state) or self._determinise(
                state, byte
            )
            ids += emitted
        return state

    def encode(self, match: bytes, ids: list[int]) -> None:
        """Append the token ids for one split-pattern match. A match found in the vocabulary maps directly to its id."""
        if match in self._ranks:
            ids.append(self._ranks[match])
        else:
            ids.extend(self._merge(self.feed(b"", match, ids)))


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete character until its last byte arrives.

    The state is the number of continuation bytes still expected. UTF-8 resynchronises at each lead byte, so the last
    three bytes of a chunk determine it. Invalid bytes become U+FFFD regardless of chunk boundaries.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume a chunk and return the characters it completes."""
        data = self._held + chunk
        remaining = consumed = 0
        for byte in data[-3:]:
            if 0x80 <= byte < 0xC0 and remaining:
                remaining, consumed = remaining - 1, consumed + 1
            else:
                remaining = (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0)
                consumed = 1
        complete_len = len(data) - consumed if remaining else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, replacing any incomplete character with U+FFFD."""
        buffer, self._held = self._held, b""
        return buffer.decode(errors="replace")


class Codec:
    """BPE encoder and decoder for a single vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = Transducer(ranks)
        # Regex engines differ in Unicode version. This one classifies the same characters as letters as tiktoken.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._cache = PieceCache()
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(rank, "�".encode()) for rank in range(self._unknown + 1)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in pieces.to_pylist():
            for match, _ in self._split(piece):
                self._transducer.encode(match.encode(), ids)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array."""
        return self._cache.encode(texts, self._encode_pieces)

    def stream(
        self, ids: np.ndarray, ids_per_feed: int = _IDS_PER_FEED
    ) -> Iterator[str]:
        """Yield decoded text incrementally, ``ids_per_feed`` ids at a time. Unknown ids decode to U+FFFD."""
        decoder = Utf8StreamDecoder()
        lookup_ids = np.where(
            (ids >= 0) & (ids < self._unknown), ids, self._unknown
        ).astype(np.int32)
        for start in range(0, len(lookup_ids), ids_per_feed):
            data, _ = from_binary_array(
                self._tokens.take(lookup_ids[start : start + ids_per_feed])
            )
            yield decoder.feed(data.tobytes())
        yield decoder.finish()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of a ragged array of token ids to text."""
        return pa.array(
            [
                "".join(self.stream(ids[start:stop]))
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )


def _shared_codec(spark: SparkSession, rank_file: str) -> Callable[[], Codec]:
    return cache_per_worker(spark, Codec, read_ranks(rank_file))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation or special tokens. Requires no shuffle.

    Null or empty text produces no ids. Runtime is linear in text length, even for a single long word. All rows are
    preserved, including duplicates, as are all columns except an existing ``ids``. Empty input produces empty output.
    """
    get_codec = _shared_codec(docs.sparkSession, rank_file)
    ids = map_texts(
        docs.sparkSession,
        "text",
        lambda texts: to_list_array(*get_codec().encode(texts)),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add or replace ``decoded`` from ``ids``. Null arrays decode to empty strings, null or unknown ids to U+FFFD."""
    use_small_batches(tokens.sparkSession)
    get_codec = _shared_codec(tokens.sparkSession, rank_file)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return get_codec().decode(*from_list_array(ids))

    return tokens.withColumn("decoded", decode_ids("ids"))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python pass, to check that a vocabulary is lossless."""
    get_codec = _shared_codec(docs.sparkSession, rank_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [to_list_array(*ids), get_codec().decode(*ids)], ["ids", "decoded"]
        )

    result = map_texts(
        docs.sparkSession, "text", encode_and_decode, "ids array<int>, decoded string"
    )
    return docs.withColumn("ids", result).withColumns(
        {"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")}
    )
