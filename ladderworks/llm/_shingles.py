"""Word shingles as 64-bit hashes. Words are split on ASCII whitespace, and only A to Z are lowercased."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ladderworks.llm._batches import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes as a ragged array. Short words are hashed in vectorized eight-byte steps."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, bounds = from_binary_array(split.values)
    word_indices = np.flatnonzero(np.diff(bounds))
    starts = bounds[word_indices]
    lengths = np.diff(bounds)[word_indices]
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = lengths.astype(np.uint64) * _ODD_MULTIPLIER
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(word_indices, split.offsets.to_numpy())


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as a ragged array. Fewer than ``width`` words form one shingle."""
    word_hashes, word_offsets = _hash_words(texts)
    # Zero-pad each text so that its shingles do not extend into the next one.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    hashes = mix64(
        rolling_hashes[
            np.arange(offsets[-1])
            + np.repeat(text_starts - offsets[:-1], shingle_counts)
        ]
    )
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (
        np.diff(offsets_to_row_indices(offsets)) != 0
    )
    unique_indices = np.flatnonzero(is_new)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
