"""Term extraction and counting. Terms are lowercase words and their stems, as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderworks.llm._batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    mix64,
)
from ladderworks.llm._pieces import concat_by_text, letter_codes, split_pieces

# Stem by truncation, which is language-independent.
STEM_LETTERS = 4


class TermCounts(NamedTuple):
    """A sorted vocabulary of hashes, with one ragged row of sorted term indices and their counts per text."""

    vocabulary: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def _extract_piece_terms(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hash and stem hash of every word in each piece, as a ragged array."""
    codes, offsets = letter_codes(pieces)
    bounds = np.flatnonzero(np.diff(codes != 0, prepend=False))
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]
    word_offsets = lengths_to_offsets(lengths)[:-1]
    letters = codes[codes != 0]
    positions = (np.arange(len(letters)) - np.repeat(word_offsets, lengths)).astype(
        np.uint64
    )
    prefix_sums = np.cumulative_sum(
        mix64(positions << 32 | letters), include_initial=True
    )
    word_hashes = prefix_sums[word_offsets + lengths] - prefix_sums[word_offsets]
    stem_hashes = ~(
        prefix_sums[word_offsets + np.minimum(lengths, STEM_LETTERS)]
        - prefix_sums[word_offsets]
    )
    return np.column_stack([word_hashes, stem_hashes]).ravel().view(
        np.int64
    ), 2 * np.searchsorted(starts, offsets)


def count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> TermCounts:
    """Count term frequencies per text over a sorted vocabulary, which defaults to all observed terms."""
    pieces = split_pieces(texts)
    hashes, offsets = _extract_piece_terms(pieces.distinct)
    if vocabulary is None:
        vocabulary = np.sort(pa.array(hashes).unique().to_numpy())
    indices = pc.index_in(hashes, value_set=pa.array(vocabulary))
    in_vocab = np.flatnonzero(indices.is_valid().to_numpy(zero_copy_only=False))
    terms, offsets = concat_by_text(
        pieces, to_list_array(indices.drop_null(), np.searchsorted(in_vocab, offsets))
    )
    pairs = np.sort(offsets_to_row_indices(offsets) << 32 | terms)
    runs = run_offsets(pairs)
    pairs = pairs[runs[:-1]]
    return TermCounts(
        vocabulary,
        pairs % 2**32,
        np.diff(runs),
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )
