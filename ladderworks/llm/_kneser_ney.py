"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

N-grams are the rows of a matrix of code points: the predicted character first, then its context in reverse order.
0 marks a word boundary, which contexts never cross.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ladderworks.llm._batches import offsets_to_row_indices, mix64
from ladderworks.llm._pieces import letter_codes

# Roughly the number of letters in Unicode. Unseen characters back off to a uniform distribution of this size.
_ALPHABET_SIZE = 2**17
_DISCOUNT_RANGE = (0.1, 0.95)

# One model order: sorted n-gram hashes, their discounted probabilities, sorted context hashes, their backoff weights.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Ngrams(NamedTuple):
    """The distinct n-grams in a batch of text pieces, with the n-gram index and piece index of each occurrence."""

    distinct: np.ndarray
    numbers: np.ndarray
    pieces: np.ndarray


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column)
    return hashes


def extract_ngrams(pieces: pa.Array, order: int) -> Ngrams:
    """Extract one n-gram for each letter and each end-of-word boundary."""
    codes, offsets = letter_codes(pieces)
    columns = [codes, np.roll(codes, 1)]
    for lag in range(2, order):
        columns.append(np.roll(codes, lag) * (columns[-1] != 0))
    positions = np.flatnonzero(columns[0] | columns[1])
    ngrams = np.stack([column[positions] for column in columns[:order]]).T
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    indices = encoded.indices.to_numpy()
    occurrence = np.empty(len(encoded.dictionary), np.int64)
    occurrence[indices] = np.arange(len(indices))
    return Ngrams(
        np.ascontiguousarray(ngrams[occurrence]),
        indices,
        offsets_to_row_indices(offsets)[positions],
    )


def build_level(
    ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray, n1: int, n2: int
) -> Level:
    """Build one order of a model from distinct n-grams, which may be a pruned subset of those observed.

    ``totals`` holds each n-gram's context count, and ``n1`` and ``n2`` are the numbers of n-grams seen exactly once
    and twice, all before pruning. The probability mass of a pruned n-gram goes to its context's backoff weight.
    """
    keys, first_idx = np.unique(_hash_ngrams(ngrams), return_index=True)
    ngrams = ngrams[first_idx]
    counts = counts[first_idx]
    totals = totals[first_idx]
    discount = np.clip(n1 / max(n1 + 2 * n2, 1), *_DISCOUNT_RANGE)
    contexts, ctx_row, ctx_ids = np.unique(
        _hash_ngrams(ngrams[:, 1:]), return_index=True, return_inverse=True
    )
    pruned = totals[ctx_row] - np.bincount(ctx_ids, counts)
    return (
        keys,
        (counts - discount) / totals,
        contexts,
        (discount * np.bincount(ctx_ids) + pruned) / totals[ctx_row],
    )


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Estimate an unpruned model, lowest order first, from counts of its highest-order n-grams, which may repeat.

    Lower orders use continuation counts (the number of distinct preceding characters) instead of occurrence counts.
    """
    levels = []
    while ngrams.shape[1]:
        keys, first_idx, inverse = np.unique(
            _hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_idx]
        counts = np.bincount(inverse, counts)
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        _, ctx_ids = np.unique(_hash_ngrams(ngrams[:, 1:]), return_inverse=True)
        levels.append(
            build_level(ngrams, counts, np.bincount(ctx_ids, counts)[ctx_ids], n1, n2)
        )
        ngrams, counts = ngrams[:, :-1], np.ones(len(ngrams))
    return levels[::-1]


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def compute_surprisal(models: list[list[Level]], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's predicted character (columns) under each model (rows)."""
    probs = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for order, levels in enumerate(zip(*models), start=1):
        ngram_hashes = _hash_ngrams(ngrams[:, :order])
        ctx_hashes = _hash_ngrams(ngrams[:, 1:order])
        for prob, (keys, discounted, contexts, backoff) in zip(probs, levels):
            prob[:] = (
                _look_up(keys, discounted, ngram_hashes, 0.0)
                + _look_up(contexts, backoff, ctx_hashes, 1.0) * prob
            )
    return -np.log2(probs)
