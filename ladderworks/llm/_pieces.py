"""Split texts into word-sized pieces so that expensive work runs once per distinct piece."""

from collections.abc import Callable
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ladderworks.llm._batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
)

# The UTF-8 lead bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), [*ascii_letters.encode()])
_CACHE_BYTES = 64 * 2**20


class Pieces(NamedTuple):
    """Dictionary-encoded texts: the distinct pieces and a ragged array of piece indices with one row per text."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def split_pieces(texts: pa.Array) -> Pieces:
    """Split before each space or line feed that ends a whitespace run, and between ASCII letters and punctuation.

    The split is lossless. Neither words nor matches of the standard tokenizer split patterns cross a boundary.
    """
    data, offsets = from_binary_array(texts)
    space_positions = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~_MAY_START_SPACE[data[space_positions + 1]]]] = True
    # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
    is_boundary[offsets - 1] = False
    before_punctuation = np.flatnonzero((data[1:] >= ord("!")) & (data[1:] <= ord("/")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    pieces = to_binary_array(data, bounds).dictionary_encode()
    return Pieces(
        pieces.dictionary.view(pa.string()),
        pieces.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )


def letter_codes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert each piece to a 0-terminated ragged row of lowercase code points; all but letters and marks become 0."""
    terminated = pc.binary_join_element_wise(pc.utf8_lower(pieces), " ", "")
    codes = np.frombuffer(
        from_binary_array(terminated)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    code_counts = np.bincount(codes)
    letters = [
        code
        for code in np.flatnonzero(code_counts).tolist()
        if regex.match(r"[\p{L}\p{M}]", chr(code))
    ]
    lookup = np.zeros(len(code_counts), np.uint32)
    lookup[letters] = letters
    return lookup[codes], lengths_to_offsets(pc.utf8_length(terminated).to_numpy())


def concat_by_text(
    pieces: Pieces, lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Given one list per distinct piece, concatenate the lists into a ragged array with one row per text."""
    gathered = lists.take(pieces.numbers)
    return gathered.values.to_numpy(), gathered.offsets.to_numpy()[pieces.offsets]


class PieceCache:
    """Size-limited cache of token ids by piece.

    When full, it evicts the newer half, since common pieces tend to be inserted first.
    """

    def __init__(self, max_bytes: int = _CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.string())
        self._ids = to_list_array(np.empty(0, np.int32), np.zeros(1, np.int32))

    def encode(
        self, texts: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array, calling ``encode_fn`` on uncached pieces."""
        while (
            len(self._known) and self._known.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._known, self._ids = (
                cached[: len(cached) // 2] for cached in (self._known, self._ids)
            )
        pieces = split_pieces(texts)
        indices = pc.index_in(self._known, value_set=pieces.distinct)
        slots = np.full(len(pieces.distinct), -1)
        slots[indices.drop_null().to_numpy()] = np.flatnonzero(
            indices.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._known) + np.arange(len(misses))
            new_pieces = pieces.distinct.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode_fn(new_pieces)])
            self._known = pa.concat_arrays([self._known, new_pieces])
        return concat_by_text(pieces, self._ids.take(slots))
