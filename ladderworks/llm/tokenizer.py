"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ladderworks.llm._batches import (
    to_binary_array,
    to_list_array,
    from_list_array,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)
from ladderworks.llm._pieces import PieceCache

_SEGMENTS_PER_BATCH = 500
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = (
    "It's one of the  words,\n\nin a line. \n 12 345\t(and) ...\nÉté à Paris\r\n  end "
)


class CachingEncoder:
    """Encodes full texts with a word-level cache, so that each distinct word is tokenized only once.

    A probe text detects tokenizers whose tokens span whitespace. These bypass the cache and encode texts directly.
    """

    def __init__(self, tokenizer_json: str):
        # Each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Word boundaries are marked by either a suffix on a word's last token or a leading space on its first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        boundary_ids = [
            token_id for token, token_id in vocabulary.items() if self._is_marked(token)
        ]
        self._marks_word = np.isin(
            np.arange(max(vocabulary.values()) + 1), boundary_ids
        )
        self._cache = PieceCache()
        probe_ids, _ = self._cache.encode(pa.array([_PROBE_TEXT]), self._encode_pieces)
        self.splits_at_spaces = (
            probe_ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _is_marked(self, token: str) -> bool:
        return (
            token.endswith(self._suffix)
            if self._suffix
            else token.startswith(_BYTE_LEVEL_SPACE)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        word_batches, other_batches = (
            batched(pieces.filter(mask).to_pylist(), _SEGMENTS_PER_BATCH)
            for mask in (is_word, ~is_word)
        )
        encoded = pa.concat_arrays(
            [
                *map(self._encode_words, word_batches),
                *map(self._encode_each, other_batches),
            ]
        )
        return encoded.take(
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words without offset tracking, which is twice as fast, and split the ids at word boundary tokens."""
        (encoded,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        return to_list_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
        )

    def _encode_each(self, strings: Sequence[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(strings)
        )
        return to_list_array(
            np.array(encoded.ids, np.int32), lengths_to_offsets(lengths)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, as a ragged array of ``(ids, offsets)``."""
        if self.splits_at_spaces:
            ids, offsets = self._cache.encode(texts, self._encode_pieces)
        else:
            ids, offsets = from_list_array(self._encode_each(texts.to_pylist()))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def make_encoder_provider(
    spark: SparkSession, vocabulary_path: str
) -> Callable[[], CachingEncoder]:
    """Return a function that gives tasks their worker's cached encoder. Special tokens are encoded as plain text."""
    return cache_per_worker(
        spark, CachingEncoder, Path(vocabulary_path).read_text(encoding="utf-8")
    )


def encode_token_bytes(
    spark: SparkSession, text: Column | str, vocabulary_path: str, end_id: int
) -> Column:
    """Encode each full text as little-endian 32-bit token ids followed by ``end_id``. Null is treated as empty.

    The binary format lets Spark slice and shuffle the ids without processing them individually.
    """
    get_encoder = make_encoder_provider(spark, vocabulary_path)
    return map_texts(
        spark,
        text,
        lambda texts: to_binary_array(*get_encoder().encode(texts, end_id)),
        "binary",
    )
