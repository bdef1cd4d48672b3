"""Tests for tokenization, the BPE transducer, sequence packing and token files against reference tokenizers."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ladderworks.llm import bpe, packing
from ladderworks.llm._batches import to_list_array
from ladderworks.llm._pieces import PieceCache
from ladderworks.llm.tables import resolve_vocabulary_path
from ladderworks.llm.token_files import TokenFileLayout, TokenFiles
from ladderworks.llm.tokenizer import CachingEncoder
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, get_physical_plan, to_tuples

RANKS = "byte_bpe_multi_50k.tiktoken"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXTS = st.lists(
    st.text() | st.text(" \n\t  'stlaé1.,—漢", max_size=40), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(resolve_vocabulary_path(RANKS))


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.Codec:
    return bpe.Codec(ranks)


@pytest.fixture(scope="module")
def by_library():
    return brute_force.build_tiktoken_encoder(RANKS)


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def tokenizers(request) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str())


@given(texts=TEXTS)
@example(texts=["ends in blanks\n\n", "and  ", "next"])
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, encoder = tokenizers
    assert encoder.splits_at_spaces
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert to_list_array(*encoder.encode(pa.array(texts), 7)).to_pylist() == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["one\ntwo three"]), 7)
    assert ids.tolist() == [*tokenizer.encode("one\ntwo three").ids, 7]


def test_cache_eviction_does_not_change_results():
    def encode_as_lengths(pieces: pa.Array) -> pa.ListArray:
        return to_list_array(pc.utf8_length(pieces), np.arange(len(pieces) + 1))

    cache = PieceCache(max_bytes=40)
    texts = pa.array(["a bb ccc bb", "", "dddd"])
    for _ in range(3):
        assert to_list_array(*cache.encode(texts, encode_as_lengths)).to_pylist() == [
            [1, 3, 4, 3],
            [],
            [4],
        ]


@given(texts=TEXTS)
@example(texts=["ends in blanks\n\n", "and  ", "next"])
@settings(deadline=None, max_examples=500)
def test_transducer_matches_tiktoken_and_round_trips(codec, by_library, texts):
    ids = codec.encode(pa.array(texts))
    assert to_list_array(*ids).to_pylist() == [
        by_library.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(*ids).to_pylist() == texts


@pytest.mark.parametrize(
    "word", [b"a" * 5000, b"-" * 5000, b"thenandthere" * 400, "漢字".encode() * 800]
)
def test_lookahead_stays_bounded_under_transition_cache_eviction(
    ranks, by_library, word
):
    transducer = bpe.Transducer(ranks, max_moves=7)
    state = b""
    streamed_ids = []
    ids = []
    max_token_length = max(map(len, ranks))
    for byte in word:
        state = transducer.feed(state, bytes([byte]), streamed_ids)
        assert len(state) <= 3 * max_token_length
    transducer.encode(word, ids)
    assert (
        ids == by_library.encode_ordinary(word.decode())
        and streamed_ids == ids[: len(streamed_ids)]
    )


@given(
    chunks=st.lists(
        st.binary(max_size=5)
        | st.sampled_from([b"\xf0\x9f", b"\x8e", b"\x89", b"\xe2\x82", b"\xac"])
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = bpe.Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_tokenization_of_recent_unicode_characters_matches_tiktoken(codec, by_library):
    code_points = [
        *range(0x500, 0x600),
        *range(0xA700, 0xA800),
        *range(0x10000, 0x40000, 23),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}'ll" for code_point in code_points
    ]
    assert to_list_array(*codec.encode(pa.array(texts))).to_pylist() == [
        *map(by_library.encode_ordinary, texts)
    ]


def test_multibyte_character_is_buffered_until_complete(codec, ranks):
    ids = np.array([ranks[bytes([byte])] for byte in "€!".encode()])
    assert list(codec.stream(ids, ids_per_feed=1)) == ["", "", "€", "!", ""]


def test_encode_and_decode_preserve_rows_and_columns(spark, by_library):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "decoded", "other"
    )
    path = resolve_vocabulary_path(RANKS)
    expected = [
        (by_library.encode_ordinary(text or ""), text or "", "in the way")
        for text in EDGE_CASE_TEXTS
    ]
    for round_trip_df in (
        bpe.decode(bpe.encode(docs_df, path), path),
        bpe.round_trip(docs_df, path),
    ):
        assert to_tuples(round_trip_df.select("ids", "decoded", "other")) == expected
        assert "Exchange" not in get_physical_plan(round_trip_df)
    assert bpe.round_trip(docs_df.limit(0), path).isEmpty()


def test_unknown_ids_decode_to_replacement_character(spark):
    tokens_df = create_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([0, None, -1, 10**6],)]
    )
    assert [
        row.decoded
        for row in bpe.decode(tokens_df, resolve_vocabulary_path(RANKS)).collect()
    ] == ["", "", "!" + "�" * 3]


@given(sizes=st.lists(st.integers(1, 30), max_size=10), capacity=st.integers(0, 60))
def test_subset_sum_solution_is_optimal(sizes, capacity):
    selected = packing.solve_subset_sum(sorted(set(sizes)), Counter(sizes), capacity)
    subset_sums = (
        sum(subset)
        for count in range(len(sizes) + 1)
        for subset in combinations(sizes, count)
    )
    assert selected <= Counter(sizes) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_beats_first_fit_decreasing():
    sizes = [5, 4, 3, 3, 3, 2]
    assert [
        sorted(sizes[i] for i in window) for window in packing.pack_windows(sizes, 10)
    ] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_pieces_are_split_to_fill_windows_unless_slack_is_allowed():
    assert (
        max(
            placement[3]
            for placement in packing.place_pieces([6] * 10, 10, max_slack=0)
        )
        == 5
    )
    assert [
        placement[1:] for placement in packing.place_pieces([6] * 3, 10, max_slack=10)
    ] == [(0, 6, n, 0) for n in range(3)]


def test_every_token_is_packed_once_with_low_padding(spark):
    rng, window = random.Random(0), 256
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 150)) for _ in range(600)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "shard", "start", "length"
    )
    pieces_df = packing.pack(
        docs_df,
        resolve_vocabulary_path(WORDS),
        end_id=2,
        window=window,
        pieces_per_shard=300,
    )
    rows = pieces_df.collect()
    expected = brute_force.reference_token_ids(WORDS, texts, 2)
    tokens_by_document = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            len(tokens_by_document[row.doc_id]),
            len(expected[row.doc_id]),
        )
        tokens_by_document[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset == len(tokens_by_sequence[row.sequence_id])
            and row.offset + row.length <= window
        )
        tokens_by_sequence[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert tokens_by_document == dict(enumerate(expected))
    assert sum(map(len, expected)) > 0.99 * window * len(tokens_by_sequence)
    for row in packing.assemble_sequences(pieces_df, pad_id=9, window=window).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else window - row.n_tokens
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == tokens_by_sequence[row.sequence_id] + [9] * padding
        )


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_dataframe(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    pieces_df = packing.pack(docs_df, resolve_vocabulary_path(WORDS), end_id=2)
    assert Counter(to_tuples(pieces_df.select("doc_id", "length"))) == {
        (1, 3): 2,
        (None, 1): 1,
    }
    assert packing.pack(
        docs_df.limit(0), resolve_vocabulary_path(WORDS), end_id=2
    ).isEmpty()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_store_one_ordered_stream(spark, tmp_path, encoding, stored_as):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 200)) for _ in range(900)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "shard", "ids", "start"
    ).repartition(5)
    layout = TokenFileLayout(
        encoding, row_group_bytes=20_000, page_bytes=4_000, page_rows=16
    )
    files = TokenFiles(spark, str(tmp_path)).write(
        docs_df, resolve_vocabulary_path(BYTES), 0, layout, shards=3
    )
    ids = brute_force.reference_token_ids(BYTES, texts, 0)
    starts = accumulate(map(len, ids), initial=0)
    assert sorted(to_tuples(files.read())) == list(
        zip(range(len(ids)), starts, map(len, ids), ids)
    )

    paths = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert [
        doc_tokens
        for path in paths
        for doc_tokens in pq.read_table(path)["ids"].to_pylist()
    ] == ids
    footer = pq.read_metadata(paths[-1])
    column = footer.row_group(0).column(footer.num_columns - 1)
    assert footer.num_row_groups > 1 and stored_as in column.encodings
    assert column.has_offset_index and footer.row_group(0).column(0).has_column_index

    stream = [token for doc_tokens in ids for token in doc_tokens]
    for start, stop in [
        (0, 1),
        (5, 5),
        (100, 200_000),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        parts = sorted(to_tuples(files.read_range(start, stop).select("start", "ids")))
        assert [token for _, part in parts for token in part] == stream[start:stop]
    plan = get_physical_plan(files.read().filter("doc_id = 77").drop("ids"))
    assert "EqualTo(doc_id,77)" in plan and "ids#" not in plan


def test_token_files_handle_duplicates_nulls_and_empty_input(spark, tmp_path):
    docs_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(1, "b c"), (1, "a"), (1, "a"), (None, None)],
    )
    files = TokenFiles(spark, f"{tmp_path}/odd").write(
        docs_df, resolve_vocabulary_path(BYTES), 0
    )
    assert to_tuples(files.read().orderBy("start").drop("ids")) == [
        (None, 0, 1),
        (1, 1, 2),
        (1, 3, 2),
        (1, 5, 3),
    ]
    assert (
        TokenFiles(spark, f"{tmp_path}/none")
        .write(docs_df.limit(0), resolve_vocabulary_path(BYTES), 0)
        .read()
        .isEmpty()
    )
