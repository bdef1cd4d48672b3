"""Tests for the Jaccard join, embedding deduplication and top-k search against brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladderworks.llm._divide_skip import (
    divide_skip,
    verify_candidate_pairs,
    find_spanning_edges,
)
from ladderworks.llm._shingles import build_shingle_sets
from ladderworks.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from ladderworks.llm.top_k import quantise, top_k
from ladderworks.llm.vector_dedup import PivotIndex, near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe, to_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [3.0, 4.0],
    [3.0, 4.0],
    [0.3, 0.4],
]


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


@given(
    texts=st.lists(
        st.text("aAbÉé \t\n\x0b\x1c \0", max_size=60), min_size=1, max_size=5
    ),
    width=st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    texts += ["x" * 40 + "1", "x" * 40 + "2", "X" * 40 + "2", "y" * 17, "y" * 16 + "z"]
    hashes, offsets = build_shingle_sets(pa.array(texts), width)
    hash_sets = [*map(set, np.split(hashes, offsets[1:-1]))]
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [*map(len, shingle_sets)]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@given(
    posting_lists=st.lists(
        st.tuples(
            st.sets(st.integers(0, 20), min_size=1).map(sorted), st.integers(1, 30)
        ),
        min_size=1,
    ),
    min_overlaps=st.dictionaries(st.integers(0, 20), st.integers(1, 90), min_size=1),
)
@settings(max_examples=500)
def test_divide_skip_finds_rows_meeting_overlap_threshold(posting_lists, min_overlaps):
    counts = Counter(row for rows, weight in posting_lists for row in rows * weight)
    actual = divide_skip(
        sorted(posting_lists, key=lambda entry: len(entry[0])),
        dict(sorted(min_overlaps.items())),
    )
    assert list(actual) == [
        row for row in sorted(min_overlaps) if counts[row] >= min_overlaps[row]
    ]


@given(
    texts=st.lists(st.text("abcdefgh", min_size=1).map(" ".join), min_size=1),
    percent=st.integers(1, 100),
)
@settings(max_examples=300)
def test_spanning_edges_preserve_connected_components(texts, percent):
    row_ids = np.arange(len(texts))
    edges = find_spanning_edges(
        *build_shingle_sets(pa.array(texts), 1), row_ids, row_ids >= 0, percent
    )
    expected = brute_force.group_similar_texts(dict(enumerate(texts)), percent, width=1)
    assert brute_force.find_connected_components(row_ids, edges) == {
        row_id: component for row_id, _, component in expected
    }


@given(
    texts=st.lists(st.text("abcdefgh", min_size=1).map(" ".join), min_size=1),
    percent=st.integers(1, 100),
)
@settings(max_examples=300)
def test_candidate_verification_matches_brute_force(texts, percent):
    candidate_mask = ~np.eye(len(texts), dtype=bool)
    shingle_sets = [brute_force.shingles(text, 1) for text in texts]
    expected = candidate_mask & [
        [brute_force.is_similar(left, right, percent) for right in shingle_sets]
        for left in shingle_sets
    ]
    assert np.array_equal(
        verify_candidate_pairs(
            *build_shingle_sets(pa.array(texts), 1), candidate_mask, percent
        ),
        expected,
    )


@pytest.fixture(scope="module")
def related_texts() -> dict[int, str | None]:
    """Build texts with duplicates, a large cluster straddling the threshold, an edit chain and a shared passage."""
    rng = random.Random(0)
    base = generate_text(rng, 70)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        base.upper(),
        base.replace(" ", "\n\t"),
        *[passage] * 50,
    ]
    texts += [edited(rng, base, rng.randint(1, 3)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(100)]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(100)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "percent, width, block_texts", [(80, 5, 256), (80, 5, 12), (55, 2, 40)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, related_texts, percent, width, block_texts
):
    docs_df = with_conflicting_columns(
        documents(spark, related_texts),
        "digest",
        "original",
        "shingles",
        "component_id",
    )
    expected = brute_force.group_similar_texts(related_texts, percent, width)
    assert_same_rows(
        find_near_duplicate_groups(docs_df, percent, width, block_texts), expected
    )


@pytest.mark.parametrize("percent, width, block_texts", [(80, 5, 30), (55, 2, 256)])
def test_neighbour_counts_match_brute_force(
    spark, related_texts, percent, width, block_texts
):
    docs_df = with_conflicting_columns(
        documents(spark, related_texts), "n_links", "copies", "hoods"
    )
    neighbour_counts = brute_force.count_similar_neighbours(
        related_texts, percent, width
    )
    expected = [
        (*row, neighbour_counts[row[0]])
        for row in brute_force.group_similar_texts(related_texts, percent, width)
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            docs_df, percent, width, block_texts, count_links=True
        ),
        expected,
    )


def test_neighbour_counts_ignore_duplicate_rows_and_handle_empty_input(spark):
    docs_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(1, "a b"), (1, "a b"), (2, "A  b"), (None, "a b"), (3, None)],
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df, count_links=True),
        [(1, 1, 1, 1), (2, 1, 1, 1), (3, 0, 3, 0)],
    )
    assert find_near_duplicate_groups(docs_df.limit(0), count_links=True).isEmpty()


def test_texts_connected_only_through_a_hub_form_one_component(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    texts = dict(
        enumerate(
            [
                *(f"{passage} {generate_text(rng, 9 + i % 9)}" for i in range(200)),
                passage,
            ]
        )
    )
    expected = brute_force.group_similar_texts(texts)
    assert 50 < len({component for *_, component in expected}) < 100
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts), block_texts=10), expected
    )


def test_threshold_is_inclusive_and_duplicate_ids_count_once(spark):
    eight_words, nine_words, ten_words = (
        " ".join("abcdefghij"[:count]) for count in (8, 9, 10)
    )
    rows = [
        (1, eight_words),
        (1, eight_words),
        (2, nine_words),
        (3, f"z z {ten_words}"),
    ]
    rows += [(4, None), (5, None), (None, eight_words), (6, "p"), (6, "q")]
    docs_df = create_dataframe(spark, "doc_id bigint, text string", rows)
    assert_same_rows(
        find_near_duplicate_groups(docs_df),
        [(1, 4, 1), (2, 5, 1), (3, 8, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6)],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df.select("text", "doc_id")),
        [row[::-1] for row in rows if row[0] != 2],
    )


def test_empty_input_returns_no_groups_or_neighbours(spark):
    vectors_df = create_dataframe(spark, VECTOR_SCHEMA, [])
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert near_duplicates(vectors_df).isEmpty()
    assert top_k(quantise(vectors_df), quantise(vectors_df), 3).isEmpty()


def generate_vector_cluster(
    rng: np.random.Generator, centre: np.ndarray, count: int, noise: float
) -> list[list[float]]:
    return (
        (centre + noise * rng.normal(size=(count, len(centre))))
        * rng.uniform(0.1, 9, (count, 1))
    ).tolist()


def test_neighbours_in_skewed_group_are_counted_across_blocks(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(400, 32))
    embeddings = [
        *EDGE_CASE_VECTORS,
        *centres.tolist(),
        *generate_vector_cluster(rng, centres[0], 200, 0.03),
        *[centres[1].tolist()] * 150,
    ]
    vectors = dict(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    vectors_df = create_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*vectors.items(), *[*vectors.items()][:20], (None, [3.0, 4.0])],
    )
    result_df = near_duplicates(
        with_conflicting_columns(vectors_df, "vector", "pivots", "kept"),
        index=PivotIndex(block_rows=64),
    )
    assert_same_rows(result_df, brute_force.group_similar_vectors(vectors))


def test_high_recall_near_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    pairs = (
        generate_vector_cluster(rng, centre, 2, 0.23)
        for centre in rng.normal(size=(2000, 64))
    )
    vectors = dict(enumerate(vector for pair in pairs for vector in pair))
    actual = np.array(
        sorted(
            to_tuples(
                near_duplicates(
                    create_dataframe(spark, VECTOR_SCHEMA, [*vectors.items()])
                )
            )
        )
    )[:, 1]
    expected = np.array(brute_force.group_similar_vectors(vectors))[:, 1]
    assert 1000 < expected.sum() < 3000 and (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()


def test_cosine_similarity_handles_extreme_magnitudes(spark):
    vectors_df = create_dataframe(
        spark,
        VECTOR_SCHEMA,
        [(1, [3e300, 4e300]), (2, [3e-300, 4e-300]), (3, [-3.0, -4.0])],
    )
    assert_same_rows(
        near_duplicates(vectors_df),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


@pytest.mark.parametrize(
    "spread, k, block_rows",
    [(0.02, 20, 7), (0.5, 5, 1000), (2e6, 3, 50), (0.5, 500, 64)],
)
def test_top_k_matches_brute_force(spark, spread, k, block_rows):
    rng = np.random.default_rng(2)
    embeddings = [
        *EDGE_CASE_VECTORS * 5,
        *(rng.normal(size=(150, 6)) * spread).tolist(),
        *[[spread] * 6] * 70,
    ]
    vectors = dict(zip((rng.permutation(len(embeddings)) - 40).tolist(), embeddings))
    vectors_df = create_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*vectors.items(), *[*vectors.items()][:60], (None, [1.0]), (9000, [1e30])],
    )
    quantised_df = with_conflicting_columns(
        quantise(with_conflicting_columns(vectors_df, "vector")),
        "score",
        "low",
        "query_id",
    )
    result_df = top_k(
        quantised_df.filter(F.col("vec_id") % 5 == 0),
        quantised_df,
        k,
        block_rows=block_rows,
    )
    assert_same_rows(result_df, brute_force.top_k(vectors, 5, k))


def test_top_k_excludes_self_match_unless_requested(spark):
    single_vector_df = quantise(
        create_dataframe(spark, VECTOR_SCHEMA, [(7, [-0.01, 1.0])])
    )
    assert top_k(single_vector_df, single_vector_df, 2).isEmpty()
    assert to_tuples(
        top_k(single_vector_df, single_vector_df, 2, skip_own_id=False)
    ) == [(7, 1, 7, 1 + 64 * 64)]
