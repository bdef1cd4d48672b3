"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ladderworks.llm.bpe import SPLIT_PATTERN, read_ranks
from ladderworks.llm.tables import resolve_vocabulary_path


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def build_tiktoken_encoder(vocabulary: str) -> tiktoken.Encoding:
    ranks = read_ranks(resolve_vocabulary_path(vocabulary))
    return tiktoken.Encoding(
        vocabulary, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def group_similar_texts(
    texts: dict[int, str | None], threshold_pct: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    components = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(doc_shingles), components[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def count_similar_neighbours(
    texts: dict[int, str | None], threshold_pct: int = 80, width: int = 5
) -> Counter:
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, width))
    }
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(*map(shingle_sets.get, pair), threshold_pct)
    )
    return Counter(doc_id for pair in edges for doc_id in pair)


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    return 100 * len(left & right) >= threshold_pct * len(left | right)


def _is_finite(vector: list | None) -> bool:
    return vector is not None and None not in vector and bool(np.isfinite(vector).all())


def group_similar_vectors(
    vectors: dict[int, list | None], threshold: float = 0.95
) -> list[tuple]:
    vectors_by_dim = defaultdict(dict)
    for vec_id, vector in vectors.items():
        if _is_finite(vector) and any(vector):
            vectors_by_dim[len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    edges = []
    for unit_vectors in vectors_by_dim.values():
        ids = np.array(list(unit_vectors))
        matrix = np.array(list(unit_vectors.values()))
        edges += ids[np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(vectors, edges)
    return [
        (vec_id, degrees[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id in vectors
    ]


def top_k(vectors: dict[int, list | None], query_stride: int, k: int) -> list[tuple]:
    quantized = {
        vec_id: [int(64 * x // 1) for x in vector]
        for vec_id, vector in vectors.items()
        if _is_finite(vector)
    }
    neighbours = []
    for query_id in (vec_id for vec_id in quantized if vec_id % query_stride == 0):
        scores = [
            (
                -sum(
                    a * b for a, b in zip(quantized[query_id], quantized[candidate_id])
                ),
                candidate_id,
            )
            for candidate_id in quantized
            if candidate_id != query_id
        ]
        neighbours += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return neighbours


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(float(x) <= 255 for x in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def personal_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])
