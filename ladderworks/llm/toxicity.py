"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on a few words, which would barely affect similarity over the full vocabulary. Vectors therefore
contain only discriminative terms, as is usual for nearest-neighbour classifiers (Yang and Pedersen 1997).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.llm._batches import (
    to_list_array,
    iter_chunks,
    from_list_array,
    map_texts,
    lengths_to_offsets,
    compute_partial_sums,
    cache_per_worker,
    offsets_to_row_indices,
    normalise_text,
)
from ladderworks.llm._block_max import BlockMaxIndex
from ladderworks.llm._joins import sample_by_id
from ladderworks.llm._shingles import build_shingle_sets
from ladderworks.llm._terms import count_terms
from ladderworks.operators.skew import with_group_totals
from ladderworks.session import materialize

THRESHOLD = 0.3
_MINHASH_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_PERCENT = 80
_MIN_ODDS_RATIO = 4.0
# Repeated terms carry more signal, but counts are capped so that no single text can make a term discriminative.
_MAX_TERM_COUNT_PER_TEXT = 4
# Upper bound on the expected number of terms that pass the test by chance.
_EXPECTED_FALSE_POSITIVE_TERMS = 0.5
# Votes are weighted by cosine similarity to this power. Each text also gets a non-toxic prior vote at similarity 0.5.
_VOTE_POWER = 4
_NON_TOXIC_PRIOR_WEIGHT = 0.5**_VOTE_POWER
_VOTE_SCHEMA = (
    "vote double, evidence array<struct<doc_id: bigint, cosine: double, toxic: double>>"
)


class ExampleIndex:
    """Nearest-neighbour index of distinct example vectors, each with its examples' smallest id and label counts."""

    def __init__(
        self,
        examples: pa.Table,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        neighbours: int,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._neighbours = neighbours
        self._ids, self._toxic, self._total = (
            examples[name].to_numpy() for name in ("doc_id", "toxic", "total")
        )
        self._terms, self._offsets = from_list_array(examples["terms"])
        self._weights = self._unit_weights(
            self._terms, from_list_array(examples["counts"])[0], self._offsets
        )
        self._index = BlockMaxIndex(self._terms, self._weights, self._offsets)

    def _unit_weights(
        self, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        weights = (1 + np.log(counts)) * self._idf[terms]
        rows = offsets_to_row_indices(offsets)
        return weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    @staticmethod
    def _vote(cosines: np.ndarray, toxic_rates: np.ndarray) -> float:
        weights = cosines**_VOTE_POWER
        return weights @ toxic_rates / (weights.sum() + _NON_TOXIC_PRIOR_WEIGHT)

    def vote_on(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's weighted fraction of toxic votes and its neighbours, nearest first."""
        _, terms, counts, offsets = count_terms(texts, self._vocabulary)
        weights = self._unit_weights(terms, counts, offsets)
        toxic_rates = self._toxic / self._total
        no_neighbours = np.empty(0, np.int64), np.empty(0)
        results = [
            (
                self._index.nearest(
                    terms[start:stop], weights[start:stop], self._neighbours
                )
                if stop > start
                else no_neighbours
            )
            for start, stop in pairwise(offsets.tolist())
        ]
        votes = pa.array(
            [self._vote(cosines, toxic_rates[rows]) for rows, cosines in results],
            pa.float64(),
        )
        rows, cosines = map(np.concatenate, zip(*results))
        neighbours = pa.StructArray.from_arrays(
            [self._ids[rows], cosines, toxic_rates[rows]], ["doc_id", "cosine", "toxic"]
        )
        evidence = to_list_array(
            neighbours, lengths_to_offsets([len(rows) for rows, _ in results])
        )
        return pa.StructArray.from_arrays([votes, evidence], ["vote", "evidence"])

    def vote_without(self, row: int, label: int) -> float:
        """Return the leave-one-out vote for an example with the vector at ``row`` and the given label."""
        row_slice = slice(*self._offsets[row : row + 2])
        rows, cosines = self._index.nearest(
            self._terms[row_slice], self._weights[row_slice], self._neighbours + 1
        )
        toxic = self._toxic[rows] - label * (rows == row)
        total = self._total[rows] - (rows == row)
        remaining = np.flatnonzero(total)[: self._neighbours]
        return self._vote(cosines[remaining], toxic[remaining] / total[remaining])


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and the logistic calibration curve that converts their votes to probabilities."""

    examples: pa.Table
    vocabulary: np.ndarray
    idf: np.ndarray
    neighbours: int
    curve: tuple[float, float] | None = None

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, ``predicted`` and ``evidence`` columns, computed only from each row's full ``text``.

        ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least ``threshold``.
        ``evidence`` lists the nearest examples with their ``doc_id``, ``cosine`` and ``toxic`` fraction; ties are
        broken by the examples' terms. No shuffle is needed, so ``docs`` may be a streaming DataFrame.

        Texts with no discriminative terms, including null or empty ones, get no evidence and the lowest score. A model
        with no discriminative terms scores every text 0. All rows are preserved, including duplicates, as are all
        columns other than the three output columns. Empty input returns an empty result.
        """
        get_index = cache_per_worker(
            docs.sparkSession,
            ExampleIndex,
            self.examples,
            self.vocabulary,
            self.idf,
            self.neighbours,
        )
        votes = map_texts(
            docs.sparkSession,
            "text",
            lambda texts: get_index().vote_on(texts),
            _VOTE_SCHEMA,
        )
        score = F.col("score.vote")
        if self.curve:
            intercept, slope = self.curve
            score = 1 / (1 + F.exp(-intercept - slope * score))
        return docs.withColumn("score", votes).withColumns(
            {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
                "evidence": F.col("score.evidence"),
            }
        )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates usually share."""
    hashes, offsets = build_shingle_sets(texts, _MINHASH_SHINGLE_WORDS)
    return pa.array(
        np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
    )


def _shingle_lists(texts: pa.Array) -> pa.Array:
    hashes, offsets = build_shingle_sets(texts, _MINHASH_SHINGLE_WORDS)
    return to_list_array(hashes.view(np.int64), offsets)


def _drop_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Deduplicate ``doc_id, toxic, family, shingles`` and return ``doc_id, toxic`` for the retained rows.

    Every dropped row is a near-duplicate of a retained one. In each ``family`` (MinHash bucket), the row with the
    smallest id is kept as the representative and the rest are compared with it. Dissimilar rows are rebucketed by their
    smallest shingle absent from the representative and compared again, which separates texts that only share a passage.
    """
    diff_size, size, first_size = (
        F.size(name).cast("bigint") for name in ("own", "shingles", "first.shingles")
    )
    is_dissimilar = 100 * (size - diff_size) < _NEAR_DUPLICATE_PERCENT * (
        first_size + diff_size
    )
    retained = candidates.select("doc_id", "toxic").limit(0)
    while not candidates.isEmpty():
        with_representative = with_group_totals(
            candidates,
            ["family", "toxic"],
            ["doc_id"],
            first=F.min(F.struct("doc_id", "shingles")),
        )
        compared = with_representative.withColumn(
            "own", F.array_except("shingles", "first.shingles")
        ).select(
            "doc_id",
            "toxic",
            F.xxhash64("family", F.get("own", 0)).alias("family"),
            F.when(is_dissimilar, F.col("shingles")).alias("shingles"),
            (F.col("doc_id") == F.col("first.doc_id")).alias("stays"),
        )
        compared = materialize(compared)
        retained = retained.union(compared.filter("stays").select("doc_id", "toxic"))
        candidates = compared.filter("shingles IS NOT NULL").drop("stays")
        candidates = candidates.coalesce(
            candidates.sparkSession.sparkContext.defaultParallelism
        )
    return retained


def _select_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, toxic`` for the sampled and deduplicated training examples.

    Near-duplicates are not independent evidence, so only one is kept. Texts are compared only within a MinHash bucket.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled = sample_by_id(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        max_examples,
    )
    labelled = texts.join(F.broadcast(sampled), "doc_id")
    bucket = map_texts(texts.sparkSession, "text", _min_shingle_hash, "bigint").alias(
        "family"
    )
    bucketed = materialize(labelled.select("doc_id", "toxic", bucket))
    bucket_sizes = bucketed.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    singletons = materialize(bucket_sizes.filter("n = 1").select("doc_id", "toxic"))
    colliding = (
        bucketed.select("doc_id", "toxic")
        .join(F.broadcast(singletons), "doc_id", "left_anti")
        .distinct()
    )
    shingles = map_texts(
        texts.sparkSession, "text", _shingle_lists, "array<bigint>"
    ).alias("shingles")
    candidates = materialize(
        texts.join(F.broadcast(colliding), "doc_id").select("doc_id", "toxic", shingles)
    )
    candidates = candidates.withColumn(
        "family", F.coalesce(F.get("shingles", 0), F.lit(0))
    )
    deduplicated = materialize(
        singletons.union(_drop_near_duplicates(candidates)).distinct()
    )
    return texts.join(F.broadcast(deduplicated), "doc_id")


def _term_counts(
    texts: DataFrame, max_per_text: int, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Compute partial counts ``n`` by ``term, toxic`` from ``text, toxic``, capped at ``max_per_text`` per text."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches):
            doc_terms = count_terms(chunk["text"], vocabulary)
            keys = (
                2 * doc_terms.terms
                + chunk["toxic"].to_numpy()[offsets_to_row_indices(doc_terms.offsets)]
            )
            counts = np.bincount(
                keys, np.minimum(doc_terms.counts, max_per_text)
            ).astype(np.int64)
            nonzero = np.flatnonzero(counts)
            yield pa.table(
                {
                    "term": doc_terms.vocabulary[nonzero // 2],
                    "toxic": nonzero % 2,
                    "n": counts[nonzero],
                }
            )

    schema = "term bigint, toxic bigint, n bigint"
    return texts.select("text", "toxic").mapInArrow(
        lambda batches: compute_partial_sums(count_chunks(batches), ["term", "toxic"]),
        schema,
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted terms that have a large absolute log odds ratio and pass a likelihood-ratio test."""
    terms = _term_counts(examples, _MAX_TERM_COUNT_PER_TEXT).groupBy("term")
    terms = materialize(
        terms.agg(
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("total")
        )
    )
    toxic, total = F.col("toxic"), F.col("total")
    is_tested = total > _MAX_TERM_COUNT_PER_TEXT
    n_toxic, n_total, n_tested = terms.agg(
        F.sum(toxic), F.sum(total), F.count_if(is_tested)
    ).first()
    if not n_tested or not 0 < n_toxic < n_total:
        return np.empty(0, np.int64)
    base_rate = n_toxic / n_total
    outcomes = (toxic, total * base_rate), (total - toxic, total * (1 - base_rate))
    log_likelihood_ratio = sum(
        F.coalesce(observed * F.log(observed / expected), F.lit(0.0))
        for observed, expected in outcomes
    )
    log_odds_ratio = F.log(
        (toxic + base_rate) / (total - toxic + 1 - base_rate)
    ) - np.log(base_rate / (1 - base_rate))
    # Correct for multiple testing: the more terms are tested, the higher the largest statistic expected by chance.
    is_discriminative = (
        is_tested
        & (log_likelihood_ratio > np.log(n_tested / _EXPECTED_FALSE_POSITIVE_TERMS))
        & (F.abs(log_odds_ratio) >= np.log(_MIN_ODDS_RATIO))
    )
    return np.sort(
        terms.filter(is_discriminative)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all texts."""
    counts = _term_counts(texts.withColumn("toxic", F.lit(0)), 1, vocabulary)
    counts = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(vocabulary))
    frequencies[np.searchsorted(vocabulary, counts["term"].to_numpy())] = counts[
        "n"
    ].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + frequencies))


def _distinct_vectors(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect the distinct example vectors, sorted so that similar ones share an index block and tighten its bounds."""

    def vectorise(texts: pa.Array) -> pa.Array:
        _, terms, counts, offsets = count_terms(texts, vocabulary)
        list_arrays = [
            to_list_array(values.astype(np.int32), offsets)
            for values in (terms, counts)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])

    vector = map_texts(
        examples.sparkSession, "text", vectorise, "terms array<int>, counts array<int>"
    )
    by_vector = examples.select("doc_id", "toxic", vector.alias("vector")).groupBy(
        "vector.terms", "vector.counts"
    )
    aggregates = (
        F.min("doc_id").alias("doc_id"),
        F.sum("toxic").alias("toxic"),
        F.count("*").alias("total"),
    )
    return by_vector.agg(*aggregates).orderBy("terms", "counts").toArrow()


def fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a count-weighted logistic regression on votes, with Platt's target smoothing."""
    n_toxic = counts @ labels
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (counts.sum() - n_toxic + 2)
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - probabilities))
        )
        coefficients += step / max(1.0, np.abs(step).max() / 4)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _calibrate(model: ToxicityModel, docs: DataFrame) -> ToxicityModel:
    """Fit the calibration curve to the examples' leave-one-out votes."""
    spark = docs.sparkSession
    get_index = cache_per_worker(
        spark,
        ExampleIndex,
        model.examples,
        model.vocabulary,
        model.idf,
        model.neighbours,
    )

    @F.arrow_udf("double")
    def vote(rows: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(
            map(get_index().vote_without, rows.to_pylist(), labels.to_pylist()),
            pa.float64(),
        )

    toxic = model.examples["toxic"].to_numpy()
    total = model.examples["total"].to_numpy()
    counts = np.column_stack([total - toxic, toxic])
    rows, labels = np.nonzero(counts)
    samples = spark.createDataFrame(
        pa.table({"row": rows, "label": labels, "n": counts[rows, labels]})
    )
    samples = samples.repartition(spark.sparkContext.defaultParallelism)
    votes = samples.withColumn("vote", F.round(vote("row", "label"), 3))
    vote_counts = (
        votes.groupBy("vote", "label")
        .agg(F.sum("n"))
        .orderBy("vote", "label")
        .toArrow()
    )
    return replace(
        model,
        curve=fit_platt_scaling(*(column.to_numpy() for column in vote_counts.columns)),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 100_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` (``doc_id, text``) labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Uses at most ``max_examples`` labels, sampled by id hash, and at most ``max_terms`` terms. Together these limits
    bound the data that is collected and broadcast. Inverse document frequencies are computed over all documents.

    An example is dropped as a near-duplicate only if a retained example has the same label and a Jaccard similarity of
    at least 0.8 with it, over five-word shingles. Texts that only share a passage are all retained.

    Labels that are null, have no id or match no document are ignored, and a document with both labels counts as toxic.
    Other columns are ignored. Unless both classes are present, no term is discriminative and every text scores 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), normalise_text("text").alias("text")
    )
    examples = _select_examples(texts, labels, max_examples)
    vocabulary = _select_discriminative_terms(examples, max_terms)
    idf = _compute_idf(texts, vocabulary)
    model = ToxicityModel(
        _distinct_vectors(examples, vocabulary), vocabulary, idf, neighbours
    )
    return _calibrate(model, docs) if len(vocabulary) else model
