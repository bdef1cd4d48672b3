"""Tests for the language and toxicity classifiers, using reference computations and held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderworks.llm._batches import lengths_to_offsets
from ladderworks.llm._block_max import BlockMaxIndex
from ladderworks.llm._kneser_ney import estimate, extract_ngrams, compute_surprisal
from ladderworks.llm._terms import count_terms
from ladderworks.llm.language import fit_languages
from ladderworks.llm.toxicity import fit_toxicity, fit_platt_scaling
from ladderworks.sources.tables import read_table_stream, write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, get_physical_plan, to_tuples

# Made-up words that mark a synthetic text as toxic.
INSULTS = ["zorbly", "quexx", "vloop", "gruxfy"]


def fit_ngram_model(words: list[str], order: int) -> list:
    ngrams = extract_ngrams(pa.array(words), order)
    return estimate(ngrams.distinct, np.bincount(ngrams.numbers))


def char_probability(model: list, character: str, reversed_context: str) -> float:
    return (
        2
        ** -compute_surprisal(
            [model], np.array([[*map(ord, character + reversed_context)]], np.uint32)
        )[0, 0]
    )


@pytest.mark.parametrize("context", ["ba", "a\0", "\0\0", "zz"])
def test_kneser_ney_probabilities_sum_to_one(context):
    model = fit_ngram_model(["abra", "cadabra", "abc", "abc", "dad"], order=3)
    seen_mass = sum(
        char_probability(model, character, context) for character in "abcdr\0"
    )
    assert seen_mass + (2**17 - 6) * char_probability(
        model, "q", context
    ) == pytest.approx(1)


def test_lower_order_ngrams_use_continuation_counts():
    model = fit_ngram_model(["qu"] * 50 + ["ae", "be", "ce"], order=2)
    assert char_probability(model, "e", "z") > 2 * char_probability(model, "u", "z")


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(80)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("no language", None),
        ("123", "digits"),
        rows[0],
        rows[0],
    ]
    return fit_languages(
        with_conflicting_columns(
            create_dataframe(spark, "text string, lang string", rows),
            "calibrates",
            "gram",
            "n",
        )
    )


def test_identifies_held_out_texts_regardless_of_case_and_punctuation(
    spark, identifier
):
    rng = random.Random(1)
    languages = [language for language in SYLLABLES for _ in range(40)]
    texts = [generate_text(rng, rng.randint(4, 60), language) for language in languages]
    for variant_texts in (texts, [text.upper().replace(" ", "!!! ") for text in texts]):
        rows = identifier.identify(documents(spark, variant_texts)).collect()
        assert [row.lang_pred for row in rows] == languages
        assert all(0.9 < row.score <= 1 and not row.rejected for row in rows)


def test_short_text_containing_random_key_is_not_rejected(spark, identifier):
    # The key is synthetic test data.
    (row,) = identifier.identify(
        documents(spark, ["kami tano ro 0fdxq9wzj7bxq3vvf8qjx1wqz5"])
    ).collect()
    assert (row.lang_pred, row.rejected) == ("aa", False)


def test_unknown_languages_are_rejected(spark, identifier):
    unknown_language_texts = [
        "Καλημέρα σας, τι κάνετε σήμερα;",
        "今日はいい天気ですね",
        "xqzj wvxq jjqx zzyq",
    ]
    rows = identifier.identify(documents(spark, unknown_language_texts)).collect()
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows)


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions_df = identifier.identify(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), "score", "rejected", "bits"
        )
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    for row, text in zip(predictions_df.collect(), EDGE_CASE_TEXTS, strict=True):
        assert 0 <= row.score <= 1 and row.bits == "in the way"
        assert ((row.lang_pred, row.score, row.rejected) == ("und", 0, True)) == (
            not any(map(str.isalpha, text or ""))
        )
    assert identifier.identify(documents(spark, [])).isEmpty()


def test_language_ties_break_by_name_and_untrained_model_accepts_text(spark):
    tied_df = create_dataframe(
        spark, "text string, lang string", [("same words", "zz"), ("same words", "yy")]
    )
    docs_df = documents(spark, ["same", None])
    assert to_tuples(
        fit_languages(tied_df).identify(docs_df).select("lang_pred", "score")
    ) == [("yy", 0.5), ("und", 0.0)]
    untrained_predictions_df = fit_languages(tied_df.limit(0)).identify(docs_df)
    assert to_tuples(untrained_predictions_df.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]


@pytest.mark.parametrize("max_ngrams", [10, 60, 200_000])
def test_pruned_model_preserves_full_model_estimates(spark, max_ngrams):
    rng = random.Random(4)
    texts = [generate_text(rng, 10, "bb") for _ in range(40)]
    train_df = create_dataframe(
        spark, "text string, lang string", [(text, "bb") for text in texts]
    )
    pruned_model = fit_languages(train_df, max_ngrams=max_ngrams).models["bb"]
    for (keys, estimates, *_), (full_keys, full_estimates, *_) in zip(
        pruned_model, fit_ngram_model(" ".join(texts).split(), 4), strict=True
    ):
        assert len(keys) == min(max_ngrams, len(full_keys))
        assert estimates == pytest.approx(full_estimates[np.isin(full_keys, keys)])
    alphabet = set("".join(SYLLABLES["bb"]) + "\0")
    for context in ("hcs", "e\0\0", "\0\0\0", "zzz"):
        seen_mass = sum(
            char_probability(pruned_model, character, context) for character in alphabet
        )
        assert seen_mass + (2**17 - len(alphabet)) * char_probability(
            pruned_model, "q", context
        ) == pytest.approx(1)


@given(seed=st.integers(0, 10**6), k=st.integers(1, 12), block_rows=st.integers(1, 9))
@settings(deadline=None)
def test_block_max_search_matches_brute_force(seed, k, block_rows):
    rng = np.random.default_rng(seed)
    # Small integer weights produce many exact ties.
    query, *rows = rng.integers(1, 4, (120, 10)) * (rng.random((120, 10)) < 0.25) * 1.0
    rows = np.array(rows)
    index = BlockMaxIndex(
        np.nonzero(rows)[1],
        rows[rows > 0],
        lengths_to_offsets((rows > 0).sum(axis=1)),
        block_rows,
    )
    scores = rows @ query
    expected_ids = [
        row_id
        for row_id in np.argsort(-scores, kind="stable")[:k]
        if scores[row_id] > 0
    ]
    actual_ids, actual_scores = index.nearest(
        np.flatnonzero(query), query[query > 0], k
    )
    assert (
        actual_ids.tolist() == expected_ids
        and actual_scores.tolist() == scores[expected_ids].tolist()
    )


def test_terms_ignore_case_and_punctuation():
    terms = count_terms(pa.array(["Éclair, éclair!\nÉCLAIR", "", "12 ...", "éclair"]))
    vocab_size = len(terms.vocabulary)
    assert terms.counts.tolist() == [3] * vocab_size + [1] * vocab_size
    assert terms.offsets.tolist() == [
        0,
        vocab_size,
        vocab_size,
        vocab_size,
        2 * vocab_size,
    ]


def test_platt_scaling_recovers_logistic_coefficients():
    votes = np.repeat(np.linspace(0, 1, 11), 2)
    labels = np.tile([0, 1], 11)
    probs = 1 / (1 + np.exp(3 - 7 * votes))
    assert fit_platt_scaling(
        votes, labels, 1e6 * np.where(labels, probs, 1 - probs)
    ) == pytest.approx((-3, 7), abs=0.01)


def generate_labelled_texts(
    rng: random.Random, num_texts: int
) -> tuple[list[str], list[int]]:
    labels = [int(rng.random() < 0.2) for _ in range(num_texts)]
    texts = [generate_text(rng, rng.randint(10, 300)) for _ in labels]
    return [
        " ".join([text, *rng.choices(INSULTS, k=3 * label)])
        for text, label in zip(texts, labels)
    ], labels


@pytest.fixture(scope="module")
def toxicity(spark):
    texts, labels = generate_labelled_texts(random.Random(2), 400)
    # Many near-duplicates of one toxic text must not cause its harmless words to score as toxic.
    texts += [f"{texts[labels.index(1)]} harmless {i}" for i in range(60)]
    label_rows = [
        *enumerate(labels + [1] * 60),
        (0, labels[0]),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None]), "toxic", "family", "vector"
    )
    return (
        fit_toxicity(
            docs_df,
            with_conflicting_columns(
                create_dataframe(spark, "doc_id bigint, toxic int", label_rows), "text"
            ),
        ),
        labels + [1] * 60,
    )


def test_detects_held_out_toxic_texts_with_toxic_evidence(spark, toxicity):
    (model, train_labels), (texts, labels) = toxicity, generate_labelled_texts(
        random.Random(3), 200
    )
    rows = model.score(documents(spark, [*texts, "harmless"])).collect()
    assert [row.predicted for row in rows] == [*labels, 0]
    for row in (row for row in rows if row.predicted):
        similarities = [neighbour.cosine for neighbour in row.evidence]
        assert (
            row.score > 0.8
            and train_labels[row.evidence[0].doc_id]
            and similarities == sorted(similarities, reverse=True)
        )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, toxicity):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} Zorbly, QUEXX!"]),
        "score",
        "evidence",
        "vote",
    )
    *edge_case_rows, long_text_row = toxicity[0].score(docs_df).collect()
    assert all(
        0 <= row.score < 0.05 and row.evidence == [] and row.vote == "in the way"
        for row in edge_case_rows
    )
    assert long_text_row.predicted == 1
    assert toxicity[0].score(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, marks):
    docs_df = documents(spark, ["zorbly quexx", None])
    model = fit_toxicity(
        docs_df, create_dataframe(spark, "doc_id bigint, toxic int", marks)
    )
    assert to_tuples(model.score(docs_df).select("score", "predicted")) == [
        (0.0, 0),
        (0.0, 0),
    ]


def test_both_classifiers_support_streaming(spark, tmp_path, identifier, toxicity):
    docs_df = write_table(
        documents(spark, ["kami tano", "kami tano zorbly quexx vloop"]),
        f"{tmp_path}/landing",
    )
    scored_df = toxicity[0].score(
        identifier.identify(
            read_table_stream(spark, f"{tmp_path}/landing", docs_df.schema.toDDL())
        )
    )
    writer = scored_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.start(f"{tmp_path}/scored").awaitTermination()
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/scored").orderBy("doc_id").select("predicted")
    ) == [(0,), (1,)]
