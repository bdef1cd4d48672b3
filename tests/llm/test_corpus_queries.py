"""Tests for the corpus queries and pipeline, run on the sample tables."""

import hashlib
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ladderworks.llm import queries, queries_sql
from ladderworks.llm.tables import CORPUS_SCHEMAS, read_corpus
from ladderworks.sources.tables import write_table
from tests.llm import brute_force
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    column_types,
    create_dataframe,
    simulate_executor_loss,
    to_tuples,
)


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return dict(
        sorted(
            to_tuples(
                pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            )
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture
def losing_executors(spark, monkeypatch) -> None:
    """Simulate executor loss after every checkpoint by dropping all cached blocks and shuffle output."""
    dataframe_cls = type(spark.range(0))

    def checkpoint_with_executor_loss(df, checkpoint=dataframe_cls.checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)


@pytest.mark.parametrize("name", ["similar_documents", "nearest_embeddings"])
def test_similarity_queries_match_reference_sql(
    spark, sample_dir, losing_executors, name
):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    expected = run_corpus_sql(getattr(queries_sql, name.upper()), sample_dir)
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, expected)


def test_pii_counts_and_digests_match_reference(
    spark, sample_dir, losing_executors, texts
):
    rows = queries.personal_data(spark, sample_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts.values(), strict=True):
        spans = brute_force.personal_spans(text)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in brute_force.PII_RULES
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(row.spans.split(","))


def test_token_digests_match_reference(spark, sample_dir, texts):
    ids = brute_force.reference_token_ids("byte_bpe_50k.json", texts.values(), 0)
    starts = accumulate(map(len, ids), initial=0)
    assert_same_rows(
        queries.token_file_index(spark, sample_dir),
        [*zip(texts, starts, map(len, ids), map(crc32, ids))],
    )

    ids = brute_force.build_tiktoken_encoder(
        "byte_bpe_multi_50k.tiktoken"
    ).encode_ordinary_batch(list(texts.values()))
    digests = (sha256(",".join(map(str, doc_tokens))) for doc_tokens in ids)
    expected = [*zip(texts, map(len, ids), digests, map(sha256, texts.values()))]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)

    ids = dict(
        zip(
            texts,
            brute_force.reference_token_ids("word_bpe_49k.json", texts.values(), 2),
        )
    )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        piece.ids_crc32 == crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_language_and_toxicity_accuracy_on_held_out_data(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    toxicity_labels = read_column_by_id(sample_dir, "labels", "toxic")
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id] and not row.rejected
                for row in rows
            ]
        )
        > 0.99
    )
    rows = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean([row.predicted for row in rows if toxicity_labels.get(row.doc_id) == 1])
        > 0.6
    )
    assert (
        np.mean([row.predicted for row in rows if toxicity_labels.get(row.doc_id) == 0])
        < 0.02
    )


def run_pipeline_stages(spark, docs_df, data_dir: str, output_dir) -> dict[str, list]:
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = write_table(stage(spark, docs_df, data_dir), f"{output_dir}/{name}")
        assert docs_df.dtypes == input_dtypes or name == "packing"
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def test_each_stage_handles_injected_documents(spark, sample_dir, tmp_path, texts):
    toxicity_labels = read_column_by_id(sample_dir, "labels", "toxic")
    non_toxic_text = max(
        (texts[doc_id] for doc_id in toxicity_labels if not toxicity_labels[doc_id]),
        key=len,
    )
    words = [word for word in non_toxic_text.split() if word.isalpha()]
    rng = random.Random(0)
    plain_text, toxic_base, pii_base, long_text = (
        " ".join(rng.choices(words, k=count)) for count in (200, 100, 100, 40_000)
    )
    # All synthetic: a foreign-language text, a toxic text, a near-duplicate and an email address.
    injected_texts = [
        None,
        "",
        "Καλημέρα σας, τι κάνετε;",
        f"{toxic_base} idiot moron stupid",
        plain_text,
        f"{plain_text} {words[0]}",
    ]
    injected_texts += [f"{pii_base} ann@example.org", long_text]
    rows = [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(injected_texts)
    ]
    injected_df = create_dataframe(spark, CORPUS_SCHEMAS["documents"], rows + rows[-1:])
    docs_df = read_corpus(spark, sample_dir, "documents").union(injected_df)
    stage_outputs = run_pipeline_stages(
        spark,
        with_conflicting_columns(docs_df, "score", "row", "spans", "rejected"),
        sample_dir,
        tmp_path,
    )

    assert {
        name: {row.doc_id - 10**6 for row in rows if row.doc_id >= 10**6}
        for name, rows in stage_outputs.items()
    } == {
        "language_id": {3, 4, 5, 6, 7},
        "toxicity": {4, 5, 6, 7},
        "near_duplicates": {4, 6, 7},
        "pii": {4, 6, 7},
        "packing": {4, 6, 7},
    }
    assert len(stage_outputs["language_id"]) > 0.995 * len(texts)
    groups = brute_force.group_similar_texts(
        {row.doc_id: row.text for row in stage_outputs["toxicity"]}
    )
    deduplicated_by_id = {row.doc_id: row for row in stage_outputs["near_duplicates"]}
    assert deduplicated_by_id.keys() == {component for *_, component in groups}
    for row in stage_outputs["pii"]:
        assert not brute_force.personal_spans(row.text)
        original_pii_spans = brute_force.personal_spans(
            deduplicated_by_id[row.doc_id].text
        )
        assert (
            row.n_chars == len(row.text)
            if original_pii_spans
            else row == deduplicated_by_id[row.doc_id]
        )
    ids = brute_force.reference_token_ids(
        "word_bpe_49k.json", (row.text for row in stage_outputs["pii"]), 2
    )
    assert sum(piece.length for piece in stage_outputs["packing"]) == sum(map(len, ids))


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        create_dataframe(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    corpus_pipeline.main(
        ["--tables", str(tmp_path), "--output", f"{tmp_path}/sequences"]
    )
    assert spark.read.parquet(f"{tmp_path}/sequences").isEmpty()


def test_pipeline_resumes_from_failed_stage(
    spark, sample_dir, tmp_path, monkeypatch, texts
):
    calls = []

    def keep_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs_df, sf_dir):
        calls.append("fragile")
        return (
            docs_df
            if calls.count("fragile") > 1
            else docs_df.filter(F.raise_error(F.lit("disk full")).isNull())
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("fragile", fail_once)]
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.resume(spark, sample_dir, str(tmp_path))
    result_df = corpus_pipeline.resume(spark, sample_dir, str(tmp_path))
    assert calls == ["even", "fragile", "fragile"]
    assert_same_rows(
        result_df.select("doc_id"), [(doc_id,) for doc_id in texts if doc_id % 2 == 0]
    )
