"""Tests for redacting PII and the terms that disclose it. All addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from ladderworks.llm.pii import detect_pii_spans
from ladderworks.llm.sanitise import sanitise
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"0123456789 .-+@()aé🎉\n",
    "ann@example.org",
    "a.b@c.d",
    "192.0.2.7",
    "0001.2.3.255",
    "256.1.1.1",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "30569309025904",
    "+1 (555) 010-0199",
]


def sanitised(spark, texts: list[str | None], **options) -> list[str | None]:
    return [
        row.sanitised
        for row in sanitise(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)
    ]
    rows = documents(spark, texts).select(detect_pii_spans(F.col("text"))).collect()
    assert [[span[:3] for span in spans] for (spans,) in rows] == [
        *map(brute_force.personal_spans, texts)
    ]


def test_scales_to_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6 + ".1",
        "1 " * 10**5,
        "x@y" + ".z" * 10**5,
        "é a@b.c " * 20_000,
    ]
    assert sanitised(spark, texts) == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_preserves_rows_and_columns_and_masks_overlapping_spans_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "﻿🎉 ann@example.org﻿, 192.0.2.7",
        "call +30569309025904 now",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "spans", "row", "doc", "found", "a.b"
    )
    result_df = sanitise(docs_df.union(docs_df))
    rows = result_df.orderBy("doc_id").collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "doc",
        "found",
        "a.b",
        "spans",
        "sanitised",
    ]
    assert rows[::2] == rows[1::2] and [row.text for row in rows[::2]] == texts
    assert [row.sanitised for row in rows[::2]] == [
        *EDGE_CASE_TEXTS,
        "﻿🎉 [EMAIL]﻿, [IP]",
        "call [PHONE] now",
    ]
    assert "Python" not in get_physical_plan(result_df)
    assert sanitise(docs_df.limit(0)).isEmpty()


def test_disclosing_terms_are_generalised_or_redacted(spark):
    rng = random.Random(1)
    entity_texts = [
        f"Note {n}: the Quillfeather of Zyxwood has ANN@example.org. {'the ' * 60}quillfeather"
        for n in range(4)
    ]
    background_texts = [
        f"Note: the queen of {generate_text(rng, 20)} has" for _ in range(60)
    ]
    unrelated_pii_text = "Quite so, writes bob@example.org"
    results = sanitised(spark, [*entity_texts, unrelated_pii_text, *background_texts])
    assert results[0] == f"Note 0: the qu* of [REDACTED] has [EMAIL]. {'the ' * 60}qu*"
    assert results[4:] == ["Quite so, writes [EMAIL]", *background_texts]


def test_disclosure_risk_uses_corpus_wide_counts(spark):
    # The term co-occurs with the entity in 4 of its 8 documents, and the entity is in 4 of 64: log(8) / log(16) = 0.75.
    texts = (
        [f"{n} zyx 192.0.2.7" for n in range(4)] + ["zyx alone"] * 4 + ["filler"] * 56
    )
    assert sanitised(spark, texts, threshold=0.74)[3:5] == [
        "3 [REDACTED] [IP]",
        "zyx alone",
    ]
    assert sanitised(spark, texts, threshold=0.76)[3] == "3 zyx [IP]"


def test_exact_duplicates_alone_do_not_trigger_term_redaction(spark):
    assert sanitised(spark, ["zyx 192.0.2.7"] * 9 + ["filler"] * 50)[0] == "zyx [IP]"


def test_disclosing_term_is_redacted_regardless_of_distance_to_entity(spark):
    body = "the " * 500
    entity_texts = [
        f"Dear Zyxwood, {body}letter {n}, ann@example.org" for n in range(3)
    ]
    background_texts = [f"Dear all, {body}letter"] * 40
    expected = [f"Dear [REDACTED], {body}letter {n}, [EMAIL]" for n in range(3)]
    assert (
        sanitised(spark, entity_texts + background_texts) == expected + background_texts
    )


def test_disclosure_risk_counts_near_distant_and_duplicate_cooccurrences(spark):
    # The term co-occurs with the entity in 4 of its 8 documents, and the entity is in 4 of 64: log(8) / log(16) = 0.75.
    texts = (
        ["zyx 192.0.2.7"]
        + [f"zyx {'filler ' * 50}192.0.2.7"] * 3
        + ["zyx alone"] * 4
        + ["filler"] * 56
    )
    assert sanitised(spark, texts, threshold=0.74)[0] == "[REDACTED] [IP]"
    assert sanitised(spark, texts, threshold=0.76)[0] == "zyx [IP]"


def test_scales_to_large_email_lists_without_nested_spans(spark):
    email_list = " ".join(f"member{n}@example.org" for n in range(10_000))
    docs_df = documents(
        spark, [f"zyx first {email_list}", f"zyx second {email_list}", *["filler"] * 20]
    )
    row = sanitise(docs_df).orderBy("doc_id").first()
    assert row.sanitised == "[REDACTED] first" + " [EMAIL]" * 10_000
    assert [span.kind for span in row.spans] == ["term"] + ["email"] * 10_000
