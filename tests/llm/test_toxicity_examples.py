"""Tests for deduplication of the toxicity model's training examples. All texts are synthetic."""

from ladderworks.llm.toxicity import fit_toxicity
from tests.llm.corpus import documents
from tests.support import create_dataframe


def generate_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}x{i}" for i in range(count))


def count_training_examples(
    spark, texts: list[str | None], toxic: tuple[int, ...] = ()
) -> int:
    labels_df = create_dataframe(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id in toxic)) for doc_id in range(len(texts))],
    )
    return sum(
        fit_toxicity(documents(spark, texts), labels_df).examples["total"].to_pylist()
    )


def test_keeps_texts_with_shared_passage_and_drops_exact_duplicates(spark):
    texts = [
        f"{generate_words('passage', 60)} {generate_words(f'own{i}', 40)}"
        for i in range(30)
    ]
    assert count_training_examples(spark, texts * 3) == 30


def test_near_duplicates_require_same_label_and_80_percent_shingle_overlap(spark):
    # 104 words yield 100 shingles; the first 84 words yield 80 of them and the first 83 yield 79.
    assert (
        count_training_examples(
            spark, [generate_words("a", 104), generate_words("a", 84)]
        )
        == 1
    )
    assert (
        count_training_examples(
            spark,
            [
                generate_words("a", 104),
                generate_words("a", 83),
                generate_words("a", 104),
            ],
            toxic=(2,),
        )
        == 3
    )
