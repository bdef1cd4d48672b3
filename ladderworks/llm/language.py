"""Language identification by cross-entropy under per-language character n-gram models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.llm._batches import (
    to_binary_array,
    to_list_array,
    iter_chunks,
    from_binary_array,
    map_texts,
    compute_partial_sums,
    offsets_to_row_indices,
    use_small_batches,
    normalise_text,
)
from ladderworks.llm._joins import assign_block
from ladderworks.llm._kneser_ney import (
    Level,
    build_level,
    extract_ngrams,
    compute_surprisal,
)
from ladderworks.llm._pieces import split_pieces
from ladderworks.operators.ranks import top_rows
from ladderworks.operators.skew import with_group_totals
from ladderworks.session import materialize

UNDETERMINED = "und"
_CALIBRATION_MODULUS = 8
_NGRAMS_PER_BUCKET = 1000
_CHARACTER_BYTES = 4
# Addresses, keys and hashes carry almost no signal about the surrounding language.
_CODE_PATTERN = r"^\s*[!-~]*[0-9@_][!-~]*\s*$"
_CODE_WEIGHT = 0.01
# Per-character surprisal has a standard deviation of about two bits, so the mean over a short text is noisy.
_TWO_DEVIATIONS_IN_BITS = 4.0
_SHARPNESS_CHOICES = (0.125, 0.25, 0.5, 1.0, 2.0)
# With a single language there is no foreign text to measure, so assume this multiple of the in-language cross-entropy.
_DEFAULT_FOREIGN_COST = 3.0


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count each ``lang, gram`` over all examples (``final``) and over the training split only (``trial``).

    Counts are pre-aggregated within each task before the shuffle.
    """

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches):
            groups = pa.table(chunk.select(["lang", "calibrates"])).group_by(
                ["lang", "calibrates"], use_threads=False
            )
            for group in groups.aggregate([]).to_pylist():
                in_group = pc.and_(
                    *(pc.equal(chunk[name], value) for name, value in group.items())
                )
                pieces = split_pieces(chunk["text"].filter(in_group))
                ngrams = extract_ngrams(pieces.distinct, order)
                counts = np.bincount(
                    ngrams.numbers, np.bincount(pieces.numbers)[ngrams.pieces]
                ).astype(np.int64)
                packed = to_binary_array(
                    ngrams.distinct.ravel(), np.arange(len(counts) + 1) * order
                )
                keys = {
                    name: pa.repeat(value, len(counts)) for name, value in group.items()
                }
                yield pa.table({**keys, "gram": packed, "n": counts})

    use_small_batches(examples.sparkSession)
    counts = examples.mapInArrow(
        lambda batches: compute_partial_sums(
            count_per_chunk(batches), ["lang", "calibrates", "gram"]
        ),
        "lang string, calibrates boolean, gram binary, n bigint",
    )
    trial_count = F.sum(F.when(F.col("calibrates"), 0).otherwise(F.col("n")))
    return counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("final"), trial_count.alias("trial")
    )


def _with_lower_orders(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Add Kneser-Ney continuation counts (the number of distinct preceding characters) for every lower order."""
    counts = level = materialize(highest_order_counts).withColumn("order", F.lit(order))
    for lower_order in range(order - 1, 0, -1):
        level = level.groupBy(
            "lang", F.substring("gram", 1, lower_order * _CHARACTER_BYTES).alias("gram")
        )
        level = level.agg(
            F.count("*").alias("final"), F.count_if(F.col("trial") > 0).alias("trial")
        )
        counts = counts.unionByName(level.withColumn("order", F.lit(lower_order)))
    return materialize(counts)


def _select_top_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Select the most frequent n-grams per language and order, evenly across hash buckets so no task ranks them all."""
    num_buckets = -(-max_ngrams // _NGRAMS_PER_BUCKET)
    bucketed = counts.withColumn("lot", assign_block("gram", num_buckets))
    return top_rows(
        bucketed,
        [F.desc("final"), "gram"],
        max_ngrams // num_buckets,
        ["lang", "order", "lot"],
    )


def _estimate_language_models(
    examples: DataFrame, order: int, max_ngrams: int
) -> list[dict[str, list[Level]]]:
    """Return the trial and final models, each sorted by language and omitting languages with no n-grams in its split.

    Discounts, context totals and continuation counts are computed over all n-grams, before the most frequent ones
    are collected to the driver.
    """
    splits = "trial", "final"
    counts = _with_lower_orders(_count_ngrams(examples, order), order)
    count_stats = (
        F.array(*(F.count_if(F.col(split) == n) for n in (1, 2)), F.sum(split)).alias(
            split
        )
        for split in splits
    )
    summary = {
        (row.lang, row.order): row
        for row in counts.groupBy("lang", "order").agg(*count_stats).collect()
    }
    counts = counts.withColumn(
        "context", F.substring("gram", _CHARACTER_BYTES + 1, order * _CHARACTER_BYTES)
    )
    counts = with_group_totals(
        counts,
        ["lang", "context"],
        ["gram"],
        **{f"{split}_total": F.sum(split) for split in splits},
    )
    top_ngrams = (
        _select_top_ngrams(counts, max_ngrams).drop("context", "lot", "place").toArrow()
    )

    def estimate_level(split: str, language: str, length: int) -> Level:
        rows = top_ngrams.filter(
            (pc.field("lang") == language)
            & (pc.field("order") == length)
            & (pc.field(split) > 0)
        )
        ngrams = (
            from_binary_array(rows["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, length)
        )
        num_singletons, num_doubletons, _ = summary[language, length][split]
        return build_level(
            ngrams,
            rows[split].to_numpy(),
            rows[f"{split}_total"].to_numpy(),
            num_singletons,
            num_doubletons,
        )

    def build_models(split: str) -> dict[str, list[Level]]:
        languages = sorted({row.lang for row in summary.values() if any(row[split])})
        return {
            language: [
                estimate_level(split, language, length)
                for length in range(1, order + 1)
            ]
            for language in languages
        }

    return [*map(build_models, splits)]


def _compute_cross_entropies(
    spark: SparkSession, models: dict[str, list[Level]], order: int
) -> Column:
    """Return the number of ``symbols`` predicted in ``text`` (0 without letters) and each model's ``bits`` per symbol."""
    broadcast_models = spark.sparkContext.broadcast(list(models.values()))

    def score_texts(texts: pa.Array) -> pa.Array:
        pieces = split_pieces(texts)
        ngrams = extract_ngrams(pieces.distinct, order)
        text_indices = offsets_to_row_indices(pieces.offsets)
        weights = np.where(
            pc.match_substring_regex(pieces.distinct, _CODE_PATTERN), _CODE_WEIGHT, 1.0
        )

        def sum_by_text(per_ngram: np.ndarray) -> np.ndarray:
            per_piece = (
                np.bincount(
                    ngrams.pieces, per_ngram[ngrams.numbers], len(pieces.distinct)
                )
                * weights
            )
            return np.bincount(text_indices, per_piece[pieces.numbers], len(texts))

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        symbol_counts = (
            sum_by_text(np.ones(len(ngrams.distinct))).astype(float) * has_letter
        )
        divisors = np.maximum(symbol_counts, _CODE_WEIGHT)
        bits = np.array(
            [
                sum_by_text(surprisal) / divisors
                for surprisal in compute_surprisal(
                    broadcast_models.value, ngrams.distinct
                )
            ]
        )
        bits_by_text = to_list_array(
            bits.T.ravel(), np.arange(len(texts) + 1) * len(bits)
        )
        return pa.StructArray.from_arrays(
            [pa.array(symbol_counts), bits_by_text], ["symbols", "bits"]
        )

    return map_texts(spark, "text", score_texts, "symbols double, bits array<double>")


def _confidence(entropies: Column, bits: Column, sharpness: float) -> Column:
    """Return the softmax probability of the language whose cross-entropy is ``bits``.

    Characters are far from independent, so the logits are scaled by the square root of the text length.
    """

    def softmax_weight(entropy: Column) -> Column:
        return F.exp(
            (F.array_min(entropies["bits"]) - entropy)
            * F.sqrt(entropies["symbols"])
            * sharpness
        )

    return softmax_weight(bits) / F.aggregate(
        entropies["bits"], F.lit(0.0), lambda acc, x: acc + softmax_weight(x)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their cross-entropy rejection thresholds, and the softmax sharpness (inverse temperature)."""

    models: dict[str, list[Level]]
    order: int
    limits: dict[str, float]
    sharpness: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, using only each row's full ``text``.

        ``lang_pred`` is the language with the fewest bits per character, with ties broken by name, and ``score`` is
        its probability among the known languages. ``rejected`` is true when even that language exceeds its rejection
        threshold. Case and punctuation are ignored, and keys and addresses are heavily down-weighted. There is no
        shuffle, so ``docs`` may be a streaming DataFrame.

        Null texts and texts without letters are labelled ``und`` with score 0 and rejected. If there are no models,
        all other texts are also ``und`` but are not rejected. All rows are preserved, including duplicates, as are all
        columns except any named like the four outputs. Empty input produces empty output.
        """
        entropies = F.col("score")
        min_entropy = F.array_min(entropies["bits"])
        best_idx = F.array_position(entropies["bits"], min_entropy).cast("int") - 1
        has_prediction = (entropies["symbols"] > 0) & min_entropy.isNotNull()
        margin = _TWO_DEVIATIONS_IN_BITS / F.sqrt(entropies["symbols"])
        labels = F.lit([*self.models, UNDETERMINED])
        thresholds = F.lit(
            [self.limits.get(name, np.inf) for name in (*self.models, UNDETERMINED)]
        )
        return docs.withColumn(
            "score",
            _compute_cross_entropies(docs.sparkSession, self.models, self.order),
        ).withColumns(
            {
                "lang_pred": F.when(has_prediction, labels[best_idx]).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(
                    has_prediction, _confidence(entropies, min_entropy, self.sharpness)
                ).otherwise(0.0),
                "cross_entropy": F.when(has_prediction, min_entropy),
                "rejected": F.when(
                    has_prediction, min_entropy - margin > thresholds[best_idx]
                ).otherwise(entropies["symbols"] == 0),
            }
        )


def _calibrate(
    held_out: DataFrame,
    models: dict[str, list[Level]],
    order: int,
    false_rejection_rate: float,
) -> tuple[dict[str, float], float]:
    """Use held-out texts to choose each language's rejection threshold and the sharpness that minimises log loss."""
    languages = list(models)
    entropies = F.col("measured")
    examples = held_out.filter(F.col("lang").isin(languages))
    examples = examples.select(
        "lang",
        _compute_cross_entropies(held_out.sparkSession, models, order).alias(
            "measured"
        ),
    )
    label_entropy = entropies["bits"][
        F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    ]
    losses = (
        -F.log(
            F.greatest(_confidence(entropies, label_entropy, sharpness), F.lit(1e-6))
        )
        for sharpness in _SHARPNESS_CHOICES
    )

    def null_if_no_letters(value: Column) -> Column:
        return F.when(entropies["symbols"] > 0, value)

    summary = examples.groupBy("lang").agg(
        F.percentile_approx(
            null_if_no_letters(label_entropy), 1 - false_rejection_rate, 100_000
        ).alias("quantile"),
        F.array(
            *(
                F.avg(null_if_no_letters(entropies["bits"][lang_idx]))
                for lang_idx in range(len(languages))
            )
        ).alias("means"),
        F.array(*(F.sum(null_if_no_letters(loss)) for loss in losses)).alias("losses"),
    )
    lang_stats = [row for row in summary.collect() if row.quantile is not None]
    if not lang_stats:
        return {}, 1.0
    thresholds = {}
    for row in lang_stats:
        lang_idx = languages.index(row.lang)
        foreign_means = [
            other.means[lang_idx] for other in lang_stats if other is not row
        ]
        midpoint = (
            row.means[lang_idx]
            + np.mean(foreign_means or [_DEFAULT_FOREIGN_COST * row.means[lang_idx]])
        ) / 2
        thresholds[row.lang] = float(max(row.quantile, midpoint))
    return (
        thresholds,
        _SHARPNESS_CHOICES[
            np.argmin(np.sum([row.losses for row in lang_stats], axis=0))
        ],
    )


def fit_languages(
    examples: DataFrame,
    order: int = 4,
    max_ngrams: int = 200_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on all ``text, lang`` rows.

    Spark counts the character n-grams of every example, and the models are estimated from the full counts. Each model
    is then pruned to at most ``max_ngrams`` per order, which bounds the data collected and broadcast; the pruned
    probability mass goes to the back-off weights. One text in eight is first held out for calibration, selected by
    hash so that duplicates fall in the same split. A language's rejection threshold is the ``1 - false_rejection_rate``
    quantile of its held-out cross-entropies, and at least the midpoint between their mean and that of other languages'
    texts. The final models use all examples.

    Rows with a null language or no letters do not contribute, duplicate rows count once per occurrence, and other
    columns are ignored. A language with no held-out texts has no threshold. Empty input produces an identifier with
    no models.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    labelled = examples.select(
        normalise_text("text").alias("text"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(F.col("lang").isNotNull()).withColumn(
        "calibrates", is_held_out
    )
    trial_models, final_models = _estimate_language_models(labelled, order, max_ngrams)
    thresholds, sharpness = {}, 1.0
    if trial_models:
        thresholds, sharpness = _calibrate(
            labelled.filter("calibrates"), trial_models, order, false_rejection_rate
        )
    return LanguageIdentifier(final_models, order, thresholds, sharpness)
