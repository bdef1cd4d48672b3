"""Information-theoretic sanitisation (after Sánchez and Batet, "C-sanitized", 2016), using only DataFrame operations.

Masking an address is not enough if it can be inferred from the surrounding words. A term's *disclosure* of an entity is
their pointwise mutual information divided by the entity's information content, both estimated from the corpus:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for a term that is independent of the entity and 1 for a term that never occurs without it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.binding import let
from ladderworks.llm._spans import SliceFn, matches, prefix_scan, with_slices
from ladderworks.llm.pii import entity_of, sort_spans, detect_pii_spans
from ladderworks.operators.skew import salted_join
from ladderworks.session import materialize

REDACTION_PLACEHOLDER = "[REDACTED]"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CLASS_PREFIX_LENGTH = 2
_EDITS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def _terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _generalise_term(term_col: str) -> Column:
    """Generalise a term to its prefix class: its leading characters followed by a wildcard."""
    return F.concat(F.left(term_col, F.lit(_CLASS_PREFIX_LENGTH)), F.lit("*"))


def _find_frequent_mentions(pii_docs: DataFrame, min_support: int) -> DataFrame:
    """Return ``row, digest, entity, with_entity`` for entities mentioned in at least ``min_support`` distinct texts.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one representative is
    kept. Two editions of an address book therefore produce one pair per term rather than one per term and address.
    """
    entity = F.explode_outer(F.array_distinct(F.transform("found", entity_of))).alias(
        "entity"
    )
    mentions = materialize(
        pii_docs.withColumn("digest", F.xxhash64("text")).select(
            "row", "digest", entity
        )
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        F.count_distinct("digest").alias("support"),
        F.bit_xor(F.xxhash64("row")).alias("rows_digest"),
    )
    by_doc_set = entity_stats.filter(F.col("support") >= min_support).groupBy(
        "rows_digest", "with_entity"
    )
    frequent_entities = by_doc_set.agg(F.min("entity").alias("entity")).drop(
        "rows_digest"
    )
    return materialize(
        salted_join(mentions, frequent_entities, ["entity"], spread_by=["row"])
    )


def _find_disclosing_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    mentions: DataFrame,
    threshold: float,
    min_support: int,
) -> DataFrame:
    """Return ``entity, term, replacement`` for terms whose disclosure of an entity is at least ``threshold``."""
    terms = texts.select(F.explode_outer(_terms(F.col("text"))).alias("term")).groupBy(
        "term"
    )
    terms = materialize(
        terms.agg(F.count("*").alias("with_term")).filter(
            F.col("with_term") >= min_support
        )
    )
    # The most frequent term gives a lower bound on its class's document frequency, which can only overstate disclosure.
    classes = terms.groupBy(_generalise_term("term").alias("class")).agg(
        F.max("with_term").alias("with_class")
    )
    prior = F.col("with_entity") / texts.count()

    def discloses(joint_col: str, marginal_col: str) -> Column:
        return (
            F.try_divide(
                F.log(F.col(joint_col) / F.col(marginal_col) / prior), -F.log(prior)
            )
            >= threshold
        )

    by_text = mentions.groupBy("digest", "entity", "with_entity")
    by_text = by_text.agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    doc_terms = materialize(
        pii_docs.join(by_text, "row", "left_semi").select(
            "row", _terms(F.col("text")).alias("terms")
        )
    )
    doc_terms = salted_join(
        doc_terms.select("row", F.explode("terms").alias("term")),
        terms,
        ["term"],
        spread_by=["row"],
    )
    # Prune terms that are too common to reach the threshold even if they occur in all of the entity's documents.
    pairs = doc_terms.join(by_text, "row").filter(discloses("with_entity", "with_term"))
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term")
    pair_counts = pair_counts.agg(
        F.sum("copies").alias("together"), F.count("*").alias("support")
    )
    disclosing = pair_counts.filter(
        (F.col("support") >= min_support) & discloses("together", "with_term")
    )
    disclosing = disclosing.withColumn("class", _generalise_term("term"))
    replacement = F.when(
        discloses("with_entity", "with_class"), REDACTION_PLACEHOLDER
    ).otherwise(F.col("class"))
    return materialize(
        disclosing.join(classes, "class").select(
            "entity", "term", replacement.alias("replacement")
        )
    )


def _build_term_edits(
    pii_docs: DataFrame, mentions: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Return ``row, edits``, with one edit per occurrence of a term that discloses an entity in the same document."""
    at_risk = mentions.select("row", "entity")
    disclosed_entities = disclosing_terms.select("entity").distinct()
    at_risk = materialize(
        salted_join(at_risk, disclosed_entities, ["entity"], spread_by=["row"])
    )
    words = pii_docs.join(at_risk, "row", "left_semi").select(
        "row", F.inline_outer(matches(F.col("text"), _TERM_PATTERN))
    )
    words = materialize(
        words.select("row", "start", "end", F.lower("value").alias("term"))
    )
    matched = salted_join(words, disclosing_terms, ["term"], spread_by=["row"]).join(
        at_risk, ["row", "entity"], "left_semi"
    )
    strictest_replacement = F.max_by(
        "replacement", F.col("replacement") == REDACTION_PLACEHOLDER
    )
    edits = matched.groupBy("row", "start", "end").agg(
        strictest_replacement.alias("replacement")
    )
    edit = F.struct("start", "end", F.lit("term"), "replacement")
    return edits.groupBy("row").agg(
        F.collect_list(edit).cast(_EDITS_TYPE).alias("edits")
    )


def _drop_masked_terms(spans: Column) -> Column:
    """Drop term spans that are contained in an entity span. ``spans`` must be sorted by start offset."""

    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != "term") | (span["end"] > max_ends[i]),
        )

    return let(
        prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), drop_contained
    )


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits``, which must be sorted by start offset. Overlapping spans use the first span's replacement."""

    def rewrite(slice_text: SliceFn, max_ends: Column) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            preceding_text = slice_text(max_ends[i], edit["start"])
            return F.when(
                edit["start"] >= max_ends[i],
                F.concat(preceding_text, edit["replacement"]),
            )

        return F.concat(
            F.array_join(F.transform(edits, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    running_max_ends = prefix_scan(F.array_prepend(edits["end"], 0), F.greatest)
    return with_slices(
        text,
        lambda slice_text: let(
            running_max_ends, lambda max_ends: rewrite(slice_text, max_ends)
        ),
    )


def sanitise(
    docs: DataFrame, threshold: float = 0.9, min_support: int = 2
) -> DataFrame:
    """Add ``spans``, the PII found in the full ``text``, and ``sanitised``, the text with those spans replaced.

    Each span has ``start, end, kind, replacement``. The protected entities come from ``detect_pii_spans``, and each is
    replaced by its kind in brackets. In a document that mentions an entity, every term whose disclosure of it is at
    least ``threshold`` also becomes a span, of kind ``term``. The term is generalised to its first two characters, or
    redacted if that prefix also reaches the threshold. Documents without PII are neither modified nor shuffled.

    A term and an entity co-occur when they appear in the same document, at any distance. They must co-occur in at
    least ``min_support`` distinct texts, so duplicates add no support. Term frequencies are computed over all
    documents. A term inside an entity span is masked with the entity and gets no span of its own.

    Null or empty texts have no spans and are returned unchanged. No id column is required. All rows are preserved,
    including duplicates, as are all columns other than the two output columns. Empty input returns an empty result.
    """
    # Blank the text inside the row struct and carry it separately, so that it is stored and shuffled only once.
    row_without_text = F.struct("*").withField("text", F.lit(""))
    texts = docs.select(
        row_without_text.alias("doc"), F.make_valid_utf8("text").alias("text")
    )
    annotated = texts.withColumn("found", detect_pii_spans(F.col("text")))
    pii_docs = materialize(
        annotated.filter(F.size("found") > 0).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    mentions = _find_frequent_mentions(pii_docs, min_support)
    disclosing_terms = _find_disclosing_terms(
        texts, pii_docs, mentions, threshold, min_support
    )

    def mask(span: Column) -> Column:
        return F.struct(
            span["start"],
            span["end"],
            span["kind"],
            F.format_string("[%s]", F.upper(span["kind"])),
        )

    empty_edits = F.array().cast(_EDITS_TYPE)
    spans = sort_spans(
        F.concat(
            F.transform("found", mask).cast(_EDITS_TYPE),
            F.coalesce("edits", empty_edits),
        )
    )
    spans = let(spans, _drop_masked_terms)
    edited = pii_docs.join(
        _build_term_edits(pii_docs, mentions, disclosing_terms), "row", "left"
    ).withColumn("spans", spans)
    edited = edited.withColumn("sanitised", apply_edits(F.col("text"), F.col("spans")))
    unchanged = annotated.filter(F.size("found") == 0).withColumns(
        {"spans": empty_edits, "sanitised": F.col("text")}
    )
    doc = F.col("doc").withField("text", F.col("text"))
    columns = [
        *(doc[name].alias(name) for name in docs.drop("spans", "sanitised").columns),
        "spans",
        "sanitised",
    ]
    return unchanged.select(columns).union(edited.select(columns))
