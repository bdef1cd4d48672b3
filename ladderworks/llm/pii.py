"""PII detection for email addresses, IP addresses, card numbers and phone numbers, using only column expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderworks.functions.binding import let
from ladderworks.llm._spans import matches

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"


class Detector(NamedTuple):
    """A cheap prefilter with no false negatives (``sign``), a regex pattern, and a validator for each match."""

    sign: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, idx: Column) -> Column:
        weighted = digit.cast("int") * (idx % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), has_valid_length_and_checksum)


# A leftmost match starts at the beginning of a run of its leading characters, or at the end of the previous match.
# Anchoring there and using possessive quantifiers gives the same matches, but avoids quadratic backtracking and stack
# overflows on long runs.
DETECTORS = {
    "email": Detector(
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": Detector(
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    "card": Detector(
        lambda text: text.rlike("[0-9](?:[ -]?[0-9]){13}"),
        "[0-9](?:[ -]?[0-9])++",
        _is_card_number,
    ),
    "phone": Detector(
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


def sort_spans(spans: Column) -> Column:
    """Stable-sort spans by start offset."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def _detect_spans(text: Column, kind: str) -> Column:
    prefilter, pattern, is_valid = DETECTORS[kind]
    valid_matches = F.filter(
        matches(text, pattern), lambda match: is_valid(match["value"])
    )
    spans = F.transform(
        valid_matches,
        lambda match: F.struct(
            match["start"], match["end"], F.lit(kind), match["value"]
        ),
    )
    return F.when(prefilter(text), spans.cast(SPANS_TYPE)).otherwise(
        F.array().cast(SPANS_TYPE)
    )


def detect_pii_spans(text: Column) -> Column:
    """Return ``start, end, kind, value`` for every PII span in a text, sorted by start and then ``DETECTORS`` order.

    Offsets are in code points and ``end`` is exclusive. Each detector finds its leftmost non-overlapping matches and
    drops those that fail validation. Spans of different kinds may overlap. A null text produces an empty array.
    """
    spans = sort_spans(F.concat(*(_detect_spans(text, kind) for kind in DETECTORS)))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(SPANS_TYPE))


def entity_of(span: Column) -> Column:
    """Return a hash key for the span's entity, ignoring case and the separators in card and phone numbers."""
    normalised = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.xxhash64(span["kind"], normalised)
