"""Strict, schemaless JSON object parsing built on ``from_json``.

When parsing into a map of strings, ``from_json`` does not distinguish ``12`` from ``"12"``, ignores content after
the first object and keeps duplicate keys. This module handles these cases inside the JVM, deduplicating keys
after parsing and applying two preprocessing steps:

* every string gets a marker space after its opening quote, so the parsed *token* retains its JSON type;
* the text is wrapped in an array with a trailing unmarked sentinel, which is parsed as the second element only
  if the text was exactly one value.

``parse_object`` returns an object's *members* as a map. The other functions read members and their tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderworks.functions.binding import let

_STRING_MARKER = " "
_REST_OF_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+"?'
# Within a token, strings carry the marker and non-finite numbers are quoted.
_UNMARK_PATTERN = rf'(?s)("){_STRING_MARKER}({_REST_OF_STRING})|"(NaN|-?Infinity)"'
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def _mark_strings(text: Column) -> Column:
    """Insert a marker space after every unescaped quote. After a closing quote, it is ignored as whitespace."""
    marked = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))
    return F.replace(marked, F.lit(rf"\"{_STRING_MARKER}"), F.lit(r"\""))


def _has_unsupported_infinity(text: Column) -> Column:
    """Check for an unquoted +INF, -INF or +Infinity, which the parser would otherwise accept as a number."""
    outside_strings = F.regexp_replace(text, f'(?s)"{_REST_OF_STRING}', "")
    return (text.contains("INF") | text.contains("+Inf")) & outside_strings.rlike(
        r"\+I|-IN"
    )


def _deduplicate_keys(members: Column) -> Column:
    keys, size = F.map_keys(members), F.size(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"]) + index
        == size,
    )
    return F.when(F.size(F.array_distinct(keys)) == size, members).otherwise(
        F.map_from_entries(last_entries)
    )


def _extract_single_object(values: Column) -> Column:
    is_single_object = (F.size(values) == 2) & F.map_contains_key(
        F.get(values, 1), "end"
    )
    return F.when(is_single_object, _deduplicate_keys(F.get(values, 0)))


def parse_object(payload: Column) -> Column:
    """Parse a binary payload into a map of members. Return null unless it is valid UTF-8 and exactly one JSON object.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` parse as numbers. Duplicate keys keep their last value. Keys of
    50,000 or more characters and nesting over 1,000 levels exceed Spark's non-configurable limits and also yield null.
    """
    marked = F.when(
        ~_has_unsupported_infinity(payload.cast("string")),
        _mark_strings(decode_utf8(payload)),
    )
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":0}]'))
    return let(
        F.from_json(wrapped, "array<map<string,string>>", _PARSER_OPTIONS),
        _extract_single_object,
    )


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def encode_object(*fields: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize columns as a UTF-8 encoded JSON object. NaN and infinite values are quoted."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()}
    ).cast("binary")


def member(members: Column, key: str) -> Column:
    """Return the token for a key, or null if the key is missing. A JSON null yields the token ``"null"``."""
    return F.coalesce(
        members[_STRING_MARKER + key],
        F.when(F.map_contains_key(members, _STRING_MARKER + key), "null"),
    )


def drop_keys(members: Column, keys: Sequence[str]) -> Column:
    """Remove the given keys from the members map."""
    return F.map_filter(
        members, lambda key, _: ~key.isin([_STRING_MARKER + name for name in keys])
    )


def entry_token(value: Column) -> Column:
    """Return the token for an exploded member value, mapping null to ``"null"``."""
    return F.coalesce(value, F.lit("null"))


def as_string(token: Column) -> Column:
    """Return the decoded text of a string token or member key, or null for other types."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def as_number(token: Column) -> Column:
    """Return the value of a number token, or null for other types, including quoted numbers."""
    return F.when(
        ~token.startswith(_STRING_MARKER),
        F.replace(token, F.lit('"')).try_cast("double"),
    )


def as_double(token: Column) -> Column:
    """Parse a token as a double, accepting numbers and the strings ``NaN``, ``Infinity`` and ``-Infinity``."""
    is_non_finite_string = token.isin([_STRING_MARKER + name for name in _NON_FINITE])
    return F.when(
        is_non_finite_string, F.substr(token, F.lit(2)).try_cast("double")
    ).otherwise(as_number(token))


def as_boolean(token: Column) -> Column:
    """Return the value of a boolean token, or null for other types."""
    return F.when(token == "true", True).when(token == "false", False)


def kind_of(token: Column) -> Column:
    """Return a token's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        F.when(token.startswith(_STRING_MARKER), "string")
        .when(token == "null", "null")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def encode_value(value: Column) -> Column:
    """Serialize a string, number or null as JSON. NaN and infinite values are quoted."""
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def as_json(token: Column) -> Column:
    """Serialize a token back to equivalent JSON text."""
    quoted = encode_value(as_string(token))
    unmarked = F.regexp_replace(token, _UNMARK_PATTERN, "$1$2$3")
    return (
        F.when(token.startswith(_STRING_MARKER), quoted)
        .when(token.contains('"'), unmarked)
        .otherwise(token)
    )
