"""Parse a line as exactly one JSON object.

``from_json`` stops after the first value and ignores the rest. To detect trailing text and
concatenated packets, the line is wrapped in an envelope and parsed as the first of two array
elements. The second is a random sentinel that no device can predict, so it is only parsed in that
position if the line was a single value.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_SENTINEL_KEY = "s" + secrets.token_hex(8)
_CORRUPT_RECORD_COLUMN = "damage"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxNumLen", "maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_ANY_TOKEN = rf'{_STRING_TOKEN}(?:\s*+:)?|[\[\]{{}},]|[^"\[\]{{}},]++'
_AMBIGUOUS_STRING_PATTERN = r'\A(?:[\[{"]|-?(?:Infinity|\d++(?:\.\d++)?(?:E-?\d++)?)\z)'
_NUMBER_PATTERN = (
    r"(?i)\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?) *\z"
)

# What Spark returns for the unquoted tokens Infinity and -Infinity when parsing them as strings.
_BARE_INFINITY = '"Infinity"'
_BARE_MINUS_INFINITY = '"-Infinity"'

# The parser's key length limit is not configurable, so in lines long enough to reach it, valid keys
# are truncated to their first 256 characters.
_MAX_KEY_LENGTH = 50_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY_OR_STRING = rf'("{_CHARACTER}{{256}}){_CHARACTER}*+("\s*+:)|({_STRING_TOKEN})'


def _parse_with_envelope(
    line: Column, element_type: DataType, sentinel_field: str
) -> Column:
    schema = StructType(
        [
            StructField(_SENTINEL_KEY, ArrayType(element_type)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    sentinel = to_json(create_map(lit(sentinel_field), lit(_SENTINEL_KEY)))
    truncated = regexp_replace(line, _LONG_KEY_OR_STRING, "$1$2$3")
    line = when(octet_length(line) > _MAX_KEY_LENGTH, truncated).otherwise(line)
    envelope_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), line, lit(","), sentinel, lit("]}")
    )
    return from_json(envelope_json, schema, _OPTIONS)


def _has_unsupported_infinity(line: Column) -> Column:
    """Detect unquoted +Infinity, +INF and -INF, which Spark accepts but packets may not contain."""
    is_candidate = line.contains("INF") | line.contains("+Inf")
    return is_candidate & regexp_replace(line, _STRING_TOKEN, "").rlike(r"INF|\+Inf")


def parse_object(line: Column, keys: list[str]) -> Column:
    """Parse the distinct top-level ``keys``. Return null unless ``line`` is exactly one object.

    If a key is repeated in the line, its last value is used. Values are returned as strings in
    fields named ``f0``, ``f1`` and so on, since JSON keys may differ only in case. The result is a
    single-row generator, which blocks predicate pushdown so that downstream filters cannot make
    Spark parse the line a second time.
    """
    element_type = StructType([StructField(key, StringType()) for key in keys])
    positional_fields = ", ".join(f"f{index}: string" for index in range(len(keys)))
    envelope = _parse_with_envelope(line, element_type, keys[0]).cast(
        f"struct<items: array<struct<{positional_fields}>>, {_CORRUPT_RECORD_COLUMN}: string>"
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinel = (size(items) == 2) & (get(items, 1)["f0"] == _SENTINEL_KEY)
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & has_sentinel
            & ~_has_unsupported_infinity(line)
        )
        return when(is_valid, get(items, 0))

    return explode(transform(array(envelope), unwrap_envelope))


def _extract_raw_value(key: str, line: Column) -> Column:
    """Extract the raw text of the last top-level value of ``key`` from a well-formed line.

    This scans every token in the line, so use it only for the few values that are ambiguous after
    parsing.
    """
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )

    def consume_token(state: Column, token: Column) -> Column:
        is_top_level = state["depth"] == 1
        is_target_key = is_top_level & token.rlike(rf'\A"{key_pattern}"\s*:')
        in_value = state["inside"] & ~(is_top_level & token.isin(",", "}"))
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        text = when(is_target_key, "").when(in_value, concat(state["text"], token))
        return struct(
            depth.alias("depth"),
            (is_target_key | in_value).alias("inside"),
            text.otherwise(state["text"]).alias("text"),
        )

    initial_state = expr("struct(0 AS depth, false AS inside, '' AS text)")
    final_state = aggregate(
        regexp_extract_all(line, lit(_ANY_TOKEN), 0), initial_state, consume_token
    )
    return btrim(final_state["text"], lit(" \t\r\n"))


def to_text(value: Column, key: str, line: Column) -> Column:
    """Return the ``value`` of ``key`` as a decoded string, or as raw JSON text for other types.

    Spark re-serializes non-string values (1.50 becomes 1.5), so those are read from the raw line.
    """
    unquoted = regexp_substr(_extract_raw_value(key, line), lit(r'(?s)\A[^"].*'))
    return coalesce(when(value.rlike(_AMBIGUOUS_STRING_PATTERN), unquoted), value)


def to_number(value: Column, key: str, line: Column) -> Column:
    """Parse a decimal number or infinity as a double. Return null for NaN, ``41f``, hex, etc."""
    maybe_bare_infinity = value.isin(_BARE_INFINITY, _BARE_MINUS_INFINITY)
    raw_value = when(maybe_bare_infinity, _extract_raw_value(key, line))
    return (
        when(value.rlike(_NUMBER_PATTERN), value)
        .otherwise(raw_value)
        .try_cast("double")
    )


def extract_field_types(line: Column) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field of a well-formed line, in order.

    Values are parsed as strings, which makes ``5`` and ``"5"`` indistinguishable, so every string
    is first prefixed with a letter that no other JSON value starts with.
    """
    prefixed_line = regexp_replace(line, _STRING_TOKEN, '"s$1"')
    fields = get(
        _parse_with_envelope(
            prefixed_line, MapType(StringType(), StringType()), _SENTINEL_KEY
        )[_SENTINEL_KEY],
        0,
    )

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .otherwise("number")
        )
        field_name = substr(entry["key"], lit(2))
        return struct(field_name.alias("field_name"), json_type.alias("json_type"))

    return transform(map_entries(fields), infer_field_type)
