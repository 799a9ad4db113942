"""Strict JSON parsing and typed field accessors for parsed documents."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Prefix for JSON keys that were renamed to make them unique.
DUPLICATE_KEY_PREFIX = "\x00repeated "
# Matches a string (with its trailing colon if it is a key), a brace, or any text in between.
JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}]|".*+|[^"{}]++'


def parse_json_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one valid JSON object.

    Duplicate top-level keys resolve to the last value. Spark's parser rejects duplicate keys at any depth,
    so rejected text is retried with all other keys renamed using `DUPLICATE_KEY_PREFIX`.
    """
    return when(
        text.rlike(r"\A\s*\{"),
        coalesce(
            _parse_single_json_value(text),
            _parse_single_json_value(_rename_duplicate_keys(text)),
        ),
    )


def get_string_field(document: Column, field_name: str) -> Column:
    return try_variant_get(document, f"$.{field_name}", "string")


def get_integer_field(document: Column, field_name: str) -> Column:
    """Read a number or plain decimal string as an int, truncating toward zero. Return null if invalid or out of range."""
    text = get_string_field(document, field_name)
    integer_part = regexp_extract(text, r"\A(-?\d+)(\.\d+)?\z", 1).try_cast("int")
    # Strings stay quoted when serialized to JSON, so exponent notation is accepted only for JSON numbers.
    as_json = to_json(try_variant_get(document, f"$.{field_name}", "variant"))
    return coalesce(integer_part, as_json.try_cast("double").try_cast("int"))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "ARRAY", "array")
        .when(spark_type == "OBJECT", "object")
        .otherwise("number")
    )


def _parse_single_json_value(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is a single JSON value with no trailing content.

    Spark's parser stops after the first value and ignores the rest. Parsing `[text, checksum]` forces it to
    consume the whole input: the checksum is the second element only if there is no trailing content.
    """

    def parse(json_text: Column) -> Column:
        checksum = xxhash64(json_text)
        pair = try_parse_json(
            concat(lit("["), json_text, lit(","), checksum.cast("string"), lit("]"))
        )
        verified = F.filter(
            array(pair),
            lambda parsed: try_variant_get(parsed, "$[1]", "long") == checksum,
        )
        return try_variant_get(get(verified, 0), "$[0]", "variant")

    return transform(array(text), parse)[0]


def _rename_duplicate_keys(text: Column) -> Column:
    """Add a unique prefix to every key except the last occurrence of each top-level key, compared as raw text."""
    prefix = json.dumps(DUPLICATE_KEY_PREFIX)[:-1]

    def make_state(depth: Column, seen_keys: Column, suffix: Column) -> Column:
        return struct(
            depth.alias("depth"), seen_keys.alias("names"), suffix.alias("rest")
        )

    def prepend_token(acc: Column, token: Column) -> Column:
        is_key = token.startswith('"') & token.endswith(":")
        keep_key = is_key & (acc.depth == 1) & ~array_contains(acc.names, token)
        renamed = format_string(
            "%s%d:%s", lit(prefix), octet_length(acc.rest), substr(token, lit(2))
        )
        return make_state(
            acc.depth + when(token == "}", 1).when(token == "{", -1).otherwise(0),
            when(keep_key, array_append(acc.names, token)).otherwise(acc.names),
            concat(when(is_key & ~keep_key, renamed).otherwise(token), acc.rest),
        )

    tokens = transform(
        regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 0),
        lambda t: regexp_replace(t, r'"\s++:\z', '":'),
    )
    initial_state = make_state(lit(0), array().cast("array<string>"), lit(""))
    return aggregate(reverse(tokens), initial_state, prepend_token).rest
