"""UUID key helpers. Spark has no UUID type, so keys are lowercase strings in 8-4-4-4-12 format."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    unhex,
    when,
)

CANONICAL_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# The 1-based start position and length, in bytes, of each group in a canonical UUID.
UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def canonical_id(spelled: Column) -> Column:
    """Normalize an id to canonical UUID format, or return null if it is malformed.

    Accepts any letter case, hyphens, enclosing braces and the `urn:` and `uuid:` prefixes, but not whitespace.
    """
    unprefixed = replace(replace(spelled, lit("urn:")), lit("uuid:"))
    hex_digits = replace(btrim(unprefixed, lit("{}")), lit("-"))
    # Fast path: nearly all ids are already plain hex digits and never reach the second branch.
    return coalesce(_hex_to_uuid(spelled), _hex_to_uuid(hex_digits))


def surrogate_id(table_name: Column | str, natural_key: Column) -> Column:
    """Hash a natural key into a surrogate key that is deterministic across task retries and reruns."""
    return _hyphenate(md5(concat_ws(":", lit(table_name), natural_key.cast("string"))))


def pack_id(col_name: str) -> Column:
    """Encode a string column as binary: 16 bytes for a canonical UUID, 17 for its unhyphenated form, more otherwise.

    The encoding is lossless, so packed values are equal if and only if the original strings are.
    """
    return expr(rf"""CASE
        WHEN `{col_name}` RLIKE r'\A[0-9a-f]{{32}}\z' THEN concat(unhex(`{col_name}`), X'00')
        WHEN `{col_name}` RLIKE r'\A{CANONICAL_UUID_PATTERN}\z' THEN unhex(replace(`{col_name}`, '-'))
        ELSE concat(unhex(repeat('00', 18)), CAST(`{col_name}` AS BINARY)) END""")


def unpack_id(col_name: str) -> Column:
    """Decode a column produced by `pack_id` back to the original string."""
    groups = ", ".join(
        f"hex(substring(`{col_name}`, {start}, {size}))"
        for start, size in UUID_BYTE_GROUPS
    )
    return expr(f"""CASE length(`{col_name}`)
        WHEN 16 THEN lower(concat_ws('-', {groups}))
        WHEN 17 THEN lower(hex(substring(`{col_name}`, 1, 16)))
        ELSE CAST(substring(`{col_name}`, 19) AS STRING) END""")


def min_id(col_name: str) -> Column:
    """Return the `min` of a string column. Canonical UUIDs are shuffled as binary, which preserves sort order."""
    text = col(col_name)
    is_canonical = text.rlike(rf"\A{CANONICAL_UUID_PATTERN}\z")
    min_binary = F.min(when(is_canonical, unhex(replace(text, lit("-")))))
    return least(_hyphenate(lower(F.hex(min_binary))), F.min(when(~is_canonical, text)))


def _hex_to_uuid(text: Column) -> Column:
    return when(text.rlike(r"\A\p{XDigit}{32}\z"), _hyphenate(lower(text)))


def _hyphenate(hex_digits: Column) -> Column:
    return regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
