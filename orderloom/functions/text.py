"""String helpers for missing values, column length limits and place name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    collate,
    length,
    lit,
    lower,
    reflect,
    regexp_replace,
    rtrim,
    split,
    substring,
    trim,
    when,
)

# Strings that represent a missing value in CSV exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_marker(text: Column) -> Column:
    return array_contains(split(lit(",".join(MISSING_MARKERS)), ","), text)


def marker_to_null(text: Column) -> Column:
    return when(~is_missing_marker(text), text)


def is_too_long(text: Column, max_length: int) -> Column:
    """Check whether text exceeds `max_length`, ignoring trailing spaces as SQL does for VARCHAR."""
    return length(rtrim(text)) > max_length


def trim_excess_padding(text: Column, max_length: int) -> Column:
    """Trim trailing spaces beyond `max_length`. Text that would still be too long is returned unchanged."""
    return when(is_too_long(text, max_length), text).otherwise(
        substring(text, 1, max_length)
    )


def folded_name(name: Column) -> Column:
    """Normalize a name for matching by stripping accents, lowercasing and collapsing whitespace."""
    # Spark has no Unicode NFD function, so call its bundled ICU library.
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(False)
    )
    unaccented = regexp_replace(decomposed, r"\p{M}", "")
    # The UNICODE collation lowercases using the root locale, regardless of the JVM's default locale.
    lowercased = collate(lower(collate(unaccented, "UNICODE")), "UTF8_BINARY")
    return when(name.isNotNull(), trim(regexp_replace(lowercased, r"[ \t\r\n]+", " ")))
