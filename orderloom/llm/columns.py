"""Column expressions shared by the text operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY = ["document", "version"]


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def to_valid_utf8(text_col: str) -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the non-null `DOCUMENT_KEY` columns, which identify and order documents even with null or duplicate ids.

    Null ids sort last, and a content hash distinguishes different texts with the same id. Rows with the same
    id and text share a key.
    """
    return [
        coalesce(col(id_col).cast("long"), lit(MAX_DOC_ID)).alias("document"),
        xxhash64(utf8_bytes(text_col), col(id_col).isNull()).alias("version"),
    ]


def row_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")
