"""Review documents: one JSON object per row, exported from a schemaless collection."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from orderloom.functions.documents import (
    DUPLICATE_KEY_PREFIX,
    get_integer_field,
    json_type,
    parse_json_object,
    get_string_field,
)
from orderloom.functions.numbers import safe_divide
from orderloom.functions.times import parse_timestamp
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import scalar_aggregate, with_columns_evaluated_once
from orderloom.schema import MISSING_NUMBER
from orderloom.storage.folder import Folder
from orderloom.storage.scratch import checkpoint, materialize


def documents_from_rows(df: DataFrame, order_by: str = POSITION_COLUMN) -> DataFrame:
    """Serialize a DataFrame with one column per field, such as a database connector's output, to JSON documents.

    `order_by` names the column that determines an order's first review, such as `_id`, and may have any sortable
    type. Nulls sort last. Ties are broken by descending score, with missing or invalid scores treated as -1.
    """
    fields = [df[f"`{name}`"] for name in df.columns if name != POSITION_COLUMN]
    documents = df.select(
        col(order_by).alias("place"), to_json(struct(*fields)).alias("doc")
    )
    if order_by == POSITION_COLUMN:
        return documents.toDF(POSITION_COLUMN, "doc")
    score = coalesce(
        get_integer_field(col("parsed"), "review_score"), lit(MISSING_NUMBER)
    )
    scored_df = _with_parsed(documents).select("place", "doc", score.alias("score"))
    sort_keys = asc_nulls_last("place"), desc("score"), "doc"
    sorted_df = scored_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Positions may have gaps, so one sort is enough. Materialize them because range bounds vary between evaluations.
    return materialize(
        sorted_df.select(monotonically_increasing_id().alias(POSITION_COLUMN), "doc")
    )


def parse_reviews(documents: DataFrame) -> DataFrame:
    """Parse each `doc` of a batch or streaming DataFrame into typed columns.

    A document that isn't exactly one JSON object is flagged `is_corrupt`, and its fields are null. `score` is
    parsed from a number or a string, and is null if missing or invalid.
    """
    parsed = col("parsed")
    return _with_parsed(documents).select(
        POSITION_COLUMN,
        get_string_field(parsed, "_id").alias("review_id"),
        get_string_field(parsed, "order_id").alias("order_id"),
        get_integer_field(parsed, "review_score").alias("score"),
        parse_timestamp(get_string_field(parsed, "review_created_at")).alias(
            "created_at"
        ),
        get_string_field(parsed, "review_comment").alias("review_comment"),
        parsed.isNull().alias("is_corrupt"),
        "doc",
    )


def land_reviews(documents: DataFrame, output: Folder) -> DataFrame:
    """Write and return the typed `reviews` table, saving the raw text of corrupt documents to `quarantine`."""
    parsed_df = parse_reviews(documents).withColumn(
        "doc", when(col("is_corrupt"), col("doc"))
    )
    landed_df = (output / "reviews").save(parsed_df)
    (output / "quarantine").save(
        landed_df.filter("is_corrupt").select(POSITION_COLUMN, "doc")
    )
    return landed_df.drop("doc")


def profile_fields(documents: DataFrame) -> DataFrame:
    """Compute the frequency of each top-level field and JSON type across the valid documents."""
    valid_df = _with_parsed(documents).filter(col("parsed").isNotNull())
    fields = valid_df.lateralJoin(
        documents.sparkSession.tvf.variant_explode_outer(col("parsed").outer())
    )
    # Each document has one field at position 0, or one null row if empty, so the same pass also counts documents.
    counts = checkpoint(
        fields.groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        ).agg(
            count("*").alias("doc_count"),
            F.min(POSITION_COLUMN).alias("first_pos"),
            count_if(coalesce("pos", lit(0)) == 0).alias("leading"),
        )
    )
    return counts.filter(~col("field_name").startswith(DUPLICATE_KEY_PREFIX)).select(
        "field_name",
        "json_type",
        "doc_count",
        safe_divide(col("doc_count"), scalar_aggregate(counts, F.sum("leading"))).alias(
            "doc_share"
        ),
        "first_pos",
    )


def _with_parsed(documents: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        documents, parsed=_parsed_doc(documents.sparkSession.sparkContext)
    )


@lru_cache(maxsize=1)
def _parsed_doc(application: SparkContext) -> Column:
    """Build the expression that parses `doc`. Cached per application because building it takes many JVM calls."""
    return parse_json_object(col("doc"))
