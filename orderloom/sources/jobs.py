"""Ingestion jobs that read an extract's `raw_` tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from orderloom.schema import MISSING_NUMBER
from orderloom.sources.extract import Extract
from orderloom.sources.layout import REVIEWS
from orderloom.sources.reviews import profile_fields, land_reviews
from orderloom.storage.scratch import new_scratch_folder


def read_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews as typed rows, with -1 for missing or invalid scores. Flag and quarantine corrupt documents."""
    reviews = land_reviews(
        Extract.from_parquet(spark, data_dir).raw(REVIEWS),
        new_scratch_folder(spark, "reviews"),
    )
    return reviews.withColumn(
        "score", when(~col("is_corrupt"), coalesce("score", lit(MISSING_NUMBER)))
    )


def review_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the review collection's observed schema: top-level fields, their JSON types and frequencies."""
    return profile_fields(Extract.from_parquet(spark, data_dir).raw(REVIEWS))
