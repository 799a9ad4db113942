"""Ingest raw CSV files as cleaned, sequentially numbered records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderloom.operators.constraints import REASONS_COLUMN, filter_valid_rows, rejected
from orderloom.operators.frames import markers_to_null
from orderloom.sources.files import number_records, read_csv
from orderloom.sources.layout import ITEMS, Source
from orderloom.storage.folder import Folder
from orderloom.storage.scratch import materialize, new_scratch_folder

log = logging.getLogger(__name__)


def read_records(
    spark: SparkSession, path: str, source: Source, quarantine: Folder | None = None
) -> DataFrame:
    """Read a source's required columns from CSV, with nulls for missing values and a 1-based `record_no`.

    Malformed records are written to `quarantine`, which must be a new folder and defaults to a scratch folder.
    """
    valid_df, malformed_df = read_csv(spark, path, source)
    if malformed_count := malformed_df.count():
        quarantine = quarantine or new_scratch_folder(spark, "unreadable-records")
        quarantine.save(malformed_df)
        log.warning(
            "%s: %d unreadable records are in %s",
            path,
            malformed_count,
            quarantine.path,
        )
    return number_records(markers_to_null(valid_df.drop(*source.optional)))


def ingest_items(
    path: str, output: Folder, quarantine: Folder | None = None
) -> DataFrame:
    """Write the item files at `path` as a typed table with the warehouse's column names, and return it."""
    return output.save(
        read_records(output.spark, path, ITEMS, quarantine).withColumnRenamed(
            "price", "product_price"
        )
    )


def ingest_source(path: str, source: Source, output: Folder) -> DataFrame:
    """Write a source's valid records to the typed `records` table and its malformed records to `quarantine`.

    Returns all records in one `record_no` sequence: valid ones with their values, malformed ones with a `problem`.
    """
    valid_df, malformed_df = read_csv(output.spark, path, source)
    error_type = when(
        col(REASONS_COLUMN).startswith("surplus_fields"), "surplus_fields"
    ).otherwise("bad_number")
    errors_df = malformed_df.withColumn("problem", error_type)
    numbered_df = materialize(
        number_records(
            markers_to_null(valid_df).unionByName(errors_df, allowMissingColumns=True)
        )
    )
    ingested_df = (output / "records").save(
        filter_valid_rows(numbered_df).select("record_no", *source.columns)
    )
    quarantined_df = (output / "quarantine").save(
        rejected(numbered_df).drop(*source.columns)
    )
    return ingested_df.unionByName(
        quarantined_df.select("record_no", "problem"), allowMissingColumns=True
    )
