"""Format-independent access to a source system extract."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.functions.times import to_iso_format
from orderloom.operators.frames import markers_to_null
from orderloom.session import run_concurrently
from orderloom.sources.files import read_csv, read_json_lines
from orderloom.sources.layout import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SOURCES,
    Source,
)
from orderloom.sources.reviews import parse_reviews
from orderloom.storage.folder import Folder


class Extract:
    """The six sources of an extract, each loaded on first access.

    `raw` returns a source as delivered. The properties return it with missing-value markers converted to null.
    `unreadable` holds the malformed records, tagged with their `source`, or is None if there are none.
    """

    def __init__(
        self,
        reader: Callable[[Source], DataFrame],
        malformed_df: DataFrame | None = None,
    ):
        self.raw = cache(reader)
        self.unreadable = malformed_df

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Extract:
        """Read an extract landed as `<folder>/<source name>.parquet`."""
        return cls(
            lambda source: _get_landing_path(spark, folder, source).read(source.schema)
        )

    @classmethod
    def from_frames(cls, source_dfs: Mapping[Source, DataFrame]) -> Extract:
        """Create an extract from DataFrames that match their source schemas."""
        return cls(source_dfs.__getitem__)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        paths: Mapping[Source, str],
        timestamp_format: str | None = None,
    ) -> Extract:
        """Read an extract from CSV files and JSON Lines reviews, to load directly or land with `to_parquet`.

        CSV files are parsed and materialized eagerly, so the `file_pos` of a quarantined record is stable.
        Pass a `timestamp_format`, such as `dd/MM/yyyy HH:mm`, if purchase timestamps aren't in ISO format.
        """
        malformed_dfs = []

        def read_source(source: Source) -> DataFrame:
            if source is REVIEWS:
                return read_json_lines(spark, paths[source])
            valid_df, malformed_df = read_csv(spark, paths[source], source)
            if not malformed_df.isEmpty():
                malformed_dfs.append(
                    malformed_df.select(lit(source.name).alias("source"), "*")
                )
            if source is ORDERS and timestamp_format:
                purchased_at = to_iso_format(
                    col("order_purchase_timestamp"), timestamp_format
                )
                valid_df = valid_df.withColumn("order_purchase_timestamp", purchased_at)
            return valid_df

        source_dfs = run_concurrently(spark, read_source, paths)
        return cls(
            source_dfs.__getitem__,
            reduce(DataFrame.union, malformed_dfs) if malformed_dfs else None,
        )

    def with_reviews(self, documents: DataFrame) -> Extract:
        """Return a copy with the reviews replaced by `documents`, such as the output of `documents_from_rows`."""
        return Extract(
            lambda source: documents if source is REVIEWS else self.raw(source),
            self.unreadable,
        )

    def to_parquet(self, spark: SparkSession, folder: str) -> None:
        """Write the raw sources and any `unreadable_records` to `folder`, which must not already hold an extract."""
        run_concurrently(
            spark,
            lambda source: _get_landing_path(spark, folder, source).write(
                self.raw(source)
            ),
            SOURCES,
        )
        if self.unreadable is not None:
            (Folder(spark, folder) / "unreadable_records.parquet").write(
                self.unreadable
            )

    @cached_property
    def orders(self) -> DataFrame:
        return markers_to_null(self.raw(ORDERS))

    @cached_property
    def items(self) -> DataFrame:
        return markers_to_null(self.raw(ITEMS))

    @cached_property
    def payments(self) -> DataFrame:
        return markers_to_null(self.raw(PAYMENTS))

    @cached_property
    def customers(self) -> DataFrame:
        return markers_to_null(self.raw(CUSTOMERS))

    @cached_property
    def products(self) -> DataFrame:
        return markers_to_null(self.raw(PRODUCTS))

    @cached_property
    def reviews(self) -> DataFrame:
        """The parsed reviews, excluding corrupt documents."""
        return (
            parse_reviews(self.raw(REVIEWS))
            .filter("NOT is_corrupt")
            .drop("is_corrupt", "doc")
        )


def _get_landing_path(spark: SparkSession, folder: str, source: Source) -> Folder:
    return Folder(spark, folder) / f"{source.name}.parquet"
