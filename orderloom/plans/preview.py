"""Preview a load without writing to the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.constraints import filter_valid_rows, conform_to_schema
from orderloom.operators.frames import create_literal_df
from orderloom.plans.fact import (
    normalize_order_keys,
    get_new_orders,
    append_missing_id_rejects,
)
from orderloom.plans.load import extract_candidate_builders
from orderloom.plans.orders import build_detailed_orders
from orderloom.schema import DIM_TIME, Star, Table
from orderloom.session import run_concurrently
from orderloom.sources.extract import Extract
from orderloom.storage.scratch import materialize


class EmptyStar:
    """A star schema in which every table is empty."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def read(self, table: Table) -> DataFrame:
        return create_literal_df(self._spark, [], table.schema)


class StarPreview:
    """A view of a star schema that unions its stored rows with the valid candidate rows."""

    def __init__(self, star: Star, candidates: Mapping[Table, DataFrame]):
        self._star = star
        self._offered = candidates

    def read(self, table: Table) -> DataFrame:
        stored = self._star.read(table)
        return (
            stored.union(
                conform_to_schema(filter_valid_rows(self._offered[table]), table)
            )
            if table in self._offered
            else stored
        )


def dry_run(extract: Extract, star: Star, time_ids: bool = False) -> DataFrame:
    """Return the candidate fact rows that a load would produce, with their rejection `reasons`.

    A missing time member never causes a rejection, so the time dimension (the largest) is skipped unless
    `time_ids` is set.
    """
    orders = materialize(normalize_order_keys(build_detailed_orders(extract)))
    builders = extract_candidate_builders(orders, extract)
    tables = [table for table in builders if time_ids or table is not DIM_TIME]
    candidates = run_concurrently(
        orders.sparkSession,
        lambda table: materialize(builders[table](star.read(table))),
        tables,
    )
    return append_missing_id_rejects(
        get_new_orders(orders, StarPreview(star, candidates), time_ids), extract.orders
    )
