"""Pipeline steps that build, stage, cast and merge the dimension and fact tables from an extract."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from orderloom.operators.constraints import (
    REASONS_COLUMN,
    filter_valid_rows,
    cast_to_field,
    conform_to_schema,
    overflows,
)
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.plans import dimensions
from orderloom.plans.dimensions import SOURCE_KEY, catalogue_candidate_builders
from orderloom.plans.fact import normalize_order_keys
from orderloom.plans.load import Load
from orderloom.plans.orders import (
    build_detailed_orders,
    deduplicate_customers,
    deduplicate_orders,
    build_orders_with_payments,
)
from orderloom.plans.preview import EmptyStar, dry_run
from orderloom.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_ORDER,
    MEASURES,
    Table,
)
from orderloom.sources.extract import Extract
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.scratch import new_scratch_folder
from orderloom.storage.tables import BATCH
from orderloom.storage.warehouse import ParquetWarehouse


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status dimension after an initial load."""
    orders_df = deduplicate_orders(Extract.from_parquet(spark, data_dir).orders)
    return _build_initial_members(DIM_ORDER_STATUS, dimensions.new_statuses, orders_df)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after an initial load."""
    return _build_initial_members(
        DIM_TIME,
        dimensions.new_times,
        deduplicate_orders(Extract.from_parquet(spark, data_dir).orders),
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after an initial load."""
    extract = Extract.from_parquet(spark, data_dir)
    orders_df = normalize_order_keys(deduplicate_orders(extract.orders))
    return _build_initial_members(
        DIM_CUSTOMER,
        dimensions.new_customers,
        orders_df,
        deduplicate_customers(extract.customers),
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after an initial load."""
    return _build_initial_members(
        DIM_PRODUCT,
        dimensions.new_products,
        Extract.from_parquet(spark, data_dir).products,
    )


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method dimension after an initial load."""
    orders_df = build_orders_with_payments(Extract.from_parquet(spark, data_dir))
    return _build_initial_members(
        DIM_PAYMENT_METHOD, dimensions.new_payment_methods, orders_df
    )


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after an initial load."""
    validated_df = dry_run(
        Extract.from_parquet(spark, data_dir), EmptyStar(spark), time_ids=True
    )
    return conform_to_schema(filter_valid_rows(validated_df), FACT_ORDER)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order measures to the fact table's types (money rounded to cents, counts as smallint), or null on overflow."""
    fields = [FACT_ORDER[measure] for measure in MEASURES]
    measures = (
        when(~overflows(field), cast_to_field(field)).alias(field.name)
        for field in fields
    )
    return build_detailed_orders(Extract.from_parquet(spark, data_dir)).select(
        "order_id", *measures
    )


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension's staging table: new products with any rejection reasons."""
    products_df = Extract.from_parquet(spark, data_dir).products
    existing_df = Snapshot(spark, data_dir).read(DIM_PRODUCT)
    load = Load(ParquetWarehouse(new_scratch_folder(spark, "warehouse")))
    staged = load.stage(DIM_PRODUCT, dimensions.new_products(products_df, existing_df))
    load.stages.drop_at_exit()
    return staged.rows.select(
        POSITION_COLUMN, SOURCE_KEY, *DIM_PRODUCT.columns, REASONS_COLUMN
    )


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue twice into a copy of the product dimension and return the inserts, one per new product."""
    warehouse = Snapshot(spark, data_dir).working_copy([DIM_PRODUCT])
    for _ in range(2):
        with Load(warehouse) as load:
            load.merge_dimensions(
                catalogue_candidate_builders(
                    Extract.from_parquet(spark, data_dir).products
                )
            )
    return warehouse.inserts(DIM_PRODUCT).read(after=0).drop(BATCH)


def _build_initial_members(
    table: Table, build_candidates: Callable[..., DataFrame], *source_dfs: DataFrame
) -> DataFrame:
    empty_df = EmptyStar(source_dfs[0].sparkSession).read(table)
    return conform_to_schema(
        filter_valid_rows(build_candidates(*source_dfs, empty_df)), table
    )
