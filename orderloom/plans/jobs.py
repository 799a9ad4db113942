"""Load jobs for a data folder containing an extract's `raw_` tables and a snapshot's `stored_` tables.

The folder is never modified. Each job simulates a real load: it writes to a new warehouse in the session's
shared folder, either empty or copied from the snapshot, and returns the result read back from it.
"""

from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from orderloom.operators.constraints import REASONS_COLUMN, rejected
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import create_literal_df, packed
from orderloom.operators.joins import Lookup, enrich_packed
from orderloom.operators.sizing import partitions_for
from orderloom.plans import dimensions, orders
from orderloom.plans.backfill import backfill_by_year
from orderloom.plans.dimensions import SOURCE_KEY, CandidateBuilders
from orderloom.plans.fact import (
    normalize_order_keys,
    get_new_orders,
    lookup_surrogate_keys,
    append_missing_id_rejects,
)
from orderloom.plans.flat import (
    denormalize_orders,
    join_dimension_attributes,
    compute_table_totals,
)
from orderloom.plans.history import build_location_history, count_status_transitions
from orderloom.plans.items import load_items
from orderloom.plans.load import Load, extract_candidate_builders, load_extract
from orderloom.plans.preview import dry_run
from orderloom.plans.retry import retry_quarantine
from orderloom.plans.strict import load_strictly
from orderloom.plans.upsert import (
    compare_with_stored,
    upsert_catalogue,
    upsert_extract,
    with_outcomes,
)
from orderloom.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_TIME,
    DIMENSIONS,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    TABLES,
)
from orderloom.session import run_concurrently
from orderloom.sources.extract import Extract
from orderloom.sources.layout import CSV_SOURCES
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.catalog import CatalogWarehouse
from orderloom.storage.database import DatabaseWarehouse, embedded_database
from orderloom.storage.scratch import materialize, new_scratch_folder
from orderloom.storage.warehouse import ParquetWarehouse


def wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine orders, items, payments, customers and reviews into one cleaned row per order."""
    return orders.build_wide_orders(Extract.from_parquet(spark, data_dir)).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_datetime",
        "number_of_items",
        "product_id",
        "product_price",
        "freight_value",
        "payment_value",
        "payment_method",
        "installments",
        *orders.LOCATION,
        "score",
    )


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's stored status, time and payment method keys to show which members are missing."""
    return lookup_surrogate_keys(
        orders.build_orders_with_payments(Extract.from_parquet(spark, data_dir)),
        Snapshot(spark, data_dir),
    )


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table creation twice on a warehouse with only three dimensions, and describe the stored columns."""
    warehouse = Snapshot(spark, data_dir).working_copy(
        [DIM_ORDER_STATUS, DIM_CUSTOMER, DIM_PRODUCT]
    )
    warehouse.create_tables()
    warehouse.create_tables()
    return warehouse.describe()


def load_dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the extract's new statuses and return the status dimension."""
    deduplicated = orders.deduplicate_orders(
        Extract.from_parquet(spark, data_dir).orders
    )
    return _merge_dimension(
        spark,
        data_dir,
        {DIM_ORDER_STATUS: partial(dimensions.new_statuses, deduplicated)},
    )


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the extract's new purchase timestamps and return the time dimension."""
    deduplicated = orders.deduplicate_orders(
        Extract.from_parquet(spark, data_dir).orders
    )
    return _merge_dimension(
        spark, data_dir, {DIM_TIME: partial(dimensions.new_times, deduplicated)}
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new customers who have an order and return the customer dimension."""
    extract = Extract.from_parquet(spark, data_dir)
    normalized_orders = normalize_order_keys(orders.deduplicate_orders(extract.orders))
    customers = orders.deduplicate_customers(extract.customers)
    return _merge_dimension(
        spark,
        data_dir,
        {DIM_CUSTOMER: partial(dimensions.new_customers, normalized_orders, customers)},
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all new catalogue products and return the product dimension."""
    products = Extract.from_parquet(spark, data_dir).products
    return _merge_dimension(
        spark, data_dir, dimensions.catalogue_candidate_builders(products)
    )


def load_dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new combinations of payment types and return the payment method dimension."""
    orders_with_payments = orders.build_orders_with_payments(
        Extract.from_parquet(spark, data_dir)
    )
    return _merge_dimension(
        spark,
        data_dir,
        {
            DIM_PAYMENT_METHOD: partial(
                dimensions.new_payment_methods, orders_with_payments
            )
        },
    )


def load_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return the stored fact table with its five foreign keys."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    load_extract(Extract.from_parquet(spark, data_dir), warehouse)
    return warehouse.read_marking_new(FACT_ORDER)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end load and return every order with its dimension attributes, flagging the new ones."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    load_extract(Extract.from_parquet(spark, data_dir), warehouse)
    return denormalize_orders(warehouse, warehouse.read_marking_new(FACT_ORDER))


def load_fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return the item fact table with each item's category and its order's purchase time."""
    extract = Extract.from_parquet(spark, data_dir)
    warehouse = Snapshot(spark, data_dir).working_copy()
    load_items(extract.items, warehouse, load_extract(extract, warehouse).load_id)
    time_lookup = Lookup(
        join_dimension_attributes(warehouse, "order_datetime").select(
            "order_id", "order_datetime"
        ),
        "order_id",
    )
    items = warehouse.read(FACT_ORDER_ITEM).withColumn(
        "item", xxhash64(*FACT_ORDER_ITEM.key_columns)
    )
    enriched = enrich_packed(
        items,
        Lookup(warehouse.read(DIM_PRODUCT), "product_id"),
        time_lookup,
        spread_by="item",
    )
    return enriched.select(
        *FACT_ORDER_ITEM.columns, "product_category", "order_datetime"
    )


def load_warehouse_bucketed(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Load into bucketed catalog tables and return the fact table. Bucketing avoids shuffling the stored keys."""
    extract = Extract.from_parquet(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    buckets = buckets or partitions_for(
        *map(snapshot.read, TABLES), *map(extract.raw, CSV_SOURCES)
    )
    warehouse = CatalogWarehouse(
        new_scratch_folder(spark, "warehouse"), f"trial_{uuid4().hex}", buckets
    )
    warehouse.create_tables()
    run_concurrently(
        spark, lambda table: warehouse.insert(table, snapshot.read(table)), TABLES
    )
    load_extract(extract, warehouse)
    return warehouse.read(FACT_ORDER)


def quarantined_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members a load would reject, with reasons. These are root causes of rejected orders."""
    extract = Extract.from_parquet(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    builders = extract_candidate_builders(
        materialize(normalize_order_keys(orders.build_detailed_orders(extract))),
        extract,
    )
    candidates = (
        build_candidates(snapshot.read(table)).select(
            lit(table.name).alias("table_name"),
            POSITION_COLUMN,
            SOURCE_KEY,
            REASONS_COLUMN,
        )
        for table, build_candidates in builders.items()
    )
    return rejected(reduce(DataFrame.union, candidates))


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders a load would reject, with all their reasons. Only the quarantine is written."""
    validated = dry_run(
        Extract.from_parquet(spark, data_dir), Snapshot(spark, data_dir)
    )
    quarantine = new_scratch_folder(spark, "quarantine").save(rejected(validated))
    return quarantine.select(
        POSITION_COLUMN, col(SOURCE_KEY).alias("order_id"), REASONS_COLUMN
    )


def load_warehouse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load and return the violations per check and the resulting row counts."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    report = load_strictly(Extract.from_parquet(spark, data_dir), warehouse)
    counts = warehouse.row_counts()
    load_summary = (
        report.committed,
        counts[FACT_ORDER],
        sum(counts[table] for table in DIMENSIONS),
    )
    return create_literal_df(
        spark,
        [
            (check, violations, *load_summary)
            for check, violations in report.violations.items()
        ],
        "check_name string, violations long, committed boolean, fact_rows long, dimension_rows long",
    )


def rerun_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same extract twice and return row counts before and after each run. The rerun must insert nothing."""
    folder = Snapshot(spark, data_dir).working_copy().folder
    counts_before, results = ParquetWarehouse(folder).row_counts(), []
    for run_no in (1, 2):
        report = load_extract(
            Extract.from_parquet(spark, data_dir), ParquetWarehouse(folder)
        )
        counts_after = ParquetWarehouse(folder).row_counts()
        results += [
            (
                run_no,
                table.name,
                counts_before[table],
                report.inserted[table],
                counts_after[table],
            )
            for table in TABLES
        ]
        counts_before = counts_after
    return create_literal_df(
        spark,
        results,
        "run_no int, table_name string, rows_before long, rows_inserted long, rows_after long",
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a load after three dimensions, leaving its staging tables, then rerun it."""
    extract = Extract.from_parquet(spark, data_dir)
    warehouse = Snapshot(spark, data_dir).working_copy()
    interrupted_load = Load(warehouse)
    builders = extract_candidate_builders(
        interrupted_load.stage_orders(extract), extract
    )
    interrupted_load.merge_dimensions(
        {table: builders[table] for table in (DIM_ORDER_STATUS, DIM_TIME, DIM_CUSTOMER)}
    )
    counts_at_stop = [
        (table.name, row_count) for table, row_count in warehouse.row_counts().items()
    ]

    reopened_warehouse = ParquetWarehouse(warehouse.folder)
    load_extract(extract, reopened_warehouse)
    counts_at_end = compute_table_totals(reopened_warehouse).select(
        "table_name", col("row_count").alias("rows_at_end"), "distinct_keys"
    )
    return create_literal_df(
        spark, counts_at_stop, "table_name string, rows_at_stop long"
    ).join(counts_at_end, "table_name")


def backfill_warehouse_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse by year and return the inserted and total row counts per batch and table."""
    warehouse = ParquetWarehouse(new_scratch_folder(spark, "warehouse"))
    results = []
    for year, report in backfill_by_year(
        Extract.from_parquet(spark, data_dir), warehouse
    ):
        results += [
            (year, table.name, report.inserted[table], row_count)
            for table, row_count in warehouse.row_counts().items()
        ]
    return create_literal_df(
        spark,
        results,
        "batch_year int, table_name string, rows_inserted long, rows_after long",
    )


def retry_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load without the product catalogue, retry with it, and report which rejected orders were then loaded."""
    extract = Extract.from_parquet(spark, data_dir)
    warehouse = Snapshot(spark, data_dir).working_copy()
    with Load(warehouse) as initial_load:
        staged_orders = initial_load.stage_orders(extract)
        initial_load.merge_dimensions(
            dimensions.order_candidate_builders(
                staged_orders, orders.deduplicate_customers(packed(extract.customers))
            )
        )
        initial_load.merge(
            FACT_ORDER,
            append_missing_id_rejects(
                get_new_orders(staged_orders, warehouse), extract.orders
            ),
        )
    initially_rejected = warehouse.quarantine.read(FACT_ORDER).select(
        POSITION_COLUMN, SOURCE_KEY
    )

    retry_quarantine(warehouse, initial_load.report.load_id, extract.products)
    still_rejected = warehouse.quarantine.read(FACT_ORDER).select(
        POSITION_COLUMN, REASONS_COLUMN
    )
    return initially_rejected.join(still_rejected, POSITION_COLUMN, "left").select(
        POSITION_COLUMN,
        col(SOURCE_KEY).alias("order_id"),
        col(REASONS_COLUMN).isNull().alias("loaded"),
    )


def load_warehouse_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load twice into the database at `url`, or an embedded one in a local session, and return table totals."""
    extract = Extract.from_parquet(spark, data_dir)
    with nullcontext(url) if url else embedded_database(spark) as database_url:
        warehouse = DatabaseWarehouse(
            new_scratch_folder(spark, "warehouse"), database_url, properties
        )
        load_extract(extract, warehouse)
        rerun_counts = [
            (table.name, row_count)
            for table, row_count in load_extract(extract, warehouse).inserted.items()
        ]
        totals = materialize(compute_table_totals(warehouse))
    return totals.join(
        create_literal_df(
            spark, rerun_counts, "table_name string, inserted_by_rerun long"
        ),
        "table_name",
    ).select(
        "table_name", "row_count", "distinct_keys", "inserted_by_rerun", "total_value"
    )


def upsert_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract so re-sent orders update their stored rows, and return every order with its outcome."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    upsert_extract(Extract.from_parquet(spark, data_dir), warehouse)
    return denormalize_orders(
        warehouse,
        with_outcomes(warehouse, FACT_ORDER),
        keys_like=warehouse.inserts(FACT_ORDER).read(),
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue's latest categories and return every product with its outcome."""
    warehouse = Snapshot(spark, data_dir).working_copy([DIM_PRODUCT])
    previous_products = warehouse.read(DIM_PRODUCT)
    upsert_catalogue(Extract.from_parquet(spark, data_dir).products, warehouse)
    return compare_with_stored(
        warehouse.read(DIM_PRODUCT), previous_products, DIM_PRODUCT
    ).select(
        *DIM_PRODUCT.columns,
        col("stored.product_category").alias("previous_category"),
        "outcome",
    )


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each customer's city and state."""
    customers = Extract.from_parquet(spark, data_dir).customers
    history = build_location_history(
        customers, Snapshot(spark, data_dir).read(DIM_CUSTOMER)
    )
    return new_scratch_folder(spark, "customer-history").save(history)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions between consecutive exports."""
    return count_status_transitions(Extract.from_parquet(spark, data_dir).orders)


def _merge_dimension(
    spark: SparkSession, data_dir: str, builders: CandidateBuilders
) -> DataFrame:
    (table,) = builders
    warehouse = Snapshot(spark, data_dir).working_copy([table])
    with Load(warehouse) as load:
        load.merge_dimensions(builders)
    return warehouse.read_marking_new(table)
