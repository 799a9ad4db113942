"""Idempotent upserts that insert new rows and update existing ones. Rows are never deleted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from orderloom.operators.constraints import filter_valid_rows, conform_to_schema
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.joins import prefilter_by_keys
from orderloom.plans.dimensions import normalize_products, validate_members
from orderloom.plans.fact import validate_orders, append_missing_id_rejects
from orderloom.plans.load import Load, LoadReport, extract_candidate_builders
from orderloom.schema import DIM_PRODUCT, FACT_ORDER, NOT_INFORMED, Table
from orderloom.sources.extract import Extract
from orderloom.storage.tables import BATCH
from orderloom.storage.warehouse import ParquetWarehouse, apply_updates

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def upsert_extract(
    extract: Extract, warehouse: ParquetWarehouse, load_id: str | None = None
) -> LoadReport:
    """Load an extract, upserting valid orders into the fact table. Dimensions are insert-only."""
    warehouse.create_tables()
    with Load(warehouse, load_id) as load:
        orders = load.stage_orders(extract)
        load.merge_dimensions(extract_candidate_builders(orders, extract))
        staged = load.stage(
            FACT_ORDER,
            append_missing_id_rejects(
                validate_orders(orders, warehouse), extract.orders
            ),
        )
        load.quarantine(staged)
        # Validation has already flagged the existing orders, and only those need change detection.
        valid_orders = filter_valid_rows(staged.rows)
        stored = warehouse.read(FACT_ORDER)
        existing_orders = compare_with_stored(
            conform_to_schema(valid_orders.filter("is_stored"), FACT_ORDER),
            stored,
            FACT_ORDER,
        )
        new_orders = conform_to_schema(
            valid_orders.filter("NOT is_stored"), FACT_ORDER
        ).withColumn("outcome", lit(INSERTED))
        _apply_changes(
            load,
            FACT_ORDER,
            existing_orders.unionByName(new_orders, allowMissingColumns=True),
        )
    return load.report


def upsert_catalogue(
    products: DataFrame, warehouse: ParquetWarehouse, load_id: str | None = None
) -> LoadReport:
    """Upsert products, using each product's last non-null category in the catalogue.

    A null category never overwrites a stored one.
    """
    with Load(warehouse, load_id) as load:
        staged = load.stage(
            DIM_PRODUCT, validate_members(normalize_products(products), DIM_PRODUCT)
        )
        load.quarantine(staged)
        category = col("product_category")
        latest = (
            filter_valid_rows(staged.rows)
            .groupBy("product_id")
            .agg(
                max_by(
                    category, when(category.isNotNull(), col(POSITION_COLUMN))
                ).alias("product_category")
            )
        )
        changes = compare_with_stored(
            conform_to_schema(latest, DIM_PRODUCT),
            warehouse.read(DIM_PRODUCT),
            DIM_PRODUCT,
        )
        applicable_changes = changes.filter(
            category.isNotNull() | (col("outcome") == INSERTED)
        )
        _apply_changes(
            load,
            DIM_PRODUCT,
            applicable_changes.fillna({"product_category": NOT_INFORMED}),
        )
    return load.report


def compare_with_stored(
    incoming: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Match incoming rows by primary key, adding the `stored` row as a struct and the upsert `outcome`."""
    key = table.primary_key
    existing = prefilter_by_keys(stored, incoming, key).select(
        key, struct(*table.columns).alias("stored")
    )
    outcome = (
        when(col("stored").isNull(), INSERTED)
        .when(col("stored") != struct(*table.columns), UPDATED)
        .otherwise(UNCHANGED)
    )
    return incoming.join(existing, key, "left").withColumn("outcome", outcome)


def with_outcomes(warehouse: ParquetWarehouse, table: Table) -> DataFrame:
    """Return each row with its `outcome` since table creation, derived from the batch logs without comparing rows."""
    inserted = warehouse.inserts(table).read()
    inserted = inserted.withColumn(
        "outcome", when(col(BATCH) > 0, INSERTED).otherwise(UNCHANGED)
    )
    return apply_updates(
        inserted,
        warehouse.updates(table).read().withColumn("outcome", lit(UPDATED)),
        table,
    ).drop(BATCH)


def _apply_changes(load: Load, table: Table, changes: DataFrame) -> None:
    def has_outcome(outcome: str) -> Column:
        return col("outcome") == outcome

    changes = changes.filter(~has_outcome(UNCHANGED)).drop("stored")
    staged, counts = load.stages.write_counting(
        f"{table.name}_changes",
        changes,
        updated=has_outcome(UPDATED),
        inserted=has_outcome(INSERTED),
    )
    updated_count = counts[UPDATED]
    inserted_count = counts[INSERTED]
    if updated_count:
        load.warehouse.update(table, staged.filter(has_outcome(UPDATED)))
    if inserted_count:
        load.warehouse.insert(table, staged.filter(has_outcome(INSERTED)))
    load.report.updated[table], load.report.inserted[table] = (
        updated_count,
        inserted_count,
    )
