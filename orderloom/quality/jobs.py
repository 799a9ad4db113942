"""Data quality jobs that read an extract's `raw_` tables and a snapshot's `stored_` tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.plans.fact import normalize_order_keys
from orderloom.plans.load import load_extract
from orderloom.plans.orders import (
    PAYMENT_KEY,
    build_detailed_orders,
    deduplicate_orders,
)
from orderloom.plans.preview import dry_run
from orderloom.quality import checks, profiles, reconcile
from orderloom.quality.audit import audit_star
from orderloom.quality.drift import compute_extract_drift
from orderloom.schema import FACT_ORDER
from orderloom.sources.extract import Extract
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.scratch import materialize


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that multiple reviews, merged accounts or id variants would duplicate."""
    extract = Extract.from_parquet(spark, data_dir)
    orders = materialize(
        normalize_order_keys(
            deduplicate_orders(extract.orders).select(
                POSITION_COLUMN, "order_id", "customer_id"
            )
        )
    )
    return checks.repeated_keys(orders, extract, Snapshot(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new orders whose customer, product, status or payment method would have no matching dimension member."""
    return checks.find_dangling_references(
        dry_run(Extract.from_parquet(spark, data_dir), Snapshot(spark, data_dir))
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new values that don't fit the warehouse's column types."""
    extract = Extract.from_parquet(spark, data_dir)
    orders = materialize(normalize_order_keys(build_detailed_orders(extract)))
    return checks.domain_violations(orders, extract, Snapshot(spark, data_dir))


def audit_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored star schema for key violations, dangling references and unused dimension members."""
    return audit_star(Snapshot(spark, data_dir))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, missing-value markers, distinct values and maximum text length for each CSV source column."""
    return profiles.profile_columns(Extract.from_parquet(spark, data_dir))


def normalize_uuid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's canonical form, flagging malformed ids and counting variants of the same key."""
    extract = Extract.from_parquet(spark, data_dir)
    return profiles.profile_id_variants(
        {
            "raw_orders.order_id": extract.orders.select("order_id"),
            "raw_orders.customer_id": extract.orders.select("customer_id"),
            "raw_order_items.product_id": extract.items.select("product_id"),
            "raw_products.product_id": extract.products.select("product_id"),
        }
    )


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first exported row of each order, with the number of copies and conflicting versions."""
    deduplicated = profiles.profile_duplicates(
        Extract.from_parquet(spark, data_dir).orders, "order_id"
    )
    return deduplicated.select(
        "order_id",
        POSITION_COLUMN,
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "copies",
        "versions",
    )


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment per order, sequence number and type, with the number of copies."""
    return keep_first(
        Extract.from_parquet(spark, data_dir).payments, *PAYMENT_KEY, copies=count("*")
    )


def source_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys and fan-out for each join between the sources."""
    return profiles.profile_join_coverage(Extract.from_parquet(spark, data_dir))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that arrived over a week late, to help size the lookback window for incremental loads."""
    return profiles.find_late_arrivals(Extract.from_parquet(spark, data_dir).orders)


def standardize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to one standard name, so that location reports group them together."""
    return profiles.map_city_variants(Extract.from_parquet(spark, data_dir).customers)


def reconcile_load_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a copy of the snapshot, then reconcile all source orders against the fact table."""
    extract = Extract.from_parquet(spark, data_dir)
    warehouse = Snapshot(spark, data_dir).working_copy()
    load_extract(extract, warehouse)
    orders = normalize_order_keys(build_detailed_orders(extract))
    fact_inserts = warehouse.inserts(FACT_ORDER)
    return reconcile.compute_control_totals(
        orders, stored=fact_inserts.read(before=1), inserted=fact_inserts.read(after=0)
    )


def reconcile_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's warehouse value with its actual item total and the amount paid."""
    return reconcile.reconcile_order_values(Extract.from_parquet(spark, data_dir))


def category_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much attributing each order to its first product distorts category revenue."""
    return reconcile.reconcile_category_revenue(Extract.from_parquet(spark, data_dir))


def ignored_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field-level changes to stored orders that an insert-only load ignores."""
    orders = normalize_order_keys(
        build_detailed_orders(Extract.from_parquet(spark, data_dir)).drop(
            "customer_id", "product_id"
        )
    )
    return reconcile.find_ignored_changes(orders, Snapshot(spark, data_dir))


def detect_extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in statuses, payments, states, scores and amounts between new and stored orders."""
    return compute_extract_drift(
        Extract.from_parquet(spark, data_dir), Snapshot(spark, data_dir)
    )
