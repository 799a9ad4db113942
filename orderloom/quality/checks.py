"""Validate an extract against database-style constraints before anything is written.

Each check returns the violating rows. Rows whose key is already stored are exempt, since a load skips them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from orderloom.operators.constraints import overflows
from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.operators.frames import explode_records, packed, unpack_id_columns
from orderloom.operators.joins import Lookup, anti_join, enrich
from orderloom.plans.dimensions import SOURCE_KEY, normalize_products
from orderloom.plans.fact import has_reason
from orderloom.plans.orders import (
    LOCATION,
    deduplicate_customers,
    has_malformed_timestamp,
)
from orderloom.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    FACT_ORDER,
    MEASURES,
    NOT_INFORMED,
    Field,
    Star,
    Table,
)
from orderloom.sources.extract import Extract


def repeated_keys(orders: DataFrame, extract: Extract, star: Star) -> DataFrame:
    """Return the new primary keys that naive source joins would duplicate, with their row counts.

    Duplicate orders come from multiple reviews, an account mapped to multiple buyers, or multiple raw variants of
    an id. Fan-out is computed by multiplying counts, without materializing it. `orders` must have normalized keys.
    """
    orders = packed(orders)
    customer_buyers = keep_first(
        packed(extract.customers.dropna(subset="customer_id")),
        "customer_id",
        "customer_unique_id",
    )
    account_counts = (
        customer_buyers.fillna(NOT_INFORMED, subset=list(LOCATION))
        .groupBy("customer_id")
        .agg(count("*").alias("listings"), count_distinct(*LOCATION).alias("places"))
        .filter("listings > 1")
    )
    review_counts = (
        packed(extract.reviews)
        .groupBy(col("order_id").alias(SOURCE_KEY))
        .agg(count("*").alias("reviews"))
        .filter("reviews > 1")
    )
    order_fanout = enrich(
        orders,
        Lookup(account_counts, "customer_id"),
        Lookup(review_counts, SOURCE_KEY),
        spread_by=POSITION_COLUMN,
    )
    customers = _map_raw_customer_ids(orders).join(
        account_counts, "customer_id", "left"
    )
    products = packed(
        normalize_products(extract.products.select("product_id").distinct())
    )

    def coalesce_to_one(column: str) -> Column:
        return coalesce(column, lit(1))

    def find_duplicate_keys(
        table: Table, df: DataFrame, key: str, row_count: Column
    ) -> DataFrame:
        counts = df.groupBy(col(key).alias(table.primary_key)).agg(
            F.sum(row_count).alias("staged_rows")
        )
        stored = star.read(table)
        new_duplicates = anti_join(
            unpack_id_columns(counts.dropna().filter("staged_rows > 1"), stored),
            stored,
            table.primary_key,
        )
        return new_duplicates.select(
            lit(table.name).alias("table_name"),
            new_duplicates[0].alias("key_value"),
            "staged_rows",
        )

    return (
        find_duplicate_keys(
            FACT_ORDER,
            order_fanout,
            "order_id",
            coalesce_to_one("listings") * coalesce_to_one("reviews"),
        )
        .union(
            find_duplicate_keys(
                DIM_CUSTOMER, customers, "order_customer_id", coalesce_to_one("places")
            )
        )
        .union(find_duplicate_keys(DIM_PRODUCT, products, "product_id", lit(1)))
    )


def find_dangling_references(new_orders: DataFrame) -> DataFrame:
    """Return one row per validated order and non-null value that has no matching dimension member."""
    references = (
        (DIM_CUSTOMER, "customer_id", "no_customer"),
        (DIM_PRODUCT, "product_id", "no_product"),
        (DIM_ORDER_STATUS, "order_status", "no_status"),
        (DIM_PAYMENT_METHOD, "payment_method", "no_payment_method"),
    )
    unmatched = (
        {
            "dimension_name": lit(table.name),
            "unmatched_value": when(has_reason(reason), col(column)),
        }
        for table, column, reason in references
    )
    return new_orders.select(
        col(SOURCE_KEY).alias("order_id"), explode_records(*unmatched)
    ).dropna(subset="unmatched_value")


def domain_violations(orders: DataFrame, extract: Extract, star: Star) -> DataFrame:
    """Return one row per domain violation in new orders, customers and products. `orders` must have normalized keys."""
    customer_ids = _map_raw_customer_ids(packed(orders))
    customers = (
        unpack_id_columns(
            customer_ids.join(
                deduplicate_customers(packed(extract.customers)), "customer_id", "left"
            ),
            orders,
        )
        .select(
            col("customer_id").alias(SOURCE_KEY),
            col("order_customer_id").alias("customer_id"),
            *LOCATION
        )
        .fillna(NOT_INFORMED, subset=list(LOCATION))
    )
    products = normalize_products(keep_first(extract.products, "product_id"))

    order_checks = {
        "product_id": when(
            col("product_id").isNotNull() & col("order_product_id").isNull(),
            "malformed",
        ),
        "order_datetime": when(has_malformed_timestamp(), "malformed"),
        **_build_overflow_checks(
            DIM_ORDER_STATUS["order_status"], DIM_PAYMENT_METHOD["payment_method"]
        ),
        **_build_overflow_checks(*(FACT_ORDER[measure] for measure in MEASURES)),
    }
    entities = (
        ("order", FACT_ORDER, orders, order_checks),
        (
            "customer",
            DIM_CUSTOMER,
            customers,
            _build_overflow_checks(*DIM_CUSTOMER.fields[1:]),
        ),
        (
            "product",
            DIM_PRODUCT,
            products,
            _build_overflow_checks(*DIM_PRODUCT.fields[1:]),
        ),
    )
    return reduce(
        DataFrame.union, (_find_violations(star, *entity) for entity in entities)
    )


def _map_raw_customer_ids(orders: DataFrame) -> DataFrame:
    """Map raw customer ids to canonical ids. Grouping by the raw id alone avoids another shuffle when joining on it."""
    return orders.groupBy("customer_id").agg(
        F.min("order_customer_id").alias("order_customer_id")
    )


def _build_overflow_checks(*fields: Field) -> dict[str, Column]:
    return {
        field.name: when(
            overflows(field), "too_long" if field.width else "out_of_range"
        )
        for field in fields
    }


def _find_violations(
    star: Star, entity: str, table: Table, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    key = table.primary_key
    key_check = when(col(SOURCE_KEY).isNull(), "missing").when(
        col(key).isNull(), "malformed"
    )
    results = (
        {"column_name": lit(name), "problem": check}
        for name, check in {key: key_check, **checks}.items()
    )
    # Fall back to the raw id when it is malformed. It can't match a stored key either, and avoids null-key skew.
    violations = df.select(
        coalesce(key, SOURCE_KEY).alias(key), SOURCE_KEY, explode_records(*results)
    )
    new_violations = anti_join(
        violations.dropna(subset="problem"), star.read(table), key
    )
    return new_violations.select(
        lit(entity).alias("entity"),
        col(SOURCE_KEY).alias("key_value"),
        "column_name",
        "problem",
    )
