"""Aggregate an extract to one row per order.

Items, payments and reviews are each aggregated to one row per order *before* they are joined, so the joins
are one-to-one and share the same partitioning. Join keys are not normalized. Note three non-obvious rules:

- An order's product, price and freight come from its first item in file order.
- Its `number_of_items` is its highest item number, not a row count.
- Its `payment_value` is that number times the first item's price and freight, not the amount paid.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    min_by,
    size,
    sort_array,
    when,
)

from orderloom.functions.numbers import order_value
from orderloom.functions.times import parse_timestamp
from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.operators.frames import packed, unpack_id_columns
from orderloom.operators.joins import Lookup, enrich
from orderloom.schema import MISSING_NUMBER, NOT_DEFINED, NOT_INFORMED
from orderloom.sources.extract import Extract

LOCATION = ("customer_city", "customer_state")
PAYMENT_KEY = ("order_id", "payment_sequential", "payment_type")


class OrderDetails(NamedTuple):
    """Item, payment and review aggregates, each with one row per order."""

    items: DataFrame
    payments: DataFrame
    scores: DataFrame

    @classmethod
    def with_packed_ids(cls, extract: Extract) -> OrderDetails:
        items, payments, reviews = map(
            packed, (extract.items, extract.payments, extract.reviews)
        )
        return cls(
            aggregate_items(items),
            aggregate_payments(payments),
            get_first_review_scores(reviews),
        )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the first exported row per non-null `order_id` and add `order_datetime`."""
    return with_order_datetime(keep_first(orders.dropna(subset="order_id"), "order_id"))


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    return keep_first(customers.dropna(subset="customer_id"), "customer_id").drop(
        POSITION_COLUMN
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    return keep_first(products.dropna(subset="product_id"), "product_id").drop(
        POSITION_COLUMN
    )


def map_customers_to_buyers(customers: DataFrame) -> DataFrame:
    """Map each `customer_id` to its `buyer_id`, dropping nulls. A buyer may have several customer accounts."""
    return (
        deduplicate_customers(customers)
        .select("customer_id", col("customer_unique_id").alias("buyer_id"))
        .dropna()
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Keep the first row per order and item number, dropping rows with a null `order_id`."""
    return keep_first(items.dropna(subset="order_id"), "order_id", "order_item_id")


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep the first row per order, sequence number and payment type, dropping rows with a null `order_id`."""
    return keep_first(payments.dropna(subset="order_id"), *PAYMENT_KEY)


def aggregate_items(items: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each order's `number_of_items`, its first item's product, price and freight, and any `extra_aggs`."""
    item_rows = items.select(
        POSITION_COLUMN,
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
    )
    summary = keep_first(
        item_rows.dropna(subset="order_id"),
        "order_id",
        number_of_items=F.max("order_item_id"),
        **extra_aggs,
    )
    return summary.drop(POSITION_COLUMN, "order_item_id").withColumnRenamed(
        "price", "product_price"
    )


def payment_label(payment_types: Column) -> Column:
    """A label such as `credit_card, voucher` for an array of distinct payment types. It is null without any."""
    return when(size(payment_types) > 0, array_join(sort_array(payment_types), ", "))


def aggregate_payments(payments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each order's `payment_method`, its first payment's `installments`, and any `extra_aggs`."""
    return (
        payments.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            payment_label(collect_set("payment_type")).alias("payment_method"),
            min_by("payment_installments", POSITION_COLUMN).alias("installments"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def get_first_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the `score` of each order's first review, even if it is invalid and a later one is valid."""
    return (
        reviews.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(min_by("score", POSITION_COLUMN).alias("score"))
    )


def with_order_datetime(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "order_datetime", parse_timestamp(col("order_purchase_timestamp"))
    )


def has_malformed_timestamp() -> Column:
    """Flag purchase timestamps that failed to parse. A null timestamp is not considered malformed."""
    return col("order_purchase_timestamp").isNotNull() & col("order_datetime").isNull()


def with_items(orders: DataFrame, item_summary: DataFrame) -> DataFrame:
    payment_value = order_value(
        col("number_of_items"), col("product_price"), col("freight_value")
    )
    return orders.join(item_summary, "order_id", "left").withColumn(
        "payment_value", payment_value
    )


def with_payments(orders: DataFrame, payment_summary: DataFrame) -> DataFrame:
    return fill_payment_defaults(orders.join(payment_summary, "order_id", "left"))


def fill_payment_defaults(df: DataFrame) -> DataFrame:
    return df.fillna({"payment_method": NOT_DEFINED, "installments": MISSING_NUMBER})


def with_scores(orders: DataFrame, scores: DataFrame) -> DataFrame:
    return orders.join(scores, "order_id", "left").fillna({"score": MISSING_NUMBER})


def with_locations(
    orders: DataFrame, customers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add city and state from the output of `deduplicate_customers`. A high-volume reseller can skew the join key."""
    location_lookup = Lookup(customers.select("customer_id", *LOCATION), "customer_id")
    enriched = enrich(
        orders, location_lookup, spread_by=POSITION_COLUMN, keys_like=keys_like
    )
    return enriched.fillna(NOT_INFORMED, subset=list(LOCATION))


def with_details(orders: DataFrame, details: OrderDetails) -> DataFrame:
    return with_scores(
        with_payments(with_items(orders, details.items), details.payments),
        details.scores,
    )


def build_orders_with_payments(extract: Extract) -> DataFrame:
    """Return one row per order, with its payment method and installments."""
    return with_payments(
        deduplicate_orders(extract.orders), aggregate_payments(extract.payments)
    )


def build_detailed_orders(extract: Extract) -> DataFrame:
    """Return one row per order, with all columns needed to build the fact table."""
    detailed_orders = with_details(
        deduplicate_orders(packed(extract.orders)),
        OrderDetails.with_packed_ids(extract),
    )
    return unpack_id_columns(detailed_orders, extract.orders, extract.items)


def build_wide_orders(extract: Extract) -> DataFrame:
    """Return one cleaned row per order, with its customer's location."""
    return with_locations(
        build_detailed_orders(extract),
        deduplicate_customers(extract.customers),
        keys_like=extract.orders,
    )
