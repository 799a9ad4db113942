"""Reconciliation checks for expected and unexpected differences between the warehouse and its sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    struct,
    when,
)

from orderloom.functions.numbers import EXACT_AMOUNT_TYPE, REVENUE_TYPE, sum_or_zero
from orderloom.functions.times import month_start
from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.operators.frames import explode_records, packed
from orderloom.operators.joins import (
    Lookup,
    enrich,
    membership_lookup,
    prefilter_by_keys,
)
from orderloom.plans.flat import join_dimension_attributes
from orderloom.plans.orders import (
    deduplicate_items,
    deduplicate_payments,
    deduplicate_products,
    aggregate_items,
    aggregate_payments,
    with_items,
)
from orderloom.schema import FACT_ORDER, MEASURES, MONEY, NOT_INFORMED, Star
from orderloom.sources.extract import Extract
from orderloom.sources.layout import ITEMS
from orderloom.storage.scratch import materialize


def compute_control_totals(
    orders: DataFrame, stored: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Count keyed orders per purchase month as already stored, inserted or rejected by a load.

    `stored` is the fact table before the load, and `inserted` holds the rows the load added.
    """
    month = month_start(col("order_datetime")).alias("month_start")
    orders, stored, inserted = map(packed, (orders, stored, inserted))
    source_orders = materialize(
        orders.select(POSITION_COLUMN, "order_id", month, "payment_value")
    )
    enriched_orders = enrich(
        source_orders.dropna(subset="order_id"),
        membership_lookup(stored.select("order_id"), "order_id", "was_stored"),
        Lookup(
            inserted.selectExpr(
                "order_id", "payment_value AS fact_value", "true AS in_fact"
            ),
            "order_id",
        ),
        spread_by=POSITION_COLUMN,
    )
    aggregates = count("*").alias("spellings"), F.sum("payment_value").alias(
        "payment_value"
    )
    by_order_month = enriched_orders.groupBy(
        "order_id", "month_start", "was_stored", "in_fact", "fact_value"
    )
    # When several source IDs normalize to the same order ID, a load inserts only the first.
    is_first = (
        row_number().over(Window.partitionBy("order_id").orderBy(POSITION_COLUMN)) == 1
    )
    valid_id_totals = by_order_month.agg(
        *aggregates, F.min(POSITION_COLUMN).alias(POSITION_COLUMN)
    ).withColumn("is_first", is_first)
    null_id_totals = (
        source_orders.filter("order_id IS NULL").groupBy("month_start").agg(*aggregates)
    )
    totals = valid_id_totals.unionByName(null_id_totals, allowMissingColumns=True)
    is_inserted = col("in_fact") & col("is_first")
    already_stored = F.sum(when(col("was_stored"), col("spellings")).otherwise(0))
    return totals.groupBy("month_start").agg(
        F.sum("spellings").alias("source_orders"),
        already_stored.alias("already_stored"),
        count_if(is_inserted).alias("inserted"),
        (F.sum("spellings") - already_stored - count_if(is_inserted)).alias("rejected"),
        sum_or_zero("payment_value", EXACT_AMOUNT_TYPE).alias("source_value"),
        sum_or_zero(when(is_inserted, col("fact_value")), REVENUE_TYPE).alias(
            "inserted_value"
        ),
    )


def reconcile_order_values(extract: Extract) -> DataFrame:
    """Compare each order's warehouse value, derived from its first item, with its item total and amount paid."""
    order_ids = extract.orders.select("order_id").dropna().distinct()
    # Deduplication preserves the first item and the highest item number, so one pass computes every aggregate.
    items = aggregate_items(
        deduplicate_items(extract.items),
        item_total=sum_or_zero(_item_cost(), EXACT_AMOUNT_TYPE),
    )
    payments = aggregate_payments(
        deduplicate_payments(extract.payments),
        paid_total=sum_or_zero("paid_amount", EXACT_AMOUNT_TYPE),
    )
    return (
        with_items(order_ids, items)
        .join(payments, "order_id", "left")
        .select(
            "order_id",
            col("payment_value").alias("formula_value"),
            "item_total",
            "paid_total",
            (col("payment_value") - col("item_total")).alias("formula_gap"),
            (col("paid_total") - col("item_total")).alias("paid_gap"),
        )
    )


def reconcile_category_revenue(extract: Extract) -> DataFrame:
    """Compare each category's revenue under first-item attribution with its actual item revenue.

    Both are pre-aggregated by product, so best-sellers don't skew the category join.
    """
    order_ids = extract.orders.select("order_id").dropna().distinct()
    items = extract.items.dropna(subset="order_id").drop(*ITEMS.optional)
    matched_items = enrich(
        items,
        membership_lookup(order_ids, "order_id", "is_ordered"),
        spread_by=POSITION_COLUMN,
    ).filter("is_ordered")
    actual_revenue = deduplicate_items(matched_items).select(
        "product_id", _item_cost().alias("cost")
    )
    attributed_revenue = with_items(order_ids, aggregate_items(items)).select(
        "product_id", "payment_value"
    )
    product_totals = (
        actual_revenue.unionByName(
            attributed_revenue.dropna(subset="payment_value"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(F.sum("payment_value").alias("credited"), F.sum("cost").alias("actual"))
    )
    return (
        product_totals.join(
            deduplicate_products(extract.products), "product_id", "left"
        )
        .groupBy(
            coalesce("product_category_name", lit(NOT_INFORMED)).alias(
                "product_category"
            )
        )
        .agg(
            sum_or_zero("credited", EXACT_AMOUNT_TYPE).alias("credited_value"),
            sum_or_zero("actual", EXACT_AMOUNT_TYPE).alias("actual_value"),
        )
        .withColumn("gap", col("credited_value") - col("actual_value"))
    )


def find_ignored_changes(orders: DataFrame, star: Star) -> DataFrame:
    """Return field-level differences between re-sent keyed orders and their stored rows, which loads don't update."""
    compared_fields = (*MEASURES, "order_status", "payment_method")
    money_fields = [
        field.name for field in FACT_ORDER.fields if field.data_type == MONEY
    ]

    def cast_to_string(value: Column, field: str) -> Column:
        return (value.cast("decimal(38,2)") if field in money_fields else value).cast(
            "string"
        )

    def build_comparison(field: str) -> dict[str, Column]:
        stored_value = cast_to_string(col(field), field)
        source_value = cast_to_string(col("source")[field], field)
        return {
            "field_name": lit(field),
            "stored_value": stored_value,
            "source_value": source_value,
        }

    source_orders = orders.select(
        POSITION_COLUMN, "order_id", struct(*compared_fields).alias("source")
    ).dropna(subset="order_id")
    deduped_orders = keep_first(source_orders, "order_id")
    matched_orders = prefilter_by_keys(
        star.read(FACT_ORDER), deduped_orders, "order_id"
    ).join(deduped_orders, "order_id")
    return (
        join_dimension_attributes(star, *compared_fields, fact=matched_orders)
        .select("order_id", explode_records(*map(build_comparison, compared_fields)))
        .filter(~col("stored_value").eqNullSafe(col("source_value")))
    )


def _item_cost() -> Column:
    return coalesce("price", lit(0)) + coalesce("freight_value", lit(0))
