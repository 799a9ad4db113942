"""Measure distribution drift between new and stored orders to detect a changed or broken source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log, pmod

from orderloom.operators.frames import explode_records
from orderloom.operators.joins import Lookup, enrich, membership_lookup
from orderloom.plans.dimensions import SOURCE_KEY
from orderloom.plans.fact import normalize_order_keys
from orderloom.plans.flat import join_dimension_attributes
from orderloom.plans.orders import build_wide_orders
from orderloom.schema import FACT_ORDER, Star
from orderloom.sources.extract import Extract
from orderloom.storage.scratch import materialize

ATTRIBUTES = (
    "order_status",
    "payment_method",
    "customer_state",
    "score",
    "installments",
    "number_of_items",
)
VALUE_BIN_WIDTH = 50
# Additive smoothing applied to every count, so the index stays finite when a value is missing from one side.
SMOOTHING = 0.5


def compute_extract_drift(extract: Extract, star: Star) -> DataFrame:
    """Count stored and new orders per attribute value, with the attribute's population stability index as `drift`."""
    orders = materialize(
        normalize_order_keys(
            build_wide_orders(extract).select("order_id", *ATTRIBUTES, "payment_value")
        )
    )
    stored_lookup = membership_lookup(
        star.read(FACT_ORDER).select("order_id"), "order_id", "is_stored"
    )
    new_orders = enrich(orders, stored_lookup, spread_by=SOURCE_KEY).filter(
        "is_stored IS NULL"
    )
    counts = materialize(
        _unpivot_attributes(join_dimension_attributes(star, *ATTRIBUTES), is_new=False)
        .union(_unpivot_attributes(new_orders, is_new=True))
        .groupBy("attribute_name", "attribute_value")
        .agg(
            count_if(~col("is_new")).alias("stored_orders"),
            count_if("is_new").alias("extract_orders"),
        )
    )

    def with_totals(df: DataFrame, **exprs: Column) -> DataFrame:
        totals = df.groupBy("attribute_name").agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        return enrich(
            df,
            Lookup(materialize(totals), "attribute_name"),
            spread_by="attribute_value",
        )

    baseline_count = col("stored_orders") + SMOOTHING
    current_count = col("extract_orders") + SMOOTHING
    baseline_share = baseline_count / col("all_before")
    current_share = current_count / col("all_now")
    counts_with_totals = with_totals(
        counts, all_before=baseline_count, all_now=current_count
    )
    psi_term = (current_share - baseline_share) * log(current_share / baseline_share)
    return with_totals(counts_with_totals, drift=psi_term).select(
        *counts.columns, "drift"
    )


def _unpivot_attributes(orders: DataFrame, is_new: bool) -> DataFrame:
    floored_value = floor("payment_value")
    attributes = {name: col(name) for name in ATTRIBUTES} | {
        "payment_value": floored_value - pmod(floored_value, VALUE_BIN_WIDTH)
    }
    records = (
        {"attribute_name": lit(name), "attribute_value": value.cast("string")}
        for name, value in attributes.items()
    )
    return orders.select(explode_records(*records), lit(is_new).alias("is_new"))
