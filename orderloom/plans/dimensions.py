"""Build the candidate members of each dimension from an extract.

Every `new_` function takes the stored dimension last and returns the members missing from it. The result
has the dimension's columns, the `file_pos` and `source_key` of the source row, and `reasons`, which is
null unless the member must be rejected. Candidates come from all orders, including those that are
already stored or can't be loaded.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.functions.ids import canonical_id, surrogate_id
from orderloom.functions.times import calendar_attributes
from orderloom.operators.constraints import (
    cast_to_field,
    overflows,
    with_rejection_reasons,
)
from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.operators.frames import (
    packed,
    unpack_id_columns,
    with_columns_evaluated_once,
)
from orderloom.operators.joins import anti_join, prefilter_by_keys, find_missing_values
from orderloom.plans.orders import LOCATION, has_malformed_timestamp
from orderloom.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_TIME,
    NOT_INFORMED,
    Table,
)

SOURCE_KEY = "source_key"

CandidateBuilders = dict[Table, Callable[[DataFrame], DataFrame]]
"""Maps each dimension to a function that takes its stored members and returns the new candidates."""


def order_candidate_builders(
    orders: DataFrame, customers: DataFrame
) -> CandidateBuilders:
    """Return builders for the four dimensions derived from normalized orders and `deduplicate_customers` output."""
    return {
        DIM_ORDER_STATUS: partial(new_statuses, orders),
        DIM_TIME: partial(new_times, orders),
        DIM_CUSTOMER: partial(new_customers, orders, customers),
        DIM_PAYMENT_METHOD: partial(new_payment_methods, orders),
    }


def catalogue_candidate_builders(products: DataFrame) -> CandidateBuilders:
    return {DIM_PRODUCT: partial(new_products, products)}


def new_statuses(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one member per new status. Orders without a status share a null member."""
    return _build_new_label_members(DIM_ORDER_STATUS, orders, stored)


def new_payment_methods(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one member per new combination of payment types."""
    return _build_new_label_members(DIM_PAYMENT_METHOD, orders, stored)


def new_times(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one member per new purchase timestamp, not a dense calendar. Orders without one share a null member."""
    members = find_missing_values(
        orders.filter(~has_malformed_timestamp()), stored, "order_datetime"
    ).withColumns(
        {"order_time_id": time_id(), **calendar_attributes(col("order_datetime"))}
    )
    malformed = _distinct_values(
        orders.filter(has_malformed_timestamp()), "order_purchase_timestamp"
    )
    candidates = members.unionByName(
        malformed.withColumnRenamed("order_purchase_timestamp", SOURCE_KEY),
        allowMissingColumns=True,
    )
    return with_rejection_reasons(candidates, bad_timestamp=col(SOURCE_KEY).isNotNull())


def time_id() -> Column:
    """Derive the surrogate key of a new time member from its `order_datetime`."""
    return surrogate_id(DIM_TIME.name, col("order_datetime"))


def new_customers(
    orders: DataFrame, customers: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return one member per new customer with an order, joining its location on the raw id of its earliest order.

    `Not informed` is too long for the state column, so a customer without a state is rejected. `customers` may
    be `packed`. It is joined without conversion to preserve its partitioning.
    """
    customer_keys = orders.select(
        POSITION_COLUMN,
        col("customer_id").alias(SOURCE_KEY),
        col("order_customer_id").alias("customer_id"),
    )
    earliest = keep_first(
        packed(customer_keys.dropna(subset="customer_id")), "customer_id"
    )
    stored_keys = packed(
        prefilter_by_keys(stored.select("customer_id"), customer_keys, "customer_id")
    )
    new_keys = earliest.join(stored_keys, "customer_id", "left_anti")
    locations = customers.select(col("customer_id").alias(SOURCE_KEY), *LOCATION)
    if (SOURCE_KEY, "binary") in locations.dtypes:
        enriched = unpack_id_columns(
            new_keys.join(
                prefilter_by_keys(locations, packed(customer_keys), SOURCE_KEY),
                SOURCE_KEY,
                "left",
            ),
            customer_keys,
        )
    else:
        enriched = unpack_id_columns(new_keys, customer_keys).join(
            prefilter_by_keys(locations, customer_keys, SOURCE_KEY), SOURCE_KEY, "left"
        )
    invalid_keys = _distinct_values(
        customer_keys.filter(col("customer_id").isNull()), SOURCE_KEY
    )
    candidates = enriched.fillna(NOT_INFORMED, subset=list(LOCATION)).unionByName(
        invalid_keys, allowMissingColumns=True
    )
    return validate_members(candidates, DIM_CUSTOMER)


def new_products(products: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one member per new catalogue product, sold or not, keeping the first row per canonical id."""
    normalized = normalize_products(products).fillna({"product_category": NOT_INFORMED})
    new_members = anti_join(
        keep_first(normalized.dropna(subset="product_id"), "product_id"),
        stored,
        "product_id",
    )
    return validate_members(
        new_members.unionByName(normalized.filter(col("product_id").isNull())),
        DIM_PRODUCT,
    )


def normalize_products(products: DataFrame) -> DataFrame:
    """Map every catalogue row to the dimension's columns. `product_id` is null if missing or malformed."""
    renamed = products.withColumnsRenamed(
        {"product_id": SOURCE_KEY, "product_category_name": "product_category"}
    )
    return with_columns_evaluated_once(
        renamed, product_id=canonical_id(col(SOURCE_KEY))
    )


def validate_members(members: DataFrame, table: Table) -> DataFrame:
    """Validate members keyed by a source id: the id must be well formed and strings must fit their columns."""
    return with_rejection_reasons(
        members,
        missing_id=col(SOURCE_KEY).isNull(),
        bad_id=col(SOURCE_KEY).isNotNull() & col(table.primary_key).isNull(),
        **{
            f"{field.name}_too_long": overflows(field)
            for field in table.fields
            if field.width
        },
    )


def _build_new_label_members(
    table: Table, orders: DataFrame, stored: DataFrame
) -> DataFrame:
    label = table[table.natural_key]
    members = find_missing_values(
        orders.withColumn(label.name, cast_to_field(label)), stored, label.name
    ).withColumns(
        {
            table.primary_key: surrogate_id(table.name, col(label.name)),
            SOURCE_KEY: col(label.name),
        }
    )
    return with_rejection_reasons(
        members, **{f"{label.name}_too_long": overflows(label)}
    )


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN))
