"""Build and validate the candidate fact rows from an extract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    find_in_set,
    greatest,
    lit,
    replace,
    when,
)

from orderloom.functions.ids import canonical_id, min_id
from orderloom.operators.constraints import (
    REASONS_COLUMN,
    cast_to_field,
    overflows,
    with_rejection_reasons,
)
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import (
    scalar_aggregate,
    packed,
    unpack_id_columns,
    with_columns_evaluated_once,
)
from orderloom.operators.joins import (
    Lookup,
    enrich,
    enrich_wide,
    membership_lookup,
    prefilter_by_keys,
)
from orderloom.plans.dimensions import SOURCE_KEY
from orderloom.plans.orders import has_malformed_timestamp
from orderloom.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_ORDER,
    MEASURES,
    SURROGATE_DIMENSIONS,
    Star,
    Table,
)

# The columns that validation adds to a normalized order.
CHECK_COLUMNS = (
    "order_time_id",
    "order_payment_method_id",
    "order_status_id",
    "is_stored",
    REASONS_COLUMN,
)
# Maps each canonical id column of a normalized order to the column holding its raw source value.
SOURCE_ID_COLUMNS = {
    "order_id": SOURCE_KEY,
    "order_customer_id": "customer_id",
    "order_product_id": "product_id",
}


def normalize_order_keys(orders: DataFrame) -> DataFrame:
    """Add the canonical form of each id column present. The raw order id moves to `source_key`.

    `is_repeat` starts as false. Callers set it if they know the order appeared earlier under another id format.
    """
    orders = orders.withColumnRenamed("order_id", SOURCE_KEY)
    ids = {
        name: canonical_id(col(raw_column))
        for name, raw_column in SOURCE_ID_COLUMNS.items()
        if raw_column in orders.columns
    }
    return with_columns_evaluated_once(orders, **ids).withColumn(
        "is_repeat", lit(False)
    )


def strip_redundant_text(orders: DataFrame) -> DataFrame:
    """Null out source text in normalized orders that equals the default format of an id or the purchase time."""
    return orders.withColumns(
        {
            name: when(~text.eqNullSafe(col(name)), col(name))
            for name, text in _default_source_formats()
        }
    )


def restore_source_text(orders: DataFrame) -> DataFrame:
    """Restore the source text removed by `strip_redundant_text`."""
    return orders.withColumns(
        {name: coalesce(name, text) for name, text in _default_source_formats()}
    )


def build_surrogate_lookup(
    star: Star, table: Table, join_key: str, id_column: str
) -> Lookup:
    """Build a null-safe lookup from the natural key in `join_key` to its smallest surrogate key."""
    members = star.read(table).groupBy(col(table.natural_key).alias(join_key))
    return Lookup(
        members.agg(F.min(table.primary_key).alias(id_column)),
        join_key,
        match_nulls=True,
    )


def lookup_surrogate_keys(
    orders: DataFrame, star: Star, tables: Sequence[Table] = SURROGATE_DIMENSIONS
) -> DataFrame:
    """Look up each order's surrogate keys in the current dimensions. Missing members give null keys."""
    lookups = (
        build_surrogate_lookup(star, table, table.natural_key, table.primary_key)
        for table in tables
    )
    resolved = enrich(orders, *lookups, spread_by=POSITION_COLUMN)
    if DIM_TIME in tables:
        resolved = resolved.withColumn(
            "order_time_id", when(~has_malformed_timestamp(), col("order_time_id"))
        )
    return resolved.select("order_id", *(table.primary_key for table in tables))


def validate_orders(
    orders: DataFrame, star: Star, include_time_ids: bool = True
) -> DataFrame:
    """Return normalized orders with their five foreign keys, an `is_stored` flag and any rejection `reasons`.

    This extract's members must already be merged into the dimensions of `star`. If `include_time_ids` is
    false, the result omits `order_time_id`.
    """
    duplicate_keys = (
        packed(orders.dropna(subset="order_id"))
        .groupBy("order_id")
        .agg(F.min(POSITION_COLUMN).alias("first_pos"), count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    join_keys = {
        "status_key": cast_to_field(DIM_ORDER_STATUS["order_status"]),
        "method_key": cast_to_field(DIM_PAYMENT_METHOD["payment_method"]),
    }
    resolved = enrich_wide(
        strip_redundant_text(orders).withColumns(join_keys),
        Lookup(unpack_id_columns(duplicate_keys, orders), "order_id"),
        membership_lookup(
            star.read(FACT_ORDER).select("order_id"), "order_id", "is_stored"
        ),
        membership_lookup(
            star.read(DIM_CUSTOMER).select("customer_id"),
            "order_customer_id",
            "has_customer",
        ),
        membership_lookup(
            star.read(DIM_PRODUCT).select("product_id"),
            "order_product_id",
            "has_product",
        ),
        *([_build_time_lookup(orders, star)] if include_time_ids else []),
        build_surrogate_lookup(
            star, DIM_PAYMENT_METHOD, "method_key", "order_payment_method_id"
        ),
        build_surrogate_lookup(star, DIM_ORDER_STATUS, "status_key", "order_status_id"),
    ).withColumns(
        {
            # A known duplicate stays rejected, even after the earlier variant of its id has been stored.
            "is_stored": col("is_stored").isNotNull() & ~col("is_repeat"),
            "is_repeat": col("is_repeat")
            | (coalesce("first_pos", POSITION_COLUMN) < col(POSITION_COLUMN)),
        }
    )
    if include_time_ids:
        resolved = resolved.withColumn(
            "order_time_id", coalesce("order_time_id", _null_time_id(star))
        )
    validated = with_rejection_reasons(
        restore_source_text(resolved),
        bad_order_id=col("order_id").isNull(),
        repeated_order=col("is_repeat"),
        bad_timestamp=has_malformed_timestamp(),
        no_customer=col("has_customer").isNull(),
        no_product=col("product_id").isNotNull() & col("has_product").isNull(),
        no_status=col("order_status_id").isNull(),
        no_payment_method=col("order_payment_method_id").isNull(),
        out_of_range=greatest(
            *(overflows(FACT_ORDER[measure]) for measure in MEASURES)
        ),
    )
    return validated.select(
        *orders.columns, *(name for name in CHECK_COLUMNS if name in validated.columns)
    )


def get_new_orders(
    orders: DataFrame, star: Star, include_time_ids: bool = True
) -> DataFrame:
    """Return the validated orders not yet in the fact table. Stored orders are skipped, even if now invalid."""
    return validate_orders(orders, star, include_time_ids).filter("NOT is_stored")


def unstored_orders(orders: DataFrame, star: Star) -> DataFrame:
    """Return normalized orders whose canonical id isn't in the fact table, with `strip_redundant_text` applied."""
    stored_keys = packed(
        prefilter_by_keys(star.read(FACT_ORDER).select("order_id"), orders, "order_id")
    )
    stripped = strip_redundant_text(orders)
    new_orders = packed(stripped.dropna(subset="order_id")).join(
        stored_keys, "order_id", "left_anti"
    )
    return stripped.filter(col("order_id").isNull()).unionByName(
        unpack_id_columns(new_orders, stripped)
    )


def append_missing_id_rejects(
    validated: DataFrame, source_orders: DataFrame
) -> DataFrame:
    """Append each source row without an order id as a separate rejected row."""
    missing_id_rows = source_orders.filter(col("order_id").isNull()).withColumn(
        REASONS_COLUMN, lit("missing_order_id")
    )
    return validated.unionByName(missing_id_rows, allowMissingColumns=True)


def has_reason(reason: str) -> Column:
    return find_in_set(lit(reason), REASONS_COLUMN) > 0


def _default_source_formats() -> list[tuple[str, Column]]:
    """Pair each source text column with its parsed value rendered in the default source format."""
    ids = [
        (raw_column, replace(name, lit("-")))
        for name, raw_column in SOURCE_ID_COLUMNS.items()
    ]
    return [*ids, ("order_purchase_timestamp", col("order_datetime").cast("string"))]


def _build_time_lookup(orders: DataFrame, star: Star) -> Lookup:
    """Build the time key lookup. The aggregation and join share one shuffle, unless a purchase time is a hot key."""
    members = prefilter_by_keys(star.read(DIM_TIME), orders, "order_datetime").groupBy(
        "order_datetime"
    )
    return Lookup(
        members.agg(min_id("order_time_id").alias("order_time_id")), "order_datetime"
    )


def _null_time_id(star: Star) -> Column:
    """Return the null member's id for orders without a purchase time. Joining on null would often cause skew."""
    is_null = col("order_datetime").isNull()
    return when(
        is_null,
        scalar_aggregate(star.read(DIM_TIME).filter(is_null), F.min("order_time_id")),
    )
