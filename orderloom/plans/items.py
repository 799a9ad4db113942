"""Load the item fact table, which has every product and price of an order. The order fact has only the first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.ids import canonical_id
from orderloom.operators.constraints import overflows, with_rejection_reasons
from orderloom.operators.dedup import POSITION_COLUMN, keep_first
from orderloom.operators.frames import (
    packed,
    unpack_id_columns,
    with_columns_evaluated_once,
)
from orderloom.operators.joins import (
    enrich_packed,
    membership_lookup,
    prefilter_by_keys,
)
from orderloom.plans.dimensions import SOURCE_KEY
from orderloom.plans.load import Load, LoadReport
from orderloom.schema import DIM_PRODUCT, FACT_ORDER, FACT_ORDER_ITEM
from orderloom.storage.warehouse import ParquetWarehouse

KEY = FACT_ORDER_ITEM.key_columns


def load_items(
    items: DataFrame, warehouse: ParquetWarehouse, load_id: str | None = None
) -> LoadReport:
    """Insert the first row of each new item. Orders and products must already be loaded.

    Items with a missing key, an unknown order or product, or an out-of-range value are quarantined.
    """
    if not warehouse.exists(FACT_ORDER_ITEM):
        warehouse.create(FACT_ORDER_ITEM)
    renamed = items.withColumnsRenamed(
        {
            "order_id": SOURCE_KEY,
            "product_id": "source_product",
            "price": "product_price",
        }
    )
    ids = {
        "order_id": canonical_id(col(SOURCE_KEY)),
        "product_id": canonical_id(col("source_product")),
    }
    normalized = with_columns_evaluated_once(renamed, **ids)
    has_key = col("order_id").isNotNull() & col("order_item_id").isNotNull()

    with Load(warehouse, load_id) as load:
        stored_keys = prefilter_by_keys(
            warehouse.read(FACT_ORDER_ITEM).select(*KEY), normalized, "order_id"
        )
        new_items = keep_first(packed(normalized.filter(has_key)), *KEY).join(
            packed(stored_keys), KEY, "left_anti"
        )
        # Both sides are grouped by the join key, so the full rows are shuffled only once.
        orphans = keep_first(
            packed(_find_orphan_items(normalized.filter(has_key), warehouse)),
            *KEY,
            by="dangling_pos",
        )
        candidates = unpack_id_columns(new_items.join(orphans, KEY, "left"), normalized)
        is_orphan = col("dangling_pos") == col(POSITION_COLUMN)
        validated = with_rejection_reasons(
            candidates.unionByName(
                normalized.filter(~has_key), allowMissingColumns=True
            ),
            bad_order_id=col("order_id").isNull(),
            missing_item_number=col("order_item_id").isNull(),
            no_order=is_orphan & col("lacks_order"),
            no_product=is_orphan & col("lacks_product"),
            out_of_range=overflows(FACT_ORDER_ITEM["product_price"])
            | overflows(FACT_ORDER_ITEM["freight_value"]),
        )
        load.merge(
            FACT_ORDER_ITEM,
            validated.drop("dangling_pos", "lacks_order", "lacks_product"),
        )
    return load.report


def _find_orphan_items(items: DataFrame, warehouse: ParquetWarehouse) -> DataFrame:
    """Return the key and position of each orphan item, with `lacks_order` and `lacks_product` flags."""
    resolved = enrich_packed(
        items.select(
            POSITION_COLUMN,
            *KEY,
            "product_id",
            col("source_product").isNotNull().alias("names_product"),
        ),
        membership_lookup(
            warehouse.read(DIM_PRODUCT).select("product_id"),
            "product_id",
            "has_product",
        ),
        membership_lookup(
            warehouse.read(FACT_ORDER).select("order_id"), "order_id", "has_order"
        ),
        spread_by=POSITION_COLUMN,
    )
    return resolved.select(
        *KEY,
        col(POSITION_COLUMN).alias("dangling_pos"),
        col("has_order").isNull().alias("lacks_order"),
        (col("names_product") & col("has_product").isNull()).alias("lacks_product"),
    ).filter("lacks_order OR lacks_product")
