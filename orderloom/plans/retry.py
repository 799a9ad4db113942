"""Retry quarantined orders once their late-arriving dimension members are available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.plans.dimensions import SOURCE_KEY, catalogue_candidate_builders
from orderloom.plans.fact import CHECK_COLUMNS, get_new_orders
from orderloom.plans.load import Load, LoadReport
from orderloom.schema import FACT_ORDER
from orderloom.storage.warehouse import Warehouse


def retry_quarantine(
    warehouse: Warehouse, load_id: str, products: DataFrame | None = None
) -> LoadReport:
    """Reprocess a load's rejected orders, after merging a late-arriving product catalogue if one is given.

    Orders are read from the quarantine, not the extract. Valid orders are inserted. The rest move, with updated
    rejection reasons, to the new load's quarantine, and the quarantine for `load_id` is closed. Retries are
    insert-only, so updates rejected by an upsert remain quarantined.
    """
    with Load(warehouse, requarantine=True) as load:
        if products is not None:
            load.merge_dimensions(catalogue_candidate_builders(products))
        if load_id in warehouse.quarantine.open_loads(FACT_ORDER):
            quarantined = warehouse.quarantine.read(FACT_ORDER, [load_id])
            is_new_order = col(SOURCE_KEY).isNotNull() & ~col("is_stored")
            candidates = get_new_orders(
                quarantined.filter(is_new_order).drop(*CHECK_COLUMNS), warehouse
            )
            load.merge(
                FACT_ORDER, candidates.unionByName(quarantined.filter(~is_new_order))
            )
            warehouse.quarantine.close(FACT_ORDER, load_id)
    return load.report
