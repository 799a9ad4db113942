"""Backfill the warehouse from historical data, one purchase year at a time."""

from collections.abc import Iterator

from pyspark.sql.functions import coalesce, col, lit, year

from orderloom.plans.dimensions import (
    catalogue_candidate_builders,
    order_candidate_builders,
)
from orderloom.plans.fact import normalize_order_keys, get_new_orders
from orderloom.plans.load import Load, LoadReport
from orderloom.plans.orders import build_detailed_orders, deduplicate_customers
from orderloom.schema import FACT_ORDER
from orderloom.sources.extract import Extract
from orderloom.storage.folder import StagingTables
from orderloom.storage.warehouse import Warehouse

UNKNOWN_YEAR = 0


def backfill_by_year(
    extract: Extract, warehouse: Warehouse
) -> Iterator[tuple[int, LoadReport]]:
    """Run one load per purchase year, oldest first, and yield each year's report once its data is written.

    Orders without a valid purchase timestamp are loaded first, as year 0, and rows without an order id are
    ignored. The sources are transformed only once, into a staging table partitioned by year. The catalogue
    and any unreadable records don't depend on the year, so they are processed with the first load.
    """
    warehouse.create_tables()
    with StagingTables(warehouse.folder) as staging:
        purchase_year = coalesce(
            year(col("order_datetime").cast("date")), lit(UNKNOWN_YEAR)
        )
        history = staging.write(
            "history",
            normalize_order_keys(build_detailed_orders(extract)).withColumn(
                "year", purchase_year
            ),
            "year",
        )
        customers = staging.write("customers", deduplicate_customers(extract.customers))
        catalogue_builders = catalogue_candidate_builders(extract.products)
        for batch_year in sorted(
            row.year for row in history.select("year").distinct().collect()
        ):
            orders = history.filter(col("year") == batch_year).drop("year")
            with Load(warehouse) as load:
                if catalogue_builders:
                    load.quarantine_unreadable(extract)
                load.merge_dimensions(
                    order_candidate_builders(orders, customers) | catalogue_builders
                )
                load.merge(FACT_ORDER, get_new_orders(orders, warehouse))
            catalogue_builders = {}
            yield batch_year, load.report
