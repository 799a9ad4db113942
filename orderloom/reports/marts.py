"""Data marts derived from the star schema and refreshed for dashboards."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring, when

from orderloom.functions.numbers import REVENUE_TYPE
from orderloom.functions.times import month_start
from orderloom.operators.joins import enrich, membership_lookup
from orderloom.plans.flat import denormalize_orders, join_dimension_attributes
from orderloom.reports.measures import sales_rollup_aggregates
from orderloom.schema import DIM_TIME, FACT_ORDER, Star, Table
from orderloom.storage.folder import Folder
from orderloom.storage.scratch import materialize
from orderloom.storage.tables import BATCH, BatchTable
from orderloom.storage.warehouse import ParquetWarehouse

UNKNOWN_MONTH = "unknown"


class MonthFilteredStar:
    """A star schema view that filters the time dimension and fact table to the given `yyyy-MM` months."""

    def __init__(self, star: Star, months: Sequence[str]):
        self._star = star
        order_datetime = col("order_datetime")
        month_starts = [lit(f"{month}-01").cast("timestamp_ntz") for month in months]
        month_filters = (
            (order_datetime >= start)
            & (order_datetime < start + expr("INTERVAL 1 MONTH"))
            for start in month_starts
        )
        self._times = star.read(DIM_TIME).filter(reduce(or_, month_filters, lit(False)))

    def read(self, table: Table) -> DataFrame:
        if table is not FACT_ORDER:
            return self._times if table is DIM_TIME else self._star.read(table)
        # Materialize the IDs and orders so downstream joins are planned with accurate size statistics.
        time_lookup = membership_lookup(
            materialize(self._times.select("order_time_id")),
            "order_time_id",
            "is_wanted",
        )
        orders = enrich(self._star.read(FACT_ORDER), time_lookup, spread_by="order_id")
        return materialize(orders.filter("is_wanted").select(*FACT_ORDER.columns))


def publish_order_mart(
    star: Star, mart_folder: Folder, months: Sequence[str] | None = None
) -> DataFrame:
    """Write denormalized orders to `month_key=yyyy-MM` partitions and return the full mart.

    Only the partitions written are overwritten: those in `months`, or by default all months with orders.
    """
    month_key = coalesce(
        substring(col("order_datetime").cast("string"), 1, 7), lit(UNKNOWN_MONTH)
    )
    # Orders with an unknown month have no match in the time dimension, so finding them requires the full dimension.
    source_star = (
        star
        if months is None or UNKNOWN_MONTH in months
        else MonthFilteredStar(star, months)
    )
    orders = denormalize_orders(source_star).withColumn("month_key", month_key)
    if months is not None:
        orders = orders.filter(col("month_key").isin(list(months)))
    # Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
    writer = orders.hint("rebalance", "month_key").write.partitionBy("month_key")
    writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(
        mart_folder.path
    )
    return mart_folder.read(orders.schema)


class SalesSummary:
    """Order count and revenue by month and state, refreshed incrementally from newly inserted orders.

    Each version records the last fact batch it covers as a high-water mark and is written in a single
    step, so no load is double-counted. Start a new summary after updating stored orders,
    rolling back a load that it covers, or moving the warehouse to another folder.

    Totals with an unknown month or state are tracked by their unresolved foreign key and reassigned to the
    correct group once the late-arriving dimension row is loaded.
    """

    def __init__(self, folder: Folder):
        self._versions = BatchTable(
            folder,
            "month_start date, customer_state string, order_time_id string, order_customer_id string, "
            f"order_count long, revenue {REVENUE_TYPE}, orders_added long",
        )

    def read(self) -> DataFrame:
        """Return the latest version. `orders_added` counts orders inserted by loads since the previous version."""
        return self._summed(self._latest())

    def refresh(self, warehouse: ParquetWarehouse) -> None:
        fact_inserts = warehouse.inserts(FACT_ORDER)
        last_processed_batch = self._versions.last_batch()
        latest_batch = fact_inserts.last_batch()
        if latest_batch <= last_processed_batch:
            return
        new_orders = fact_inserts.read(
            last_processed_batch, latest_batch + 1
        ).withColumns(
            {
                "order_count": lit(1),
                "revenue": col("payment_value"),
                "orders_added": (col(BATCH) > 0).cast("int"),
            }
        )
        totals = (
            self._latest()
            .withColumn("orders_added", lit(0))
            .unionByName(new_orders, allowMissingColumns=True)
        )
        totals = totals.withColumnRenamed("customer_state", "known_state")
        month = coalesce("month_start", month_start(col("order_date")))
        state = coalesce("known_state", "customer_state")
        resolved_totals = join_dimension_attributes(
            warehouse, "order_date", "customer_state", fact=totals
        ).withColumns(
            {
                "month_start": month,
                "customer_state": state,
                "order_time_id": when(month.isNull(), col("order_time_id")),
                "order_customer_id": when(state.isNull(), col("order_customer_id")),
            }
        )
        self._versions.write(
            self._summed(resolved_totals, "order_time_id", "order_customer_id"),
            latest_batch,
        )

    def _latest(self) -> DataFrame:
        return self._versions.read(after=self._versions.last_batch() - 1).drop(BATCH)

    @staticmethod
    def _summed(totals: DataFrame, *foreign_keys: str) -> DataFrame:
        grouped = totals.groupBy("month_start", "customer_state", *foreign_keys)
        return grouped.agg(
            *sales_rollup_aggregates(), F.sum("orders_added").alias("orders_added")
        )
