"""Streaming jobs that incrementally maintain tables from the order and payment streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from orderloom.functions.ids import canonical_id
from orderloom.functions.numbers import EXACT_AMOUNT_TYPE
from orderloom.operators.dedup import POSITION_COLUMN, keep_first, keep_last
from orderloom.operators.frames import markers_to_null, with_columns_evaluated_once
from orderloom.operators.joins import Lookup, enrich, prefilter_by_keys
from orderloom.plans.orders import (
    PAYMENT_KEY,
    fill_payment_defaults,
    deduplicate_customers,
    payment_label,
    with_locations,
    with_order_datetime,
)
from orderloom.sources.layout import PAYMENTS
from orderloom.storage.folder import Folder
from orderloom.storage.tables import BATCH, KeyedTable, AggregateTable
from orderloom.streaming.job import (
    BatchTimeLog,
    StreamJob,
    batch_time,
    deduplicate_stream,
)


class DailyOrders(StreamJob):
    """Counts deduplicated orders by purchase date and customer state. Late orders count toward their purchase date.

    Orders must arrive in `file_pos` order. `customers` is a static source.
    """

    KEY = ("order_date", "customer_state")

    def __init__(self, folder: Folder, customers: DataFrame):
        super().__init__(folder)
        self._customers = deduplicate_customers(customers)
        schema = "order_date date, customer_state string, order_count long, last_purchase timestamp_ntz"
        aggregations = {
            "order_count": F.sum("order_count"),
            "last_purchase": F.max("last_purchase"),
        }
        self.table = AggregateTable(
            folder / "daily_orders", schema, *self.KEY, **aggregations
        )

    def changes(self, orders: DataFrame) -> DataFrame:
        parsed_orders = with_order_datetime(markers_to_null(orders)).drop(
            "order_status", "order_purchase_timestamp"
        )
        return deduplicate_stream(parsed_orders, "order_id").dropna(
            subset="order_datetime"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = (
            with_locations(batch_df, self.stored_once("customers", self._customers))
            .groupBy(
                col("order_datetime").cast("date").alias("order_date"), "customer_state"
            )
            .agg(
                count("*").alias("order_count"),
                F.max("order_datetime").alias("last_purchase"),
            )
        )
        self.table.upsert(deltas, batch_id)


class LatestStatus(StreamJob):
    """Tracks the first and current status for each normalized order ID. Rows may arrive in any order."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "order_id string, first_status string, current_status string, last_pos long, row_count long"
        self.table = KeyedTable(folder / "order_status", schema, "order_id")

    def changes(self, orders: DataFrame) -> DataFrame:
        statuses = markers_to_null(orders).select(
            POSITION_COLUMN, col("order_id").alias("spelled"), "order_status"
        )
        return (
            with_columns_evaluated_once(statuses, order_id=canonical_id(col("spelled")))
            .dropna()
            .groupBy("order_id")
            .agg(
                min_by("order_status", POSITION_COLUMN).alias("first_status"),
                max_by("order_status", POSITION_COLUMN).alias("current_status"),
                F.max(POSITION_COLUMN).alias("last_pos"),
                count("*").alias("row_count"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class PaymentLabels(StreamJob):
    """Tracks each order's payment method, installments and total paid. Rows may arrive in any order.

    The streaming state holds each payment's first row, and each batch applies only deltas to the order totals.
    A late-arriving duplicate with a lower `file_pos` supersedes the row already counted. If their amounts differ,
    the superseded row is looked up in the batch that logged it.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._counted = BatchTimeLog(folder / "payments", PAYMENTS.schema)
        self._totals = AggregateTable(
            folder / "order_payments",
            "order_id string, types array<string>, first_row struct<position long, installments int>, "
            f"payment_count long, paid_total {EXACT_AMOUNT_TYPE}",
            "order_id",
            types=array_distinct(flatten(collect_set("types"))),
            first_row=F.min("first_row"),
            payment_count=F.sum("payment_count"),
            paid_total=F.sum("paid_total"),
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        """Emit payments whose first row arrived in this batch (`came`), with the times of earlier arrivals (`seen`)."""
        amount = coalesce("paid_amount", lit(0))
        valid_payments = markers_to_null(payments).dropna(subset="order_id")
        timestamped = valid_payments.withColumns(
            {"paid_amount": amount, "came": batch_time()}
        )
        first_rows = keep_first(
            timestamped,
            *PAYMENT_KEY,
            seen=collect_set("came"),
            varies=F.min(amount) != F.max(amount),
        )
        return first_rows.filter("came = array_max(seen)").withColumn(
            "seen", array_remove("seen", col("came"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if (sample_row := batch_df.first()) is None:
            return
        self._counted.file(batch_df, sample_row.came)
        history = self._counted.filed_at(
            batch_df.filter("varies").select(explode("seen"))
        )
        previous_payments = keep_last(
            prefilter_by_keys(history, batch_df.filter("varies"), "order_id"),
            *PAYMENT_KEY,
            by=BATCH,
        )
        superseded = previous_payments.select(
            *PAYMENT_KEY, col("paid_amount").alias("old")
        )

        is_new = size("seen") == 0
        previous_amount = (
            when(is_new, 0)
            .when(col("varies"), col("old"))
            .otherwise(col("paid_amount"))
        )
        first_row = struct(
            col(POSITION_COLUMN).alias("position"),
            col("payment_installments").alias("installments"),
        )
        deltas = (
            enrich(
                batch_df,
                Lookup(superseded, *PAYMENT_KEY, match_nulls=True),
                spread_by=POSITION_COLUMN,
            )
            .groupBy("order_id")
            .agg(
                collect_set("payment_type").alias("types"),
                F.min(first_row).alias("first_row"),
                count_if(is_new).alias("payment_count"),
                F.sum(col("paid_amount") - previous_amount).alias("paid_total"),
            )
        )
        self._totals.upsert(deltas, batch_id)

    def read(self) -> DataFrame:
        """Return one row for each order with at least one payment so far."""
        label = payment_label(col("types")).alias("payment_method")
        orders = self._totals.read().select(
            "order_id", label, "first_row.installments", "payment_count", "paid_total"
        )
        return fill_payment_defaults(orders)
