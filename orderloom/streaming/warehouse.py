"""Streaming job that loads the warehouse incrementally as order rows arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import markers_to_null, packed, unpack_id_columns
from orderloom.operators.joins import (
    enrich_packed,
    membership_lookup,
    prefilter_by_keys,
)
from orderloom.plans.dimensions import (
    SOURCE_KEY,
    CandidateBuilders,
    catalogue_candidate_builders,
    new_customers,
    order_candidate_builders,
)
from orderloom.plans.fact import (
    normalize_order_keys,
    get_new_orders,
    append_missing_id_rejects,
)
from orderloom.plans.load import Load
from orderloom.plans.orders import (
    LOCATION,
    OrderDetails,
    deduplicate_customers,
    with_details,
    with_order_datetime,
)
from orderloom.schema import DIM_CUSTOMER, FACT_ORDER, Table
from orderloom.session import run_concurrently
from orderloom.sources.extract import Extract
from orderloom.storage.buckets import materialize_bucketed
from orderloom.storage.warehouse import Warehouse
from orderloom.streaming.job import StreamJob, deduplicate_stream


class WarehouseStream(StreamJob):
    """Loads orders that arrive in `file_pos` order, producing the same result as a single batch load.

    The other five sources come from `extract` and must be complete. Deduplication spans the whole stream:
    the streaming state drops an order's later rows, and the job's own quarantine records identify previously
    rejected orders and customers, so that a later variant of the same ID is not loaded in their place.
    """

    def __init__(self, warehouse: Warehouse, extract: Extract, name: str = "orders"):
        super().__init__(warehouse.folder / "streams" / name)
        self._warehouse = warehouse
        self._extract = extract
        self._name = name

    def changes(self, orders: DataFrame) -> DataFrame:
        orders = markers_to_null(orders)
        return deduplicate_stream(orders, "order_id").unionByName(
            orders.filter(col("order_id").isNull())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._warehouse.create_tables()
        with Load(self._warehouse, self._load_id(batch_id), requarantine=True) as load:
            orders = load.stages.write(
                "orders", self._keyed_orders(load, batch_df, batch_id)
            )
            load.merge_dimensions(self._offers(load, orders, batch_id))
            load.merge(
                FACT_ORDER,
                append_missing_id_rejects(
                    get_new_orders(orders, self._warehouse), batch_df
                ),
            )

    def _keyed_orders(
        self, load: Load, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        parsed_orders = with_order_datetime(batch_df.dropna(subset="order_id"))
        order_keys = normalize_order_keys(
            parsed_orders.select(POSITION_COLUMN, "order_id")
        )
        rejected_lookup = membership_lookup(
            self._rejected_before(load, batch_id, FACT_ORDER), "order_id", "was_refused"
        )
        rejected_keys = enrich_packed(
            order_keys, rejected_lookup, spread_by=POSITION_COLUMN
        ).filter("was_refused")
        rejected_keys = packed(
            rejected_keys.select(col(SOURCE_KEY).alias("order_id"), "was_refused")
        )

        packed_orders = packed(parsed_orders)
        details = OrderDetails(
            *(
                prefilter_by_keys(self._static[name], packed_orders, "order_id")
                for name in OrderDetails._fields
            )
        )
        enriched_orders = with_details(packed_orders, details).join(
            rejected_keys, "order_id", "left"
        )
        orders = normalize_order_keys(
            unpack_id_columns(enriched_orders, parsed_orders, self._extract.items)
        )
        return orders.withColumn("is_repeat", col("was_refused").isNotNull()).drop(
            "was_refused"
        )

    def _offers(
        self, load: Load, orders: DataFrame, batch_id: int
    ) -> CandidateBuilders:
        customers = self._static["customers"]
        rejected_keys = self._rejected_before(load, batch_id, DIM_CUSTOMER)

        def build_customer_candidates(existing_customers: DataFrame) -> DataFrame:
            return new_customers(
                orders,
                customers,
                existing_customers.select("customer_id").union(rejected_keys),
            )

        catalogue_builders = (
            catalogue_candidate_builders(self._extract.products)
            if batch_id == 0
            else {}
        )
        return (
            order_candidate_builders(orders, customers)
            | {DIM_CUSTOMER: build_customer_candidates}
            | catalogue_builders
        )

    @cached_property
    def _static(self) -> dict[str, DataFrame]:
        """Order details and customers, reduced and bucketed once to avoid shuffling them on each batch or restart."""
        details = OrderDetails.with_packed_ids(self._extract)
        static_inputs = {
            name: (df, "order_id") for name, df in details._asdict().items()
        }
        static_inputs["customers"] = (
            deduplicate_customers(self._extract.customers).select(
                "customer_id", *LOCATION
            ),
            "customer_id",
        )
        return run_concurrently(
            self.folder.spark,
            lambda name: materialize_bucketed(*static_inputs[name], self.folder / name),
            static_inputs,
        )

    def _load_id(self, batch_id: int) -> str:
        return f"stream-{self._name}-{batch_id:012d}"

    def _rejected_before(self, load: Load, batch_id: int, table: Table) -> DataFrame:
        """Return the table's primary keys that were quarantined by earlier batches of this stream."""
        quarantine = self._warehouse.quarantine
        first_load_id = self._load_id(0)
        current_load_id = self._load_id(batch_id)
        previous_load_ids = [
            load_id
            for load_id in quarantine.loads(table)
            if first_load_id <= load_id < current_load_id
        ]
        keys = (
            quarantine.read(table, previous_load_ids, f"{table.primary_key} string")
            .dropna()
            .distinct()
        )
        # Stage the keys so that join planning uses their size rather than that of the full rejected rows.
        return (
            load.stages.write(f"refused_{table.name}", keys)
            if previous_load_ids
            else keys
        )
