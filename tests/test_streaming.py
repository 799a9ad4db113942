"""Streaming jobs must produce the same tables after crashes and regardless of micro-batch boundaries."""

import pytest

from orderloom.operators.frames import create_literal_df
from orderloom.plans.load import load_extract
from orderloom.registry import discover_jobs
from orderloom.schema import FACT_ORDER
from orderloom.sources.layout import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS
from orderloom.storage.warehouse import ParquetWarehouse
from orderloom.streaming.orders import DailyOrders, PaymentLabels
from orderloom.streaming.replay import replay
from orderloom.streaming.reviews import LateScores, ReviewedOrders, ReviewIngest
from orderloom.streaming.warehouse import WarehouseStream
from tests import small_shop
from tests.small_shop import make_extract, order, make_payment_row, make_review_row
from tests.support import (
    read_star_tables,
    sort_rows,
    add_file_pos,
    raw_id,
    stored_id,
    to_tuples,
)

STREAM_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


class StreamInputDirectory:
    """Input directory for a streaming file source that tests append rows to."""

    def __init__(self, folder, source):
        self._folder = (folder / source.name).create()
        self._schema = source.schema
        self._sent = []

    def send(self, rows: list[tuple]) -> None:
        new_rows = add_file_pos(self._sent + rows)[len(self._sent) :]
        create_literal_df(self._folder.spark, new_rows, self._schema).coalesce(
            1
        ).write.parquet(self._folder.path, "append")
        self._sent += rows

    def stream(self):
        return self._folder.spark.readStream.schema(self._schema).parquet(
            self._folder.path
        )


def test_later_id_variants_never_replace_rejected_rows(spark, folder):
    first_batch = [
        order("o6", "c1", "shipped", "yesterday"),
        order("o7", "c7", "shipped", None),
    ]
    second_batch = [
        order("o6", "c1", "lost", None),
        (raw_id("o6").upper(), raw_id("c1"), "shipped", None),
        (raw_id("o8"), raw_id("c7").upper(), "shipped", None),
        order("o1", "c1", "shipped", None),
    ]
    sources = small_shop.sources() | {ORDERS: first_batch + second_batch}
    sources[CUSTOMERS].append((raw_id("c7").upper(), "u7", "natal", "RN"))
    batch_warehouse = ParquetWarehouse(folder / "at_once")
    input_dir = StreamInputDirectory(folder, ORDERS)
    load_extract(make_extract(spark, sources), batch_warehouse)

    for batch in (first_batch, second_batch):
        input_dir.send(batch)
        restarted_job = WarehouseStream(
            ParquetWarehouse(folder / "streamed"), make_extract(spark, sources)
        )
        restarted_job.start(input_dir.stream(), availableNow=True).awaitTermination()

    assert read_star_tables(ParquetWarehouse(folder / "streamed")) == read_star_tables(
        batch_warehouse
    )


def test_streaming_join_matches_regardless_of_arrival_order(folder):
    orders_dir = StreamInputDirectory(folder, ORDERS)
    reviews_dir = StreamInputDirectory(folder, REVIEWS)
    job = ReviewedOrders(folder / "job")
    query = job.start(orders_dir.stream(), reviews_dir.stream())

    def process_batch(new_orders, new_reviews) -> list[tuple]:
        orders_dir.send(new_orders)
        reviews_dir.send(new_reviews)
        query.processAllAvailable()
        return sort_rows(job.read().select("order_id", "seconds_to_review"))

    try:
        early_review = make_review_row("o2", review_created_at="2018-01-01 00:00:00")
        late_reviews = [
            make_review_row("o1", review_created_at=f"2018-01-31 00:00:0{second}")
            for second in (0, 1)
        ]
        assert process_batch(
            [order("o1", "c", None, "2018-01-01 00:00:00")], [early_review]
        ) == [(raw_id("o1"), None)]
        assert process_batch(
            [order("o2", "c", None, "2018-01-01 00:00:00")], late_reviews
        ) == sort_rows([(raw_id("o1"), 30 * 24 * 3600), (raw_id("o2"), 0)])
    finally:
        query.stop()


def test_orders_are_deduplicated_within_and_across_batches(spark, folder):
    input_dir = StreamInputDirectory(folder, ORDERS)
    job = DailyOrders(
        folder / "job", make_extract(spark, small_shop.sources()).customers
    )
    query = job.start(input_dir.stream())
    try:
        for aliases in (["o1", "o1"], ["o1", "o2"], ["o2"]):
            input_dir.send(
                [
                    order(alias, "c1", "shipped", "2018-01-01 00:00:00")
                    for alias in aliases
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(job.table.read().select("customer_state", "order_count")) == [
        ("SP", 2)
    ]


def test_payment_deduplication_keeps_lowest_file_pos_even_if_it_arrives_late(
    spark, folder
):
    input_dir = (folder / "inbox").create()
    job = PaymentLabels(folder / "job")
    query = job.start(
        spark.readStream.schema(PAYMENTS.schema).parquet(input_dir.path),
        state_partitions=1,
    )
    try:
        for file_pos, amount in [(20, 5), (30, 7), (10, 2)]:
            payment_df = create_literal_df(
                spark,
                [(file_pos, "o", 1, "voucher", file_pos, amount)],
                PAYMENTS.schema,
            )
            payment_df.write.parquet(input_dir.path, "append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(job.read()) == [("o", "voucher", 10, 1, 2)]


def test_replay_leaves_session_state_unchanged(spark, folder):
    conf_before = spark.conf.getAll
    replay(ReviewIngest(folder), make_extract(spark, small_shop.sources()).raw(REVIEWS))
    assert spark.conf.getAll == conf_before and not spark.streams.active


def test_invalid_documents_are_quarantined_with_raw_text(spark, folder):
    # The truncated document is synthetic test data.
    documents = [
        make_review_row("o1", _id="a"),
        ('{"_id": "b", "ord',),
        ("{}",),
        make_review_row("o2", _id="a"),
    ]
    job = ReviewIngest(folder)
    replay(job, make_extract(spark, {REVIEWS: documents}).raw(REVIEWS))
    assert to_tuples(job.reviews.read().select("review_id", "order_id")) == [
        ("a", raw_id("o1"))
    ]
    assert sort_rows(job.quarantine.read().select("reasons", "doc")) == [
        ("corrupt", '{"_id": "b", "ord'),
        ("missing_id", "{}"),
    ]


def get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of rows each recent Spark stage read from files, keyed by stage ID."""
    context = spark.sparkContext
    jvm = spark.sparkContext._jvm
    context._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = context._gateway.new_array(jvm.double, 0)
    stages = (
        context._jsc.sc()
        .statusStore()
        .stageList(None, False, False, no_quantiles, jvm.java.util.ArrayList())
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(min(200, stages.size())))
    }


@pytest.mark.parametrize(
    "kind", [DailyOrders, PaymentLabels, ReviewedOrders, LateScores]
)
def test_rows_read_do_not_grow_across_equal_sized_batches(spark, folder, kind):
    batches = [[f"o{batch_id}.{i}" for i in range(20)] for batch_id in range(5)]
    warehouse = ParquetWarehouse(folder / "warehouse")
    timestamp = "2018-01-01 00:00:00"
    fact_rows = [
        (stored_id(alias), score, *[None] * 10)
        for batch in batches
        for alias, score in zip(batch, [None, 5] * 10)
    ]
    warehouse.inserts(FACT_ORDER).write(
        create_literal_df(spark, fact_rows, FACT_ORDER.schema), 0
    )
    customers_df = (folder / "customers").save(
        make_extract(
            spark, {CUSTOMERS: small_shop.sources()[CUSTOMERS] * 100}
        ).customers
    )
    job, sources = {
        DailyOrders: lambda: (DailyOrders(folder / "job", customers_df), [ORDERS]),
        PaymentLabels: lambda: (PaymentLabels(folder / "job"), [PAYMENTS]),
        ReviewedOrders: lambda: (ReviewedOrders(folder / "job"), [ORDERS, REVIEWS]),
        LateScores: lambda: (LateScores(warehouse), [REVIEWS]),
    }[kind]()
    row_factories = {
        ORDERS: lambda alias: order(alias, "c1", None, timestamp),
        PAYMENTS: lambda alias: make_payment_row(alias, 1, "voucher", 1),
        REVIEWS: lambda alias: make_review_row(
            alias, review_score=3, review_created_at=timestamp
        ),
    }

    input_dirs = {source: StreamInputDirectory(folder, source) for source in sources}
    rows_read_per_batch = []
    for aliases in batches:
        for source, input_dir in input_dirs.items():
            input_dir.send(list(map(row_factories[source], aliases)))
        last_stage_id = max(get_input_rows_by_stage(spark))
        job.start(
            *(input_dir.stream() for input_dir in input_dirs.values()),
            state_partitions=1,
            availableNow=True,
        ).awaitTermination()
        rows_read_per_batch.append(
            sum(
                count
                for stage_id, count in get_input_rows_by_stage(spark).items()
                if stage_id > last_stage_id
            )
        )
    assert 20 <= rows_read_per_batch[-1] <= rows_read_per_batch[1] < 500
