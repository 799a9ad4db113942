"""Streaming jobs that maintain tables from review documents, which must arrive in `file_pos` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, collect_set, explode, min_by, when

from orderloom.functions.ids import canonical_id
from orderloom.functions.times import seconds_between
from orderloom.operators.constraints import (
    REASONS_COLUMN,
    filter_valid_rows,
    rejected,
    with_rejection_reasons,
)
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import markers_to_null, with_columns_evaluated_once
from orderloom.operators.joins import Lookup, enrich, prefilter_by_keys
from orderloom.plans.orders import with_order_datetime
from orderloom.schema import FACT_ORDER, MISSING_NUMBER
from orderloom.sources.reviews import parse_reviews
from orderloom.storage.folder import SUCCESS_MARKER, Folder, StagingTables
from orderloom.storage.tables import BATCH, BatchTable
from orderloom.storage.warehouse import ParquetWarehouse, apply_updates
from orderloom.streaming.job import (
    BatchTimeLog,
    StreamJob,
    batch_time,
    deduplicate_stream,
)

THIRTY_DAYS_SECONDS = 30 * 24 * 3600


class ReviewIngest(StreamJob):
    """Writes the first document for each review ID to `reviews` and invalid documents to `quarantine`."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = f"review_id string, {POSITION_COLUMN} long, order_id string, score int, created_at timestamp_ntz"
        self.reviews = BatchTable(folder / "reviews", schema)
        self.quarantine = BatchTable(
            folder / "quarantine",
            f"{POSITION_COLUMN} long, doc string, {REASONS_COLUMN} string",
        )

    def changes(self, documents: DataFrame) -> DataFrame:
        is_corrupt = col("is_corrupt")
        parsed = with_rejection_reasons(
            parse_reviews(documents),
            corrupt=is_corrupt,
            missing_id=~is_corrupt & col("review_id").isNull(),
        )
        reviews = deduplicate_stream(
            parsed.select(*self.reviews.schema.names), "review_id"
        ).fillna({"score": MISSING_NUMBER})
        return reviews.unionByName(
            rejected(parsed).select(*self.quarantine.schema.names),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(rejected(batch_df), batch_id)
        self.reviews.write(filter_valid_rows(batch_df), batch_id)


class LateScores(StreamJob):
    """Backfills each unscored order in the warehouse with the first valid review score that arrives for it.

    Unscored orders are copied once from each fact table batch, and reviews are joined against those copies.
    The stream is deduplicated to one review per order, so the job never needs to read its own updates.

    `applied` is a write-ahead log of each corrected row with its `previous_score` and `review_pos`. It is written
    before the fact table, so a retried batch reapplies the same corrections instead of recomputing them.
    """

    def __init__(self, warehouse: ParquetWarehouse):
        super().__init__(warehouse.folder / "streams" / "late_scores")
        self._warehouse = warehouse
        self._copies = BatchTable(self.folder / "unscored", FACT_ORDER.schema)
        self._own_updates = self.folder / "own_updates"
        schema = FACT_ORDER.schema.add("previous_score", "integer").add(
            "review_pos", "long"
        )
        self.applied = BatchTable(self.folder / "applied", schema)

    def changes(self, documents: DataFrame) -> DataFrame:
        scored_reviews = (
            parse_reviews(documents)
            .filter(col("score") != MISSING_NUMBER)
            .withColumnRenamed("order_id", "spelled")
        )
        normalized = with_columns_evaluated_once(
            scored_reviews, order_id=canonical_id(col("spelled"))
        )
        first_reviews = deduplicate_stream(
            normalized.select(POSITION_COLUMN, "order_id", "score"), "order_id"
        )
        return first_reviews.withColumnRenamed(POSITION_COLUMN, "review_pos")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        unscored_orders = prefilter_by_keys(
            self._unscored(), batch_df, "order_id"
        ).withColumnRenamed("score", "previous_score")
        corrections = self.applied.write(
            unscored_orders.join(batch_df, "order_id"), batch_id
        )
        if not corrections.isEmpty():
            (
                self._own_updates
                / f"{BATCH}={self._warehouse.update(FACT_ORDER, corrections)}"
            ).mark(SUCCESS_MARKER)

    def _unscored(self) -> DataFrame:
        """Return the orders left unscored by loads and other writers, ignoring this job's own updates."""
        is_unscored = col("score").isNull() | (col("score") == MISSING_NUMBER)
        inserts = self._warehouse.inserts(FACT_ORDER)
        updates = self._warehouse.updates(FACT_ORDER)
        last_copied = self._copies.last_batch()
        last_inserted = inserts.last_batch()
        if last_inserted > last_copied:
            self._copies.write(
                inserts.read(last_copied, last_inserted + 1).filter(is_unscored),
                last_inserted,
            )
        external_batch_ids = sorted(
            set(updates.batches()) - set(map(int, self._own_updates.partitions(BATCH)))
        )
        current_orders = apply_updates(
            self._copies.read(), updates.read_batches(external_batch_ids), FACT_ORDER
        )
        return current_orders.filter(is_unscored).drop(BATCH)


class ReviewedOrders(StreamJob):
    """Joins each order to the reviews written within a time limit of its purchase, regardless of which arrives first.

    Spark's stream-stream outer join requires a watermark, which drops late rows. This job instead keeps each
    order's purchase time in the streaming state and emits it in every batch that contains a review of the order.
    Reviews that arrive before their order are buffered in a log. An unmatched order is written immediately, and
    `read` filters out that row if a matching review arrives later.
    """

    def __init__(self, folder: Folder, within_seconds: int = THIRTY_DAYS_SECONDS):
        super().__init__(folder)
        self._within_seconds = within_seconds
        self._early = BatchTimeLog(
            folder / "early",
            "order_id string, review_pos long, score int, created_at timestamp_ntz",
        )
        self._joined = BatchTable(
            folder / "joined",
            "order_id string, order_datetime timestamp_ntz, review_pos long, score int, seconds_to_review long",
        )

    def changes(self, orders: DataFrame, documents: DataFrame) -> DataFrame:
        """Emit the batch's reviews, plus a state row for each order ID that appears in either input."""
        parsed_orders = with_order_datetime(markers_to_null(orders)).select(
            POSITION_COLUMN, "order_id", "order_datetime"
        )
        parsed_reviews = (
            parse_reviews(documents)
            .withColumnRenamed(POSITION_COLUMN, "review_pos")
            .fillna({"score": MISSING_NUMBER})
        )
        reviews = parsed_reviews.select(
            "order_id", "review_pos", "score", "created_at"
        ).dropna()
        is_order = col(POSITION_COLUMN).isNotNull()
        order_state = (
            parsed_orders.dropna(subset="order_id")
            .unionByName(reviews.select("order_id"), allowMissingColumns=True)
            .withColumn("now", batch_time())
            .groupBy("order_id")
            .agg(
                min_by("order_datetime", POSITION_COLUMN).alias("order_datetime"),
                F.min(when(is_order, col("now"))).alias("ordered"),
                collect_set(when(~is_order, col("now"))).alias("reviewed"),
                F.max("now").alias("now"),
            )
        )
        return order_state.unionByName(reviews, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        order_state = batch_df.dropna(subset="now").drop(
            "review_pos", "score", "created_at"
        )
        if (sample_row := order_state.first()) is None:
            return
        new_reviews = batch_df.dropna(subset="review_pos").select(
            "order_id", "review_pos", "score", "created_at"
        )
        new_reviews = enrich(
            new_reviews, Lookup(order_state, "order_id"), spread_by="review_pos"
        )
        self._early.file(new_reviews.filter("ordered IS NULL"), sample_row.now)

        new_orders = order_state.filter("ordered = now").dropna(subset="order_datetime")
        buffered_reviews = self._early.filed_at(
            new_orders.select(explode(array_remove("reviewed", col("now"))))
        )
        buffered_reviews = enrich(
            buffered_reviews.drop(BATCH),
            Lookup(new_orders, "order_id"),
            spread_by="review_pos",
        )
        delay_seconds = seconds_between(col("order_datetime"), col("created_at"))
        reviews_in_window = new_reviews.unionByName(buffered_reviews).filter(
            delay_seconds.between(0, self._within_seconds)
        )
        with StagingTables(self.folder) as staging:
            matches = staging.write(
                "matches",
                reviews_in_window.withColumn("seconds_to_review", delay_seconds).to(
                    self._joined.schema
                ),
            )
            unmatched_orders = self._without_match(new_orders, matches)
            self._joined.write(
                matches.unionByName(unmatched_orders, allowMissingColumns=True),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return one row per order and matching review, with null review columns for orders still unmatched."""
        joined = self._joined.read().drop(BATCH)
        matches = joined.filter("review_pos IS NOT NULL")
        return matches.union(
            self._without_match(joined.filter("review_pos IS NULL"), matches)
        )

    @staticmethod
    def _without_match(orders: DataFrame, matches: DataFrame) -> DataFrame:
        return orders.join(
            matches.select("order_id").distinct(), "order_id", "left_anti"
        )
