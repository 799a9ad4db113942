"""Test physical plan properties that only affect performance at scale."""

import re
from pathlib import Path

import pytest

from orderloom.models.jobs import recommend_products
from orderloom.operators.sizing import is_broadcastable
from orderloom.plans.orders import (
    build_detailed_orders,
    deduplicate_orders,
    get_first_review_scores,
)
from orderloom.reports.jobs import review_scores_by_status, sample_orders_by_state
from orderloom.session import overriding
from orderloom.sources.extract import Extract
from tests.support import get_query_plan


def get_scan_columns(df) -> list[str]:
    """Return the columns read by each Parquet scan in the query plan."""
    return [
        re.sub(r"#\w+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", get_query_plan(df))
    ]


@pytest.mark.parametrize("job", [sample_orders_by_state, recommend_products])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, as_if_huge, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(job(spark, data_dir))
    )


def test_reports_prune_unused_dimensions_and_columns(spark, data_dir):
    assert get_scan_columns(review_scores_by_status(spark, data_dir)) == [
        "score,order_status_id",
        "status_id,order_status",
    ]


def test_deduplication_allows_column_pruning(spark, data_dir):
    statuses_df = deduplicate_orders(
        Extract.from_parquet(spark, data_dir).orders
    ).select("order_status")
    assert get_scan_columns(statuses_df) == ["file_pos,order_id,order_status"]


def test_each_order_source_is_shuffled_once(spark, data_dir, as_if_huge):
    assert (
        get_query_plan(
            build_detailed_orders(Extract.from_parquet(spark, data_dir))
        ).count("Exchange")
        == 4
    )


def test_parsing_does_not_reduce_reviews_size_estimate_below_broadcast_threshold(
    spark, data_dir
):
    broadcast_threshold = (Path(data_dir) / "raw_reviews.parquet").stat().st_size // 4
    with overriding(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        assert not is_broadcastable(
            get_first_review_scores(Extract.from_parquet(spark, data_dir).reviews)
        )
