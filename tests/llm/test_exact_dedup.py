import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from orderloom.llm.exact_dedup import (
    EXTRA_FINGERPRINT_BITS,
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from orderloom.llm.golomb import decode_sorted, encode_sorted
from orderloom.session import overriding
from tests.llm.corpus import documents, ids_and_texts
from tests.support import sort_rows, to_tuples

ROWS = [
    (1, "Ab"),
    (2, "aB"),
    (3, "ab "),
    (4, "É"),
    (5, "é"),
    (6, None),
    (7, ""),
    (8, "x"),
    (8, "x"),
]
ROWS += [(None, "AB"), (None, "y")]


@settings(database=None)
@given(st.lists(st.integers(0, 2**62 - 1) | st.integers(0, 5)))
def test_golomb_round_trip(values):
    assert decode_sorted(
        encode_sorted(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(encode_sorted(values)) / len(values) < 12 + 1.7


@pytest.mark.parametrize(
    "spare_bits", [EXTRA_FINGERPRINT_BITS, -10], ids=["usual", "all_collide"]
)
def test_groups_by_content_regardless_of_fingerprint_collisions(
    spark, as_if_huge, spare_bits
):
    groups = find_exact_duplicates(documents(spark, ROWS), spare_bits=spare_bits).drop(
        "text_sha256"
    )
    assert sort_rows(groups) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    deduplicated = ids_and_texts(drop_exact_duplicates(documents(spark, ROWS)))
    assert sort_rows(deduplicated) == [
        (None, "y"),
        (2, "aB"),
        (3, "ab "),
        (4, "É"),
        (5, "é"),
        (7, ""),
        (8, "x"),
    ]


def test_few_unique_texts_are_flagged_as_duplicate_candidates(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs = spark.range(0, 6000, numPartitions=5).select(text.alias("text"))
    candidates = [
        text
        for (text,) in to_tuples(
            docs.select(
                _flag_duplicate_candidates(docs, "text", EXTRA_FINGERPRINT_BITS)[
                    "suspect"
                ]
            )
        )
        if text
    ]
    assert candidates.count(b"hot") == 2000 and len(candidates) < 2020


def test_deduplicates_when_partitioning_changes_between_scans(spark, folder):
    docs = folder.save(
        spark.range(0, 300, numPartitions=6).selectExpr(
            "id AS doc_id", "string(id % 250) AS text"
        )
    )
    deduplicated = drop_exact_duplicates(docs)
    with overriding(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert sort_rows(deduplicated.select("doc_id")) == [
            (doc_id,) for doc_id in range(50, 300)
        ]
