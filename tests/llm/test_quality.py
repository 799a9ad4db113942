"""Tests for quality scoring and filtering. The low-quality texts are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm.labels import Logistic, sample_labelled_texts
from orderloom.llm.quality import (
    DEFECTS,
    QualityClassifier,
    defect_shares,
    drop_low_quality,
    score_quality,
)
from orderloom.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    ids_and_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, to_tuples

GOOD, JUNK, DOUBTFUL = "a" * 20, "#" * 20, "#" * 10 + "a" * 10
# Only the symbol feature has a nonzero weight, and DOUBTFUL lies on the decision boundary (probability 0.5).
SYMBOL_CLASSIFIER = QualityClassifier(
    Logistic(np.array([-40.0, *[0.0] * (len(DEFECTS) - 1)]), 10.0), base_rate=0.5
)


def score_borderline_documents(
    spark, site_counts: dict[tuple, tuple[int, int]]
) -> dict[tuple, float]:
    """Score one borderline document per site, given each site's counts of good and junk documents."""
    rows = []
    for doc_id, (site, (num_good, num_junk)) in enumerate(site_counts.items()):
        rows += [
            (doc_id, DOUBTFUL, *site),
            *[(None, GOOD, *site)] * num_good,
            *[(None, JUNK, *site)] * num_junk,
        ]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, text string, host string, path string"
    )
    scores = dict(
        to_tuples(
            score_quality(docs_df, SYMBOL_CLASSIFIER, col("host"), col("path")).select(
                "doc_id", "score"
            )
        )
    )
    return {site: scores[doc_id] for doc_id, site in enumerate(site_counts)}


def test_defect_shares():
    assert defect_shares(b" \n") is None
    assert defect_shares(b"A! A! #1\nA! A! #1") == pytest.approx(
        [2 / 37, 4 / 37, 4 / 37, 2 / 37, 2 / 10, 1 / 8, 1 / 4]
    )


def test_site_prior_shifts_borderline_scores_according_to_sample_size(
    spark, as_if_huge
):
    scores = score_borderline_documents(
        spark,
        {
            ("fine", "/"): (60, 2),
            ("fine", "/new"): (0, 0),
            ("fine", "/forum"): (2, 20),
            ("spam", "/"): (2, 60),
            ("spam", "/new"): (0, 0),
            ("sparse", "/"): (0, 1),
            (None, None): (0, 0),
        },
    )
    assert scores[None, None] == pytest.approx(68 / 155, abs=0.001)
    assert (
        scores["fine", "/"]
        > 0.9
        > scores["fine", "/new"]
        > 0.5
        > scores["fine", "/forum"]
    )
    assert scores["spam", "/new"] < 0.1 < scores["sparse", "/"] < scores[None, None]


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rng = Random(0)
    good_counts = [sum(rng.random() < 0.7 for _ in range(10)) for _ in range(200)]
    scores = score_borderline_documents(
        spark,
        {
            (f"h{i}", "/"): (num_good, 10 - num_good)
            for i, num_good in enumerate(good_counts)
        },
    )
    assert (
        max(good_counts) - min(good_counts) >= 6
        and max(scores.values()) - min(scores.values()) < 0.1
    )


def test_trained_filter_keeps_only_clean_documents(spark):
    clean = [(i, generate_text(i, 1 + i)) for i in range(60)]
    low_quality = [
        (100 + i, generate_text(i, 30).upper().replace(" ", "!! ")) for i in range(20)
    ]
    docs_df = documents(spark, [*clean, *low_quality, (200, None), (201, " ")])
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in (clean + low_quality)[::2]]
    classifier = QualityClassifier.fit(
        docs_df, create_literal_df(spark, labels, "doc_id long, good int")
    )
    assert (
        sort_rows(
            ids_and_texts(drop_low_quality(docs_df, classifier, col("row"), lit(None)))
        )
        == clean
    )


def test_drops_only_blank_texts_when_labels_are_empty(spark):
    docs_df = documents(spark, make_edge_case_documents())
    classifier = QualityClassifier.fit(
        docs_df, create_literal_df(spark, [], "doc_id long, good int")
    )
    actual = ids_and_texts(
        drop_low_quality(docs_df, classifier, lit("host"), col("doc_id"))
    )
    assert sort_rows(actual) == sort_rows(
        row for row in make_edge_case_documents() if (row[1] or "").strip()
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = documents(spark, [(i, str(i)) for i in range(1000)])
    raw_labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 2), (None, 1)]
    sample_df = sample_labelled_texts(
        docs_df,
        create_literal_df(spark, raw_labels, "a long, b int"),
        9,
        "doc_id",
        "text",
    )
    assert to_tuples(sample_df) == [(1, "1", 1)]
    assert (
        sample_labelled_texts(
            docs_df, spark.range(1000).withColumn("label", lit(0)), 50, "doc_id", "text"
        ).count()
        == 50
    )
