"""Tests for URL filtering. All URLs are synthetic."""

import math
from random import Random

import pytest
from pyspark.sql.functions import lit

from orderloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
)
from orderloom.operators.frames import create_literal_df
from tests.support import get_query_plan, to_tuples

LABELLED_URL_SCHEMA = "url string, blocked int"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (url, blocked) rows. Blocked URLs have a random hex host, many query parameters or the .bad TLD."""
    rng, rows = Random(seed), []
    for _ in range(count):
        kind = rng.randrange(6)
        domain = (
            f"{rng.getrandbits(64):x}"
            if kind == 0
            else "".join(rng.choices(["news", "shop", "wiki", "my"], k=3))
        )
        query = "&".join(f"p{i}=x" for i in range(6 if kind == 1 else rng.randrange(2)))
        rows.append(
            (
                f"https://{domain}.{'bad' if kind == 2 else 'fun'}/{rng.randrange(9999)}?{query}",
                int(kind < 3),
            )
        )
    return rows


def test_lexical_features(spark):
    url = lit("ab://A-1.b/c//22?x=1&y#z?&")
    features = lexical_features(url, extract_host(url), extract_path(url))
    actual = spark.range(1).withColumns(features).first().asDict()
    expected = {
        "length": 26,
        "host_depth": 2,
        "path_depth": 2,
        "parameters": 2,
        "host_hyphens": 1,
        "query_length": 5,
    }
    expected |= {
        "digit_ratio": 4 / 26,
        "host_digit_ratio": 1 / 5,
        "host_entropy": math.log2(5),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_classifies_unseen_urls_and_rules_override_model(spark):
    classifier = UrlClassifier.fit(
        create_literal_df(spark, generate_labelled_urls(0, 1500), LABELLED_URL_SCHEMA),
        max_training_rows=800,
    )
    unseen_df = create_literal_df(
        spark, generate_labelled_urls(1, 500), LABELLED_URL_SCHEMA
    ).withColumns({"features": lit(1), "host": lit(2)})
    classified_df = classify_urls(unseen_df, [Rule(ALLOW, "bad", "/1")], classifier)
    assert "Python" not in get_query_plan(classified_df)

    rows = to_tuples(classified_df.select("rule", "blocked", "verdict"))
    assert {row for row in rows if row[0]} == {("bad/1", 1, ALLOW)}
    is_correct = [
        (verdict == BLOCK) == blocked for rule, blocked, verdict in rows if rule is None
    ]
    assert len(rows) == 500 and sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    "labels, verdict",
    [([], ALLOW), ([("a", 1), ("a", 0), (None, 0), ("b", None)], BLOCK)],
)
def test_degenerate_labels_give_constant_verdict_and_block_wins_rule_ties(
    spark, labels, verdict
):
    classifier = UrlClassifier.fit(
        create_literal_df(spark, labels, LABELLED_URL_SCHEMA)
    )
    pages_df = create_literal_df(spark, [(None,), ("x://a.b/cd",)], "url string")
    classified_df = classify_urls(
        pages_df, [Rule(ALLOW, "a.b", "/"), Rule(BLOCK, "b", "/cd")], classifier
    )
    assert to_tuples(classified_df.select("rule", "verdict")) == [
        (None, verdict),
        ("b/cd", BLOCK),
    ]
