"""Tests for toxicity scoring. The insults are made-up words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.segments import GumbelTail, find_maximal_segments
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.operators.frames import create_literal_df
from tests.llm.corpus import documents, generate_text
from tests.support import to_tuples

INSULTS = ("grumple", "grumpling", "snarfhead", "Zörk")


def brute_force_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *brute_force_maximal_segments(scores, start, a),
            (a, b, total),
            *brute_force_maximal_segments(scores, b, stop),
        ]
        if total > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, rng.randint(20, 200)).split()
        for _ in range(0 if doc_id % 5 else 3 + len(words) // 20):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    labels_df = create_literal_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows],
        "doc_id long, toxic int",
    )
    return fit_toxicity(documents(spark, rows), labels_df)


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_gumbel_tail_p_values_are_calibrated():
    word_scores = np.random.default_rng(0).normal(-1, 1, (2000, 200))
    segment_scores = [
        [score for *_, score in find_maximal_segments(row)]
        for row in word_scores.tolist()
    ]
    tail = GumbelTail.fit(np.concatenate(segment_scores), word_scores.size)
    p_values = np.exp(
        -tail.surprise(np.array([max(scores) for scores in segment_scores]), 200)
    )
    assert 0.03 < (p_values <= 0.05).mean() < 0.08


def test_finds_byte_offsets_of_all_toxic_passages_in_long_text(spark, model):
    first = "GRUMPLE, ba snarfhead! zörk grumple"
    second = "Zörk «grumple» grumpish—snarfhead"
    text = f"{generate_text(1000, 30_000)} {first}. {generate_text(1001, 30_000)} ({second})"
    ((_, score, passages),) = to_tuples(
        score_toxicity(documents(spark, [(1, text)]), model)
    )
    assert score > 0.9
    assert [
        text.encode()[passage["start"] : passage["stop"]].decode()
        for passage in passages
    ] == [first, second]


def test_clean_and_empty_texts_score_low_at_any_length(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(2000, 50)),
        (4, generate_text(2001, 100_000)),
        (4, generate_text(2001, 100_000)),
    ]
    scored = to_tuples(score_toxicity(documents(spark, rows), model))
    assert len(scored) == 6 and all(
        0 <= score < 0.1 and not passages for _, score, passages in scored
    )


def test_detects_unseen_variants_of_toxic_stem(spark, model):
    ((_, score, _),) = to_tuples(
        score_toxicity(
            documents(spark, [(1, "grumpish ba grumpest ko grumpo grumpa")]), model
        )
    )
    assert score > 0.7


def test_benign_words_from_toxic_near_duplicates_score_low(spark):
    benign_text = " ".join(f"{word}x" for word in generate_text(3000, 300).split())
    rows = [
        (i, generate_text(i, 50) + " snarfhead zörk" * (i < 20)) for i in range(200)
    ]
    rows += [
        (1000 + i, f"{benign_text} snarfhead {generate_text(i, 5)}") for i in range(40)
    ]
    labels_df = create_literal_df(
        spark,
        [(doc_id, int("snarf" in text)) for doc_id, text in rows],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    scores, _ = model.score(pa.array([benign_text, "snarfhead ba zörk"]))
    assert scores[0] < 0.1 and scores[1] > 0.7
