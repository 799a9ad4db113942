from random import Random

import pytest

from orderloom.llm.top_k import quantize_vectors, find_top_k_matches
from orderloom.operators.frames import create_literal_df
from tests.support import sort_rows

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def brute_force_top_k(
    vectors: dict[int, dict[int, int]], query_ids: list[int], k: int
) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(w * vec.get(t, 0) for t, w in vectors[query_id].items())
            for vec_id, vec in vectors.items()
        }
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return matches


@pytest.mark.parametrize(
    "rows, per_block, largest", [(3000, 5, 2), (300, 1000, 10**8), (4, 1, 2)]
)
def test_top_k_matches_brute_force_with_ties_and_negative_scores(
    spark, rows, per_block, largest
):
    rng = Random(0)
    vectors = {
        vec_id: {
            term: rng.randint(-largest, largest)
            for term in rng.sample(range(12), rng.randrange(5))
        }
        for vec_id in range(rows)
    }
    df = create_literal_df(
        spark,
        [(vec_id, list(vec), list(vec.values())) for vec_id, vec in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "0 AS block", "0 AS score")
    matches_df = find_top_k_matches(
        df.filter("vec_id % 50 = 0"),
        df,
        5,
        queries_per_block=per_block,
        rows_per_shard=1500,
    )
    assert sort_rows(matches_df) == brute_force_top_k(vectors, list(vectors)[::50], 5)


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [float("nan")]),
        (6, [-float("inf")]),
        (None, [1.0]),
    ]
    vectors_df = create_literal_df(
        spark,
        [(1, [0.5, 0.001, -0.001]), (2, []), *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    assert sort_rows(quantize_vectors(vectors_df, 256)) == [
        (1, [0, 2], [128, -1]),
        (2, [], []),
    ]


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = create_literal_df(
        spark,
        [(0, [1e30]), (1, [1e30]), (2, [-1e30])],
        "vec_id long, embedding array<float>",
    )
    sparse_df = quantize_vectors(vectors_df, 256)
    assert sort_rows(
        find_top_k_matches(sparse_df.filter("vec_id = 0"), sparse_df, 5)
    ) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
