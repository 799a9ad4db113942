import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from orderloom.llm import pigeonhole
from orderloom.llm.pigeonhole import ProbePlan, allocate_thresholds
from orderloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    min_per_component,
)
from orderloom.operators.frames import create_literal_df
from tests.llm.corpus import documents, ids_and_texts, make_edge_case_documents
from tests.support import sort_rows, to_tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def brute_force_components(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, using all-pairs Hamming distances."""
    values = np.unique(np.array(fingerprints, np.int64))
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    labels = np.arange(len(values))
    while (
        (
            new_labels := np.where(adjacency, labels, len(values)).min(
                axis=1, initial=len(values)
            )
        )
        < labels
    ).any():
        labels = new_labels
    return dict(zip(values.tolist(), values[labels].tolist()))


def expected_groups(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        [fingerprint for _, fingerprint in hashed_rows], 2
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    ]


def generate_clustered_fingerprints() -> list[int]:
    """Generate random walks that flip 1-4 bits per step, plus a dense cluster differing only in the low 16 bits."""
    rng, fingerprints = Random(0), []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(20):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.append(value)
    return [
        to_signed_int64(value)
        for value in fingerprints
        + [fingerprints[0] ^ rng.getrandbits(16) for _ in range(300)]
    ]


@pytest.mark.parametrize(
    "distance, parts, max_bucket_rows",
    [(0, 1, 99), (2, 3, 4096), (2, 3, 25), (2, 2, 60), (3, 2, 4096)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, parts, max_bucket_rows
):
    monkeypatch.setattr(pigeonhole, "_part_count", lambda *_: parts)
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    components_df = min_per_component(
        fingerprints_df, col("fingerprint"), distance, max_bucket_rows
    )
    assert dict(to_tuples(components_df)) == brute_force_components(
        fingerprints, distance
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    feasible = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for query, allocation in enumerate(allocate_thresholds(costs).T.tolist()):
        assert tuple(allocation) == min(
            feasible,
            key=lambda candidate: sum(
                costs[part, t + 1, query] for part, t in enumerate(candidate)
            ),
        )


def test_probe_plan_groups_correlated_bits_and_skips_their_part(spark):
    rng = Random(0)
    correlated_bits = list(range(0, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        to_signed_int64(rng.getrandbits(64) & ~mask | mask * rng.getrandbits(1))
        for _ in range(20_000)
    ]
    plan = ProbePlan.fit(
        create_literal_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        distance=2,
    )
    assert sorted(plan.parts[0]) == correlated_bits
    thresholds = plan.thresholds(np.array(fingerprints))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_large_corpora_use_fewer_parts():
    assert [pigeonhole._part_count(count, 2) for count in (10**3, 10**11)] == [3, 2]


def test_edge_case_documents_match_brute_force(spark, as_if_huge):
    assert sort_rows(
        find_near_duplicates(documents(spark, make_edge_case_documents()))
    ) == sort_rows(expected_groups(make_edge_case_documents()))


def test_deduplication_keeps_one_row_per_group(spark):
    deduped = ids_and_texts(
        drop_near_duplicates(documents(spark, make_edge_case_documents()))
    )
    assert set(deduped) <= set(make_edge_case_documents())
    assert [doc_id for doc_id, _ in sort_rows(deduped)] == [
        None,
        -5,
        0,
        1,
        *range(3, 11),
        13,
        14,
        17,
        19,
        20,
        21,
        22,
        22,
    ]
