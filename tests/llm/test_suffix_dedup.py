import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.anchors import iter_anchor_runs
from orderloom.llm.arrays import to_byte_buffers
from orderloom.llm.external import PriorityQueue, Workspace
from orderloom.llm.induced_sort import sort_suffixes
from orderloom.llm.suffix_dedup import (
    ShardingConfig,
    drop_duplicate_spans,
    find_duplicate_spans,
)
from tests.llm.corpus import (
    documents,
    ids_and_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, to_tuples


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, byte count, removed spans, remaining bytes) per row by tracking every sliding window seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                is_duplicate[start : start + window_size] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    spark,
    rows: list[tuple],
    window_size: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> None:
    actual = to_tuples(
        find_duplicate_spans(documents(spark, rows), window_size, sharding)
    )
    actual = [
        (doc_id, size, [list(span.values()) for span in spans], deduped)
        for doc_id, size, spans, deduped in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window_size))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes)
    | st.binary(max_size=60),
    st.integers(1, 4),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([1, 3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, max_lcp, block_size):
    text = pattern * repeats
    actual = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, max_lcp, Workspace(block=block_size)
    )
    expected_positions = sorted(range(len(text)), key=lambda start: text[start:])
    assert actual.positions.tolist() == expected_positions
    assert actual.common[1:-1].tolist() == [
        len(commonprefix([text[a:], text[b:]])[:max_lcp])
        for a, b in zip(expected_positions, expected_positions[1:])
    ]


def test_external_sort_peak_memory_is_below_half_of_output_size(tmp_path):
    text = np.frombuffer((generate_text(0, 60_000) * 2).encode(), np.uint8)
    in_memory = sort_suffixes(text, 256, 100, Workspace())
    tracemalloc.start()
    try:
        on_disk = sort_suffixes(
            text, 256, 100, Workspace(str(tmp_path), array_bytes=16_384, block=2048)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (on_disk.positions == in_memory.positions).all() and (
        on_disk.common == in_memory.common
    ).all()
    assert peak_bytes < on_disk.positions.nbytes / 2 and not list(tmp_path.iterdir())


def test_priority_queue_pops_in_key_order_regardless_of_push_order(tmp_path):
    keys = np.random.default_rng(0).permutation(20_000)
    queue = PriorityQueue(Workspace(str(tmp_path), 1024, 50))
    for run in np.split(keys, 500):
        queue.push(np.sort(run), -np.sort(run))
    popped = []
    while queue:
        popped += zip(*queue.pop())
    assert popped == [(key, -key) for key in range(20_000)]


@pytest.mark.parametrize("length", [1, 7, 100])
def test_every_window_has_one_content_defined_anchor(length):
    texts = [
        b"",
        b"ab" * 300,
        b"x" * 99,
        generate_text(0, 15_000).encode(),
        b"y" * 100,
        generate_text(0, 15_000).encode()[7:],
        b"",
    ]
    anchor_by_window = {}
    covered_offsets = [[] for _ in texts]
    for block in iter_anchor_runs(*to_byte_buffers(pa.array(texts)), length):
        for row, start, stop, anchor, _ in zip(*(column.tolist() for column in block)):
            covered_offsets[row] += range(start, stop)
            assert all(
                anchor_by_window.setdefault(texts[row][i : i + length], anchor)
                == anchor
                for i in range(start, stop)
            )
    assert covered_offsets == [list(range(len(text) - length + 1)) for text in texts]


def test_edge_case_documents_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_documents(), 100)


def test_ignores_partial_and_cross_document_windows(spark):
    text = generate_text(0, 100).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[100:200]),
        (4, f"<{text[:99]}>"),
        (5, f"[{text[:100]}]"),
    ]
    actual = sort_rows(
        find_duplicate_spans(documents(spark, rows)).selectExpr(
            "doc_id", "n_bytes - length(kept)"
        )
    )
    assert actual == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 100)]


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(20_000, 3, 500)],
    ids=["usual", "all_is_hot"],
)
def test_overlapping_duplicates_match_brute_force_regardless_of_sharding(
    spark, as_if_huge, sharding
):
    rng = Random(0)
    fragments = [generate_text(seed, rng.randint(1, 12)) for seed in range(25)] + [
        "ab" * 20,
        "c" * 40,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in rng.sample(range(999), 120)
    ]
    assert_matches_brute_force(spark, rows + rows[:10], 24, sharding)


def test_deduplication_respects_utf8_boundaries_and_drops_only_emptied_rows(spark):
    # In UTF-8, é and è begin with the same byte, and é and © end with the same byte.
    rows = [
        (1, "é0123456789é"),
        (2, "a©0123456789èb"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    deduped = ids_and_texts(drop_duplicate_spans(documents(spark, rows), length=10))
    assert sort_rows(deduped) == [(1, "é0123456789é"), (2, "a©èb"), (4, None), (5, "")]
