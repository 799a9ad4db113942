from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from orderloom.llm.packing import pack_sequences, assemble_sequences, tokenize_and_chunk
from orderloom.operators.frames import create_literal_df
from tests.llm.corpus import documents, generate_text
from tests.support import sort_rows, to_tuples


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences in (sequence_id, offset, length) rows, asserting each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def pack_lengths(spark, lengths: list[int | None], capacity: int) -> list[tuple]:
    chunks_df = create_literal_df(
        spark,
        [(length, "x", "y") for length in lengths],
        "length long, id string, offset string",
    )
    return to_tuples(
        pack_sequences(chunks_df, capacity).select("sequence_id", "offset", "length")
    )


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    rows = pack_lengths(spark, [9, 8, 7, 6, 4, 3, 2, 1, 10], capacity=10)
    assert validate_and_count_sequences(rows, 10) == 5


@pytest.mark.parametrize("shape", ["spread", "one_hot_length", "thirds"])
def test_packing_efficiency_matches_sequential_best_fit(spark, as_if_huge, shape):
    rng = Random(0)
    lognormal = [min(512, 1 + int(rng.lognormvariate(4.5, 1))) for _ in range(4000)]
    lengths = {
        "spread": lognormal,
        "one_hot_length": lognormal + [1] * 3000,
        "thirds": [171] * 901 + [5] * 20,
    }[shape]
    rows = pack_lengths(spark, lengths, capacity=512)
    assert sorted(row[2] for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 512) <= 1.003 * count_best_fit_bins(
        lengths, 512
    )


def test_invalid_lengths_get_null_offsets(spark):
    rows = pack_lengths(spark, [None, 0, -1, 11, 5, 5], capacity=10)
    assert [row[1:] for row in sort_rows(rows)] == [
        (None, None),
        (None, -1),
        (None, 0),
        (None, 11),
        (0, 5),
        (5, 5),
    ]


def test_assembled_sequences_contain_all_chunks(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, "a " * 15),
        (3, "a " * 16),
        (4, generate_text(0, 30)),
        (None, "b"),
        (5, "c"),
        (5, "c"),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        expected += [
            (doc_id, token_ids[start : start + 16])
            for start in range(0, len(token_ids), 16)
        ]

    actual = []
    for _, token_ids, doc_ids, offsets in to_tuples(
        assemble_sequences(
            pack_sequences(
                tokenize_and_chunk(documents(spark, rows), tokenizer, 16), 16
            )
        )
    ):
        actual += zip(
            doc_ids,
            (
                chunk.tolist()
                for chunk in np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
            ),
        )
    assert sort_rows(actual) == sort_rows(expected)
