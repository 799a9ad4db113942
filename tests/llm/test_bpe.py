import json
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.bpe import BpeTokenizer, decode, encode
from orderloom.operators.frames import create_literal_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows

EDGE_CASE_STRINGS = (
    *" \t\n\r\x0b\x0c\x1c\x00\x7f\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000",
    *"aZ09.!'İıſßÉàÅ×µΣ²中😀\u0301\u0338",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BpeTokenizer, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return BpeTokenizer(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        max_size=6,
    )
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_matches_reference_on_latin_characters_next_to_each_character_class(both):
    assert_matches_reference_tokenizer(
        both, [f"{c} a{c}b 1{c}2 .{c}!\n{c}{c}" for c in map(chr, range(0x300))]
    )


def test_matches_reference_on_merge_ties_and_long_words(both):
    rng = Random(0)
    text_with_ties = " ".join(
        "".join(rng.choices("aho", k=rng.randint(1, 40))) for _ in range(3000)
    )
    assert_matches_reference_tokenizer(
        both,
        [
            text_with_ties,
            "a" * 30_001,
            generate_text(0, 5000).replace(" ", ""),
            "-" * 255,
            "-" * 256,
        ],
    )


def test_byte_level_round_trip_is_exact(spark):
    tokenizer = BpeTokenizer(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    docs = documents(spark, make_edge_case_documents()).selectExpr(
        "*", "1 AS ids", "2 AS `a.b`"
    )
    result = decode(encode(docs, tokenizer), tokenizer)
    assert result.columns == ["doc_id", *CONFLICTING_COLUMNS, "a.b", "decoded"]
    assert sort_rows(result.select("doc_id", "decoded")) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )


def test_decode_matches_reference_on_unknown_ids_and_invalid_utf8(spark, both):
    id_lists = [None, [], [64, None, -1, 10**6, 65], [172, 253], [127]]
    decoded = decode(
        create_literal_df(
            spark, list(enumerate(id_lists)), "number int, ids array<int>"
        ),
        both[0],
    )
    filtered_id_lists = (
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    )
    assert sort_rows(decoded) == list(
        enumerate(
            both[1].decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
        )
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": None},
        {"decoder": {"type": "CTC"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    spec = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "changed.json").write_text(json.dumps(spec | change))
    with pytest.raises(ValueError):
        BpeTokenizer(tmp_path / "changed.json")
