"""Tests for the corpus pipeline. The low-quality documents are synthetic."""

import pytest

import corpus_pipeline
from orderloom.llm.jobs import read_table
from tests.llm.corpus import generate_text, write_corpus
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import to_tuples


def test_each_stage_removes_expected_documents(spark, tmp_path, folder):
    shared_text = generate_text(500, 60)
    long_text = generate_text(501, 4000)
    clean = {i: generate_text(i, 80) for i in range(40)}
    low_quality = {
        i: generate_text(i, 80).replace(" ", "### ") for i in range(100, 112)
    }
    duplicates = {
        200: clean[0].capitalize(),
        201: long_text,
        202: f"{long_text} more",
        203: f"first: {shared_text}",
        204: f"<{shared_text}>",
        205: shared_text[20:200],
    }
    rows = [
        (doc_id, text, "en", "site", len(text))
        for doc_id, text in (clean | low_quality | duplicates).items()
    ]
    labels = [(doc_id, int(doc_id in clean), 0) for doc_id in clean | low_quality]
    corpus = write_corpus(tmp_path, {"documents": rows, "labels": labels})

    docs_df, removed_ids = (
        read_table(spark, corpus, "documents").selectExpr(
            "*", "1 AS row", "2 AS score"
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = (folder / name).save(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in to_tuples(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            }
        )
        docs_df = output_df
    assert removed_ids == [set(low_quality), {0}, {202}, {205}]
    assert {row[:5] for row in to_tuples(docs_df)} - set(rows) == {
        (204, "<>", "en", "site", 2)
    }
    assert set(to_tuples(corpus_pipeline.run(spark, corpus).select("doc_id"))) == set(
        to_tuples(docs_df.select("doc_id"))
    )


@pytest.mark.parametrize(
    "corpus, has_rows", [("odd_corpus", True), ("empty_corpus", False)]
)
def test_handles_edge_case_and_empty_tables(spark, request, corpus, has_rows):
    packed_df = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert (
        bool(
            validate_and_count_sequences(
                to_tuples(packed_df.select("sequence_id", "offset", "length")), 2048
            )
        )
        == has_rows
    )
