"""Test each job against the standard, edge-case and empty corpora."""

from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.plain_sql import build_job_sql
from tests.llm.corpus import read_rows, run_sql, write_corpus
from tests.llm.test_packing import validate_and_count_sequences, count_best_fit_bins
from tests.llm.test_simhash import expected_groups
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import sort_rows, to_tuples

RULE_VERDICTS_SQL_PATH = Path(jobs.__file__).parent / "sql" / "url_rule_verdicts.sql"


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(corpus) -> list[tuple]:
    return read_rows(corpus, "documents", "doc_id", "text")


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicate_groups, jobs.archived_pages, jobs.nearest_vectors]
)
def test_job_matches_reference_sql(spark, corpus, job):
    actual = job(spark, corpus).toArrow()
    expected = run_sql(corpus, build_job_sql(job))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_url_verdicts_use_longest_matching_rule(spark, corpus):
    verdicts = to_tuples(
        jobs.url_verdicts(spark, corpus).select(
            "page_id", "host", "path", "rule", "verdict"
        )
    )
    assert {row[4] for row in verdicts} <= {"allow", "block"}
    rule_verdicts = [(*row[:4], row[4] if row[3] else None) for row in verdicts]
    assert sort_rows(rule_verdicts) == sort_rows(
        run_sql(corpus, RULE_VERDICTS_SQL_PATH.read_text())
    )


def test_token_digests(spark, corpus, texts, library_tokenizer):
    expected = []
    for doc_id, text in texts:
        token_ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                digest(" ".join(map(str, token_ids))),
                digest(decoded),
            )
        )
    assert sort_rows(jobs.token_digests(spark, corpus)) == sort_rows(expected)


def test_packed_documents(spark, corpus, texts, library_tokenizer):
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(chunk), crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed_df = jobs.packed_documents(spark, corpus)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    rows = to_tuples(packed_df)
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    num_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in rows], 2048
    )
    assert num_sequences <= count_best_fit_bins([row[3] for row in rows], 2048) + 1


def test_near_duplicate_groups(spark, corpus, texts):
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", min_id)
        for doc_id, simhash, min_id in expected_groups(texts)
    ]
    assert sort_rows(jobs.near_duplicate_groups(spark, corpus)) == sort_rows(expected)


def test_repeated_passages(spark, corpus, texts):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, size, spans, deduped in brute_force_dedup(texts, 100)
    ]
    assert sort_rows(jobs.repeated_passages(spark, corpus)) == sort_rows(expected)


@pytest.mark.parametrize(
    "job, threshold", [(jobs.document_quality, 0.5), (jobs.document_toxicity, 0.7)]
)
def test_every_document_has_probability_and_prediction(
    spark, corpus, texts, job, threshold
):
    rows = to_tuples(
        job(spark, corpus).select("doc_id", "held_out", "score", "predicted")
    )
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (doc_id, is_held_out(doc_id)) for doc_id, _ in texts
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in rows
    )


@pytest.mark.parametrize(
    "job, label, least_recall",
    [(jobs.document_quality, 1, 0.95), (jobs.document_toxicity, 2, 0.75)],
)
def test_meets_held_out_recall_without_label_leakage(
    spark, data_dir, tmp_path, job, label, least_recall
):
    labels = read_rows(data_dir, "labels")
    rows = sort_rows(job(spark, data_dir).select("doc_id", "predicted", "score"))
    predictions = {doc_id: predicted for doc_id, predicted, _ in rows}
    for value in (0, 1):
        is_correct = [
            predictions[row[0]] == value
            for row in labels
            if is_held_out(row[0]) and row[label] == value
        ]
        assert np.mean(is_correct) >= (least_recall if len(is_correct) < 50 else 0.98)

    flipped = [
        (key, 1 - good, 1 - toxic) if is_held_out(key) else (key, good, toxic)
        for key, good, toxic in labels
    ]
    flipped_corpus = write_corpus(
        tmp_path, {"documents": read_rows(data_dir, "documents"), "labels": flipped}
    )
    rescored_rows = sort_rows(job(spark, flipped_corpus).select("doc_id", "score"))
    assert [row[-1] for row in rescored_rows] == pytest.approx(
        [row[-1] for row in rows]
    )
