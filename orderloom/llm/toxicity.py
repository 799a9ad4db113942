"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

A token is a lowercased run of letters and digits. Its log-odds compare its document frequency in the toxic and clean
training data. They are smoothed with a two-level Dirichlet prior: a word is shrunk toward its stem, and the stem
toward the corpus, so unseen forms of a known word are also scored. Tokens without significant evidence share one
slightly negative score, which ends a passage. Passages are tested against the extreme value distribution for clean
text of the same length, so a long clean document doesn't accumulate score and a single toxic paragraph isn't diluted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, substring, when
from pyspark.sql.types import StructType

from orderloom.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    run_starts,
    split_text_batches,
)
from orderloom.llm.columns import to_valid_utf8
from orderloom.llm.labels import (
    MAX_TRAINING_ROWS,
    Logistic,
    deduplicate_examples,
    sample_labelled_texts,
    logit,
    sigmoid,
)
from orderloom.llm.segments import GumbelTail, find_maximal_segments
from orderloom.llm.shipping import broadcast
from orderloom.storage.scratch import materialize

STEM_LETTERS = 4
# Total pseudo-count of the Dirichlet prior at each level.
PRIOR_COUNT = 10.0
# A word or stem counts as toxic if its odds exceed the corpus odds by more than this factor, with a log-likelihood
# ratio of at least `MIN_EVIDENCE`. The factor is high enough to rule out differences in language or topic.
MIN_ODDS_RATIO = 4.0
MIN_EVIDENCE = 4.0
MAX_LEXICON_ENTRIES = 500_000
MAX_P_VALUE = 0.01

IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes of Latin-1 and general punctuation and symbols, mapped to the character length in bytes.
PUNCTUATION_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}
PASSAGES_SCHEMA = (
    "passages array<struct<start long, stop long, log_odds double, p_value double>>"
)


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch: the vocabulary (`words`), and each token's word index, text index and byte range in that text."""

    words: pa.Array
    word: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        data, offsets = to_byte_buffers(texts)
        in_word = IS_WORD_BYTE[data]
        for lead_byte, length in PUNCTUATION_LENGTH_BY_LEAD_BYTE.items():
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        stops = np.flatnonzero(in_word > continues_word[1:]) + 1

        raw_tokens = from_byte_buffers(
            data[in_word], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        words = pc.utf8_lower(
            raw_tokens.dictionary.cast(pa.string())
        ).dictionary_encode()
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(starts.searchsorted(offsets))
        )
        word_idx = words.indices.take(raw_tokens.indices).to_numpy()
        return cls(
            words.dictionary,
            word_idx,
            text_idx,
            starts - offsets[text_idx],
            stops - offsets[text_idx],
        )


@dataclass(frozen=True)
class Lexicon:
    """The `toxic` and `clean` counts for each `entry` associated with toxicity. Words are counted once per document."""

    words: pa.Table
    stems: pa.Table
    toxic_share: float
    """Toxic fraction of all word counts, including words outside the lexicon."""
    neutral_score: float

    def segments(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's token count and its maximal segments, as byte ranges with log-odds.

        Pass `labels` for training texts to exclude each text's own counts (leave-one-out scoring).
        """
        tokens = _Tokens.of(texts)
        positions, scores = self._listed_tokens(tokens, labels)
        text_starts = run_starts(tokens.text[positions])
        segments_by_text = [[] for _ in range(len(texts))]
        for first, stop in zip(text_starts, [*text_starts[1:], len(positions)]):
            # Collapse the neutral tokens between two lexicon matches into a single score.
            matches, step_scores = positions[first:stop], np.empty(
                2 * (stop - first) - 1
            )
            step_scores[::2], step_scores[1::2] = (
                scores[first:stop],
                (np.diff(matches) - 1) * self.neutral_score,
            )
            segments_by_text[tokens.text[matches[0]]] = [
                (
                    tokens.start[matches[start // 2]],
                    tokens.stop[matches[end // 2]],
                    log_odds,
                )
                for start, end, log_odds in find_maximal_segments(step_scores.tolist())
            ]
        segment_type = pa.struct(
            {"start": pa.int64(), "stop": pa.int64(), "log_odds": pa.float64()}
        )
        return np.bincount(tokens.text, minlength=len(texts)), pa.array(
            segments_by_text, pa.list_(segment_type)
        )

    def _listed_tokens(
        self, tokens: _Tokens, labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and log-odds of tokens whose word or stem is in the lexicon."""
        stems = pc.utf8_slice_codeunits(tokens.words, 0, STEM_LETTERS)
        word_counts = _lookup_counts(tokens.words, self.words)
        stem_counts = _lookup_counts(stems, self.stems)
        positions = np.flatnonzero(
            (word_counts.any(axis=1) | stem_counts.any(axis=1))[tokens.word]
        )
        word_idx = tokens.word[positions]
        text_idx = tokens.text[positions]
        word_counts = word_counts[word_idx]
        stem_counts = stem_counts[word_idx]
        if labels is not None:
            stem_idx = stems.dictionary_encode().indices.to_numpy()[word_idx]
            first_occurrences = np.unique(text_idx << 32 | word_idx, return_index=True)[
                1
            ]
            text_stem_idx = np.unique(text_idx << 32 | stem_idx, return_inverse=True)[1]
            held_out = np.column_stack([labels[text_idx], 1 - labels[text_idx]])
            word_counts = (word_counts - held_out).clip(0)
            stem_counts = (
                stem_counts
                - held_out
                * np.bincount(text_stem_idx[first_occurrences])[text_stem_idx, None]
            ).clip(0)

        is_toxic_stem = self._leans_toxic(stem_counts)
        is_toxic_word = self._leans_toxic(word_counts)
        toxic_rate = self.toxic_share
        for counts in stem_counts * is_toxic_stem[:, None], word_counts:
            toxic_rate = (counts[:, 0] + PRIOR_COUNT * toxic_rate) / (
                counts.sum(axis=1) + PRIOR_COUNT
            )
        return positions, np.where(
            is_toxic_stem | is_toxic_word,
            logit(toxic_rate) - logit(self.toxic_share),
            self.neutral_score,
        )

    def _leans_toxic(self, counts: np.ndarray) -> np.ndarray:
        threshold = _toxic_rate_threshold(self.toxic_share)
        expected = counts.sum(axis=1, keepdims=True).clip(1) * [
            threshold,
            1 - threshold,
        ]
        log_likelihood_ratio = (counts * np.log(counts.clip(1) / expected)).sum(axis=1)
        return (counts[:, 0] > expected[:, 0]) & (log_likelihood_ratio >= MIN_EVIDENCE)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    tail: GumbelTail
    """Null distribution of segment scores, fitted on clean text."""
    calibration: Logistic
    """Maps the surprisal of a document's segments to its toxicity probability."""

    def score(
        self, texts: pa.Array, max_p_value: float = MAX_P_VALUE
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxicity probability and its statistically significant passages."""
        token_counts, segments = self.lexicon.segments(texts)
        text_idx, (start, stop, log_odds) = (
            pc.list_parent_indices(segments).to_numpy(),
            segments.values.flatten(),
        )
        surprisal = self.tail.surprise(log_odds.to_numpy(), token_counts[text_idx])
        p_values = np.exp(-surprisal)
        passages = pa.StructArray.from_arrays(
            [start, stop, log_odds, p_values], ["start", "stop", "log_odds", "p_value"]
        )
        offsets = lengths_to_offsets(
            np.bincount(text_idx[p_values <= max_p_value], minlength=len(texts))
        )
        significant = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), passages.filter(p_values <= max_p_value)
        )
        return (
            sigmoid(
                self.calibration.log_odds(
                    _aggregate_surprisal(surprisal, text_idx, len(texts))
                )
            ),
            significant,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_entries: int = MAX_LEXICON_ENTRIES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_training_rows` labels, given as an id and 1 (toxic) or 0 (clean).

    Duplicate texts are counted once. The lexicon keeps the top `max_entries` words, and as many stems, by
    log-likelihood ratio. If either class is missing, it is empty and every document gets the same score.
    """
    sample = sample_labelled_texts(
        docs, labels, max_training_rows, id_col, text_col
    ).withColumn("text", to_valid_utf8("text"))
    sample = deduplicate_examples(sample)
    lexicon = _learn_lexicon(sample, max_entries)
    broadcast_lexicon = broadcast(docs.sparkSession, lexicon)

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_counts, segments = broadcast_lexicon.value.segments(
                batch["text"], batch["label"].to_numpy()
            )
            scores = pa.ListArray.from_arrays(
                segments.offsets, segments.values.field("log_odds")
            )
            yield pa.record_batch(
                {"label": batch["label"], "tokens": token_counts, "scores": scores}
            )

    results = sample.mapInArrow(
        score_leave_one_out, "label int, tokens long, scores array<double>"
    ).toArrow()
    is_toxic = results["label"].to_numpy()
    token_counts = results["tokens"].to_numpy()
    score_lists = results["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    text_idx = pc.list_parent_indices(score_lists).to_numpy()
    tail = GumbelTail.fit(
        scores[is_toxic[text_idx] == 0], int(token_counts[is_toxic == 0].sum())
    )
    features = _aggregate_surprisal(
        tail.surprise(scores, token_counts[text_idx]), text_idx, len(is_toxic)
    )
    return ToxicityModel(lexicon, tail, Logistic.fit(features, is_toxic))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_p_value: float = MAX_P_VALUE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, the toxicity probability (`score`) and the significant `passages` for each row.

    A passage is a UTF-8 byte range with its log-odds and p-value: the probability that clean text of the document's
    length has a passage scoring at least as high. Scores depend only on the text, so identical texts and duplicate
    rows get the same score regardless of id, including null ids. Null or empty text is scored as having no toxic
    tokens. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    texts = docs.select(
        col(id_col).alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            scores, passages = broadcast_model.value.score(batch["text"], max_p_value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "passages": passages}
            )

    result_schema = StructType.fromDDL(f"score double, {PASSAGES_SCHEMA}")
    return texts.mapInArrow(
        score_batches, StructType([texts.schema["doc_id"], *result_schema])
    )


def _learn_lexicon(sample: DataFrame, max_entries: int) -> Lexicon:
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = sample.mapInArrow(
        _count_words, "entry string, toxic long, clean long"
    )
    words = materialize(partial_counts.groupBy("entry").agg(*sum_exprs))
    toxic_total, clean_total = (total or 0 for total in words.agg(*sum_exprs).first())
    toxic_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)

    def select_top_entries(entries: DataFrame) -> DataFrame:
        return (
            entries.orderBy(_log_likelihood_ratio(toxic_rate).desc(), "entry")
            .limit(max_entries)
            .select("entry", "toxic", "clean")
        )

    stem = substring("entry", 1, STEM_LETTERS)
    is_toxic = _log_likelihood_ratio(toxic_rate) >= MIN_EVIDENCE
    stems = materialize(
        select_top_entries(
            words.groupBy(stem.alias("entry")).agg(*sum_exprs).filter(is_toxic)
        )
    )
    # Also keep benign words that have a toxic stem, so their own counts can override the stem's prior.
    words_with_stems = words.join(
        F.broadcast(stems.select(col("entry").alias("stem"))),
        stem == col("stem"),
        "left",
    )
    lexicon_words = select_top_entries(
        words_with_stems.filter(is_toxic | col("stem").isNotNull())
    ).toArrow()

    toxic_oov_rate = 1 - lexicon_words["toxic"].to_numpy().sum() / (toxic_total + 1)
    clean_oov_rate = 1 - lexicon_words["clean"].to_numpy().sum() / (clean_total + 1)
    return Lexicon(
        lexicon_words,
        stems.toArrow(),
        toxic_rate,
        min(-1e-3, float(np.log(toxic_oov_rate / clean_oov_rate))),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        tokens = _Tokens.of(batch["text"])
        text_word_keys = np.sort(tokens.text << 32 | tokens.word)
        text_idx, word_idx = np.divmod(
            text_word_keys[run_starts(text_word_keys)], 1 << 32
        )
        counts = np.bincount(
            2 * word_idx + batch["label"].to_numpy()[text_idx],
            minlength=2 * len(tokens.words),
        )
        yield pa.record_batch(
            {"entry": tokens.words, "toxic": counts[1::2], "clean": counts[::2]}
        )


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return an entry's toxicity log-likelihood ratio with one clean document removed (a leave-one-out upper bound)."""
    toxic = col("toxic")
    clean = greatest(col("clean") - 1, lit(0))
    threshold = _toxic_rate_threshold(toxic_rate)

    def llr_term(count: Column, expected_rate: float) -> Column:
        return count * log(greatest(count, lit(1)) / (expected_rate * (toxic + clean)))

    return when(
        toxic > threshold * (toxic + clean),
        llr_term(toxic, threshold) + llr_term(clean, 1 - threshold),
    )


def _toxic_rate_threshold(toxic_rate: float) -> float:
    return float(sigmoid(logit(toxic_rate) + np.log(MIN_ODDS_RATIO)))


def _lookup_counts(entries: pa.Array, table: pa.Table) -> np.ndarray:
    """Look up each entry's toxic and clean counts, defaulting to 0 for entries missing from the table."""
    row_idx = pc.index_in(entries, table["entry"].combine_chunks().cast(pa.string()))
    return np.column_stack(
        [
            table[column].take(row_idx).fill_null(0).to_numpy()
            for column in ("toxic", "clean")
        ]
    )


def _aggregate_surprisal(
    surprisal: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return two features per text: its log-scaled total surprisal, and whether that total is significant.

    Insignificant segments contribute almost nothing. The second feature prevents toxic texts with no detected
    passages from flattening the calibration curve for the rest.
    """
    total = np.bincount(text_idx, surprisal, minlength=num_texts) / -np.log(MAX_P_VALUE)
    return np.column_stack([np.log(total.clip(1)), total >= 1])
