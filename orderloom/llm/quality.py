"""Document quality scoring with hierarchical empirical Bayes.

A classifier converts each text's defect ratios into a log-likelihood ratio (`evidence`), which gives the expected
number of good documents per host and path. Each host's rate of good documents is shrunk toward the corpus rate, and
each path's toward its host's, using Beta priors whose strength is estimated from the between-group variance. The
path's rate is the document's prior, which is combined with its evidence to give the posterior score.
"""

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    try_divide,
    when,
)

from orderloom.llm.arrays import iter_text_bytes
from orderloom.llm.columns import utf8_bytes, row_struct
from orderloom.llm.labels import (
    MAX_TRAINING_ROWS,
    Logistic,
    sample_labelled_texts,
    logit,
)
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.scratch import materialize

DEFECTS = (
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "stutters",
    "repeated_phrases",
    "repeated_lines",
)
# Byte sets counted by the first four defect features.
DEFECT_BYTES = (
    rb"#$%&*+<=>@[\]^_`{|}~",
    b"!",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)
# Smoothing terms added to the denominators, so that one capital letter can't dominate the score of a one-word text.
EXTRA_BYTES, EXTRA_WORDS, EXTRA_LINES = 20, 4, 2
# Prior strength is a pseudo-count of documents, from 1 to this cap. The cap applies when groups differ only by chance.
MAX_PRIOR_STRENGTH = 10_000.0
MIN_SCORE = 0.5


def defect_shares(text: bytes) -> list[float] | None:
    """Return the smoothed ratio for each of the `DEFECTS`, or None if the text has no words."""
    words = text.split()
    lines = list(filter(None, text.splitlines()))
    if not words:
        return None
    num_trigrams = max(0, len(words) - 2)
    return [
        *(
            (len(text) - len(text.translate(None, byte_set)))
            / (len(text) + EXTRA_BYTES)
            for byte_set in DEFECT_BYTES
        ),
        sum(map(eq, words, words[1:])) / (len(words) + EXTRA_WORDS),
        (num_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / (num_trigrams + EXTRA_WORDS),
        (len(lines) - len(set(lines))) / (len(lines) + EXTRA_LINES),
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on `defect_shares` features."""

    model: Logistic
    base_rate: float
    """The smoothed fraction of good documents in the training sample."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> "QualityClassifier":
        """Train on at most `max_training_rows` labels, each given as a document id and 1 (good) or 0 (bad).

        Examples are deduplicated by features and label. If either class is missing, all evidence is neutral.
        """

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(defect_shares, iter_text_bytes(texts)), pa.list_(pa.float64())
            )

        sample = sample_labelled_texts(docs, labels, max_training_rows, doc_id, text)
        sample = (
            sample.select(extract_features(utf8_bytes("text")).alias("shares"), "label")
            .distinct()
            .toArrow()
            .drop_null()
        )
        features = (
            sample["shares"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(DEFECTS))
        )
        targets = sample["label"].to_numpy()
        base_rate = float((targets.sum() + 1) / (len(targets) + 2))
        if len(np.unique(targets)) < 2:
            return cls(
                Logistic(np.zeros(len(DEFECTS)), float(logit(base_rate))), base_rate
            )
        return cls(Logistic.fit(features, targets), base_rate)

    def evidence(self, text: str) -> Column:
        """Return each text's log-likelihood ratio of good versus bad, or null if it has no words."""
        model = self.model
        base_log_odds = logit(self.base_rate)

        @arrow_udf("double")
        def compute_evidence(texts: pa.Array) -> pa.Array:
            features = map(defect_shares, iter_text_bytes(texts))
            return pa.array(
                [
                    ratios and model.log_odds(ratios) - base_log_odds
                    for ratios in features
                ],
                pa.float64(),
            )

        return compute_evidence(utf8_bytes(text))


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    min_score: float = MIN_SCORE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `evidence`, `host_prior`, `path_prior`, the posterior `score` and a `kept` flag for each row.

    Null, empty and blank texts score 0 and don't affect the priors. A null host or path is grouped as an empty string.
    Null ids and duplicate rows are processed normally, and `min_score` is inclusive. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    evidence_df = materialize(
        docs.select(*_evidence_columns(classifier, host, path, doc_id, text))
    )
    scored_df = _with_posterior(evidence_df, classifier.base_rate)
    meets_threshold = (col("score") >= min_score).alias("kept")
    return scored_df.select(
        "doc_id", "evidence", "host_prior", "path_prior", "score", meets_threshold
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    min_score: float = MIN_SCORE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Filter to the rows that `score_quality` marks as `kept`, preserving all columns.

    Texts are read twice to avoid materializing them.
    """
    evidence_df = docs.select(
        row_struct(), *_evidence_columns(classifier, host, path, doc_id, text)
    )
    return (
        _with_posterior(evidence_df, classifier.base_rate)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _evidence_columns(
    classifier: QualityClassifier, host: Column, path: Column, doc_id: str, text: str
) -> list[Column]:
    site_keys = [coalesce(key.cast("string"), lit("")) for key in (host, path)]
    columns = col(doc_id), *site_keys, classifier.evidence(text)
    return [
        column.alias(name)
        for column, name in zip(columns, ("doc_id", "host", "path", "evidence"))
    ]


def _with_posterior(evidence_df: DataFrame, base_rate: float) -> DataFrame:
    doc_prob = _posterior_probability(lit(base_rate))
    path_counts = evidence_df.groupBy("host", "path").agg(
        count(doc_prob).alias("path_size"), F.sum(doc_prob).alias("path_good")
    )
    paths = materialize(path_counts.filter("path_size > 0"))
    hosts = paths.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    sites = materialize(enrich(paths, Lookup(hosts, "host"), spread_by="path"))

    corpus_size, corpus_good = (
        total or 0
        for total in paths.agg(F.sum("path_size"), F.sum("path_good")).first()
    )
    host_strength = _estimate_prior_strength(
        hosts, "host", lit(corpus_size), lit(corpus_good)
    )
    path_strength = _estimate_prior_strength(
        sites, "path", col("host_size"), col("host_good")
    )

    def shrink_to_prior(
        num_docs: Column, num_good: Column, prior: Column | float, strength: float
    ) -> Column:
        return (greatest(num_good, lit(0)) + strength * prior) / (num_docs + strength)

    # Avoid double counting: exclude the current path from the host totals, and the current document from the path's.
    other_path_totals = col("host_size") - col("path_size"), col("host_good") - col(
        "path_good"
    )
    other_doc_totals = col("path_size") - 1, col("path_good") - doc_prob
    return (
        enrich(evidence_df, Lookup(sites, "host", "path"), spread_by="doc_id")
        .withColumn(
            "host_prior",
            shrink_to_prior(
                *other_path_totals,
                (corpus_good + base_rate) / (corpus_size + 1),
                host_strength,
            ),
        )
        .withColumn(
            "path_prior",
            when(
                doc_prob.isNotNull(),
                shrink_to_prior(*other_doc_totals, col("host_prior"), path_strength),
            ),
        )
        .withColumn(
            "score", coalesce(_posterior_probability(col("path_prior")), lit(0.0))
        )
    )


def _posterior_probability(prior: Column) -> Column:
    """Return the probability that a document is good, given a prior probability and its `evidence`."""
    return try_divide(prior, prior + (1 - prior) * exp(-col("evidence")))


def _estimate_prior_strength(
    groups: DataFrame, level: str, parent_size: Column, parent_good: Column
) -> float:
    """Estimate the Beta prior's strength, as a pseudo-count of documents, by the method of moments.

    Under a Beta prior of strength s, group rates vary around the parent rate by the sampling variance, inflated by
    a further 1 / (s + 1) of that variance for each additional document in the group.
    """
    size = col(f"{level}_size")
    parent_rate = try_divide(parent_good, parent_size)
    variance = parent_rate * (1 - parent_rate) * (1 - size / parent_size)
    weighted_sq_error = size * F.pow(col(f"{level}_good") / size - parent_rate, 2)
    excess_variance, max_excess = groups.agg(
        F.sum(weighted_sq_error - variance), F.sum(variance * (size - 1))
    ).first()
    if not max_excess or excess_variance <= 0:
        return MAX_PRIOR_STRENGTH
    return min(MAX_PRIOR_STRENGTH, max(1.0, max_excess / excess_variance - 1))
