"""Shared classifier utilities: the holdout split, bounded training samples and logistic regression."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from orderloom.llm.anchors import iter_anchor_runs
from orderloom.llm.arrays import to_byte_buffers, split_text_batches
from orderloom.storage.scratch import materialize

MAX_TRAINING_ROWS = 100_000
NEWTON_STEPS = 50
# Number of MinHash bands (pairs of minimum anchor hashes) per example, and the anchor window size in bytes.
SKETCH_PAIRS, SKETCH_WINDOW = 8, 48


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Flag the one third of ids held out from all model training. Null ids are never held out."""
    return (crc32(col(doc_id).cast("string")) % 3).eqNullSafe(1)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, doc_id: str, text: str
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by hash and return their documents' `doc_id`, `text` and `label`.

    `labels` has two columns: an id and a 0/1 label. Other label values and null ids are ignored, duplicate labels
    count once, and ids with conflicting labels are dropped.
    """
    labels = (
        labels.toDF("doc_id", "label")
        .dropna()
        .filter(col("label").cast("double").isin(0, 1))
    )
    consistent = (
        labels.groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .filter("label IN (0, 1)")
    )
    sample = materialize(
        sample_by_hash(consistent, "doc_id", max_rows).withColumn(
            "label", col("label").cast("int")
        )
    )
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    return texts.join(broadcast(sample), "doc_id")


def deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep about one example per near-duplicate group and label from the output of `sample_labelled_texts`.

    This stops heavily duplicated documents from dominating training. Texts must not be null.
    """

    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            # Slots default to the full-text hash, so a slot with no anchor matches only identical text.
            min_hashes = np.repeat(
                batch["whole"].to_numpy() & 2**62 - 1 | 2**62, 2 * SKETCH_PAIRS
            )
            for row, _, _, anchor, _ in iter_anchor_runs(
                *to_byte_buffers(batch["text"]), SKETCH_WINDOW
            ):
                np.minimum.at(
                    min_hashes,
                    row * 2 * SKETCH_PAIRS + (anchor >> 32) % (2 * SKETCH_PAIRS),
                    anchor >> 1,
                )
            rows = batch.select(["doc_id", "label"]).take(
                np.repeat(np.arange(len(batch)), SKETCH_PAIRS)
            )
            band_hashes = (
                31 * min_hashes[::2]
                + min_hashes[1::2]
                + np.arange(len(rows)) % SKETCH_PAIRS
            )
            yield rows.append_column("pair", pa.array(band_hashes))

    schema = sample.drop("text").schema.add("pair", "long")
    bands = sample.withColumn("whole", xxhash64("text")).mapInArrow(
        compute_band_hashes, schema
    )
    min_id_counts = (
        bands.groupBy("label", "pair")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return sample.join(
        broadcast(materialize(min_id_counts.filter(col("count") >= SKETCH_PAIRS))),
        "doc_id",
        "left_semi",
    )


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hashes of the unique `key`.

    Most other rows are filtered out before the shuffle.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    scaled_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash <= fraction).orderBy(xxhash64(key), key).limit(max_rows)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
    ) -> "Logistic":
        """Fit a logistic regression using Newton's method on standardised features.

        L2 regularisation keeps the weights finite for separable or single-class samples.
        """
        num_samples = max(1, len(labels))
        mean = features.sum(axis=0) / num_samples
        scale = np.sqrt(np.square(features - mean).sum(axis=0) / num_samples) + 0.01
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            probabilities = sigmoid(design @ weights)
            hessian = design.T * (
                probabilities * (1 - probabilities)
            ) @ design + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - l2_penalty * weights
            )
            weights += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return cls(
            weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept
