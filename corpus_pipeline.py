"""Pipeline that turns raw documents into training sequences: quality filtering, deduplication and packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.jobs import (
    document_host_and_path,
    packing_plan,
    read_table,
    read_training_labels,
)
from orderloom.llm.quality import QualityClassifier, drop_low_quality
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.suffix_dedup import drop_duplicate_spans
from orderloom.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null, empty or blank text."""
    classifier = QualityClassifier.fit(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, classifier, *document_host_and_path())


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes, keeping the first occurrence, and drop documents left empty."""
    return drop_duplicate_spans(docs, length=100).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. A null or empty text contributes only its end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory.

    Every stage except the last passes extra columns through, regardless of name. All return empty output for
    empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
