"""Jobs that apply each text operator to a full table in a data directory, using production settings.

The directory contains the `documents`, `labels`, `pages` and `embeddings` Parquet tables. Outputs that would be as
large as the corpus are reported as digests.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from orderloom.llm.bpe import BpeTokenizer, encode_and_decode
from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.labels import is_held_out
from orderloom.llm.packing import pack_sequences, tokenize_and_chunk
from orderloom.llm.quality import QualityClassifier, score_quality
from orderloom.llm.simhash import find_near_duplicates
from orderloom.llm.suffix_dedup import find_duplicate_spans
from orderloom.llm.top_k import quantize_vectors, find_top_k_matches
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    classify_urls,
    label_by_rules,
)
from orderloom.llm.warc import index_pages, read_records, write_archives
from orderloom.storage.folder import Folder
from orderloom.storage.scratch import new_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
MIN_TOXIC_SCORE = 0.7
VECTOR_SCALE = 256
QUERY_SPACING = 50
MATCHES_PER_QUERY = 5


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to a tree model trained on the rule-labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, UrlClassifier.fit(label_by_rules(pages, URL_RULES))
    ).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its text and site, and flag whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    scored = score_quality(docs, classifier, *document_host_and_path())
    return scored.withColumns(
        {"predicted": col("kept").cast("int"), "held_out": is_held_out()}
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        load_tokenizer(),
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and return an index of the archived pages."""
    folder = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return index_pages(read_records(spark, folder.path))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages responsible for it."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    )
    predicted = (col("score") >= MIN_TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by inner product after quantisation."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return find_top_k_matches(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, MATCHES_PER_QUERY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans that repeat 100 or more earlier bytes, with a digest of the remaining text."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        document_quality,
        document_toxicity,
        exact_duplicate_groups,
        near_duplicate_groups,
        repeated_passages,
        token_digests,
        packed_documents,
        archived_pages,
        nearest_vectors,
    )
}


def packing_plan(docs: DataFrame) -> DataFrame:
    """Chunk and pack documents into sequences, replacing each chunk's token ids with a checksum."""
    return pack_sequences(
        tokenize_and_chunk(docs, load_tokenizer())
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_host_and_path() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so their source and language are used instead."""
    return col("source"), col("lang")


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", label)
    )


def load_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """Load the production tokenizer from `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return BpeTokenizer(Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (Folder(spark, data_dir) / f"{name}.parquet").read()
