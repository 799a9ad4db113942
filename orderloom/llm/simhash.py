"""Near-duplicate detection with SimHash: documents match if their fingerprints are within a small Hamming distance.

Only distinct fingerprints are searched (see `pigeonhole`), so exact duplicates add no search cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from orderloom.llm.arrays import iter_text_bytes
from orderloom.llm.columns import DOCUMENT_KEY, document_key, utf8_bytes, row_struct
from orderloom.llm.pigeonhole import MAX_BUCKET_ROWS, find_hamming_edges
from orderloom.operators.components import connected_components
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Count bits in batches small enough that the 16-bit counters can't overflow.
HASHES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is `shingle_words` consecutive
    words joined by single spaces, and every occurrence counts. Shorter texts form one shingle, and texts with no
    words return 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long) and `component_id`, the smallest id in its component.

    Matches are grouped transitively into connected components. Null, empty and blank texts have fingerprint 0 and are
    matched normally. `component_id` is null only if every id in the component is null. Duplicate rows are preserved
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = materialize(
        docs.select(col(doc_id).alias("doc_id"), _fingerprint(text, shingle_words))
    )
    components = min_per_component(fingerprints, col("doc_id"), max_distance).toDF(
        "fingerprint", "component_id"
    )
    joined_df = enrich(
        fingerprints, Lookup(components, "fingerprint"), spread_by="doc_id"
    )
    return joined_df.select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, choosing the smallest id and preserving all columns."""
    fingerprints = materialize(
        docs.select(*document_key(doc_id, text), _fingerprint(text, shingle_words))
    )
    component_mins = min_per_component(
        fingerprints, struct(*DOCUMENT_KEY, "fingerprint"), max_distance
    )
    canonical_keys = component_mins.filter(
        col("smallest.fingerprint") == col("fingerprint")
    ).select("smallest.*")
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    deduplicated_df = (
        docs.select(row_struct(), *document_key(doc_id, text))
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
    )
    return deduplicated_df.join(canonical_keys, DOCUMENT_KEY, "left_semi").select(
        "row.*"
    )


def min_per_component(
    df: DataFrame,
    value: Column,
    max_distance: int,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum `value` in its connected component as `smallest`."""
    fingerprint_mins = materialize(
        df.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    components = connected_components(
        find_hamming_edges(fingerprint_mins, max_distance, max_bucket_rows)
    )
    # A component's id is one of its fingerprints, so an isolated fingerprint can safely be its own component id.
    members = materialize(
        fingerprint_mins.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    component_mins = members.groupBy("component").agg(F.min("own").alias("smallest"))
    joined_df = enrich(
        members, Lookup(component_mins, "component"), spread_by="fingerprint"
    )
    return materialize(joined_df.select("fingerprint", "smallest"))


def _fingerprint(text: str, shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_text_bytes(texts)],
            pa.int64(),
        )

    return compute_fingerprints(utf8_bytes(text)).alias("fingerprint")
