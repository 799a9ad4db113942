"""Exact deduplication that shuffles only candidate duplicates (Sanders, Schlag and Mueller, 2013).

1. Fingerprints are range-partitioned. Each input partition (the sender) sends its sorted, Golomb-coded
   fingerprints to the partition responsible for their range (the owner).
2. Each owner responds to every message with a bitmap marking the fingerprints it received more than once.
3. The input is read again. Rows that the bitmaps confirm as unique skip the shuffle. The remaining rows are
   candidate duplicates, which are shuffled and compared byte by byte.

Messages and responses are staged in the shared folder, partitioned by sender, so a retried task can reread them.
A row is treated as unique only if a response confirms its fingerprint. If the input is partitioned differently
on the second read, there are more candidates, but the result is the same.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from orderloom.llm.arrays import iter_text_bytes, run_starts
from orderloom.llm.columns import utf8_bytes, row_struct
from orderloom.llm.golomb import decode_sorted, encode_sorted
from orderloom.llm.shared_files import resolve_filesystem
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.folder import StagingTables
from orderloom.storage.scratch import materialize, new_scratch_folder

# Fingerprint bits beyond the bit length of the row count. About one in 2^10 unique rows is a false positive.
EXTRA_FINGERPRINT_BITS = 10
# Each owner partition holds its fingerprints in memory. Fewer partitions mean longer messages, which compress better.
FINGERPRINTS_PER_PARTITION = 2_000_000
MIN_FINGERPRINT_PARTITIONS = 8


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalised text.

    Texts are duplicates if they are identical after lower-casing A-Z, and the largest id in each group is kept.
    Null text is treated as empty, and null ids rank lowest. Repeated rows each count towards `group_size`, and are
    all marked `kept` if their id is kept. Other columns are ignored, and empty input gives an empty result.
    """
    flagged = docs.select(
        col(doc_id).alias("doc_id"),
        _flag_duplicate_candidates(docs, text, spare_bits).alias("screening"),
    )
    flagged = materialize(flagged.select("doc_id", "screening.*"))
    unique = flagged.filter(col("suspect").isNull()).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates = flagged.filter(col("suspect").isNotNull())
    groups = candidates.groupBy("suspect").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = enrich(candidates, Lookup(groups, "suspect"), spread_by="doc_id")
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return verified.unionByName(unique).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged. Repeated rows appear once."""
    flagged = docs.select(
        row_struct(),
        struct(doc_id, text).alias("precedence"),
        _flag_duplicate_candidates(docs, text, spare_bits)["suspect"].alias("suspect"),
    )
    unique = flagged.filter(col("suspect").isNull())
    candidates = flagged.filter(col("suspect").isNotNull())
    deduplicated = candidates.groupBy("suspect").agg(
        max_by("row", "precedence").alias("row")
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _flag_duplicate_candidates(docs: DataFrame, text: str, spare_bits: int) -> Column:
    """Run the fingerprint exchange and return a struct column of `text_sha256` and `suspect`.

    `suspect` is the normalised text for candidate duplicates, and null for rows confirmed as unique.
    """
    row_count = docs.count()
    folder = new_scratch_folder(docs.sparkSession, "fingerprints")
    bits = min(62, max(1, row_count.bit_length() + spare_bits))
    exchange = _FingerprintExchange(
        folder.uri,
        bits,
        max(MIN_FINGERPRINT_PARTITIONS, row_count // FINGERPRINTS_PER_PARTITION),
    )
    sender_and_text = spark_partition_id().alias("sender"), utf8_bytes(text).alias(
        "text"
    )

    staging = StagingTables(folder)
    messages = docs.select(*sender_and_text).mapInArrow(
        exchange.send, "owner long, body binary, sender int"
    )
    messages = staging.write("messages", messages, "sender")
    responses = messages.groupBy("owner").applyInArrow(
        _flag_duplicate_fingerprints, messages.schema
    )
    staging.write("answers", responses.repartition("sender"), "sender")
    staging.drop_at_exit()

    @arrow_udf("text_sha256 string, suspect binary")
    def flag_candidates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return exchange.screen(batches)

    return flag_candidates(*sender_and_text)


@dataclass(frozen=True)
class _FingerprintExchange:
    """Sender side of the fingerprint exchange, run on each input partition."""

    folder: str
    bits: int
    owners: int

    @property
    def owner_range(self) -> int:
        return -(-(1 << self.bits) // self.owners)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one message per sender and owner. Each fingerprint is sent at most twice per input partition."""
        fingerprints_by_sender: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            senders = batch["sender"].to_numpy()
            fingerprints = self._fingerprints(_hash_texts(batch["text"]))
            for sender in np.unique(senders).tolist():
                fingerprints_by_sender.setdefault(sender, []).append(
                    fingerprints[senders == sender]
                )
        for sender, chunks in fingerprints_by_sender.items():
            distinct, counts = np.unique(np.concatenate(chunks), return_counts=True)
            owners, offsets = np.divmod(
                np.repeat(distinct, np.minimum(counts, 2)), self.owner_range
            )
            starts = run_starts(owners)
            bodies = [encode_sorted(chunk) for chunk in np.split(offsets, starts[1:])]
            yield pa.record_batch(
                {
                    "owner": owners[starts],
                    "body": bodies,
                    "sender": np.full(len(starts), sender, np.int32),
                }
            )

    def screen(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        unique_cache: dict[int, np.ndarray] = {}
        for senders, texts in batches:
            unique_cache = {
                s: unique_cache[s] if s in unique_cache else self._cleared(s)
                for s in senders.unique().to_pylist()
            }
            digests = _hash_texts(texts)
            is_unique = np.isin(
                self._fingerprints(digests), np.concatenate(list(unique_cache.values()))
            )
            candidates = [
                None if unique else text.lower()
                for unique, text in zip(is_unique, iter_text_bytes(texts))
            ]
            columns = pa.array([digest.hex() for digest in digests]), pa.array(
                candidates, pa.binary()
            )
            yield pa.StructArray.from_arrays(columns, ["text_sha256", "suspect"])

    def _fingerprints(self, digests: list[bytes]) -> np.ndarray:
        return (
            np.frombuffer(b"".join(digests), ">u8")[::4] >> (64 - self.bits)
        ).astype(np.int64)

    def _cleared(self, sender: int) -> np.ndarray:
        """Return this sender's fingerprints that occur only once across all partitions."""
        responses = self._mail("answers", sender)
        unique_chunks = [np.zeros(0, np.int64)]
        for owner, message in self._mail("messages", sender).items():
            sent = decode_sorted(message) + owner * self.owner_range
            unique_chunks.append(
                sent[
                    np.unpackbits(
                        np.frombuffer(responses[owner], np.uint8), count=len(sent)
                    )
                    == 0
                ]
            )
        return np.concatenate(unique_chunks)

    def _mail(self, stage: str, sender: int) -> dict[int, bytes]:
        file_system, path = resolve_filesystem(
            f"{self.folder}/stage_{stage}/sender={sender}"
        )
        if file_system.get_file_info(path).type == FileType.NotFound:
            return {}
        table = pq.read_table(
            path, filesystem=file_system, partitioning=None, use_threads=False
        )
        return dict(zip(table["owner"].to_pylist(), table["body"].to_pylist()))


def _hash_texts(texts: pa.Array) -> list[bytes]:
    return [hashlib.sha256(text.lower()).digest() for text in iter_text_bytes(texts)]


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    """Replace each message body with a bitmap marking the fingerprints its owner received more than once."""
    received = [decode_sorted(body) for body in messages["body"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(received), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        np.cumsum([len(values) for values in received[:-1]], dtype=int),
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in duplicate_masks], messages["body"].type
    )
    return pa.table(
        {"owner": messages["owner"], "body": bitmaps, "sender": messages["sender"]}
    )
