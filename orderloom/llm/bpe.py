"""Byte-pair encoding (BPE) and decoding of full texts, matching the output of the `tokenizers` library.

Each task splits a few megabytes of text into words, applies merges once per distinct word (`merge_tree`), and
gathers the token ids for each text. No shuffle is needed, and only the vocabulary is broadcast.
"""

import json
from collections.abc import Callable, Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.llm.arrays import (
    SLICE_BYTES,
    bounded_slices,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from orderloom.llm.columns import to_valid_utf8
from orderloom.llm.merge_tree import MERGED_SENTINEL, MergeRules, merge_words
from orderloom.llm.shipping import broadcast
from orderloom.llm.words import (
    ADDED_TOKEN_MARKER,
    WordSplitter,
    byte_alphabet,
    split_at_whitespace,
)

UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Size limit of the word-to-ids cache. Only the first words seen are cached, since they include the common ones.
MAX_CACHE_BYTES = 8 << 20


class BpeTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizer.json` file, with an optional end-of-word suffix.

    Does not insert special tokens, and ignores the file's truncation and padding settings. Added tokens found in
    the text map to their own ids. Raises ValueError if the file requires any other features.
    """

    def __init__(self, path: str | PathLike):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(map(model.get, UNSUPPORTED_OPTIONS))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._splitter = WordSplitter(spec)

        vocab = model["vocab"]
        alphabet = byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merges = MergeRules(ranks, [vocab[left + right] for left, right in pairs])
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[character + suffix] for character in alphabet], np.int32
        )

        added_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._added_words = pa.array(
            [ADDED_TOKEN_MARKER + content for content in added_tokens.values()],
            pa.binary(),
        )
        self._added_ids = np.array(list(added_tokens), np.int32)

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            i: t.translate(char_to_byte).encode("latin-1") if decoder else t.encode()
            for t, i in vocab.items()
        }
        id_to_bytes |= added_tokens
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "
        self._remembered = (
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Inputs must be non-null, valid UTF-8."""
        chunks, text_offsets = split_at_whitespace(texts)
        chunks = chunks.dictionary_encode()
        words, first_word, word_counts = self._splitter.split(chunks.dictionary)
        words = words.dictionary_encode()

        ids, offsets = _gather_slices(
            *self._recall_or_encode(words.dictionary), words.indices
        )
        ids, offsets = _gather_slices(
            ids, offsets[first_word], offsets[first_word + word_counts], chunks.indices
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets[text_offsets], pa.int32()), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token id lists to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD.

        If no decoder is configured, the raw vocabulary tokens are joined with spaces.
        """
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens),
            self._separator,
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _recall_or_encode(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words using the cache. Return the token ids and each word's start and stop offsets."""
        cached_words, ids, offsets = self._remembered
        match_idx = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)

        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids, new_offsets = self._encode_words(new_words)
        ids = np.append(ids, new_ids)
        offsets = np.append(offsets, offsets[-1] + new_offsets[1:])
        if cached_words.nbytes < MAX_CACHE_BYTES:
            self._remembered = pa.concat_arrays([cached_words, new_words]), ids, offsets
        return ids, offsets[cache_idx], offsets[cache_idx + 1]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(words)
        symbols = self._byte_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._last_byte_ids[data[last_byte_idx]]

        added_token_idx = pc.index_in(words, self._added_words).fill_null(-1).to_numpy()
        match_idx = np.flatnonzero(added_token_idx >= 0)
        symbols[
            concat_ranges(
                offsets[match_idx], offsets[match_idx + 1] - offsets[match_idx]
            )
        ] = MERGED_SENTINEL
        symbols[offsets[match_idx]] = self._added_ids[added_token_idx[match_idx]]

        merge_words(symbols, offsets, self._merges)
        keep_mask = symbols != MERGED_SENTINEL
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with an `ids` column of token ids.

    Each row is encoded independently and in full, including duplicates. Null or empty text yields an empty list.
    Other columns pass through, including nulls, but any with an output column's name is replaced. Empty input
    returns an empty DataFrame.
    """
    return map_tokens(
        docs,
        tokenizer,
        text_col,
        "ids array<int>",
        lambda passthrough, ids, _: [*passthrough, ids],
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Tokenize like `encode`, adding the round-tripped text as a `decoded` column in the same pass."""
    output_ddl = "ids array<int>, decoded string"
    return map_tokens(
        docs,
        tokenizer,
        text_col,
        output_ddl,
        lambda passthrough, ids, bpe: [*passthrough, ids, bpe.decode(ids)],
    )


def decode(df: DataFrame, tokenizer: BpeTokenizer, ids_col: str = "ids") -> DataFrame:
    """Replace the token id column with a `decoded` text column. A null list decodes to an empty string."""
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    input_df, schema = _prepare_input_and_schema(
        df, ids_col, col(ids_col).cast("array<long>"), "decoded string"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.columns[-1].value_lengths().fill_null(0).to_numpy()
            for row_slice in bounded_slices(
                lengths_to_offsets(lengths), SLICE_BYTES // 4
            ):
                *passthrough, id_lists = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough, tokenizer_bc.value.decode(id_lists)], schema.names
                )

    return input_df.mapInArrow(decode_batches, schema)


def map_tokens(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str,
    output_ddl: str,
    build_output: Callable[
        [list[pa.Array], pa.ListArray, BpeTokenizer], list[pa.Array]
    ],
) -> DataFrame:
    """Tokenize the text column and apply `build_output` to each batch.

    `build_output` receives the passthrough columns, the token ids and the tokenizer. It returns the passthrough
    columns followed by the columns declared in `output_ddl`.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    input_df, schema = _prepare_input_and_schema(
        docs, text_col, to_valid_utf8(text_col), output_ddl
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, -1):
            *passthrough, texts = batch.columns
            yield pa.record_batch(
                build_output(
                    passthrough, tokenizer_bc.value.encode(texts), tokenizer_bc.value
                ),
                schema.names,
            )

    return input_df.mapInArrow(encode_batches, schema)


def _prepare_input_and_schema(
    df: DataFrame, input_col: str, input_expr: Column, output_ddl: str
) -> tuple[DataFrame, StructType]:
    """Return the input (passthrough columns, then `input_expr`) and output schema (passthrough, then `output_ddl`)."""
    added_schema = StructType.fromDDL(output_ddl)
    passthrough = df.drop(input_col, *added_schema.names).schema
    input_df = df.select(
        *(f"`{column.replace('`', '``')}`" for column in passthrough.names), input_expr
    )
    return input_df.toDF(
        *(f"column_{i}" for i in range(len(passthrough) + 1))
    ), StructType(passthrough.fields + added_schema.fields)


def _gather_slices(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, indices: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `ids[starts[i]:stops[i]]` for each `i` in `indices`, returning the values and slice offsets."""
    indices = indices.to_numpy()
    lengths = (stops - starts)[indices]
    return ids[concat_ranges(starts[indices], lengths)], lengths_to_offsets(lengths)
