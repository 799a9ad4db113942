"""Pre-tokenization: split texts into words as configured in `tokenizer.json`. BPE merges never cross word boundaries."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.arrays import from_byte_buffers, to_byte_buffers, lengths_to_offsets

# The pre-tokenizer step that matches words, single digits and runs of symbols, and drops the whitespace between them.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# The supported normalisation steps.
NFC_NORMALIZER = {"type": "NFC"}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
LOWERCASE_NORMALIZER = {"type": "Lowercase"}

# Matches chunks that can be split by byte class alone: an optional space or newline, then ASCII (except apostrophes)
# or precomposed Latin letters, which are treated the same in all Unicode versions.
PLAIN_CHUNK_PATTERN = (
    r"^[ \n]?[!-&(-~\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+$"
)
SPACE, LETTER, DIGIT, OTHER = range(4)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[[*string.ascii_letters.encode(), *range(128, 256)]] = LETTER
BYTE_CLASSES[[*string.digits.encode()]] = DIGIT
BYTE_CLASSES[[*string.whitespace.encode()]] = SPACE
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Prefix that distinguishes added tokens from regular words, since this byte never occurs in UTF-8.
ADDED_TOKEN_MARKER = b"\xff"


def byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable chunks. Return the chunks and each text's offsets into them.

    A chunk is a run of whitespace followed by a run of non-whitespace, so most chunks occur repeatedly.
    """
    data, offsets = to_byte_buffers(texts)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    boundaries = np.flatnonzero(is_boundary)
    after_multibyte = boundaries[data[boundaries - 1] > 127]
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


class WordSplitter:
    """Applies a tokenizer's added tokens, normaliser and pre-tokenizer. Unsupported settings raise ValueError."""

    def __init__(self, spec: dict):
        steps = _get_component_steps(spec["normalizer"], "normalizers")
        self._lower_case = LOWERCASE_NORMALIZER in steps
        self._keeps_spaces = _keeps_spaces(
            _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        supported = (
            [NFC_NORMALIZER, LOWERCASE_NORMALIZER]
            if self._keeps_spaces
            else [NFC_NORMALIZER, LOWERCASE_NORMALIZER, WHITESPACE_NORMALIZER]
        )
        if any(step not in supported for step in steps):
            raise ValueError(f"Unsupported normaliser: {spec['normalizer']}")
        for token in spec["added_tokens"]:
            is_literal = not any(
                token[flag] for flag in ("single_word", "lstrip", "rstrip")
            )
            if (
                not is_literal
                or (token["normalized"] and steps)
                or re.search(r"\s", token["content"])
            ):
                raise ValueError(f"Unsupported added token: {token}")
        self._added = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._bytes = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the words of all chunks as bytes, the index of each chunk's first word, and its word count."""
        chunks = chunks.cast(pa.string())
        is_plain = pc.match_substring_regex(chunks, PLAIN_CHUNK_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, token))
        plain_words, plain_counts = self._split_plain(chunks.filter(is_plain))
        fallback_words = [
            self._split_any(chunk)
            for chunk in chunks.filter(pc.invert(is_plain)).to_pylist()
        ]

        words = pa.concat_arrays(
            [
                plain_words,
                pa.array(
                    [word for chunk_words in fallback_words for word in chunk_words],
                    pa.binary(),
                ),
            ]
        )
        counts = np.append(
            plain_counts, np.fromiter(map(len, fallback_words), np.int64)
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        chunk_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_counts) + np.cumsum(~is_plain)
            )
            - 1
        )
        return words, lengths_to_offsets(counts)[chunk_indices], counts[chunk_indices]

    def _split_plain(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split plain chunks where the byte class changes. Return the words and the word count per chunk."""
        data, offsets = to_byte_buffers(
            pc.utf8_lower(chunks) if self._lower_case else chunks
        )
        classes = BYTE_CLASSES[data]
        is_boundary = np.ones(len(data) + 1, bool)
        if self._keeps_spaces:
            is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        else:
            is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == DIGIT)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = self._keeps_spaces | (classes[boundaries[:-1]] != SPACE)
        return from_byte_buffers(data, boundaries).filter(is_word), np.diff(
            np.searchsorted(boundaries[:-1][is_word], offsets)
        )

    def _split_any(self, chunk: str) -> list[bytes]:
        """Split an arbitrary chunk into words using the Unicode tables of the `tokenizers` library."""
        words = []
        for part_index, part in enumerate(self._added_pattern.split(chunk)):
            if part_index % 2:
                words.append(ADDED_TOKEN_MARKER + part.encode())
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
            words += [
                word.translate(self._bytes).encode("latin-1") for word, _ in pre_tokens
            ]
        return words


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _keeps_spaces(steps: list[dict]) -> bool:
    """Return whether the pre-tokenizer preserves whitespace. Both supported ones end a word where whitespace begins."""
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            split == WORD_SPLIT_PRE_TOKENIZER
        ):
            return False
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
