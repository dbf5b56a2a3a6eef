"""Splitting many texts into words at once, inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reqsift.llm.arrays import to_binary_array, flatten_bytes

# Scripts that are written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
UNSPACED_LETTERS = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in _UNSPACED_RANGES
)
_FIRST_UNSPACED_BYTE = UNSPACED_LETTERS.encode()[0]


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts in order, each as its place in the list of distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            self.codes
        ]


def encode(parts: pa.Array) -> EncodedWords:
    """The non-empty strings of a list column."""
    flat = parts.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    counts = np.bincount(owners, minlength=len(parts))
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), owners, counts)


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of characters between white space."""
    return encode(pc.utf8_split_whitespace(texts))


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """The lower-cased words. In scripts without spaces, each character counts as one."""
    if flatten_bytes(texts)[0].max(initial=0) >= _FIRST_UNSPACED_BYTE:
        texts = pc.replace_substring_regex(texts, f"[{UNSPACED_LETTERS}]", r" \0 ")
    return split_words(pc.utf8_lower(texts))


def keep_ascii(texts: pa.Array, kept: str) -> pa.Array:
    """Lower-case A to Z, and turn ASCII characters that are then not in ``kept`` into spaces."""
    table = np.arange(256, dtype=np.uint8)
    lowered = [chr(code).lower() for code in range(128)]
    table[:128] = [
        ord(character if character in kept else " ") for character in lowered
    ]
    data, bounds = flatten_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)
    return to_binary_array(translated, bounds).view(pa.string())
