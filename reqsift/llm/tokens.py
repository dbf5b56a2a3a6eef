"""Encode texts as token ids within a task."""

import json
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reqsift.llm.arrays import to_list_array
from reqsift.llm.words import encode

MAX_CACHE_BYTES = 1 << 26

_WORDS_PER_CALL = 4_096
_WORDS_PER_CHUNK = 1 << 14
# Standard split pattern for tokenizers with end-of-word markers. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = dict(
    type="Split", pattern={"Regex": _WORD_PATTERN}, behavior="Removed", invert=True
)
_BYTE_LEVEL_STEP = dict(
    type="ByteLevel", add_prefix_space=False, trim_offsets=True, use_regex=False
)
_SPACE_DROPPING_STEPS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _WORD_SPLIT,
)
_PER_CHARACTER_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFKC", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PER_WORD_NORMALIZERS = (
    *_PER_CHARACTER_NORMALIZERS,
    *({"type": name} for name in ("NFD", "NFKD", "StripAccents")),
)
# A plain word is a run of Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"


def _steps(definition: str) -> tuple[list[dict], list[dict], list[str]]:
    """Parse the normalizers, pre-tokenizers and added tokens from a tokenizer definition."""
    config = json.loads(definition)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        normalizers,
        pre_tokenizer.get("pretokenizers") or [pre_tokenizer],
        added_tokens,
    )


def encodes_words_independently(definition: str) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    normalizers, pre_tokenizers, added_tokens = _steps(definition)
    return (
        all(step in _PER_WORD_NORMALIZERS for step in normalizers)
        and pre_tokenizers[0] in _SPACE_DROPPING_STEPS
        and all(token.split() == [token] for token in added_tokens)
    )


def _preprocesses_per_character(definition: str) -> bool:
    """Return whether the tokenizer's preprocessing of plain words is a per-character mapping."""
    normalizers, pre_tokenizers, added_tokens = _steps(definition)
    return (
        all(step in _PER_CHARACTER_NORMALIZERS for step in normalizers)
        and pre_tokenizers in ([_WORD_SPLIT], [_WORD_SPLIT, _BYTE_LEVEL_STEP])
        and all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens)
    )


def _append_chunked(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Append in chunks to avoid holding two copies of a large array in memory."""
    *full_chunks, last = values.chunks
    tail = (
        [pa.concat_arrays([last, new_values])]
        if len(last) < _WORDS_PER_CHUNK
        else [last, new_values]
    )
    return pa.chunked_array([*full_chunks, *tail])


class TextEncoder:
    """Encodes whole texts with any ``tokenizers`` definition, without adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        encodings = (
            self.tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        ids = [np.array(encoding.ids, dtype=np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids.

    The output matches ``TextEncoder`` when ``encodes_words_independently`` is true. Where possible,
    plain words are passed directly to the model, which is more than twice as fast.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.chunked_array([[]], pa.string())
        self._ids = pa.chunked_array([[]], pa.list_(pa.uint32()))
        plain_chars = (
            _LETTERS + _PUNCTUATION if _preprocesses_per_character(definition) else ""
        )
        self._spelling = {
            ord(character): self._respelt(character) for character in plain_chars
        }

    def _respelt(self, character: str) -> str:
        if self.tokenizer.normalizer is not None:
            character = self.tokenizer.normalizer.normalize_str(character)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(character)[0][0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = encode(pc.ascii_split_whitespace(texts.cast(pa.string())))
        ids = self._ids_of(words.vocabulary).take(words.codes)
        token_counts = np.bincount(
            words.owners, pc.list_value_length(ids).to_numpy(), len(texts)
        )
        return ids.flatten().to_numpy(), token_counts.astype(np.int64)

    def _ids_of(self, vocab: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, encoding only cache misses.

        Entries are never evicted, since the first words seen include the most frequent ones.
        """
        positions = pc.index_in(self._words, vocab)
        hits = positions.drop_null().to_numpy()
        is_miss = np.ones(len(vocab), bool)
        is_miss[hits] = False
        misses = np.flatnonzero(is_miss)
        is_plain = pc.match_substring_regex(
            vocab.take(misses), f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & bool(self._spelling)
        plain_words = vocab.take(misses[is_plain])
        other_words = vocab.take(misses[~is_plain])
        cached_ids = self._ids.filter(positions.is_valid()).chunks
        new_ids = pa.concat_arrays(
            [self._encode_plain(plain_words), *self._encode_words(other_words)]
        )
        if self._words.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._words = _append_chunked(
                self._words, pa.concat_arrays([plain_words, other_words])
            )
            self._ids = _append_chunked(self._ids, new_ids)
        indices = np.empty(len(vocab), np.intp)
        indices[np.concatenate([hits, misses[is_plain], misses[~is_plain]])] = (
            np.arange(len(vocab))
        )
        return pa.concat_arrays([*cached_ids, new_ids]).take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        def to_ids(piece: str) -> list[int]:
            return [token.id for token in tokenize(piece.translate(self._spelling))]

        tokenize = self.tokenizer.model.tokenize
        ids = []
        token_counts = []
        punct_ids = {mark: to_ids(mark) for mark in _PUNCTUATION if self._spelling}
        for word in words.to_numpy(zero_copy_only=False):
            token_ids = (
                to_ids(word[:-1]) + punct_ids[word[-1]]
                if word[-1] in punct_ids
                else to_ids(word)
            )
            ids += token_ids
            token_counts.append(len(token_ids))
        return to_list_array(np.array(ids, np.uint32), token_counts)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, dtype=np.int64), minlength=len(batch)
            )
            yield to_list_array(np.array(encoding.ids, dtype=np.uint32), token_counts)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a ``tokenizers`` file and return a function that gets the worker's encoder."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = (
        WordEncoder if encodes_words_independently(definition) else TextEncoder
    )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in (worker_state := broadcast.value):
            worker_state["encoder"] = encoder_cls(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
