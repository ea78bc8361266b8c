"""Tokenizer loading and a per-task cache that tokenizes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aulario.llm.batches import iter_slices

CACHE_BYTES = 32 << 20
WORD_BATCH_SIZE = 1 << 14
# Precomposed Latin, Greek and Cyrillic letters. A word containing only these is pre-tokenized as a single piece.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]"
PUNCTUATION = "!#$%&*,.:;?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = bytes((0x80, 0x81, 0x9A, 0xA0, 0xC2))
_LETTERS = ascii_letters.encode()


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` file. Its contents are serialized with the tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, single-threaded by default to use only the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts, zero-copy, at boundaries that no token of a word-splitting tokenizer can span.

    Splits occur before a space or newline that follows non-whitespace, after such a newline if a letter
    follows, and between a letter and ``PUNCTUATION``. Returns the words and an offsets array holding the
    index of each text's first word, followed by the total word count.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data_buffer = data_buffer[text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    candidates = np.flatnonzero(data[2:-1] < ord("A")) + 2
    current_bytes = data[candidates]
    previous_bytes = data[candidates - 1]
    follows_space = (previous_bytes <= ord(" ")) | (
        previous_bytes >= 0x80
    ) & _is_in_byte_set(data[candidates - 2], _WIDE_SPACE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _is_in_byte_set(current_bytes, b" \n") & ~follows_space
    is_boundary[candidates + 1] |= (
        is_boundary[candidates]
        & (current_bytes == ord("\n"))
        & _is_in_byte_set(data[candidates + 1], _LETTERS)
    )
    is_boundary[candidates] |= _is_in_byte_set(
        current_bytes, PUNCTUATION.encode()
    ) & _is_in_byte_set(previous_bytes, _LETTERS)
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_offsets - text_offsets[0])


def _is_in_byte_set(data: np.ndarray, wanted: bytes) -> np.ndarray:
    return (np.bincount(list(wanted), minlength=256) > 0).take(data)


def is_plain_word(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^ ?{PLAIN_LETTER}+$")


class WordCache:
    """Encode texts word by word, caching the results. ``encode_fn`` returns a list of numbers per uncached word."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]):
        self.work = encode_fn
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.results = self.work(self.words)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened values for each slice of texts, with each text's start offset and the final end offset."""
        for batch in iter_slices(texts, CACHE_BYTES // 2):
            if self.words.nbytes + self.results.nbytes > CACHE_BYTES:
                self._forget()
            words, offsets_per_slice = zip(*map(split_words, iter_slices(batch)))
            for cache_indices, word_offsets in zip(
                self._numbered(words), offsets_per_slice
            ):
                word_results = self.results.take(cache_indices)
                yield word_results.values.to_numpy(), word_results.offsets.to_numpy()[
                    word_offsets
                ]
        pa.default_memory_pool().release_unused()

    def _numbered(self, parts: tuple[pa.Array, ...]) -> list[pa.Array]:
        """Add new words to the cache and return the cache indices of the words in each part.

        Dictionary encoding orders values by first appearance, so cached words keep their indices.
        """
        cached_words = self.words
        non_empty_parts = [part for part in (self.words, *parts) if len(part)]
        encoded = (
            pa.chunked_array(non_empty_parts, cached_words.type)
            .dictionary_encode()
            .chunks
        )
        if encoded:
            self.words = encoded[-1].dictionary
            # Arrow would otherwise retain the hash table's memory while new words are encoded, raising peak usage.
            pa.default_memory_pool().release_unused()
            self.results = pa.concat_arrays(
                [self.results, self.work(self.words[len(cached_words) :])]
            )
        cache_indices = (chunk.indices for chunk in encoded[bool(len(cached_words)) :])
        return [
            next(cache_indices) if len(part) else pa.array([], pa.int32())
            for part in parts
        ]
