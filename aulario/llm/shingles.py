"""Convert batches of texts into weighted sets of hashed word shingles.

Words are runs of letters, marks and digits, NFC-normalized and lowercased. In scripts written without
spaces, each character is a word. A shingle that occurs ``n`` times in a text has weight
``1 + ln n``, so repeated lines contribute without dominating the rest of the text.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import xxhash

_TERM_BITS = 52
# Half-open code point ranges of scripts that have no spaces between words.
_UNSPACED_SCRIPTS = {
    "Thai and Lao": (0x0E00, 0x0F00),
    "Myanmar": (0x1000, 0x10A0),
    "Khmer": (0x1780, 0x1800),
    "kana": (0x3040, 0x3100),
    "ideographs": (0x3400, 0xA000),
    "compatibility ideographs": (0xF900, 0xFB00),
    "half-width kana": (0xFF66, 0xFFA0),
    "rare ideographs": (0x20000, 0x40000),
}
_UNSPACED_BOUNDS = np.uint32([*_UNSPACED_SCRIPTS.values()]).ravel()


class Shingles(NamedTuple):
    """Distinct shingles per text, sorted by text index (``owners``). Every text has at least one."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def weight(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based position of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, (
        np.arange(len(indices)) - (counts.cumsum() - counts)[indices]
    ).view(np.uint64)


def normalize_code_points(text: str, categories: str) -> np.ndarray:
    """Return lowercased code points, with 0 for characters outside the given Unicode major categories."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
        for c in map(chr, distinct_points)
    ]
    return lookup[code_points]


def build_shingles(texts: list[str], n_words: int) -> Shingles:
    """Build shingles of ``n_words`` consecutive words for up to 4,096 texts.

    A shorter text yields one shingle of all its words; a text with no words yields one shingle of its characters.
    """
    word_hashes, text_indices = _hash_words(
        [unicodedata.normalize("NFC", text) for text in texts]
    )
    word_counts = np.bincount(text_indices, minlength=len(texts))
    n_remaining = word_counts.cumsum()[text_indices] - np.arange(len(word_hashes))
    shingle_hashes = word_hashes
    for offset in range(1, n_words):
        shingle_hashes = splitmix64(shingle_hashes) + np.roll(word_hashes, -offset) * (
            n_remaining > offset
        )
    is_complete = (n_remaining >= n_words) | (n_remaining == word_counts[text_indices])
    wordless_indices = np.flatnonzero(word_counts == 0)
    fallback_hashes = np.array(
        [xxhash.xxh3_64_intdigest(texts[idx].encode()) for idx in wordless_indices],
        np.uint64,
    )
    text_indices = np.concatenate([text_indices[is_complete], wordless_indices])
    shingle_hashes = np.concatenate([shingle_hashes[is_complete], fallback_hashes])
    # Pack the text index into the high bits so that a single sort counts the shingles of all texts.
    keys = text_indices.astype(np.uint64) << _TERM_BITS | splitmix64(
        shingle_hashes
    ) >> (64 - _TERM_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return Shingles(
        (keys >> _TERM_BITS).view(np.int64),
        splitmix64(keys & (1 << _TERM_BITS) - 1),
        counts,
    )


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the index of the text it belongs to."""
    code_points = normalize_code_points(f" {' '.join(texts)} ", "LMN")
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    candidates = np.flatnonzero(code_points >= _UNSPACED_BOUNDS[0])
    if len(
        unspaced := candidates[
            np.searchsorted(_UNSPACED_BOUNDS, code_points[candidates], "right") % 2 == 1
        ]
    ):
        code_points = np.insert(
            code_points, np.concatenate([unspaced, unspaced + 1]), 0
        )
        text_ends += 2 * np.searchsorted(unspaced, text_ends)
    starts, ends = np.flatnonzero(np.diff(code_points != 0)).reshape(-1, 2).T
    lengths = ends - starts
    char_hashes = splitmix64(
        expand_counts(lengths)[1] << 21 | code_points[code_points != 0]
    )
    text_indices = np.searchsorted(text_ends, starts, "right")
    return np.add.reduceat(char_hashes, lengths.cumsum() - lengths), text_indices
