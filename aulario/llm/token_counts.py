"""Compute exact token counts for every prefix of a text using dynamic programming.

A token sequence is a valid byte-pair encoding if and only if every adjacent pair, encoded on its own,
yields the same two tokens. The last token of a prefix is therefore the unique token that ends there and is
compatible with the last token of the preceding prefix, and the count is that prefix's count plus one.
Storing all counts lets Spark handle truncation and token budgets without re-tokenizing.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    left,
    size,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from aulario.functions.rowwise import nondeterministic_udf
from aulario.llm.batches import sanitize_utf8
from aulario.llm.columns import unpack_passthrough_columns, pack_passthrough_columns
from aulario.llm.tokenizing import (
    PUNCTUATION,
    WORD_BATCH_SIZE,
    WordCache,
    is_plain_word,
    load_tokenizer,
    read_tokenizer_definition,
)

_MAX_PAIRS = 1 << 18
# Contractions that the byte-level pre-tokenizer splits into two pieces when their last letter is truncated.
_CONTRACTIONS = frozenset(("'ll", "'re", "'ve"))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, replacing any existing columns of those names. Does not shuffle.

    ``prefix_tokens[n]`` is the token count of the first ``n`` code points when encoded on their own; it is
    not monotonic in ``n``. The tokenizer file must define a byte-level BPE for the ``tokenizers`` library.
    No special tokens are added, and each one that appears in the text counts as 1. Null and empty texts have
    0 tokens. Texts are counted in full, duplicate rows get the same result, and empty input produces empty output.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    _check_supported(json.loads(definition))

    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        delta_cache = None
        for batch in batches:
            delta_cache = delta_cache or WordCache(PrefixTokenCounter(definition).steps)
            for deltas, offsets in delta_cache(batch):
                totals = np.insert(deltas, offsets[:-1], 0).cumsum(dtype=np.int32)
                offsets = offsets + np.arange(len(offsets), dtype=np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, totals - np.repeat(totals[offsets[:-1]], np.diff(offsets))
                )

    rows = pack_passthrough_columns(
        docs,
        prefix_tokens=nondeterministic_udf(count_prefix_tokens, "array<int>")(
            sanitize_utf8(text_column)
        ),
    )
    rows = rows.withColumn("n_tokens", element_at("prefix_tokens", -1).cast("bigint"))
    return unpack_passthrough_columns(rows, "n_tokens", "prefix_tokens")


def max_prefix_length(
    budget: Column | int, prefix_tokens: str = "prefix_tokens"
) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, or null for a negative budget."""
    counts = col(prefix_tokens)
    n_prefixes = size(prefix_tokens).cast("bigint")
    max_length = array_max(
        transform(counts, lambda count, length: when(count <= budget, length))
    )
    return when(element_at(counts, -1) <= budget, n_prefixes - 1).otherwise(max_length)


def truncate(
    text: Column | str, budget: Column | int, prefix_tokens: str = "prefix_tokens"
) -> Column:
    """Truncate text to its longest prefix within ``budget`` tokens, using the output of ``count_tokens``."""
    return left(text, max_prefix_length(budget, prefix_tokens).cast("int"))


def _check_supported(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        re.search(rf"[\s{PUNCTUATION}]|^\w+$", token["content"])
        for token in config["added_tokens"]
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type", "BPE") != "BPE"
        or any(unsupported)
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE: no normalizer, affixes or added spaces."
        )


class PrefixTokenCounter:
    """Per-task prefix token counter. Words are processed in sorted order to reuse most of the previous DP table."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = tokenizer.model
        self.tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        if not self.tokens.issuperset(alphabet := sorted(ByteLevel.alphabet())):
            raise ValueError("A byte-level BPE must have a token for every byte.")
        self.beginnings = {
            token[: end + 1] for token in self.tokens for end in range(len(token))
        }
        # Byte-to-Unicode mapping: printable bytes keep their code point; the rest take the next one above 255.
        substitute_chars = (char for char in alphabet if ord(char) > 255)
        self.spelling = [
            chr(byte) if chr(byte) in alphabet else next(substitute_chars)
            for byte in range(256)
        ]
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            reverse=True,
        )
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.fits = lru_cache(_MAX_PAIRS)(self._fits)
        # DP table for each prefix of the latest piece: last token, token count and earliest start of a partial token.
        self.piece, self.table = "", ([""], [0], [0])

    def steps(self, words: pa.Array) -> pa.Array:
        """Return the token count delta at each code point of each word."""
        order = pc.sort_indices(words)
        results = [pa.array([], pa.list_(pa.int16()))]
        for offset in range(0, len(words), WORD_BATCH_SIZE):
            batch = words.take(order[offset : offset + WORD_BATCH_SIZE])
            counts = array("i")
            texts = batch.to_pylist()
            for word, is_plain in zip(texts, is_plain_word(batch).to_pylist()):
                counts.extend(
                    self._piece_counts(self._spelt(word))
                    if is_plain
                    else self._byte_counts(word)
                )
            # Keep only the counts at the first byte of each code point and at the end of each word.
            is_boundary = (
                np.frombuffer(" ".join([*texts, ""]).encode(), np.uint8) >> 6 != 0b10
            )
            ends = pc.utf8_length(batch).to_numpy().cumsum(dtype=np.int32)
            deltas = np.delete(
                np.diff(np.asarray(counts)[is_boundary], append=0),
                ends + np.arange(len(ends)),
            )
            results.append(
                pa.ListArray.from_arrays(np.insert(ends, 0, 0), deltas.astype(np.int16))
            )
        return pa.concat_arrays(results).take(pc.sort_indices(order))

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token count of every prefix of a pre-tokenized piece, starting with the empty prefix.

        The returned list is reused, so it is only valid until the next call.
        """
        (
            (last_tokens, counts, earliest_starts),
            tokens,
            token_prefixes,
            is_valid_pair,
        ) = (self.table, self.tokens, self.beginnings, self.fits)
        n_shared = 0
        for char, previous_char in zip(piece, self.piece):
            if char != previous_char:
                break
            n_shared += 1
        del (
            last_tokens[n_shared + 1 :],
            counts[n_shared + 1 :],
            earliest_starts[n_shared + 1 :],
        )
        for end in range(n_shared + 1, len(piece) + 1):
            start = earliest_starts[-1]
            while (token := piece[start:end]) not in token_prefixes:
                start += 1
            earliest_starts.append(start)
            while token not in tokens or not is_valid_pair(last_tokens[start], token):
                start += 1
                token = piece[start:end]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        self.piece = piece
        return counts

    def _fits(self, previous_token: str, token: str) -> bool:
        encoded = self.model.tokenize(previous_token + token)
        return len(encoded) == 1 + bool(previous_token) and encoded[-1].value == token

    def _spelt(self, text: str) -> str:
        return text.encode().decode("latin-1").translate(self.spelling)

    def _byte_counts(self, text: str) -> list[int]:
        """Like ``_piece_counts``, but for arbitrary text. A truncated special token counts as ordinary text."""
        parts, counts = self.specials.split(text), [0]
        for ordinary, special in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            base_count, segment_counts = counts.pop(), self._ordinary_counts(
                ordinary + special
            )
            counts += [base_count + count for count in segment_counts]
            if special:
                counts[-1] = base_count + segment_counts[len(ordinary.encode())] + 1
        return counts

    def _ordinary_counts(self, text: str) -> list[int]:
        counts, base_count, previous_start, previous_base_count = [0], 0, 0, 0
        for piece, (start, _) in self.split(text):
            first_byte = len(counts) - 1
            counts += [base_count + count for count in self._piece_counts(piece)[1:]]
            total = counts[-1]
            # These are the only two cases where a prefix is pre-tokenized differently from the full text.
            if start and text[start - 1 : start + 1].isspace():
                whitespace_run_count = self._total(text[previous_start : start + 1])
                counts[first_byte + len(text[start].encode())] = (
                    previous_base_count + whitespace_run_count
                )
            if piece in _CONTRACTIONS:
                counts[first_byte + 2] = base_count + self._total(piece[:2])
            previous_start, previous_base_count, base_count = start, base_count, total
        return counts

    def _total(self, text: str) -> int:
        return sum(self._piece_counts(piece)[-1] for piece, _ in self.split(text))
