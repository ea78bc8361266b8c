"""Tokenize documents and split the token ids into pieces for sequence packing."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aulario.llm.batches import sanitize_utf8, iter_slices
from aulario.llm.shingles import expand_counts
from aulario.llm.tokenizing import (
    PLAIN_LETTER,
    WordCache,
    is_plain_word,
    load_tokenizer,
    read_tokenizer_definition,
    split_words,
)
from aulario.sources.schemas import column_types

ID_BYTES = 4
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PLAIN_CODE_POINTS = range(0x500)
_PIECES_SCHEMA = "doc_id bigint, repeat bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
# Covers every type of boundary that ``split_words`` splits on.
_PROBE_TEXT = "It's one of the words, or two.\n\n  And 10 more...\nEnd.com , x!\n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``max_length`` ids, without a shuffle.

    ``repeat`` numbers the duplicate rows within a task, as a salt that lets them hash to different partitions.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row_counts = None, Counter()
        for batch in batches:
            encoder = encoder or Encoder(definition)
            doc_ids = batch["doc_id"]
            for ids, offsets in encoder.encode(batch["text"]):
                ids = np.insert(ids, offsets[1:], end_id).astype(
                    f"<u{ID_BYTES}", copy=False
                )
                doc_batch = _build_document_batch(
                    doc_ids[: len(offsets) - 1],
                    ids,
                    offsets + np.arange(len(offsets)),
                    row_counts,
                )
                yield split_pieces(doc_batch, max_length)
                doc_ids = doc_ids[len(doc_batch) :]

    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def split_pieces(pieces: pa.RecordBatch, max_length: int) -> pa.RecordBatch:
    """Split each piece every ``max_length`` token ids. Runs on the executor."""
    lengths = pieces["length"].to_numpy()
    ids = pa.py_buffer(b"".join(pieces["ids"].to_pylist()))
    piece_index, part_index = expand_counts(-(-lengths // max_length))
    part_offsets = part_index.view(np.int64) * max_length
    columns = {
        name: pieces[name].take(piece_index)
        for name in pieces.column_names
        if name != "ids"
    }
    columns["start"] = columns["start"].to_numpy() + part_offsets
    columns["length"] = np.minimum(lengths[piece_index] - part_offsets, max_length)
    return pa.record_batch(
        columns | {"ids": _ids_to_binary_array(ids, columns["length"])}
    )


def _ids_to_binary_array(ids: pa.Buffer, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, lengths.cumsum() * ID_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), ids]
    )


def _build_document_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, row_counts: Counter
) -> pa.RecordBatch:
    repeats, lengths = [], np.diff(offsets)
    for doc_id, start, end in zip(doc_ids.to_pylist(), offsets, offsets[1:]):
        row_hash = xxhash.xxh3_64_intdigest(ids[start:end]) ^ (doc_id or 0)
        repeats.append(row_counts[row_hash])
        row_counts[row_hash] += 1
    columns = [
        doc_ids,
        repeats,
        np.zeros_like(lengths),
        lengths,
        lengths,
        _ids_to_binary_array(pa.py_buffer(ids), lengths),
    ]
    return pa.record_batch(columns, names=list(column_types(_PIECES_SCHEMA)))


class Encoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    If a probe text shows that the tokenizer encodes words independently, results are cached per distinct word.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        letters = re.findall(PLAIN_LETTER, "".join(map(chr, _PLAIN_CODE_POINTS)))
        char_map = {letter: self._spelt(letter) for letter in letters}
        char_map[" "] = self._spelt(" a").removesuffix(self._spelt("a"))
        self.spelling = pa.array(
            [char_map.get(chr(code_point), "") for code_point in _PLAIN_CODE_POINTS],
            pa.large_string(),
        )
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join(["All", "".join(letters), *added_tokens, _PROBE_TEXT])]
        )
        is_cacheable = self._words(split_words(probe)[0]).values.equals(
            self._each(probe).values
        )
        self.cache = WordCache(self._words) if is_cacheable else None

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of texts, yield the flattened token ids and each text's start offset plus the end offset."""
        if self.cache:
            return self.cache(texts)
        return (
            (id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
            for id_lists in map(self._each, iter_slices(texts))
        )

    def _each(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _spelt(self, text: str) -> str:
        """Normalize and pre-tokenize ``text`` into the form that the tokenizer's model receives."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words. Plain words bypass the normalizer and pre-tokenizer, which cost more than the model itself."""
        is_plain = is_plain_word(words)
        parts = [
            pa.array([], _ID_LIST_TYPE),
            *map(self._each, iter_slices(words.filter(pc.invert(is_plain)))),
        ]
        parts += map(self._plain_words, iter_slices(words.filter(is_plain)))
        return pa.concat_arrays(parts).take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _plain_words(self, words: pa.Array) -> pa.Array:
        """Normalize all words with a vectorized per-character lookup, then tokenize them into one flat id buffer."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        char_offsets = np.append(0, pc.utf8_length(words).to_numpy().cumsum())
        letters = pa.LargeListArray.from_arrays(
            char_offsets, self.spelling.take(code_points)
        )
        normalized = pc.binary_join(letters, pa.scalar("", pa.large_string()))
        ids = array("I")
        id_offsets = array("i", [0])
        tokenize = self.tokenizer.model.tokenize
        for word in normalized.to_numpy(zero_copy_only=False):
            for token in tokenize(word):
                ids.append(token.id)
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(id_offsets), np.asarray(ids))
