"""Detect and redact keys, tokens and passwords in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex then runs only at that rule's
keyword hits, anchored at the hit, and formats that include a checksum must also pass validation. Rules
without keywords use the same prefilter on a mask of the text that marks the characters in their alphabet.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from aulario.llm.batches import map_slices, sanitize_utf8
from aulario.llm.secret_rules import RULES, Rule

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_checked: boolean, match_start: int>>"
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_checked": pa.bool_(),
        "match_start": pa.int32(),
    }
)
_LOWERCASE_TABLE = bytes(range(256)).lower()
# Seeking in a UTF-8 string is linear in the offset, so text is first split into chunks of this many code points.
_CHUNK_SIZE = 256


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column, replacing any existing column of that name. Does not shuffle.

    The column is an array of ``kind, start, end, is_checked`` spans, sorted by start and then by the order of
    ``rules``. Offsets are zero-based code points with exclusive ends. Each kind yields its leftmost
    non-overlapping matches; a match that is too short or fails validation is discarded entirely. Spans of
    different kinds may overlap. ``start`` is the offset of the secret itself, while ``match_start`` includes
    any leading context, such as ``token = "``.

    Null or empty text yields an empty array. Texts are scanned in full, in linear time.
    Duplicate rows get the same result, and empty input produces empty output.
    """
    return docs.withColumn(
        "secrets", map_slices(_SecretScanner(rules), text_column, _SPANS_TYPE)
    )


def redact(
    text: Column | str, secrets: Column | str = "secrets", mask: str = "[SECRET]"
) -> Column:
    """Replace each group of overlapping secrets in a scanned text with one ``mask``. Null becomes an empty string.

    Runtime is linear in the text length and the number of secrets, even for long lists of keys or hashes.
    """
    text = sanitize_utf8(text)
    ends = array_prepend(sort_array(transform(secrets, lambda span: span.end)), 0)
    starts = array_append(transform(secrets, lambda span: span.start), F.length(text))
    # If the n-th start is at or after the preceding sorted end, all earlier spans have ended.
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("length")),
    )
    gaps = F.filter(gaps, lambda gap: gap.length >= 0)

    def apply_mask(chunks: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            gap_chunks = F.slice(
                chunks,
                (gap.at / _CHUNK_SIZE).cast("int") + 1,
                (gap.length / _CHUNK_SIZE).cast("int") + 2,
            )
            return substring(
                array_join(gap_chunks, ""), gap.at % _CHUNK_SIZE + 1, gap.length
            )

        return array_join(transform(gaps, extract_gap_text), mask)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return when(size(secrets) == 0, text).otherwise(
        transform(array(chunks), apply_mask)[0]
    )


class _SecretScanner:
    """Compiled rules, with one Aho-Corasick automaton per byte translation table used by the prefilter."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        keywords_by_table = defaultdict(lambda: defaultdict(list))
        for rule_idx, rule in enumerate(rules):
            if not rule.keywords and not rule.alphabet:
                raise ValueError(f"The rule {rule.kind} needs keywords or an alphabet.")
            table = (
                _LOWERCASE_TABLE
                if rule.keywords
                else bytes(b" #"[chr(byte) in rule.alphabet] for byte in range(256))
            )
            for keyword in rule.keywords or ["#" * rule.min_length]:
                keywords_by_table[table][keyword.lower()].append(rule_idx)
        self.automata = {
            table: _build_automaton(keywords)
            for table, keywords in keywords_by_table.items()
        }

    def __call__(self, texts: list[str]) -> pa.Array:
        return pa.array([self._spans(text) for text in texts], pa.list_(_SPAN))

    def _spans(self, text: str) -> list[tuple[str, int, int, bool, int]]:
        # Encoding one byte per code point preserves offsets and makes byte translation cheap.
        ascii_bytes = text.encode("ascii", "replace")
        matches = sorted(self._secrets(ascii_bytes.decode(), self._hits(ascii_bytes)))
        return [
            (
                self.rules[rule_idx].kind,
                start,
                end,
                self.rules[rule_idx].check is not None,
                match_start,
            )
            for start, rule_idx, end, match_start in matches
        ]

    def _hits(self, ascii_bytes: bytes) -> list[tuple[int, list[int]]]:
        """Return the sorted start offsets of keywords and alphabet runs, each with its candidate rule indices."""
        hits = []
        for table, automaton in self.automata.items():
            translated = ascii_bytes.translate(table).decode("ascii")
            for last_idx, (length, rule_indices) in automaton.iter(translated):
                if (
                    table == _LOWERCASE_TABLE
                    or last_idx < length
                    or translated[last_idx - length] != "#"
                ):
                    hits.append((last_idx - length + 1, rule_indices))
        return sorted(hits)

    def _secrets(
        self, text: str, hits: list[tuple[int, list[int]]]
    ) -> Iterator[tuple[int, int, int, int]]:
        last_match_ends = [0] * len(self.rules)
        for offset, rule_indices in hits:
            for rule_idx in rule_indices:
                if offset >= last_match_ends[rule_idx] and (
                    match := self.patterns[rule_idx].match(text, offset)
                ):
                    rule, last_match_ends[rule_idx] = self.rules[rule_idx], match.end()
                    start, end = match.span(match.re.groupindex.get("secret", 0))
                    if end - start >= rule.min_length and (
                        rule.check is None or rule.check(text[start:end])
                    ):
                        yield start, rule_idx, end, offset


def _build_automaton(rules_by_keyword: dict[str, list[int]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()
    return automaton
