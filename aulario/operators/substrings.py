"""Substring search without an index, equivalent to SQL's ``LIKE '%fragment%'``.

Matching is case-insensitive for ASCII letters only. ``%`` matches any sequence of characters and ``_``
matches exactly one; there is no escape character.

Fragments are split into groups of bounded size. Each group uses one Aho-Corasick automaton and one scan
of the texts, whose cost doesn't depend on the number of fragments in the group. No text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from aulario.operators.partitioning import SizedFrame, repartition_if_few_files
from aulario.sources.schemas import INDEXED_FIELDS
from aulario.sources.scratch import checkpoint

# An automaton uses up to about 50 times as much memory as its fragments.
GROUP_BYTES = 4 << 20
_MATCHES_PER_BATCH = 1 << 16
_WILDCARD = re.compile("[%_]")


def lookup_substring(
    courses: DataFrame, lookups: DataFrame, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Return ``lookup_id, course_id`` for the courses that contain ``needle`` in any of ``fields``."""
    queries = SizedFrame.of(lookups.selectExpr("lookup_id", "needle AS fragment"))
    return queries.attach_to(
        find_substring_matches(courses, queries.rows, fields), "fragment"
    ).select("lookup_id", "course_id")


def find_substring_matches(
    courses: DataFrame, fragments: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the distinct ``fragment, course_id`` pairs where any of the course's ``fields`` contains the fragment."""
    return _match_fragments(
        _prepare_texts(courses, fields), fragments, only_first=False
    )


def find_first_substring_matches(
    courses: DataFrame, fragments: DataFrame, field: str
) -> DataFrame:
    """Return a subset of ``find_substring_matches`` that includes each fragment's lowest ``course_id``.

    A short fragment may match much of the catalog, so each partition is scanned in ascending id order
    and emits only the first match per fragment.
    """
    return _match_fragments(
        _prepare_texts(courses, [field]).sortWithinPartitions("course_id"),
        fragments,
        only_first=True,
    )


def _prepare_texts(courses: DataFrame, fields: Sequence[str]) -> DataFrame:
    return repartition_if_few_files(courses, "course_id").select(
        "course_id", *(make_valid_utf8(name).alias(name) for name in fields)
    )


def _match_fragments(
    texts: DataFrame, fragments: DataFrame, only_first: bool
) -> DataFrame:
    distinct_fragments = SizedFrame.of(fragments.select("fragment").dropna().distinct())
    n_groups = math.ceil(distinct_fragments.facts["n_bytes"] / GROUP_BYTES)
    sc = texts.sparkSession.sparkContext
    if n_groups <= 1:
        return _match_fragment_group(
            texts, sc.broadcast(distinct_fragments.rows.toArrow()), only_first
        )
    group_matches = []
    for group_id in range(n_groups):
        # Materialize each scan before starting the next, so only one group is in memory at a time.
        group = sc.broadcast(
            distinct_fragments.rows.filter(
                f"pmod(xxhash64(fragment), {n_groups}) = {group_id}"
            ).toArrow()
        )
        group_matches.append(
            checkpoint(_match_fragment_group(texts, group, only_first))
        )
        group.destroy()
    return reduce(DataFrame.union, group_matches)


def _match_fragment_group(
    texts: DataFrame, group: Broadcast, only_first: bool
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = group.value["fragment"].combine_chunks()
        matcher, fragment_indices, course_ids = (
            _FragmentMatcher(fragments, only_first),
            [],
            [],
        )

        def build_output_batch() -> pa.RecordBatch:
            matched_fragments = fragments.take(pa.array(fragment_indices, pa.int32()))
            return pa.record_batch(
                {
                    "fragment": matched_fragments,
                    "course_id": pa.array(course_ids, pa.int64()),
                }
            )

        for batch in batches:
            fields = [
                pc.ascii_lower(column).to_pylist() for column in batch.columns[1:]
            ]
            for course_id, *course_texts in zip(
                batch["course_id"].to_pylist(), *fields
            ):
                matched_indices = {
                    i
                    for text in course_texts
                    if text is not None
                    for i in matcher.found_in(text)
                }
                fragment_indices += matched_indices
                course_ids += [course_id] * len(matched_indices)
                if len(course_ids) >= _MATCHES_PER_BATCH:
                    yield build_output_batch()
                    fragment_indices, course_ids = [], []
        yield build_output_batch()

    return texts.mapInArrow(match_partition, "fragment string, course_id bigint")


class _FragmentMatcher:
    """Match a group of fragments by searching for one literal substring of each, its *anchor*.

    The anchor is the literal expected to be most selective: a long one that few other fragments share.
    """

    def __init__(self, fragments: pa.Array, only_first: bool):
        self.only_first = only_first
        self.regex_of = cache(_compile_wildcard_regex)
        self.waiting: dict[str, dict[int, str]] = defaultdict(dict)
        encoded = fragments.cast(pa.large_binary()).to_pylist()
        normalized = [
            fragment.lower().decode(errors="replace").strip("%") for fragment in encoded
        ]
        literal_counts = Counter(
            literal for fragment in normalized for literal in _WILDCARD.split(fragment)
        )

        def estimate_match_rate(literal: str) -> float:
            return (
                max(
                    (literal_counts[literal] - 1) / len(normalized),
                    0.25 ** len(literal),
                )
                if literal
                else math.inf
            )

        for i, fragment in enumerate(normalized):
            self.waiting[min(_WILDCARD.split(fragment), key=estimate_match_rate)][i] = (
                fragment
            )
        self.automaton = ahocorasick.Automaton()
        for anchor in filter(None, self.waiting):
            self.automaton.add_word(anchor, anchor)
        self.automaton.make_automaton()

    def found_in(self, text: str) -> Iterable[int]:
        """Return the indices of the fragments in lowercase ``text``. Only those with wildcards need a regex check."""
        anchors = (
            {anchor for _, anchor in self.automaton.iter(text)}
            if len(self.automaton)
            else ()
        )
        matches = [
            (anchor, i)
            for anchor in ("", *anchors)
            for i, fragment in self.waiting[anchor].items()
            if fragment == anchor or self.regex_of(fragment).match(text)
        ]
        if self.only_first:
            for anchor, i in matches:
                del self.waiting[anchor][i]
        return (i for _, i in matches)


def _compile_wildcard_regex(fragment: str) -> re.Pattern:
    """Compile each ``%``-delimited segment to an atomic group; its earliest match suffices, so nothing backtracks."""
    segments = (
        ".".join(map(re.escape, segment.split("_"))) for segment in fragment.split("%")
    )
    return re.compile("".join(f"(?>.*?{segment})" for segment in segments), re.DOTALL)
