"""Conjunctive (AND) lookups, evaluated by intersecting postings starting from the rarest term.

The dictionary provides each term's document frequency. A lookup with an unknown term is dropped early.
For the rest, the courses containing the rarest term become candidates, and the other terms are checked
only against those, so a common term like ``de`` is never joined with every lookup that uses it. Positions
are read last, for the remaining candidates, and are intersected as arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from aulario.operators.dictionary import build_term_filter
from aulario.operators.index import Index
from aulario.operators.partitioning import SizedFrame
from aulario.operators.sieve import prefiltered_join

_DISTINCT_WORDS_EXPR = (
    "array_distinct(flatten(transform(keys, key -> split(key, ' '))))"
)
_MULTIWORD_KEYS_EXPR = "filter(keys, key -> contains(key, ' '))"
# To find phrase starts, subtract each word's offset in the phrase from its positions and intersect the results.
_PHRASE_STARTS_EXPR = """transform(keys, key -> aggregate(
    transform(split(key, ' '), (word, shift) -> transform(nvl(try_element_at(held, word), array()), at -> at - shift)),
    NULL::array<int>,
    (agreed, own) -> IF(agreed IS NULL, own, array_intersect(agreed, own))))"""


class Conjunctions:
    """Evaluates lookups with a ``lookup_id`` and distinct phrase ``keys``, ordering their terms rarest first."""

    def __init__(self, index: Index, lookups: DataFrame):
        self.index = index
        self.lookups = SizedFrame.of(
            lookups.filter("size(keys) > 0"),
            n_words=f"coalesce(sum(size({_DISTINCT_WORDS_EXPR})), 0)",
            n_phrasal=f"count_if(size({_MULTIWORD_KEYS_EXPR}) > 0)",
        )
        term_arrays = self.lookups.rows.selectExpr(
            "lookup_id", f"{_DISTINCT_WORDS_EXPR} AS words"
        )
        terms = self.lookups.narrowed(
            term_arrays.selectExpr(
                "lookup_id", "size(words) AS n", "explode(words) AS term"
            )
        )
        self.asked_terms = build_term_filter(terms, self.lookups.facts["n_words"])
        indexed_terms = terms.attach_to(
            index.frequencies(self.asked_terms), "term", salt_by="term"
        ).groupBy("lookup_id", "n")
        sorted_terms = indexed_terms.agg(
            expr("sort_array(collect_list(struct(n_courses, term))).term AS words")
        )
        fully_indexed = sorted_terms.filter("size(words) = n")
        self.rarest = SizedFrame.of(
            fully_indexed.selectExpr(
                "lookup_id", "words[0] AS term", "slice(words, 2, n) AS others"
            ),
            n_others="coalesce(sum(size(others)), 0)",
        )

    def courses(self) -> DataFrame:
        """Return ``lookup_id, course_id`` for the courses that contain every phrase, each in any field."""
        matches = self._holding_every_word(
            self.index.word_hits.select("term", "course_id")
        )
        if not self.lookups.facts["n_phrasal"]:
            return matches
        multiword_keys = self.lookups.narrowed(
            self.lookups.rows.selectExpr("lookup_id", f"{_MULTIWORD_KEYS_EXPR} AS keys")
        )
        matches = multiword_keys.attach_to(matches, "lookup_id").selectExpr(
            "lookup_id", "course_id", "size(keys) > 0 AS is_open"
        )
        matches = SizedFrame.of(matches, n_open="count_if(is_open)")
        confirmed = matches.rows.filter("NOT is_open").drop("is_open")
        if not matches.facts["n_open"]:
            return confirmed
        fields = self._with_starts(
            multiword_keys, matches.rows.filter("is_open").drop("is_open")
        )
        slots = fields.selectExpr(
            "lookup_id",
            "course_id",
            "size(keys) AS n",
            "posexplode(starts) AS (slot, own)",
        )
        matched_slots = (
            slots.filter("size(own) > 0")
            .groupBy(*confirmed.columns, "n")
            .agg(collect_set("slot").alias("slots"))
        )
        return confirmed.union(
            matched_slots.filter("size(slots) = n").select(*confirmed.columns)
        )

    def fields(self) -> DataFrame:
        """Return a row per lookup and ``course_id, field`` containing all its terms, with each key's ``starts``."""
        candidates = self._holding_every_word(
            self.index.field_postings.select("term", "course_id", "field")
        )
        return self._with_starts(self.lookups, candidates)

    def _holding_every_word(self, postings: DataFrame) -> DataFrame:
        """Match each lookup to the locations (courses or fields) that contain all of its terms.

        ``postings`` must have one row per term and location, with the columns after ``term`` as the location key.
        """
        rarest = self.rarest
        output_columns = ["lookup_id", *postings.columns[1:]]
        candidates = rarest.attach_to(
            build_term_filter(rarest, rarest.n_rows)(postings), "term"
        )
        if not rarest.facts["n_others"]:
            return candidates.select(*output_columns)
        other_terms = rarest.narrowed(rarest.rows.selectExpr("explode(others) AS term"))
        probes = SizedFrame.of(
            candidates.selectExpr(
                *output_columns, "size(others) AS n", "explode_outer(others) AS term"
            )
        )
        postings = probes.pruned(
            build_term_filter(other_terms, rarest.facts["n_others"])(postings),
            "course_id",
        )
        matches = (
            prefiltered_join(postings, probes, *postings.columns)
            .groupBy(*output_columns, "n")
            .count()
            .filter("count = n")
        )
        return (
            probes.rows.filter("n = 0")
            .select(*output_columns)
            .union(matches.select(*output_columns))
        )

    def _with_starts(self, lookups: SizedFrame, candidates: DataFrame) -> DataFrame:
        probes = lookups.attach_to(candidates, "lookup_id").selectExpr(
            *candidates.columns, f"explode({_DISTINCT_WORDS_EXPR}) AS term"
        )
        probes = SizedFrame.of(probes)
        postings = probes.pruned(
            self.asked_terms(self.index.field_postings), "course_id"
        )
        by_field = prefiltered_join(
            postings, probes, "term", *candidates.columns[1:]
        ).groupBy("lookup_id", "course_id", "field")
        term_positions = by_field.agg(
            expr("map_from_entries(collect_list(struct(term, positions))) AS held")
        )
        return (
            lookups.attach_to(term_positions, "lookup_id")
            .withColumn("starts", expr(_PHRASE_STARTS_EXPR))
            .drop("held")
        )
