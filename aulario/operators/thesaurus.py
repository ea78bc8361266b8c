"""Thesaurus operations: synonym expansion of interests, headword and synonym edits, and coverage metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, posexplode

from aulario.functions.text import parse_interests, phrase_key, strip
from aulario.operators.graph import shortest_paths
from aulario.operators.index import Index
from aulario.operators.ordering import with_row_number
from aulario.operators.partitioning import SizedFrame
from aulario.operators.phrases import join_matching_courses, build_phrase_table


@dataclass(frozen=True)
class Thesaurus:
    """The ``terms`` (``term_id, term``) and ``synonyms`` (``synonym_id, term_id, synonym``) tables."""

    terms: DataFrame
    synonyms: DataFrame

    def headwords(self) -> DataFrame:
        """Return ``headword, term_id``, deduplicating terms case-insensitively and keeping the lowest id."""
        return self.terms.groupBy(lower("term").alias("headword")).agg(
            expr("min(term_id) AS term_id")
        )

    def expansions(self) -> DataFrame:
        """Return the distinct ``headword, synonym`` pairs, with synonyms trimmed and lowercased."""
        synonyms = self.synonyms.select(
            "term_id", lower(strip("synonym")).alias("synonym")
        )
        pairs = self.headwords().join(synonyms.filter("synonym != ''"), "term_id")
        return pairs.select("headword", "synonym").distinct()


def split_interests(requests: DataFrame) -> DataFrame:
    """Explode the comma-separated ``interests`` into one row per ``interest``, numbered by ``group_no``."""
    exploded = requests.select(
        "*", posexplode(parse_interests("interests")).alias("pos", "interest")
    )
    return exploded.withColumn("group_no", expr("pos + 1")).drop("pos", "interests")


def lookup_synonyms(
    interests: DataFrame, thesaurus: Thesaurus, salt_by: str = "query_id"
) -> DataFrame:
    """Return one row per ``synonym`` of each ``interest``. The lookup is neither transitive nor symmetric."""
    expansions = SizedFrame.of(
        thesaurus.expansions().withColumnRenamed("headword", "interest")
    )
    return expansions.attach_to(interests, "interest", salt_by=salt_by)


def expand_interests(
    interests: DataFrame, thesaurus: Thesaurus, salt_by: str = "query_id"
) -> DataFrame:
    """Expand each interest into one row per ``spelling`` to search for: the interest itself and its synonyms.

    ``phrase`` is the spelling normalized for index lookup. Spellings without a token are dropped.
    """
    synonyms = lookup_synonyms(interests, thesaurus, salt_by).filter(
        "synonym != interest"
    )
    spellings = interests.selectExpr("*", "interest AS spelling").unionByName(
        synonyms.withColumnRenamed("synonym", "spelling")
    )
    return spellings.withColumn("phrase", phrase_key("spelling")).filter(
        "phrase IS NOT NULL"
    )


def with_edit_rejection_reason(edits: DataFrame) -> DataFrame:
    """Return the ``add`` edits, deduplicated by ``edit_id``, with a rejection ``reason`` that is null if valid."""
    return (
        edits.filter("edit_kind = 'add'")
        .dropDuplicates(["edit_id"])
        .selectExpr(
            "*",
            """CASE WHEN term IS NULL THEN 'term is null'
                WHEN synonym IS NULL THEN 'synonym is null' END AS reason""",
        )
    )


def compute_additions(
    thesaurus: Thesaurus, edits: DataFrame, last_ids: Sequence[int]
) -> Thesaurus:
    """Return the new headwords and synonyms in accepted ``edits``, with ids continuing from the two ``last_ids``."""

    def find_new_keys(
        incoming: DataFrame, existing: DataFrame, keys: list[str]
    ) -> DataFrame:
        first_edits = incoming.groupBy(*keys).agg(F.min("edit_id").alias("edit_id"))
        return first_edits.join(existing, keys, "left_anti")

    last_term_id, last_synonym_id = last_ids
    terms = find_new_keys(edits, thesaurus.terms, ["term"])
    terms = with_row_number(terms, ["edit_id"], "term_id", last_term_id).select(
        "term_id", "term"
    )
    pairs = edits.join(thesaurus.terms.unionByName(terms), "term")
    synonyms = find_new_keys(pairs, thesaurus.synonyms, ["term_id", "synonym"])
    synonyms = with_row_number(synonyms, ["edit_id"], "synonym_id", last_synonym_id)
    return Thesaurus(terms, synonyms.select("synonym_id", "term_id", "synonym"))


def dropped_term_ids(thesaurus: Thesaurus, edits: DataFrame) -> DataFrame:
    """Return the ``term_id`` of every headword that exactly matches a ``drop`` edit."""
    return thesaurus.terms.join(
        edits.filter("edit_kind = 'drop'"), "term", "left_semi"
    ).select("term_id")


def synonym_closure(thesaurus: Thesaurus) -> DataFrame:
    """Compute the transitive closure of the synonym graph, with the fewest hops from each headword to each phrase."""
    return shortest_paths(thesaurus.expansions().toDF("source", "target")).toDF(
        "headword", "phrase", "hops"
    )


def synonym_gain(index: Index, thesaurus: Thesaurus) -> DataFrame:
    """Count the courses each headword matches with and without synonym expansion."""
    headword_phrases = thesaurus.terms.select(
        "term_id", lit(True).alias("direct"), phrase_key("term").alias("phrase")
    )
    synonym_phrases = thesaurus.synonyms.select(
        "term_id", lit(False), phrase_key("synonym")
    )
    counts = (
        join_matching_courses(
            index,
            build_phrase_table(headword_phrases.union(synonym_phrases).distinct()),
        )
        .groupBy("term_id", "course_id")
        .agg(expr("bool_or(direct) AS direct"))
        .groupBy("term_id")
        .agg(expr("count_if(direct) AS n_direct"), expr("count(*) AS n_expanded"))
    )
    gains = thesaurus.terms.join(counts, "term_id", "left").fillna(
        0, ["n_direct", "n_expanded"]
    )
    return gains.selectExpr("*", "n_expanded - n_direct AS n_gained")
