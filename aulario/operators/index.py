"""Positional full-text index represented as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    posexplode,
)

from aulario.functions.scoring import bm25_idf
from aulario.functions.sql import literal
from aulario.functions.text import token_count, tokens
from aulario.operators.partitioning import (
    SizedFrame,
    repartition_by_size,
    repartition_if_few_files,
)
from aulario.sources.schemas import INDEXED_FIELDS

NEXT_TERM_COLUMNS = ("next_term", "next_but_one")
# Score bounds are stored per block of 128 consecutive course ids.
BLOCK_EXPR = "shiftright(course_id, 7) AS block"

# Filters any DataFrame with a ``term`` column down to a set of terms.
TermFilter = Callable[[DataFrame], DataFrame]

_POSTING_COLUMNS = ["term", "course_id", "field", "positions", "dl"]


@dataclass(frozen=True)
class Index:
    """The inverted index and corpus statistics used by lookups and searches.

    ``postings`` has ``term, course_id, field, positions, dl, tf``. The document length ``dl`` is denormalized
    onto every row. A term's first posting in a course stores its frequency ``tf`` across all fields, and the
    others store 0, so a term can be scored without a join, a shuffle or reading its positions.

    ``lengths`` has ``course_id, dl``, and ``totals`` is a single row of ``n_docs, total_tokens``. ``dictionary``
    has ``term, n_courses`` rows that sum to each term's document frequency.

    ``peaks`` holds the ``block_peaks`` of the postings and is only set on a stored index. ``portioned`` is only
    set by ``scan_index`` and returns the postings partitioned by course, with a bounded number of courses per task.
    """

    postings: DataFrame
    lengths: DataFrame
    totals: DataFrame
    dictionary: DataFrame
    peaks: DataFrame | None = None
    portioned: Callable[[], DataFrame] | None = None

    @classmethod
    def over(
        cls, postings: DataFrame, courses: DataFrame, fields: Sequence[str]
    ) -> Index:
        """Create an index whose statistics are computed lazily from the course text."""
        texts = repartition_if_few_files(courses, "course_id").select(
            "course_id", concat_ws(" ", *fields).alias("text")
        )
        lengths = texts.select(
            "course_id", token_count(col("text")).cast("bigint").alias("dl")
        )
        terms = texts.select(explode(array_distinct(tokens("text"))).alias("term"))
        return cls(
            postings,
            lengths,
            length_totals(lengths),
            terms.selectExpr("term", "1L AS n_courses"),
        )

    @property
    def knows_following(self) -> bool:
        """Whether each posting is a single token with the ``NEXT_TERM_COLUMNS``, as in a ``scan_index``."""
        return NEXT_TERM_COLUMNS[0] in self.postings.columns

    @property
    def has_counts(self) -> bool:
        """Whether the postings are grouped by field and have ``tf``, unlike those of a ``scan_index``."""
        return "tf" in self.postings.columns

    @property
    def word_hits(self) -> DataFrame:
        """One row of ``term, course_id, dl, tf`` per term and course."""
        if self.has_counts:
            return self.postings.filter("tf > 0").select(
                "term", "course_id", "dl", "tf"
            )
        return self.postings.groupBy("term", "course_id", "dl").agg(
            expr("int(sum(size(positions))) AS tf")
        )

    @property
    def field_postings(self) -> DataFrame:
        """One row of ``term, course_id, field, positions`` per term, course and field."""
        if self.has_counts:
            return self.postings.select("term", "course_id", "field", "positions")
        positions = expr("sort_array(flatten(collect_list(positions))) AS positions")
        return self.postings.groupBy("term", "course_id", "field").agg(positions)

    def frequencies(self, term_filter: TermFilter) -> DataFrame:
        """Return ``term, n_courses`` for the filtered terms that occur in at least one course."""
        return (
            term_filter(self.dictionary)
            .groupBy("term")
            .agg(F.sum("n_courses").alias("n_courses"))
            .filter("n_courses > 0")
        )

    def without(self, course_ids: DataFrame) -> Index:
        """Return the index with the given courses removed, without reading any course text."""
        removed_lengths, removed_hits = (
            df.join(course_ids, "course_id", "left_semi")
            for df in (self.lengths, self.word_hits)
        )
        return Index(
            postings=self.postings.join(course_ids, "course_id", "left_anti"),
            lengths=self.lengths.join(course_ids, "course_id", "left_anti"),
            totals=sum_totals(
                self.totals.union(removed_lengths.selectExpr("-1L", "-dl"))
            ),
            dictionary=self.dictionary.union(removed_hits.selectExpr("term", "-1L")),
        )

    def plus(self, other: Index) -> Index:
        """Return the union of this index and ``other``. They must have no courses in common."""
        common_columns = [
            name for name in self.postings.columns if name in other.postings.columns
        ]
        return Index(
            postings=self.postings.select(*common_columns).union(
                other.postings.select(*common_columns)
            ),
            lengths=self.lengths.unionByName(other.lengths),
            totals=sum_totals(self.totals.unionByName(other.totals)),
            dictionary=self.dictionary.union(other.dictionary),
        )


def build_index(courses: DataFrame, fields: Sequence[str] = INDEXED_FIELDS) -> Index:
    """Index ``courses``, with one posting per term, course and field."""
    return Index.over(
        postings_of(repartition_if_few_files(courses, "course_id"), fields),
        courses,
        fields,
    )


def postings_of(
    courses: DataFrame, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Build the postings for ``build_index`` within the existing partitions of ``courses``.

    Each course's tokens are sorted and split into runs of the same term and field within its own row, which
    avoids a shuffle. Spark interprets lambdas, so one is used only to find the run boundaries, and the postings
    themselves are built by generated code.
    """

    def differs_from_previous(column: str, offset: str) -> str:
        return f"NOT get({column}, {offset}) <=> get({column}, {offset} - 1)"

    def tag_tokens(field_no: int, tokens_expr: str) -> str:
        positions = f"slice(sequence(0, size({tokens_expr})), 1, size({tokens_expr}))"
        return f"arrays_zip({tokens_expr}, array_repeat({field_no}, size({tokens_expr})), {positions})"

    field_names = sorted(fields)
    tagged_tokens = ", ".join(
        tag_tokens(i, f"coalesce({name}, array())")
        for i, name in enumerate(field_names)
    )
    run_starts = f"filter(sequence(0, size(terms)), at -> {differs_from_previous('terms', 'at')} OR {differs_from_previous('field_nos', 'at')})"
    # A term has at most one run per field, so it ends at one of the next len(fields) run starts.
    next_starts = [f"get(starts, run + {n})" for n in range(1, len(fields) + 1)]
    term_end = f"CASE {' '.join(f'WHEN {differs_from_previous("terms", offset)} THEN {offset}' for offset in next_starts)} END"
    runs = (
        _tokenize_fields(courses, fields)
        .selectExpr("course_id", f"sort_array(concat({tagged_tokens})) AS sorted")
        .selectExpr(
            "course_id",
            "sorted.`0` AS terms",
            "sorted.`1` AS field_nos",
            "sorted.`2` AS places",
        )
        .selectExpr("*", f"explode(array({run_starts})) AS starts")
        .selectExpr("*", "posexplode(starts) AS (run, start)")
    )
    postings = runs.filter("start < size(terms)").selectExpr(
        "get(terms, start) AS term",
        "course_id",
        f"get(array({', '.join(map(literal, field_names))}), get(field_nos, start)) AS field",
        "slice(places, start + 1, get(starts, run + 1) - start) AS positions",
        "bigint(size(terms)) AS dl",
        f"IF({differs_from_previous('terms', 'start')}, {term_end} - start, 0) AS tf",
    )
    return postings.select(*_POSTING_COLUMNS, "tf")


def scan_index(courses: DataFrame, fields: Sequence[str] = INDEXED_FIELDS) -> Index:
    """Build a single-use index directly from the course text, with one posting per token.

    The postings need no aggregation or shuffle, so a job costs little more than scanning the text.
    """
    next_terms = [
        expr(f"slice(tokens, {n}, size(tokens))").alias(name)
        for n, name in enumerate(NEXT_TERM_COLUMNS, 2)
    ]
    ngrams = posexplode(arrays_zip(col("tokens").alias("term"), *next_terms)).alias(
        "pos", "run"
    )

    def build_postings(partitioned: DataFrame) -> DataFrame:
        token_rows = (
            _unpivot_field_tokens(partitioned, fields)
            .select("*", ngrams)
            .selectExpr("*", "run.*", "array(pos) AS positions")
        )
        return token_rows.select(*_POSTING_COLUMNS, *NEXT_TERM_COLUMNS)

    index = Index.over(
        build_postings(repartition_if_few_files(courses, "course_id")), courses, fields
    )
    return replace(
        index,
        portioned=lambda: build_postings(repartition_by_size(courses, "course_id")),
    )


def length_totals(lengths: DataFrame, *by: str) -> DataFrame:
    """Aggregate course lengths into ``n_docs, total_tokens``, optionally grouped by ``by``."""
    return lengths.groupBy(*by).agg(
        expr("count(*) AS n_docs"), expr("coalesce(sum(dl), 0) AS total_tokens")
    )


def term_frequencies(postings: DataFrame, *by: str) -> DataFrame:
    """Return document frequencies as ``term, n_courses``, optionally grouped by ``by``."""
    return (
        postings.filter("tf > 0")
        .groupBy(*by, "term")
        .agg(count("*").alias("n_courses"))
    )


def block_peaks(postings: DataFrame, *by: str) -> DataFrame:
    """Return ``term, block, tf, dl`` with the minimum document length per term, block and term frequency.

    One of these rows gives the term's best score in the block, regardless of the catalog's average length.
    """
    hits = postings.filter("tf > 0").selectExpr("*", BLOCK_EXPR)
    return hits.groupBy(*by, "term", "block", "tf").agg(F.min("dl").alias("dl"))


def index_stats(index: Index) -> DataFrame:
    """Return each course's length along with the catalog totals and average length."""
    n_docs, total_tokens = index.totals.first()
    lengths = index.lengths.selectExpr(
        "course_id", "dl", f"{n_docs}L AS n_docs", f"{total_tokens}L AS total_tokens"
    )
    return lengths.selectExpr("*", "try_divide(total_tokens, n_docs) AS avgdl")


def term_statistics(index: Index) -> DataFrame:
    """Return each term's occurrence count and the number of courses and titles that contain it."""
    per_course = index.postings.groupBy("term", "course_id").agg(
        expr("sum(size(positions)) AS n_occurrences"),
        expr("bool_or(field = 'title') AS in_title"),
    )
    return per_course.groupBy("term").agg(
        expr("count(*) AS n_courses"),
        expr("sum(n_occurrences) AS n_occurrences"),
        expr("count_if(in_title) AS n_titles"),
    )


def vocabulary(index: Index) -> DataFrame:
    """Return ``term_statistics`` with each term's BM25 IDF."""
    return term_statistics(index).withColumn(
        "idf", bm25_idf("n_courses", index.totals.first()["n_docs"])
    )


def find_index_discrepancies(stored_index: Index, courses: DataFrame) -> DataFrame:
    """Return ``course_id, url, problem, n_missing, n_surplus`` for courses where the index and catalog differ.

    A course is ``unindexed``, ``orphaned`` (present only in the index) or ``stale``. The counts refer to individual
    term positions. Checksums are compared first, so only the postings of mismatched courses are shuffled.
    """
    rebuilt_index = build_index(courses)

    def compute_checksums(index: Index, is_stored: bool) -> DataFrame:
        postings = index.postings.selectExpr(
            "course_id", "xxhash64(term, field, positions) AS checksum"
        )
        return postings.union(index.lengths.selectExpr("course_id", "0L")).withColumn(
            "is_stored", lit(is_stored)
        )

    problem_expr = """CASE WHEN NOT any(is_stored) THEN 'unindexed'
                      WHEN every(is_stored) THEN 'orphaned'
                      WHEN bit_xor(checksum) != 0 THEN 'stale' END AS problem"""
    classified = (
        compute_checksums(stored_index, True)
        .union(compute_checksums(rebuilt_index, False))
        .groupBy("course_id")
        .agg(expr(problem_expr))
    )
    mismatches = SizedFrame.of(classified.filter("problem IS NOT NULL"))
    current_courses = mismatches.matching(courses, "course_id")
    stored_postings = mismatches.matching(
        stored_index.postings, "course_id"
    ).withColumnRenamed("positions", "held")
    joined_postings = build_index(current_courses).postings.join(
        stored_postings, ["course_id", "term", "field"], "full"
    )
    counts = joined_postings.groupBy("course_id").agg(
        expr(
            "sum(array_size(array_except(positions, coalesce(held, array())))) AS n_missing"
        ),
        expr(
            "sum(array_size(array_except(held, coalesce(positions, array())))) AS n_surplus"
        ),
    )
    report = current_courses.select("course_id", "url").join(
        mismatches.rows, "course_id", "right"
    )
    return report.join(counts, "course_id", "left").fillna(
        0, ["n_missing", "n_surplus"]
    )


def _tokenize_fields(courses: DataFrame, fields: Sequence[str]) -> DataFrame:
    return courses.select("course_id", *(tokens(name).alias(name) for name in fields))


def field_tokens(
    courses: DataFrame, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Return one row of ``course_id, dl, field, tokens`` per course and field."""
    return _unpivot_field_tokens(repartition_if_few_files(courses, "course_id"), fields)


def _unpivot_field_tokens(courses: DataFrame, fields: Sequence[str]) -> DataFrame:
    length_expr = " + ".join(f"coalesce(array_size({name}), 0L)" for name in fields)
    stack_args = ", ".join(f"'{name}', {name}" for name in fields)
    return _tokenize_fields(courses, fields).selectExpr(
        "course_id",
        f"{length_expr} AS dl",
        f"stack({len(fields)}, {stack_args}) AS (field, tokens)",
    )


def sum_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial ``n_docs, total_tokens`` rows into a single row."""
    return partial_totals.selectExpr(
        "coalesce(sum(n_docs), 0) AS n_docs",
        "coalesce(sum(total_tokens), 0) AS total_tokens",
    )
