"""The stored catalog: courses, their full-text index and the thesaurus, kept mutually consistent.

``Catalog`` reads one snapshot. The write functions take an open transaction, so batch and
streaming jobs apply changes through the same code and commit them atomically.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, octet_length, struct

from aulario.functions.terms import SPANISH_STOP_WORDS
from aulario.operators import changes, lookups, ranking, records, similarity, thesaurus
from aulario.operators.changes import CatalogDelta
from aulario.operators.constraints import validate_constraints
from aulario.operators.expressions import lookup_expression, parse_conditions
from aulario.operators.index import (
    Index,
    block_peaks,
    build_index,
    length_totals,
    postings_of,
    scan_index,
    sum_totals,
    term_frequencies,
)
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.search import DEFAULT_TOP_K, SearchBatch
from aulario.operators.similarity import StopWords
from aulario.operators.single_search import search_single_request
from aulario.operators.snippets import search_snippets
from aulario.operators.substrings import lookup_substring
from aulario.operators.thesaurus import Thesaurus
from aulario.session import run_concurrently
from aulario.sources.ranges import Table
from aulario.sources.schemas import INDEXED_FIELDS, SCHEMAS
from aulario.sources.scratch import checkpoint_and_aggregate
from aulario.sources.store import Snapshot, Store, Transaction, compute_initial_starts
from aulario.sources.tables import single_row_df

logger = logging.getLogger(__name__)

# Courses and their index are range-partitioned by id. Statistics are stored per range and rewritten with it.
COURSES = Table("courses", SCHEMAS["courses"], ("course_id",), sort_by=("url",))
DICTIONARY = Table("dictionary", "term string, n_courses bigint", sort_by=("term",))
PEAKS = Table(
    "peaks", "term string, block bigint, tf int, dl bigint", sort_by=("term", "block")
)
POSTINGS = Table(
    "postings",
    "term string, course_id bigint, field string, positions array<int>, dl bigint, tf int",
    ("course_id",),
    sort_by=("term", "course_id"),
    summaries=((DICTIONARY, term_frequencies), (PEAKS, block_peaks)),
)
TOTALS = Table("totals", "n_docs bigint, total_tokens bigint")
LENGTHS = Table(
    "lengths",
    "course_id bigint, dl bigint",
    ("course_id",),
    ("course_id",),
    summaries=((TOTALS, length_totals),),
)
TERMS = Table("terms", SCHEMAS["terms"], ("term_id",))
SYNONYMS = Table("synonyms", SCHEMAS["synonyms"], ("term_id",))
# Quarantined rows, stored as JSON and keyed by source name and their key in that source.
REJECTED = Table(
    "refused",
    "source string, row_key string, reason string, row string",
    ("row_key", "source"),
)
# The latest changes and capture applied per URL, used to detect late and duplicate deliveries.
APPLIED_CHANGES = Table(
    "applied_changes",
    "url string, upsert_id bigint, delete_id bigint",
    ("url",),
    ("url",),
)
APPLIED_CAPTURES = Table(
    "applied_captures",
    "url string, fetched_at timestamp, capture_id bigint",
    ("url",),
    ("url",),
)


@dataclass(frozen=True)
class Catalog:
    """A consistent snapshot of the courses, index and thesaurus that serves single queries.

    For batches of queries, pass its fields to the functions in ``aulario.operators``.
    """

    courses: DataFrame
    index: Index
    thesaurus: Thesaurus

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Catalog:
        """Open the latest version of the catalog stored at ``location``."""
        return cls.of(Store(spark, location).snapshot())

    @classmethod
    def of(cls, snapshot: Snapshot) -> Catalog:
        if not exists(snapshot):
            raise FileNotFoundError(
                f"No catalog has been created at {snapshot.root.uri}."
            )
        return cls(
            snapshot.read(COURSES), _read_index(snapshot), _read_thesaurus(snapshot)
        )

    @classmethod
    def unstored(
        cls, courses: DataFrame, terms: DataFrame, synonyms: DataFrame
    ) -> Catalog:
        """Build a catalog over plain DataFrames that scans their text instead of using a stored index."""
        return cls(courses, scan_index(courses), Thesaurus(terms, synonyms))

    def lookup(self, words: str) -> DataFrame:
        """Return ``url, title`` of the courses that contain all of the words."""
        return self._titled(lookups.lookup_word(self.index, self._lookup(words)))

    def lookup_ranked(self, words: str, top: int = 50) -> DataFrame:
        """Return the ``top`` most relevant courses that contain all of the words."""
        matches = ranking.lookup_ranked(self.index, self._lookup(words), top)
        return lookups.with_course_columns(matches, self.courses).select(
            "rank", "course_id", "url", "title", "score"
        )

    def lookup_substring(self, substring: str) -> DataFrame:
        """Return ``url, title`` of the courses that contain ``substring``. Does not use the index."""
        return self._titled(lookup_substring(self.courses, self._lookup(substring)))

    def match(self, condition: str) -> DataFrame:
        """Return ``url, title`` of the matches for a condition like ``(python OR datos) NOT {title tutoria}:mark*``."""
        conditions = parse_conditions(self._lookup(condition), extended=True)
        if error := conditions.first()["problem"]:
            raise ValueError(f"Malformed condition: {error}.")
        return self._titled(lookup_expression(self.index, conditions))

    def search(self, interests: str, top: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the ``top`` courses for comma-separated interests and their synonyms, or all if ``top`` < 0."""
        return search_single_request(
            self.index, self.courses, self.thesaurus, self._request(interests), top
        )

    def search_snippets(self, interests: str, top: int = DEFAULT_TOP_K) -> DataFrame:
        """Like ``search``, but include each result's best snippet with the matches highlighted."""
        results = search_snippets(
            self.index, self.courses, self.one_search(interests, top)
        )
        return results.select("rank", "course_id", "url", "title", "score", "snippet")

    def one_search(self, interests: str, top: int = DEFAULT_TOP_K) -> SearchBatch:
        """Wrap a single request in a ``SearchBatch`` for the search operators."""
        return SearchBatch.of(self._request(interests), self.thesaurus, top)

    def compare_ids(
        self, a: int, b: int, stop_words: StopWords = SPANISH_STOP_WORDS
    ) -> DataFrame:
        """Return one row with the ``similarity`` of two courses identified by id."""
        pair = self._row("compare_requests", id_a=a, id_b=b).select("id_a", "id_b")
        return similarity.similarity_by_id(self.courses, pair, stop_words)

    def compare_urls(
        self, a: str, b: str, stop_words: StopWords = SPANISH_STOP_WORDS
    ) -> DataFrame:
        """Return one row with the ids and ``similarity`` of two courses identified by URL."""
        pair = self._row("compare_requests", value_a=a, value_b=b)
        return similarity.similarity_by_url(self.courses, pair, stop_words).drop(
            "pair_id"
        )

    def compare_titles(
        self, a: str, b: str, stop_words: StopWords = SPANISH_STOP_WORDS
    ) -> DataFrame:
        """Return one row with the ids and ``similarity`` of two courses identified by title substring."""
        pair = self._row("compare_requests", value_a=a, value_b=b)
        return similarity.similarity_by_title(self.courses, pair, stop_words).drop(
            "pair_id"
        )

    def compare_texts(
        self, a: str, b: str, stop_words: StopWords = SPANISH_STOP_WORDS
    ) -> DataFrame:
        """Return one row with the ``similarity`` of two free-text strings."""
        pair = self._row("compare_requests", value_a=a, value_b=b)
        return similarity.similarity_by_text(pair, stop_words).drop("pair_id")

    def _row(self, table_name: str, **values) -> DataFrame:
        return single_row_df(self.courses.sparkSession, SCHEMAS[table_name], **values)

    def _request(self, interests: str) -> DataFrame:
        return self._row("search_requests", query_id=1, interests=interests)

    def _lookup(self, query: str) -> DataFrame:
        return self._row("word_lookups", lookup_id=1, needle=query)

    def _titled(self, matches: DataFrame) -> DataFrame:
        return lookups.with_course_columns(matches, self.courses).select("url", "title")


def exists(snapshot: Snapshot) -> bool:
    """Return whether a catalog has been created in the store."""
    return "last_course_id" in snapshot.marks


def revision(snapshot: Snapshot) -> int:
    """Return a fingerprint that changes on every write to the courses or their index."""
    files = [snapshot.ranges.get(table.name) for table in (COURSES, LENGTHS)]
    return int.from_bytes(hashlib.sha256(repr(files).encode()).digest()[:7])


def create(
    store: Store,
    courses: DataFrame | None = None,
    terms: DataFrame | None = None,
    synonyms: DataFrame | None = None,
    keep_orphans: bool = False,
) -> None:
    """Create the catalog's tables and load the given rows, unless the catalog already exists.

    Ids are preserved. Rows that violate a unique, not-null or foreign key constraint are quarantined
    in ``REJECTED``. With ``keep_orphans``, synonyms whose headword is missing are loaded too.
    """
    if exists(store.snapshot()):
        return
    with store.transaction() as txn:
        txn.declare(COURSES, POSTINGS, LENGTHS, TERMS, SYNONYMS, REJECTED)
        txn.marks.update(last_course_id=0, last_term_id=0, last_synonym_id=0)
        load_tasks = []
        if courses is not None:
            load_tasks.append(lambda: _load_courses(txn, courses))
        if terms is not None or synonyms is not None:
            initial_thesaurus = Thesaurus(
                terms or txn.read(TERMS), synonyms or txn.read(SYNONYMS)
            )
            load_tasks.append(
                lambda: _load_thesaurus(txn, initial_thesaurus, keep_orphans)
            )
        run_concurrently(store.root.spark, *load_tasks)


def apply_changes(
    txn: Transaction, change_log: DataFrame, only_kind: str | None = None
) -> None:
    """Apply upserts and deletes idempotently, as if in ``change_id`` order, skipping superseded changes.

    With ``only_kind``, the other kind is ignored, both in the log and among previously applied changes.
    """
    change_log = (
        change_log.filter(col("change_kind") == only_kind) if only_kind else change_log
    )
    filter_unapplied = partial(changes.not_yet_applied, only_kind=only_kind)
    run_concurrently(
        change_log.sparkSession,
        lambda: quarantine_rejected_rows(
            txn,
            "course_changes",
            changes.with_rejection_reason(change_log),
            "change_id",
        ),
        lambda: _merge_unapplied_changes(
            txn,
            changes.compute_net_changes(change_log),
            APPLIED_CHANGES,
            filter_unapplied,
        ),
    )


def upsert_captures(txn: Transaction, latest_records: DataFrame) -> None:
    """Upsert one saved course record per URL, unless a newer capture of that URL was already applied."""

    def drop_stale_captures(net_changes: DataFrame, applied: DataFrame) -> DataFrame:
        capture_order = struct(*records.CAPTURE_ORDER)
        joined = net_changes.join(
            applied.select("url", capture_order.alias("applied")), "url", "left"
        )
        return joined.filter(
            col("applied").isNull() | (capture_order >= col("applied"))
        )

    _merge_unapplied_changes(
        txn, changes.as_upserts(latest_records), APPLIED_CAPTURES, drop_stale_captures
    )


def load_crawl(
    txn: Transaction, links: DataFrame, captured_records: DataFrame
) -> dict[str, int]:
    """Save the latest valid record for each linked URL and quarantine the remaining links.

    Returns the ``links``, ``saved``, ``skipped`` and ``errors`` counts, which are also stored in ``txn.marks``.
    """
    outcomes, totals = checkpoint_and_aggregate(
        records.resolve_link_outcomes(links, captured_records),
        links="count(*)",
        saved="count_if(status = 'saved')",
        skipped="count_if(status = 'skipped')",
        errors="count_if(status = 'error')",
    )
    run_concurrently(
        links.sparkSession,
        lambda: quarantine_rejected_rows(
            txn,
            "links",
            outcomes.select("url", "capture_id", "status", "reason"),
            "url",
        ),
        lambda: upsert_captures(txn, outcomes.filter("status = 'saved'")),
    )
    txn.marks.update({f"last_crawl_{name}": total for name, total in totals.items()})
    logger.info("Crawl loaded into %s: %s", txn.root.uri, totals)
    return totals


def merge(
    txn: Transaction,
    batch: changes.ChangeBatch,
    order: Sequence[str] = ("url",),
    compare: bool = False,
) -> CatalogDelta:
    """Merge a batch of net changes, assigning ids to new courses sorted by ``order``.

    Set ``compare`` to skip reindexing unchanged text when many records may match the stored ones, as in a crawl.
    """
    stored_courses = txn.read(COURSES)
    delta = changes.resolve_changes(
        stored_courses, batch, txn.marks["last_course_id"], order
    )
    apply_delta(
        txn,
        delta,
        delta.reworded(batch.urls.pruned(stored_courses, "url")) if compare else None,
    )
    return delta


def apply_delta(
    txn: Transaction, delta: CatalogDelta, text_delta: CatalogDelta | None = None
) -> None:
    """Apply a delta to the courses and their index. Only the added rows are indexed.

    Pass ``text_delta``, the part of the delta that changes course text, to avoid reindexing the rest.
    """
    index_delta = text_delta or delta
    run_concurrently(
        txn.root.spark,
        lambda: _write_courses(txn, delta),
        lambda: _update_index(txn, index_delta.rows, index_delta.ended),
    )
    txn.marks["last_course_id"] = delta.last_id


def reindex_courses(txn: Transaction, course_ids: DataFrame) -> None:
    """Reindex the given courses without modifying them. Ids not in the catalog are removed from the index."""
    ids = SizedFrame.of(course_ids.select("course_id"), highest="max(course_id)")
    if ids.n_rows:
        _update_index(txn, ids.matching(txn.read(COURSES), "course_id"), ids)
        txn.marks["last_course_id"] = max(
            txn.marks["last_course_id"], ids.facts["highest"]
        )


def seed_thesaurus(txn: Transaction, edits: DataFrame) -> Thesaurus:
    """Apply the ``add`` edits and return the newly inserted headwords and synonyms."""
    edits = thesaurus.with_edit_rejection_reason(edits)
    last_ids = txn.marks["last_term_id"], txn.marks["last_synonym_id"]
    additions = thesaurus.compute_additions(
        _read_thesaurus(txn), edits.filter("reason IS NULL"), last_ids
    )
    run_concurrently(
        edits.sparkSession,
        lambda: quarantine_rejected_rows(txn, "thesaurus_edits", edits, "edit_id"),
        lambda: _write_thesaurus(txn, additions, additions),
    )
    return additions


def delete_terms(txn: Transaction, edits: DataFrame) -> None:
    """Apply the ``drop`` edits, deleting each headword and cascading to its synonyms."""
    txn.delete(thesaurus.dropped_term_ids(_read_thesaurus(txn), edits), TERMS, SYNONYMS)


def quarantine_rejected_rows(
    txn: Transaction, source: str, df: DataFrame, key_expr: str
) -> None:
    """Upsert the rows with a non-null ``reason`` into ``REJECTED``, deduplicating redelivered rows."""
    payload_columns = ", ".join(name for name in df.columns if name != "reason")
    rejected = df.filter("reason IS NOT NULL").selectExpr(
        f"'{source}' AS source",
        f"{key_expr} AS row_key",
        "reason",
        f"to_json(struct({payload_columns})) AS row",
    )
    txn.upsert(REJECTED, rejected.distinct())


def _read_index(snapshot: Snapshot) -> Index:
    totals = sum_totals(snapshot.read(TOTALS).coalesce(1))
    return Index(
        snapshot.read(POSTINGS),
        snapshot.read(LENGTHS),
        totals,
        *map(snapshot.read, (DICTIONARY, PEAKS)),
    )


def _read_thesaurus(snapshot: Snapshot) -> Thesaurus:
    return Thesaurus(snapshot.read(TERMS), snapshot.read(SYNONYMS))


def _load_courses(txn: Transaction, courses: DataFrame) -> None:
    validated = validate_constraints(
        courses, "course_id", unique=["url"], required=["title"]
    )
    if not validated.all_pass:
        quarantine_rejected_rows(txn, COURSES.name, validated.rows, "course_id")
    apply_delta(txn, CatalogDelta(None, validated.accepted, validated.highest_id))


def _write_courses(txn: Transaction, delta: CatalogDelta) -> None:
    """Merge the delta into ``COURSES``, or write a large initial load directly to its range partitions."""
    n_bytes = expr(
        f"octet_length(concat_ws(' ', {', '.join(COURSES.columns)})) div 4"
    )  # Text takes far less space to sort than its postings
    if (
        not txn.is_written(COURSES)
        and len(range_starts := compute_initial_starts(COURSES, delta.rows, n_bytes))
        > 1
    ):
        txn.fill(COURSES, delta.rows, range_starts, COURSES.typed)
    else:
        txn.merge(COURSES, delta.rows, delta.ended)


def _update_index(
    txn: Transaction, courses: DataFrame, removed_ids: SizedFrame | None
) -> None:
    """Delete ``removed_ids`` from the index and add ``courses``. Updates are first repartitioned across all cores."""
    new_entries = build_index(deal(courses, "course_id") if removed_ids else courses)

    def write_postings() -> None:
        n_bytes = octet_length(concat_ws(" ", *INDEXED_FIELDS))
        if (
            not txn.is_written(POSTINGS)
            and len(range_starts := compute_initial_starts(POSTINGS, courses, n_bytes))
            > 1
        ):
            txn.fill(POSTINGS, courses, range_starts, postings_of)
        else:
            txn.merge(POSTINGS, new_entries.postings, removed_ids)

    run_concurrently(
        courses.sparkSession,
        write_postings,
        lambda: txn.merge(LENGTHS, new_entries.lengths, removed_ids),
    )


def _load_thesaurus(txn: Transaction, source: Thesaurus, keep_orphans: bool) -> None:
    spark = source.terms.sparkSession
    terms, synonyms = run_concurrently(
        spark,
        lambda: validate_constraints(source.terms, "term_id", unique=["term"]),
        lambda: validate_constraints(
            source.synonyms, "synonym_id", required=["term_id", "synonym"]
        ).rows,
    )
    if not terms.all_pass:
        quarantine_rejected_rows(txn, TERMS.name, terms.rows, "term_id")
    if not keep_orphans:
        synonyms = (
            synonyms.join(
                terms.accepted.selectExpr("term_id", "true AS has_headword"),
                "term_id",
                "left",
            )
            .withColumn(
                "reason",
                expr("coalesce(reason, IF(has_headword, NULL, 'term_id is unknown'))"),
            )
            .drop("has_headword")
        )
    run_concurrently(
        spark,
        lambda: _write_thesaurus(
            txn, Thesaurus(terms.accepted, synonyms.filter("reason IS NULL")), source
        ),
        lambda: quarantine_rejected_rows(txn, SYNONYMS.name, synonyms, "synonym_id"),
    )


def _write_thesaurus(txn: Transaction, additions: Thesaurus, seen: Thesaurus) -> None:
    """Append ``additions`` and update the high-water marks so no id in ``seen``, stored or rejected, is reused."""
    ids = seen.synonyms.unionByName(seen.terms, allowMissingColumns=True)
    max_id_exprs = [
        f"coalesce(max({name}), {txn.marks.get(f'last_{name}', 0)}) AS last_{name}"
        for name in ("term_id", "synonym_id")
    ]
    run_concurrently(
        ids.sparkSession,
        lambda: txn.append(TERMS, additions.terms),
        lambda: txn.append(SYNONYMS, additions.synonyms),
        lambda: txn.marks.update(ids.selectExpr(*max_id_exprs).first().asDict()),
    )


def _merge_unapplied_changes(
    txn: Transaction,
    net_changes: DataFrame,
    applied_table: Table,
    filter_unapplied: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge the net changes that pass ``filter_unapplied``, given the state of their URLs in ``applied_table``."""
    batch = changes.ChangeBatch.of(net_changes)
    if txn.is_written(applied_table):
        batch = changes.ChangeBatch.of(
            filter_unapplied(batch.rows, batch.matching(txn.read(applied_table)))
        )
    run_concurrently(
        net_changes.sparkSession,
        lambda: merge(txn, batch),
        lambda: txn.upsert(applied_table, batch.rows),
    )
