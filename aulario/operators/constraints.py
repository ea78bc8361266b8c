"""Primary key, unique, not-null and foreign key constraints, which Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from aulario.operators.partitioning import SizedFrame
from aulario.operators.thesaurus import Thesaurus
from aulario.session import run_concurrently


@dataclass(frozen=True)
class ValidatedRows:
    """Rows with a rejection ``reason`` column, which is null for valid rows."""

    rows: DataFrame
    all_pass: bool
    highest_id: int

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop("reason")


def validate_constraints(
    df: DataFrame,
    primary_key: str,
    unique: Sequence[str] = (),
    required: Sequence[str] = (),
) -> ValidatedRows:
    """Validate a table's primary key, unique and not-null constraints.

    Among rows with a duplicate ``unique`` value, the one with the lowest primary key passes. All rows
    with a duplicate primary key are rejected, as there is no tiebreaker. Only key columns are shuffled,
    unless there are too many duplicates to broadcast.
    """
    key_columns = [primary_key, *unique]
    stack_args = ", ".join(f"'{column}', string({column})" for column in key_columns)
    key_values = df.selectExpr(
        f"{primary_key} AS holder",
        f"stack({len(key_columns)}, {stack_args}) AS (key, value)",
    )
    key_counts = key_values.groupBy("key", "value").agg(
        expr("min(holder) AS holder"), expr("count(*) AS n")
    )
    null_checks = [
        f"count(*) > count({column}) AS {column}"
        for column in (*key_columns, *required)
    ]
    duplicates, summary = run_concurrently(
        df.sparkSession,
        lambda: SizedFrame.of(
            key_counts.filter("n > 1 AND value IS NOT NULL"), keys="collect_set(key)"
        ),
        df.selectExpr(
            f"coalesce(max({primary_key}), 0) AS highest_id", *null_checks
        ).first,
    )

    when_clauses = [
        f"WHEN {column} IS NULL THEN '{column} is null'"
        for column in (*key_columns, *required)
        if summary[column]
    ]
    joined = df
    for column in sorted(duplicates.facts["keys"]):
        duplicate_values = duplicates.rows.filter(f"key = '{column}'").selectExpr(
            f"value AS {column}_taken", f"holder AS {column}_holder"
        )
        joined = joined.join(
            duplicates.narrowed(duplicate_values).hinted(),
            expr(f"string({column}) = {column}_taken"),
            "left",
        )
        is_duplicate = (
            f"{column}_taken IS NOT NULL"
            if column == primary_key
            else f"{column}_holder != {primary_key}"
        )
        when_clauses.append(f"WHEN {is_duplicate} THEN '{column} is not unique'")
    reason_expr = (
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "string(NULL)"
    )
    return ValidatedRows(
        joined.selectExpr(*df.columns, f"{reason_expr} AS reason"),
        not when_clauses,
        summary["highest_id"],
    )


def find_constraint_violations(
    courses: DataFrame, changes: DataFrame, thesaurus: Thesaurus, edits: DataFrame
) -> DataFrame:
    """Return the constraint violations that appending the pending upserts and additions would cause.

    The keys to check for every constraint are unioned and counted in a single aggregation.
    """
    upserts = changes.filter("change_kind = 'upsert'")
    upserts = upserts.selectExpr(
        "change_id", "url", "title IS NULL AS untitled"
    ).distinct()
    additions = (
        edits.filter("edit_kind = 'add'")
        .selectExpr("edit_id", "term", "synonym IS NULL AS lacking")
        .distinct()
    )
    urls = courses.select("url").union(upserts.select("url"))
    terms = thesaurus.terms.select("term").union(additions.select("term"))
    orphans = thesaurus.synonyms.join(thesaurus.terms, "term_id", "left_anti")
    # (table, constraint name, rows to check, key column, maximum rows per key)
    constraints = [
        ("courses", "url_unique", urls.dropna(), "url", 1),
        ("courses", "url_not_null", upserts.filter("url IS NULL"), "change_id", 0),
        ("courses", "title_not_null", upserts.filter("untitled"), "change_id", 0),
        ("terms", "term_unique", terms.dropna(), "term", 1),
        ("terms", "term_not_null", additions.filter("term IS NULL"), "edit_id", 0),
        ("synonyms", "synonym_not_null", additions.filter("lacking"), "edit_id", 0),
        ("synonyms", "term_exists", orphans, "term_id", 0),
        ("course_changes", "primary_key", changes, "change_id", 1),
        ("thesaurus_edits", "primary_key", edits, "edit_id", 1),
    ]
    key_dfs = [
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{rule}' AS rule",
            f"string({key}) AS key_value",
            f"{max_rows} AS allowed",
        )
        for table, rule, df, key, max_rows in constraints
    ]
    per_key = reduce(DataFrame.union, key_dfs).groupBy(
        "table_name", "rule", "key_value", "allowed"
    )
    return (
        per_key.agg(count("*").alias("n_rows"))
        .filter("n_rows > allowed")
        .drop("allowed")
    )
