"""Infer new selectors from stored catalog values after a site renames its CSS classes.

A *gap* is a field that can no longer be extracted from a captured page. Every ``tag.class`` on that page
is a candidate and gets a vote if it extracts the value stored for the URL. Only text digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    when,
)

from aulario.functions.selectors import Layout, PageSqlBuilder
from aulario.functions.sql import let
from aulario.functions.urls import site
from aulario.layouts import COURSE_PAGE
from aulario.operators.extraction import extract_from_nodes, with_nodes
from aulario.operators.ordering import earliest_per_key
from aulario.operators.partitioning import SizedFrame, repartition_if_few_files
from aulario.operators.records import only
from aulario.sources.scratch import checkpoint

REPAIRED_FIELDS = ("price", "value_proposal", "description")
MIN_SUPPORT = 2

_NODE_SELECTORS_EXPR = "transform(array_remove(split(node.classes, ' '), ''), name -> node.tag || '.' || name)"


@dataclass(frozen=True)
class ExtractionGaps:
    """One ``capture_id, url, site, field, nodes`` row per missing field, plus the fields' ``Text`` rules."""

    rows: DataFrame
    rules: Layout

    @classmethod
    def of(
        cls,
        captures: DataFrame,
        fields: Sequence[str] = REPAIRED_FIELDS,
        layout: Layout = COURSE_PAGE,
    ) -> ExtractionGaps:
        """Parse each page once and keep those with a title and at least one missing field."""
        parsed = with_nodes(
            repartition_if_few_files(
                captures.select("capture_id", "url", "html"), "capture_id"
            )
        ).drop("html")
        extracted = extract_from_nodes(
            parsed, only("title", *fields, layout=layout)
        ).filter("title != ''")
        missing_fields = array_compact(
            array(*(when(col(name).isNull(), name) for name in fields))
        )
        gaps = extracted.select(
            "capture_id",
            "url",
            site("url").alias("site"),
            explode(missing_fields).alias("field"),
            "nodes",
        )
        return cls(checkpoint(gaps), only(*fields, layout=layout))

    def winning_selectors(
        self, courses: DataFrame, min_support: int = MIN_SUPPORT
    ) -> DataFrame:
        """Return ``site, field, selector, support`` for the selector matching the stored value at the most URLs.

        Ties go to the selector that matches an element in the fewest gaps, as it is the most specific.
        """
        extracted = extract_from_nodes(
            self.rows, {"readings": _AllSelectorDigests(self)}
        )
        candidates = checkpoint(
            extracted.selectExpr(
                "capture_id", "url", "site", "field", "inline(readings)"
            )
        )
        stored = courses.unpivot("url", list(self.rules), "field", "value").filter(
            "value != ''"
        )
        stored = stored.selectExpr("url", "field", "unhex(sha2(value, 256)) AS digest")
        group_keys = ["site", "field", "selector"]
        votes = (
            candidates.drop("capture_id")
            .distinct()
            .join(stored, stored.columns, "left_semi")
        )
        support = votes.groupBy(*group_keys).agg(count_distinct("url").alias("support"))
        gap_counts = candidates.groupBy(*group_keys).agg(
            count_distinct("capture_id").alias("n_gaps")
        )
        scored = (
            support.filter(col("support") >= min_support)
            .join(gap_counts, group_keys)
            .withColumn("lack", -col("support"))
        )
        return earliest_per_key(
            scored, ["site", "field"], ["lack", "n_gaps", "selector"]
        ).select(*group_keys, "support")

    def recovered(self, best_selectors: DataFrame) -> DataFrame:
        """Return ``capture_id, field, site, selector, support, value`` per gap; ``value`` is null if not recovered."""
        gaps = SizedFrame.of(best_selectors).attach_to(
            self.rows, "site", "field", how="left", salt_by="capture_id"
        )
        extracted = extract_from_nodes(gaps, {"value": _RowSelectorText(self)})
        return extracted.select(
            "capture_id", "field", "site", "selector", "support", "value"
        ).distinct()

    def text(self, page: PageSqlBuilder, element: str) -> str:
        """Build the SQL that extracts an element's text using the rule for the row's field."""
        cases = [
            f"WHEN '{field}' THEN {rule.of(page, element)}"
            for field, rule in self.rules.items()
        ]
        return f"CASE field {' '.join(cases)} END"


@dataclass(frozen=True)
class _AllSelectorDigests:
    """Extract ``selector, digest`` for every ``tag.class`` on a page, hashing the text of its first match."""

    gaps: ExtractionGaps

    def sql(self, page: PageSqlBuilder, scope: str | None) -> str:
        node_selectors = f"transform({_NODE_SELECTORS_EXPR}, selector -> struct(selector, node.id AS id))"
        matches = f"sort_array(flatten(transform(filter(nodes, node -> node.id > 0), node -> {node_selectors})))"
        first_matches = "filter(uses, (one, place) -> NOT one.selector <=> get(uses, place - 1).selector)"
        digest = f"unhex(sha2({self.gaps.text(page, 'nodes[one.id]')}, 256))"
        return let(
            "uses",
            matches,
            f"transform({first_matches}, one -> struct(one.selector AS selector, {digest} AS digest))",
        )


@dataclass(frozen=True)
class _RowSelectorText:
    """Extract the text of the first element that matches the row's ``selector``."""

    gaps: ExtractionGaps

    def sql(self, page: PageSqlBuilder, scope: str | None) -> str:
        first_match = f"get(filter(nodes, node -> array_contains({_NODE_SELECTORS_EXPR}, selector)), 0)"
        return f"IF(selector IS NULL, NULL, {let('chosen', first_match, self.gaps.text(page, 'chosen'))})"
