"""Main content extraction from web pages using per-host template consensus.

Single-page extraction is error-prone: a long sidebar can outscore a short article, and a widget embedded
in the article looks like content. Pages on the same host share templates, so each page scores its containers
and votes for the DOM path of the best one. A path consists of the tags and classes leading to the container,
without positions or page-specific names. Paths that win on a majority of the pages containing them are applied
to all of the host's pages. A path inside the article with the same text on most pages is treated as boilerplate.

Pages with the same set of paths share a *shape*. Consensus results are aggregated by shape, so no result
holds more paths than a single page has, regardless of how many templates the host uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct

from aulario.functions.rowwise import rowwise_udf
from aulario.functions.urls import site
from aulario.llm.batches import sanitize_utf8
from aulario.llm.columns import null_to_empty
from aulario.llm.outlines import OUTLINE_TYPE, Outliner
from aulario.operators.partitioning import SizedFrame
from aulario.sources.scratch import checkpoint
from aulario.sources.tables import write_table


def extract_main_text(
    pages: DataFrame,
    min_votes: int = 2,
    min_repeats: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the main text of every row in ``pages``, returning ``page_id, url, text, by_consensus``.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user
    comments. Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines in document order. Each page is parsed once, without truncation and in
    linear space. The parsed outlines are written to shared storage.

    The article includes every container on the selected path regardless of length, everything between those
    containers, and text directly under their common parent. If there is only one container, a top-level
    heading just outside it is included too.

    A consensus path needs at least ``min_votes`` votes regardless of host size, and repeated boilerplate must
    appear on at least ``min_repeats`` otherwise distinct pages. A page with no consensus path, or whose URL is
    null or has no host, falls back to its own highest-scoring container, with ties going to the one that ends
    first. Null or empty HTML yields empty text. Duplicate rows each vote and are each returned. Other columns
    are ignored, and empty input produces empty output.
    """
    parsed_df = pages.select(
        col(id_column).alias("page_id"),
        col(url_column).alias("url"),
        site(null_to_empty(url_column)).alias("host"),
        rowwise_udf(Outliner(), OUTLINE_TYPE)(sanitize_utf8(html_column)).alias(
            "outline"
        ),
    ).select("page_id", "url", "host", "outline.*")
    shape_expr = "xxhash64(host, sort_array(array_distinct(groups.path))) AS shape"
    outlines_df = write_table(
        parsed_df.selectExpr("*", shape_expr, "xxhash64(blocks) AS content"),
        None,
        "outlines",
    )
    consensus = SizedFrame.of(
        _compute_template_consensus(
            outlines_df.filter("host != '' AND best IS NOT NULL"),
            min_votes,
            min_repeats,
        )
    )
    joined_df = consensus.attach_to(
        outlines_df, "shape", how="left", salt_by="page_id, url"
    )
    return _with_article(joined_df).selectExpr(
        "page_id",
        "url",
        "array_join(article, chr(10)) AS text",
        "agreed IS NOT NULL AS by_consensus",
    )


def _compute_template_consensus(
    outlines_df: DataFrame, min_votes: int, min_repeats: int
) -> DataFrame:
    """Return each shape's best-supported consensus path and boilerplate hashes as ``shape, agreed, repeated``."""
    votes_df = outlines_df.groupBy("host", "shape", "best").agg(
        count("*").alias("n_pages"),
        F.expr("any_value(array_distinct(groups.path)) AS paths"),
    )
    votes_df = checkpoint(
        votes_df.selectExpr(
            "host", "shape", "best", "n_pages", "explode(paths) AS path"
        )
    )
    vote_counts_df = votes_df.groupBy("host", "path").agg(
        F.expr("sum(n_pages) FILTER (WHERE path = best) AS n_votes"),
        F.expr("sum(n_pages) AS n_pages"),
    )
    majority_paths_df = vote_counts_df.filter(
        f"2 * n_votes > n_pages AND n_votes >= {min_votes:d}"
    )
    majority_paths_df = majority_paths_df.selectExpr(
        "host", "path", "struct(n_votes / n_pages AS support, n_votes, path) AS win"
    )
    classified_paths = SizedFrame.of(
        majority_paths_df.unionByName(
            _find_repeated_boilerplate(outlines_df, min_repeats),
            allowMissingColumns=True,
        )
    )
    return (
        classified_paths.attach_to(votes_df, "host", "path", salt_by="shape")
        .groupBy("shape")
        .agg(F.expr("max(win).path AS agreed"), collect_set("digest").alias("repeated"))
    )


def _find_repeated_boilerplate(outlines_df: DataFrame, min_repeats: int) -> DataFrame:
    """Return ``host, path, digest`` for text repeated in most of a template's articles. Duplicate pages count once."""
    grouped_boxes = outlines_df.selectExpr(
        "host", "best", "content", "inline(boxes)"
    ).groupBy("host", "best", "path", "digest")
    frequent_df = grouped_boxes.agg(
        count_distinct("content").alias("n_repeats")
    ).filter(f"n_repeats >= {min_repeats:d}")
    page_counts_df = outlines_df.groupBy("host", "best").agg(
        count_distinct("content").alias("n_pages")
    )
    joined_df = SizedFrame.of(page_counts_df).attach_to(
        frequent_df, "host", "best", salt_by="digest"
    )
    return joined_df.filter("2 * n_repeats > n_pages").select("host", "path", "digest")


def _with_article(pages: DataFrame) -> DataFrame:
    """Add an ``article`` column with the text blocks under each page's selected path."""
    is_outside_core = (
        "g.score IS NOT NULL AND (g.stop <= core.first OR g.first >= core.stop)"
    )
    is_within_span = (
        "span.first <= g.first AND g.first < g.stop AND g.stop <= span.stop"
    )
    intermediate_columns = {
        "parts": "filter(groups, g -> g.path = coalesce(agreed, best) AND g.first < g.stop)",
        "core": "struct(array_min(parts.first) AS first, array_max(parts.stop) AS stop)",
        # Groups are listed in post-order, so the first one enclosing all parts is the innermost.
        "parent": "get(filter(groups, g -> size(parts) > 1 AND g.first <= core.first AND g.stop >= core.stop), 0)",
        "span": """struct(
            coalesce(parent.title, parent.first, get(parts, 0).title, core.first, 0) AS first,
            coalesce(parent.stop, core.stop, 0) AS stop)""",
        "boxes_out": f"filter(groups, g -> {is_within_span} AND ({is_outside_core} OR array_contains(repeated, g.digest)))",
    }
    for name, expr in intermediate_columns.items():
        # Wrap in explode() so the expression is evaluated once per page, not in every lambda that references it.
        pages = pages.selectExpr("*", f"explode(array({expr})) AS {name}")
    excluded_indices = (
        "flatten(transform(boxes_out, g -> sequence(g.first, g.stop - 1)))"
    )
    filtered_blocks = f"transform(array_except(sequence(span.first, span.stop - 1), {excluded_indices}), place -> blocks[place])"
    span_blocks = "slice(blocks, span.first + 1, span.stop - span.first)"
    return pages.selectExpr(
        "*", f"IF(size(boxes_out) > 0, {filtered_blocks}, {span_blocks}) AS article"
    )
