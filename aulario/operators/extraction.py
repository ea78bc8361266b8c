"""Extract columns from HTML. Python only parses each page into a flat node array; Spark SQL extracts the values."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aulario.functions.markup import Element, Reader
from aulario.functions.rowwise import nondeterministic_udf
from aulario.functions.selectors import NODE_TYPE, Layout, PageSqlBuilder

# Parsed nodes use far more memory than their HTML, so they are returned to Spark in batches of this many pages.
_PAGE_BATCH_SIZE = 64
_NULL_ELEMENT = (None,) * 8


def extract_fields(
    pages: DataFrame, layout: Layout, html: str = "html", base_url: str = "url"
) -> DataFrame:
    """Add one column per rule in ``layout``, parsing each page once and without a shuffle.

    Null HTML yields nulls. So does a page that fails to parse, with the error recorded in ``parse_error``.
    """
    builder = PageSqlBuilder(base_url)
    builder.record(layout)
    extracted = extract_from_nodes(
        with_nodes(pages, html, builder.wanted_names), layout, base_url
    )
    return extracted.select(*pages.columns, *layout, "parse_error")


def extract_from_nodes(
    parsed: DataFrame, layout: Layout, base_url: str = "url"
) -> DataFrame:
    """Add one column per rule in ``layout`` to pages that already have a ``nodes`` column."""
    builder = PageSqlBuilder(base_url)
    record_expr = builder.record(layout)
    with_lists = parsed.selectExpr("*", *builder.listing())
    # Using a generator stops the optimizer from copying these expressions into later filters and re-evaluating them.
    return with_lists.selectExpr("*", f"inline(array({record_expr}))").drop(
        *builder.lists.values()
    )


def with_nodes(
    pages: DataFrame, html: str = "html", wanted_names: Collection[frozenset[str]] = ()
) -> DataFrame:
    """Add each page's ``nodes``, in document order, and ``parse_error``. ``wanted_names`` is passed to ``Reader``."""
    spark_type = DataType.fromDDL(
        f"struct<nodes: array<{NODE_TYPE}>, parse_error: string>"
    )
    arrow_type = to_arrow_type(spark_type)
    reader = Reader(wanted_names)

    def parse_page(page: str | None) -> tuple[list | None, str | None]:
        try:
            return None if page is None else list(map(_node_to_row, reader(page))), None
        except Exception as error:
            return None, repr(error)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                yield pa.array(
                    list(
                        map(
                            cache(parse_page),
                            batch.slice(start, _PAGE_BATCH_SIZE).to_pylist(),
                        )
                    ),
                    arrow_type,
                )

    parsed = pages.withColumn(
        "parsed", nondeterministic_udf(parse_batches, spark_type)(html)
    )
    return parsed.select("*", "parsed.*").drop("parsed")


def _node_to_row(node: Element | str | None) -> tuple | None:
    if type(node) is not Element:
        return (*_NULL_ELEMENT, text) if node and (text := node.strip()) else None
    start_tag = node.start_tag
    parent_id = node.parent and node.parent.id
    href = start_tag.attributes.get("href")
    return (
        node.id,
        node.stop,
        parent_id,
        node.depth,
        node.tag,
        start_tag.class_list,
        start_tag.attribute_list,
        href,
        None,
    )
