"""Test the extraction jobs against a tree built by the standard library's HTML parser."""

import pytest

from aulario.functions.markup import Reader
from aulario.functions.selectors import Selector, Text
from aulario.operators import records
from tests import samples
from tests.support import make_df, values

CARD_KEY_COLUMNS = ("crawl_id", "page_no", "card_pos")


def test_page_parse_error_does_not_fail_job(spark, monkeypatch):
    class FailingReader(Reader):
        def __call__(self, html):
            return 1 / 0 if "Roto" in html else super().__call__(html)

    monkeypatch.setattr("aulario.operators.extraction.Reader", FailingReader)
    captures_df = make_df(
        spark,
        "detail_pages",
        [
            samples.make_capture(1, "a", 0, "Roto"),
            samples.make_capture(2, "b", 0, "Sano"),
        ],
    )
    records_df = records.build_course_records(
        captures_df, {"title": Text(Selector("h1"))}
    )
    assert values(records_df, "status", "reason") == [
        ("error", "ZeroDivisionError('division by zero')"),
        ("saved", None),
    ]
