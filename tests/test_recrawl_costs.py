"""Tests that a crawl upserts all its records but indexes only those with new or changed text."""

from aulario import Catalog
from aulario.operators.index import build_index
from aulario.plans import maintenance
from tests.samples import make_capture, course, listing
from tests.support import assert_same_rows, append_input_files, values
from tests.work import spark_work

LONG_TITLE = " ".join(f"w{i}" for i in range(2000))


def test_recrawled_course_with_unchanged_text_is_not_reindexed(spark, tmp_path):
    store_path = str(tmp_path / "store")
    input_dir = append_input_files(
        tmp_path,
        courses=[
            course(1, LONG_TITLE, price="$1"),
            course(2, "Viejo"),
            course(3, "Igual", "sobra"),
        ],
        terms=[],
        synonyms=[],
        listing_pages=[listing(1, 1, 1, 2, 3, 4)],
        detail_pages=[
            make_capture(i, i, 0, title, "$2")
            for i, title in enumerate([LONG_TITLE, "Otro", "Igual", "Nuevo"], 1)
        ],
    )
    maintenance.create_catalog(spark, input_dir, store_path)

    with spark_work(spark) as metrics:
        ingested_df = maintenance.ingest_by_crawl(spark, input_dir, store_path)

    assert values(ingested_df, "course_id", "price", "n_crawls") == [
        (i, "$2", 1) for i in (1, 2, 3, 4)
    ]
    stored_catalog = Catalog.open(spark, store_path)
    for table_name in ("postings", "lengths", "totals"):
        assert_same_rows(
            getattr(stored_catalog.index, table_name),
            getattr(build_index(stored_catalog.courses), table_name),
        )
    assert max(metrics.outputs("Generate")) < 100
