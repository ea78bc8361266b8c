"""Tests for filtering rows at scan time. The pages are synthetic and padded with random data to resist compression."""

import random

import pytest

from aulario.operators import sieve
from aulario.operators.partitioning import SizedFrame
from aulario.operators.sieve import (
    BloomFilter,
    IdBitmap,
    SemiJoinFilter,
    prefiltered_anti_join,
)
from aulario.plans import crawls, maintenance
from tests import plain, samples
from tests.support import append_input_files, make_df, explain_plan, rows, values
from tests.work import spark_work

N_URLS, N_VISITS, PAGE_BYTES = 60, 20, 8000


@pytest.fixture(scope="module", params=[1, 10_007], ids=["close ids", "scattered ids"])
def id_step(request):
    return request.param


@pytest.fixture(scope="module")
def captures(id_step):
    """Build many captures per URL. Every tenth URL's latest fetch fails, and no listing links to the last ten URLs."""
    rng, pages = random.Random(1), []
    for visit in range(N_VISITS):
        for url_id in range(N_URLS + 10):
            page = samples.make_capture(
                len(pages) * id_step, url_id, visit, f"Visita {visit}"
            )
            page["html"] += f"<!-- {rng.randbytes(PAGE_BYTES // 2).hex()} -->"
            pages.append(
                page | {"html": None}
                if visit == N_VISITS - 1 and url_id % 10 == 0
                else page
            )
    return pages + pages[-30:]


@pytest.fixture(scope="module")
def crawled(captures, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("crawled")
    for file_index in range(8):
        append_input_files(input_dir, detail_pages=captures[file_index::8])
    return append_input_files(
        input_dir, courses=[], listing_pages=[samples.listing(1, 1, *range(N_URLS))]
    )


@pytest.mark.parametrize(
    ("max_bytes", "share_passing"), [(1 << 20, 0.01), (10_000, 0.2), (2500, 0.7)]
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, monkeypatch, max_bytes, share_passing
):
    monkeypatch.setattr(sieve, "MAX_FILTER_BYTES", max_bytes)
    bloom = BloomFilter.of(spark.range(20_000), 20_000)
    ids_df = spark.range(120_000).selectExpr("int(id) AS id")

    n_true_positives, n_false_positives = (
        bloom.passing(ids_df)
        .selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
        .first()
    )

    assert n_true_positives == 20_000 and n_false_positives < share_passing * 100_000
    assert bloom.stopped(ids_df).count() == 100_000 - n_false_positives
    assert (
        64 * bloom.blocks.count() <= max_bytes
        and "Exchange hash" not in explain_plan(bloom.passing(ids_df))
    )


@pytest.mark.parametrize("salt_by", [None, "b"])
def test_semi_join_filter_removes_false_positives(
    spark, as_if_large, monkeypatch, salt_by
):
    monkeypatch.setattr(sieve, "MAX_FILTER_BYTES", 64)
    pairs = [(name, i) for name in ("x", "y", None) for i in range(300)]
    df = make_df(spark, "a string, b bigint", pairs * 2)
    key_filter = SemiJoinFilter.of(SizedFrame.of(df.filter("b % 3 = 0")), "a", "b")
    assert key_filter.passing(df).count() > df.count() / 2
    expected = sorted((a, b) for a, b in pairs * 2 if a and b % 3 == 0)
    assert (
        values(key_filter.confirmed(key_filter.passing(df), salt_by), "a", "b")
        == expected
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 64])
def test_prefiltered_anti_join_is_exact_and_shuffles_few_wide_rows(
    spark, as_if_large, monkeypatch, max_bytes, id_step
):
    monkeypatch.setattr(sieve, "MAX_FILTER_BYTES", max_bytes)
    rng = random.Random(2)
    keys = [i * id_step for i in (*range(1500), 1, 3)]
    records = [(key, rng.randbytes(PAGE_BYTES // 2).hex()) for key in [*keys, None]]
    df = make_df(spark, "key bigint, page string", records).coalesce(4)
    with spark_work(spark) as metrics:
        actual = values(
            prefiltered_anti_join(
                df, SizedFrame.of(df.select("key").filter("key % 3 = 0")), "key", "page"
            ),
            "page",
        )
    assert actual == sorted(page for key, page in records if key is None or key % 3)
    assert metrics.shuffled_bytes < 0.05 * len(records) * PAGE_BYTES or max_bytes == 64


@pytest.mark.parametrize("kind", [BloomFilter, IdBitmap])
def test_empty_filter_rejects_all_rows(spark, kind):
    assert rows(kind.of(spark.range(0), 0).passing(spark.range(100))) == []


def test_bitmap_filters_dense_ids_exactly_at_size_that_saturates_bloom_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_FILTER_BYTES", 1600)
    rng, limit = random.Random(3), 1 << 63
    ids = [*range(-5000, 5000), *range(-limit, 70 - limit), *range(limit - 70, limit)]
    selected_ids = sorted({*rng.sample(ids, 5000), -limit, limit - 1})
    df = make_df(spark, "id bigint", zip([*ids, None]))

    key_filter = SemiJoinFilter.of(
        SizedFrame.of(
            make_df(spark, "id bigint", zip([*selected_ids, *selected_ids[:9], None]))
        ),
        "id",
    )
    matched_df = key_filter.confirmed(key_filter.passing(df))

    assert values(
        matched_df, "id"
    ) == selected_ids and "Exchange hash" not in explain_plan(matched_df)
    assert 64 * key_filter.bits.blocks.count() <= 1600
    assert key_filter.bits.stopped(df).count() == len(ids) + 1 - len(selected_ids)


@pytest.mark.parametrize(
    "columns", [["id * 14"], ["xxhash64(id)"], ["string(id)"], ["id", "id"]]
)
def test_bitmap_is_not_built_for_sparse_string_or_composite_keys(spark, columns):
    keys_df = spark.range(5000).selectExpr(
        *(f"{column} AS key_{i}" for i, column in enumerate(columns))
    )
    assert IdBitmap.of(keys_df, 5000) is None


def test_attach_pages_shuffle_size_is_close_to_latest_pages_size(
    spark, as_if_large, crawled, captures
):
    with spark_work(spark) as metrics:
        actual = values(
            crawls.attach_pages(spark, crawled), "capture_id", "n_captures", "html"
        )
    latest_captures = captures[(N_VISITS - 1) * (N_URLS + 10) :][:N_URLS]
    assert actual == [
        (page["capture_id"], N_VISITS, page["html"]) for page in latest_captures
    ]
    assert N_URLS * PAGE_BYTES / 2 < metrics.shuffled_bytes < 1.5 * N_URLS * PAGE_BYTES


def test_ingest_summary_does_not_shuffle_html(spark, as_if_large, crawled):
    with spark_work(spark) as metrics:
        assert values(
            crawls.ingest_summary(spark, crawled), "links", "saved", "errors"
        ) == [(N_URLS, 54, 6)]
    assert metrics.shuffled_bytes < N_URLS * PAGE_BYTES / 4


def test_ingest_catalog_does_not_shuffle_html_and_parses_few_superseded_pages(
    spark, as_if_large, crawled, captures
):
    with spark_work(spark) as metrics:
        actual = values(maintenance.ingest_catalog(spark, crawled), "url", "title")
    titles = {
        record["url"]: record["title"] for record in plain.saved_records(captures)
    }
    assert actual == sorted(
        (url, titles[url]) for url in map(samples.url, range(N_URLS))
    )
    assert metrics.shuffled_bytes < N_URLS * PAGE_BYTES / 2
    assert N_URLS <= sum(metrics.outputs("Python")) < len(captures) / 5
