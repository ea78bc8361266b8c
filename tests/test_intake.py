"""Test the per-URL state of the page ingestion stream."""

import pyarrow as pa
import pytest

from aulario import Catalog, Store, catalog
from aulario.plans import streams
from aulario.sources import store as storage
from aulario.sources.files import Location
from aulario.streaming import intake
from tests import samples
from tests.samples import make_capture, url
from tests.support import append_input_files, make_df, rows, values
from tests.test_catalog import assert_index_is_fresh, write_inputs
from tests.work import spark_work


def collect_by_url(courses_df):
    return {row["url"]: (row["course_id"], row["title"]) for row in rows(courses_df)}


def test_large_batch_after_restart_scans_only_rewritten_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "FILE_BYTES", 60_000)
    n_stored, store_path = 30_000, f"{tmp_path}/store"
    courses = [samples.course(i, f"Viejo v{i}") for i in range(1, n_stored + 1)]
    input_dir = write_inputs(
        tmp_path,
        courses=courses,
        detail_pages=[make_capture(1, n_stored + 1, 5, "Primero")],
    )
    first_id, _ = collect_by_url(streams.ingest_stream(spark, input_dir, store_path))[
        url(n_stored + 1)
    ]

    visited_ids = range(n_stored - 2499, n_stored + 2501)
    append_input_files(
        tmp_path,
        detail_pages=[make_capture(i, i, 1, f"Nuevo n{i}") for i in visited_ids],
    )
    with spark_work(spark) as metrics:
        result_df = streams.ingest_stream(spark, input_dir, store_path)

    actual = collect_by_url(result_df)
    assert (
        metrics.scanned("html", "capture_id") == 5000
        and metrics.scanned("raw_html") < 5000 + n_stored / 8
    )
    assert max(metrics.outputs("Scan parquet")) < n_stored
    assert [actual[url(i)] for i in (27_500, 27_501)] == [
        (27_500, "Viejo v27500"),
        (27_501, "Nuevo n27501"),
    ]
    new_ids = {actual[url(i)][0] for i in visited_ids[2500:]}
    assert (
        len(actual) == n_stored + 2500
        and len(new_ids) == 2500
        and min(new_ids) == first_id > n_stored
    )
    assert actual[url(n_stored + 1)] == (first_id, "Primero")
    assert_index_is_fresh(Catalog.open(spark, store_path))

    before = Store(spark, store_path).snapshot().ranges
    append_input_files(
        tmp_path,
        detail_pages=[
            make_capture(2, 7, 9, "Viejo v7"),
            make_capture(3, 27_501, 9, "Nuevo n27501"),
        ],
    )
    streams.ingest_stream(spark, input_dir, store_path)
    after = Store(spark, store_path).snapshot().ranges
    assert (
        len(set(after["courses"]) - set(before["courses"])) == 2
        and after["postings"] == before["postings"]
    )


def test_external_changes_propagate_to_stream_state(
    spark, tmp_path, monkeypatch, caplog
):
    input_dir = write_inputs(
        tmp_path,
        detail_pages=[make_capture(1, "a", 5, "A"), make_capture(2, "b", 5, "B")],
    )
    store_path = f"{tmp_path}/store"
    streams.ingest_stream(spark, input_dir, store_path)

    def commit_changes(*changes):
        with Store(spark, store_path).transaction() as commit:
            catalog.apply_changes(commit, make_df(spark, "course_changes", changes))
        return collect_by_url(Catalog.open(spark, store_path).courses)

    def interrupt(*_):
        raise InterruptedError

    # An interrupted batch is replayed without the state reseeding that the external change requires.
    pages = [
        make_capture(3, "a", 4, "Tarde"),
        make_capture(4, "c", 6, "C nuevo"),
        make_capture(5, 2, 6, "Dos"),
    ]
    append_input_files(tmp_path, detail_pages=pages)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(Location, "publish_text", interrupt)
        streams.ingest_stream(spark, input_dir, store_path)
    before = commit_changes(samples.delete(1, "a"), samples.upsert(2, "c", "C a mano"))
    actual = collect_by_url(streams.ingest_stream(spark, input_dir, store_path))
    assert actual == before | {
        url("c"): (before[url("c")][0], "C nuevo"),
        url(2): (2, "Dos"),
    }
    assert caplog.text.count("changed by another job") == 1

    before = commit_changes(
        samples.delete(3, "b"), samples.upsert(4, 2, "Dos con más palabras")
    )
    pages = [
        make_capture(6, "b", 7, "B otra vez"),
        make_capture(7, 2, 7, "Dos bis"),
        make_capture(8, "c", 1, "X"),
    ]
    append_input_files(tmp_path, detail_pages=pages)
    actual = collect_by_url(streams.ingest_stream(spark, input_dir, store_path))
    new_id, title = actual.pop(url("b"))
    assert (
        actual == before | {url(2): (2, "Dos bis")}
        and new_id > before[url("c")][0]
        and title == "B otra vez"
    )
    assert caplog.text.count("changed by another job") == 1
    assert_index_is_fresh(Catalog.open(spark, store_path))


def test_hot_url_is_deduplicated_within_partition():
    batches = [
        pa.record_batch(
            {
                "url": ["hot", None, f"u{i}", "hot", None],
                "fetched_us": [i % 3] * 5,
                "capture_id": ids,
            }
        )
        for i in range(6)
        for ids in [list(range(5 * i, 5 * i + 5))]
    ]
    deduplicated = pa.Table.from_batches(
        intake._deduplicate_batches(iter([*batches, batches[0][1:2]]))
    ).to_pylist()
    assert [row["capture_id"] for row in deduplicated if row["url"] == "hot"] == [28]
    assert values(deduplicated, "url") == [
        "hot",
        *(f"u{i}" for i in range(6)),
        *[None] * 13,
    ]
