"""Test Python worker memory usage during state updates in the page ingestion stream."""

import gc

import pandas as pd
import pytest

from aulario.plans import streams
from aulario.streaming import intake
from tests.samples import make_capture, course, url
from tests.support import append_input_files, values

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    "batch_rows, n_stored, n_visited, max_frames",
    [(20, 600, 1, 100), (None, 2000, 2000, 2100)],
    ids=["urls without a page", "urls with a page"],
)
def test_per_url_dataframes_do_not_accumulate_within_task(
    spark, tmp_path, monkeypatch, settings, batch_rows, n_stored, n_visited, max_frames
):
    make_updater = intake._keeper
    log_path = tmp_path / "frames.txt"

    def make_instrumented_updater():
        update_state, n_calls = make_updater(), [0]

        def instrumented_update(key, frames, state):
            n_calls[0] += 1
            if n_calls[0] % 190 == 0:
                with log_path.open("a") as log_file:
                    print(
                        sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),
                        file=log_file,
                    )
            yield from update_state(key, frames, state)

        return instrumented_update

    monkeypatch.setattr(intake, "_keeper", make_instrumented_updater)
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            ARROW_BATCH_SIZE_KEY: str(batch_rows or 0),
        }
    )
    if batch_rows is None:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    ids = range(1, n_stored + 1)
    pages = [make_capture(i, i, 1, "Nuevo") for i in ids[:n_visited]]
    input_dir = append_input_files(
        tmp_path, courses=[course(i, "Viejo") for i in ids], detail_pages=pages
    )

    actual = values(
        streams.ingest_stream(spark, input_dir), "course_id", "url", "title"
    )

    assert actual == [(i, url(i), "Nuevo" if i <= n_visited else "Viejo") for i in ids]
    assert max(map(int, log_path.read_text().split())) < max_frames
    assert spark.conf.get(ARROW_BATCH_SIZE_KEY, None) == (
        batch_rows and str(batch_rows)
    )
