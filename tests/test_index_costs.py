"""Test the cost of building and listing a large index: postings are written once, in bounded tasks, and not re-sorted."""

import random

import pytest

from aulario import Catalog, Store, catalog
from aulario.operators.index import build_index, term_frequencies
from aulario.plans import maintenance
from aulario.sources import store as storage
from aulario.sources.tables import read_table
from tests import samples
from tests.support import assert_same_rows, append_input_files, make_df, explain_plan
from tests.work import spark_work

N_COURSES, N_WORDS = 1500, 20


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a store whose postings span many files, its initial load metrics, and the files the load left unused."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    input_dir = tmp_path_factory.mktemp("loaded")
    append_input_files(
        input_dir,
        courses=[
            samples.course(i, " ".join(rng.sample(words, N_WORDS)))
            for i in range(N_COURSES)
        ],
    )
    store = Store(spark, input_dir / "store")
    with pytest.MonkeyPatch.context() as patch, spark_work(spark) as metrics:
        patch.setattr(storage, "FILE_BYTES", 40_000)
        catalog.create(store, read_table(spark, str(input_dir), "courses"))
    return store, metrics, store.unused_files()


def test_initial_postings_are_written_once_and_can_be_updated(spark, loaded):
    store, _, unused_files = loaded
    assert not [path for path in unused_files if "/postings-" in path]

    changes_df = make_df(
        spark,
        "course_changes",
        [samples.upsert(i, i * 110 + 1, f"Nuevo w{i}") for i in range(16)],
    )
    with store.transaction() as commit:
        catalog.apply_changes(commit, changes_df)
    updated_catalog = Catalog.of(store.snapshot())
    rebuilt_postings_df = build_index(updated_catalog.courses).postings
    assert_same_rows(updated_catalog.index.postings, rebuilt_postings_df)
    assert_same_rows(
        updated_catalog.index.frequencies(lambda terms: terms),
        term_frequencies(rebuilt_postings_df),
    )


def test_listing_index_entries_does_not_sort_postings(spark, tmp_path, as_if_large):
    plan = explain_plan(
        maintenance.index_delete(
            spark,
            append_input_files(tmp_path, courses=samples.COURSES, course_changes=[]),
        )
    )
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_each_task_generates_and_sorts_postings_for_one_range(loaded):
    _, metrics, _ = loaded
    assert 0 < metrics.most_in_a_task("Generate") < N_COURSES * N_WORDS / 6


def test_initial_courses_are_written_directly_to_range_partitions(loaded):
    store, _, unused_files = loaded
    initial_df = storage.Snapshot(store.root, 1).read(catalog.COURSES)
    assert not [path for path in unused_files if "/courses-" in path]
    assert len(initial_df.inputFiles()) > 3
    assert sorted(row.course_id for row in initial_df.collect()) == list(
        range(N_COURSES)
    )
