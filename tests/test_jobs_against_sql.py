"""Test that every job with a reference SQL query returns the same rows as that query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, rows

JOBS = {
    name.lower(): (getattr(module, name.lower()), statement)
    for module_name in ("lookups", "maintenance", "search", "similarity", "summaries")
    for module in [importlib.import_module(f"aulario.plans.{module_name}")]
    for name, statement in vars(
        importlib.import_module(f"aulario.plans.{module_name}_sql")
    ).items()
    if name.isupper()
    and getattr(getattr(module, name.lower(), None), "__module__", None)
    == module.__name__
    if not name.startswith("_")
}


@pytest.fixture(scope="module")
def finished(request, spark, data_dir):
    """Return futures for the selected jobs, run concurrently in one session as they are mostly idle on small tables."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_equals_its_sql"
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: rows(job(spark, data_dir)), JOBS[name][0])
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_its_sql(finished, sql, name):
    assert_same_rows(finished.pop(name).result(), sql(JOBS[name][1]))


@pytest.mark.parametrize(
    "name",
    [
        "apply_course_changes",
        "lookup_all",
        "lookup_near",
        "lookup_prefix",
        "lookup_ranked",
        "offer_rollup",
        "related_courses",
        "search_batch",
        "search_explain",
        "search_facets",
        "search_unranked",
        "similar_course_pairs",
        "similarity_by_title",
    ],
)
def test_large_data_code_paths_match_sql(spark, data_dir, sql, as_if_large, name):
    job, statement = JOBS[name]
    assert_same_rows(job(spark, data_dir), sql(statement))
