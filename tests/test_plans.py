"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from aulario import Catalog, Store, catalog
from aulario.operators import records
from aulario.operators.index import build_index, scan_index
from aulario.operators.ordering import top
from aulario.operators.phrases import find_occurrences, build_phrase_table
from aulario.operators.ranking import Relevance, relevance_order
from aulario.operators.similarity import build_course_vectors, explode_term_counts
from aulario.sources.tables import read_table
from tests import samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    make_df,
    explain_plan,
    values,
)


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("many_files")
    for course in samples.COURSES:
        append_input_files(
            input_dir,
            courses=[course],
            detail_pages=[samples.make_capture(course["course_id"], "a", 0, "A")],
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def courses(spark, many_files):
    return read_table(spark, many_files, "courses")


@pytest.fixture(scope="module")
def asked(spark):
    phrases = ["python", "inteligencia artificial", "de la de"]
    phrases += ["mark*", "d*", "de d*", "modelos de inteligencia artif*"]
    return build_phrase_table(
        make_df(spark, "phrase string", [[phrase] for phrase in phrases])
    )


def test_pages_are_parsed_once_and_not_shuffled(spark, many_files):
    saved_df = records.build_course_records(
        read_table(spark, many_files, "detail_pages")
    ).filter("status = 'saved'")
    assert explain_plan(saved_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in explain_plan(saved_df)


def test_indexing_avoids_shuffles_python_udfs_and_raw_html(courses):
    plan = explain_plan(build_index(courses).postings)
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "raw_html"))


def test_term_counting_does_not_shuffle(courses):
    assert "Exchange" not in explain_plan(
        explode_term_counts(build_course_vectors(courses, ()))
    )


@pytest.mark.parametrize("phrase", ["ciencia de datos", "ciencia de d*"])
def test_short_phrase_scan_shuffles_only_phrases(spark, courses, settings, phrase):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain_plan(
        find_occurrences(
            scan_index(courses),
            build_phrase_table(make_df(spark, "phrase string", [[phrase], ["de"]])),
        )
    )
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) <= {"phrase", "word"}
    assert "SortMergeJoin" not in plan


def test_stored_index_pushes_down_term_filters_and_matches_scan(
    spark, courses, asked, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    catalog.create(Store(spark, tmp_path), courses)
    occurrences_df = find_occurrences(Catalog.open(spark, tmp_path).index, asked)
    single_term_filters, multi_term_filters = re.findall(
        "PushedFilters: (.*?)ReadSchema", explain_plan(occurrences_df)
    )
    assert "In(term, [datos,de,digital,marketing,python])" in single_term_filters
    assert "In(term" in multi_term_filters and "python" not in multi_term_filters
    assert explain_plan(occurrences_df).count("Window ") == 1
    assert_same_rows(occurrences_df, find_occurrences(scan_index(courses), asked))


def test_top_k_limit_is_applied_before_shuffle(courses, asked):
    ranked_df = top(
        Relevance.of(scan_index(courses), asked).scores("phrase"),
        ["phrase"],
        relevance_order(),
        20,
    )
    assert "row_number(), 20, Partial" in explain_plan(ranked_df)


def test_latest_capture_filter_does_not_sort_or_shuffle_html(spark, many_files):
    captures_df = read_table(spark, many_files, "detail_pages")
    latest_df = records.build_latest_capture_filter(
        captures_df, captures_df.select("url")
    ).passing(captures_df)
    assert not re.search("Sort|Exchange hash", explain_plan(latest_df))
    assert values(latest_df, "capture_id") == [6]
