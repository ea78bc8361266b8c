import pytest

from aulario.cli import main
from aulario.sources.tables import read_output
from tests.samples import make_capture, listing, url
from tests.support import append_input_files


def test_load_then_query(spark, tmp_path, capsys):
    captures = [
        make_capture(1, "a", 0, "Python para datos"),
        make_capture(2, "b", 0, "Python y redes"),
    ]
    input_dir = append_input_files(
        tmp_path, listing_pages=[listing(1, 1, "a", "b")], detail_pages=captures
    )
    store = f"{tmp_path}/a store"

    def run_cli(*argv):
        main(argv)
        return capsys.readouterr().out

    run_cli("load", store, input_dir)
    search_output = run_cli("search", store, "redes, python", "--top", "1")
    assert url("b") in search_output and url("a") not in search_output
    assert "0.33609" in run_cli("compare", store, "--titles", "datos", "redes")
    assert url("a") not in run_cli(
        "run",
        "crawls.link_frontier",
        input_dir,
        "max_pages=0",
        f"output={tmp_path}/out",
    )


def test_unknown_job_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "search.nothing", "folder"])
    assert "no job search.nothing" in capsys.readouterr().err


def test_run_prints_all_rows_and_rerun_writes_new_version(spark, tmp_path, capsys):
    for crawl_id in (1, 2):
        input_dir = append_input_files(
            tmp_path, listing_pages=[listing(crawl_id, 1, *range(60 * crawl_id))]
        )
        main(["run", "crawls.link_frontier", input_dir, f"output={tmp_path}/out"])
        assert capsys.readouterr().out.count(url("")) == 60 * crawl_id
    assert (
        spark.read.parquet(f"{tmp_path}/out").count(),
        read_output(spark, f"{tmp_path}/out").count(),
    ) == (60, 120)


def test_load_one_site_save_one_course_and_show_snippets(spark, tmp_path, capsys):
    pages = [
        listing(1, 1, "a"),
        listing(2, 1, "b") | {"start_url": "https://example.com/other"},
    ]
    captures = [
        make_capture(1, "a", 0, "Python para datos"),
        make_capture(2, "b", 0, "Python y redes") | {"crawl_id": 2},
    ]
    input_dir = append_input_files(tmp_path, listing_pages=pages, detail_pages=captures)
    store = f"{tmp_path}/store"
    main(["load", store, input_dir, "--start", pages[0]["start_url"]])
    main(["save", store, "url=https://example.com/?c=1", "title=Más PYTHON"])
    main(["search", store, "python", "--snippets"])
    save_output, _, *results = capsys.readouterr().out.splitlines()
    assert '"outcome": "inserted", "course_id": 2' in save_output
    assert [line.split("\t")[-1] for line in results] == [
        "Más [PYTHON]",
        "[Python] para datos",
    ]
