import random
import re

import pytest

from aulario.llm import jobs, jobs_sql
from aulario.llm.license_notices import NOTICES, Notice
from aulario.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, random_text
from tests.support import assert_same_rows, explain_plan, rows, values

MIT_GRANT_TEXT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"


def collect_sorted(df):
    return sorted(rows(df), key=lambda row: row["doc_id"])


def test_matches_notices_at_word_level(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "the GNU General\nPublic  LICENSE, version 3": ["gpl", "gpl-3.0"],
        "the general public has no license": [],
        "all rights reservedé, ©all rights reserved, acc by": [],
        MIT_GRANT_TEXT.replace("person", "robot"): ["mit"],
        MIT_GRANT_TEXT.replace("free", "nothing"): [],
        MIT_GRANT_TEXT.replace("any person obtaining a", "one robot stealing the"): [],
        random_text(1, 100_000) + " all rights reserved": ["reserved"],
    }
    result = collect_sorted(scan_licenses(documents(spark, cases)))
    assert [row["labels"] for row in result] == list(cases.values())
    assert [round(row["score"], 1) for row in result] == [1, 1, 0, 0, 0.9, 0, 0, 1]
    assert (result[-1]["matches"][0]["start"], result[-1]["n_words"]) == (
        100_000,
        100_003,
    )


def test_labels_common_license_names_and_standard_headers(spark):
    header = "the GNU {}General Public License as published by the Free Software Foundation; either version 3, or later"
    cases = {
        "Creative Commons Attribution 4.0 International License": ["cc-by"],
        "MIT License": ["mit"],
        "under an MIT licence": ["mit"],
        "Apache 2.0 license": ["apache-2.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee": [
            "isc"
        ],
        header.format(""): ["gpl", "gpl-3.0"],
        header.format("Lesser "): ["gpl", "lgpl"],
        "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by", "cc-by-sa"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
        "She studied at MIT. A driving license, version 3 of Apache 2.0, and a free and public domain name.": [],
    }
    assert [
        row["labels"] for row in collect_sorted(scan_licenses(documents(spark, cases)))
    ] == list(cases.values())


@pytest.mark.parametrize(("n_edits", "min_recall"), [(1, 1), (2, 1), (3, 0.9)])
def test_recall_with_edits_outside_key_phrases(spark, n_edits, min_recall):
    rng, cases = random.Random(n_edits), []
    for notice in [
        notice for notice in NOTICES if len(notice.wording.split()) >= 10
    ] * 20:
        notice_text = notice.wording
        for phrase in notice.key_phrases:
            notice_text = notice_text.replace(phrase, phrase.replace(" ", "_") + "_")
        words = notice_text.split()
        for pos in rng.sample(
            [i for i, word in enumerate(words) if word.isalpha()], n_edits
        ):
            words[pos] = rng.choice(["", "other", f"{words[pos]} further"])
        cases.append(
            (
                notice.label,
                " ".join([random_text(len(cases), 20), *words, random_text(0, 20)]),
            )
        )
    result = collect_sorted(
        scan_licenses(documents(spark, [text for _, text in cases]))
    )
    assert (
        sum(label in row["labels"] for (label, _), row in zip(cases, result))
        >= min_recall * len(cases)
        >= 150
    )


@pytest.mark.parametrize("max_shift", [0, 2])
def test_index_lookup_matches_sliding_window_scan(spark, max_shift):
    notices = [
        Notice("w", "d"),
        Notice("x", "a a a"),
        Notice("y", "a b c a d", ("c",)),
        Notice("z", "b d", ("d",)),
    ]
    notices.append(Notice("v", "a b c c d a", ("a b", "d a")))
    key_positions = [[[0]], [[0, 1, 2]], [[2]], [[1]], [[0, 1], [4, 5]]]
    rng = random.Random(2)
    shifts = range(-max_shift, max_shift + 1)
    texts = [rng.choices("aaabbcd", k=rng.randrange(40)) for _ in range(80)]

    def matches_notice(words, start, idx):
        pattern = notices[idx].wording.split()
        word_by_pos = dict(enumerate(words))

        def words_match(positions, offsets=shifts):
            return any(
                all(word_by_pos.get(start + i + shift) == pattern[i] for i in positions)
                for shift in offsets
            )

        n_mismatches = sum(not words_match([i]) for i in range(len(pattern)))
        return (
            n_mismatches <= len(pattern) // 2
            and words_match(key_positions[idx][0], [0])
            and all(map(words_match, key_positions[idx]))
        )

    result = collect_sorted(
        scan_licenses(documents(spark, map(" ".join, texts)), notices, 0.5, max_shift)
    )

    for words, row in zip(texts, result, strict=True):
        expected = [
            (start, idx)
            for start in range(-5, len(words))
            for idx in range(5)
            if matches_notice(words, start, idx)
        ]
        assert [
            (match["start"], match["notice"]) for match in row["matches"]
        ] == expected


def test_report_matches_reference_sql_and_uses_no_python_udf(
    spark, data_dir, corpus_sql
):
    report = jobs.license_report(spark, data_dir)
    assert not re.search("Python|Arrow|Join", explain_plan(report))
    assert_same_rows(
        report.drop("labels", "score"),
        corpus_sql(jobs_sql.BASE_LICENSE_PHRASES_SQL, data_dir),
    )


def test_edge_case_rows(spark):
    result = rows(scan_licenses(edge_case_documents(spark)))
    assert values(result, "n_words") == [0, 0, 0, 0, 3, 3, 3, 4, 5, 150_000]
    assert values(result, "score", "matches", "words", "odd.name") == [
        (0, [], "mine", "mine")
    ] * len(EDGE_CASE_ROWS)


def test_empty_input(spark):
    assert rows(scan_licenses(documents(spark, []))) == []


def test_rejects_notice_missing_its_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, ["a"]), [Notice("x", "a b", ("c",))])
