from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aulario.llm import near_dedup
from aulario.llm.darts import min_dart_ranks
from aulario.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    similarities,
)
from aulario.llm.shingles import build_shingles
from aulario.operators.partitioning import deal
from tests.llm.corpus import (
    documents,
    mutate_text,
    ideographs,
    edge_case_documents,
    random_text,
    reference_connected_components,
    weighted_jaccard,
)
from tests.support import make_df, rows, values
from tests.work import spark_work

BASE = random_text(1, 200)
VARIANTS = [
    BASE,
    *(mutate_text(BASE, n, n) for n in (1, 4, 15, 60)),
    f"{BASE} " * 2,
    f"{BASE} " * 30,
    "a b",
    "A, b!",
    "b a",
]


def test_minhash_collision_rate_matches_weighted_jaccard():
    signatures = min_dart_ranks(build_shingles(VARIANTS, 5), 4096)
    for a, b in combinations(range(len(VARIANTS)), 2):
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            weighted_jaccard(VARIANTS[a], VARIANTS[b]), abs=0.03
        )
    assert (
        min_dart_ranks(build_shingles(VARIANTS[3:4], 5), 4096) == signatures[3]
    ).all()


def test_similarities_in_a_tile_are_exact(monkeypatch):
    monkeypatch.setattr(near_dedup, "_MATRIX_CELLS", 500)
    expected = [[weighted_jaccard(a, b) for a in VARIANTS] for b in VARIANTS]
    assert similarities(pa.array(VARIANTS), 5) == pytest.approx(np.array(expected))


def test_clusters_match_brute_force_when_groups_span_many_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(near_dedup, "WHOLE_BLOCK_DOCS", 3)
    chain = [random_text(2, 200)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 3, step))
    borderline = [mutate_text(BASE, 2 + i % 5, i) for i in range(120)]
    passage = random_text(3, 100)
    overlapping = [
        f"{passage} {random_text(100 + i // 2, 25)} {random_text(300 + i, 6 + i % 20)}"
        for i in range(100)
    ]
    texts = [
        *borderline,
        *chain,
        *overlapping,
        *[chain[7]] * 100,
        *(random_text(i, 50) for i in range(500, 550)),
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if weighted_jaccard(texts[a], texts[b]) >= 0.8
    ]
    labels = reference_connected_components(range(len(texts)), edges)

    clusters_df = find_near_duplicates(documents(spark, texts))

    assert values(clusters_df, "doc_id", "class_id", "kept") == [
        (i, label, i == label) for i, label in labels.items()
    ]


def test_large_near_duplicate_group_has_bounded_replication(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 100_000)
    assignment_counts = []
    for name in ("_seat_likely_copies", "_seat_unsettled"):

        def record_assignment_count(*args, assign=getattr(near_dedup, name)):
            assignments_df = assign(*args)
            assignment_counts.append(assignments_df.count())
            return assignments_df

        monkeypatch.setattr(near_dedup, name, record_assignment_count)
    texts = [
        mutate_text(BASE, 8, 0),
        *(mutate_text(BASE, 1, i) for i in range(1, 2000)),
    ]
    assert set(values(find_near_duplicates(documents(spark, texts)), "class_id")) == {
        0,
        1,
    }
    assert sum(assignment_counts) < 5 * len(texts)


def test_many_texts_sharing_one_id_are_partitioned_into_bounded_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 50_000)
    max_tile_sizes = []

    def record_max_tile_size(assignments_df, *keys):
        max_tile_sizes.append(
            max(values(assignments_df.groupBy(*keys).count(), "count"), default=0)
        )
        return deal(assignments_df, *keys)

    monkeypatch.setattr(near_dedup, "deal", record_max_tile_size)
    same_id_rows = [(1000, random_text(i, 150)) for i in range(300)]
    near_duplicates = [
        (i, mutate_text(text, 1, i)) for i, (_, text) in enumerate(same_id_rows)
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [*same_id_rows, *near_duplicates, (2000, random_text(2000, 150))],
    )

    clusters_df = find_near_duplicates(docs.coalesce(4))

    assert values(clusters_df, "doc_id", "class_id") == [
        *((i, 0) for i in range(300)),
        (1000, 0),
        (2000, 2000),
    ]
    assert max(max_tile_sizes) < 40


def test_texts_without_spaces_are_compared_by_character(spark):
    text = ideographs(1, 519)
    texts = [
        text,
        f"{text[:200]}x{text[201:]}",
        ideographs(2, 519),
        text[:300],
        "ab漢字cd か",
        "ab 漢 字 cd か",
    ]
    spaced = [" ".join(text) for text in texts[:4]]
    expected = [[weighted_jaccard(a, b) for a in spaced] for b in spaced]
    assert similarities(pa.array(texts), 5)[:4, :4] == pytest.approx(np.array(expected))
    assert values(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        0,
        2,
        3,
        4,
    ]


def test_without_broadcasts_only_texts_that_share_a_bucket_are_shuffled(
    spark, as_if_large
):
    distinct = [random_text(i, 4000) for i in range(400)]
    texts = [
        *distinct,
        *distinct[:200],
        *(mutate_text(text, 5, 0) for text in distinct[:4]),
    ]
    with spark_work(spark) as metrics:
        deduplicated = values(
            drop_near_duplicates(documents(spark, texts)), "doc_id", "text"
        )
    assert deduplicated == list(enumerate(distinct))
    assert metrics.shuffled_bytes < 0.15 * sum(map(len, texts))


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (-7, 1, 3, 4, 5, 1 << 62, None)
    ]


def test_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
