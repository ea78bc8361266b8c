"""Known-item search evaluation without manual labels: hold out the titles, query each one, and rank its course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    get,
    lower,
    size,
    split,
)

from aulario.functions.text import WHITE_SPACE, tokens
from aulario.operators.index import scan_index
from aulario.operators.own_ranks import rank_target_courses
from aulario.operators.ranking import Relevance
from aulario.operators.search import DEFAULT_TOP_K, SearchBatch
from aulario.operators.similarity import StopWords
from aulario.operators.thesaurus import Thesaurus
from aulario.session import run_concurrently
from aulario.sources.schemas import INDEXED_FIELDS
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate


def find_by_own_title(
    courses: DataFrame,
    thesaurus: Thesaurus,
    stop_words: StopWords,
    k: int = DEFAULT_TOP_K,
) -> tuple[DataFrame, float | None]:
    """Return ``course_id, score, rank`` for each course queried by its own title, and the mean reciprocal rank (MRR).

    The score is null if the course doesn't match. The rank is null outside the top ``k`` and counts as 0 in
    the MRR. There is one request per course, so ranks are computed by counting rather than from full result lists.
    """
    index = scan_index(courses, [name for name in INDEXED_FIELDS if name != "title"])
    searches = SearchBatch.of(build_title_requests(courses, stop_words), thesaurus, k)
    relevance, targets = run_concurrently(
        courses.sparkSession,
        lambda: Relevance.of(index, searches.asked),
        lambda: checkpoint(
            searches.requests.selectExpr("list_id", "query_id AS course_id")
        ),
    )
    results = targets.join(
        rank_target_courses(relevance, targets, k).hint("merge"),
        targets.columns,
        "left",
    )
    results, metrics = checkpoint_and_aggregate(
        results.select("course_id", "score", "rank"), mrr="avg(coalesce(1D / rank, 0))"
    )
    return results, metrics["mrr"]


def build_title_requests(courses: DataFrame, stop_words: StopWords) -> DataFrame:
    """Build one request per course, using the distinct words of its title, minus stop words, as the interests."""

    def is_not_stop_word(word: Column) -> Column:
        return (size(tokens(word)) != 1) | ~get(tokens(word), 0).isin(
            set(stop_words) - {None}
        )

    words = F.filter(
        array_distinct(split(lower("title"), f"[,{WHITE_SPACE}]")), is_not_stop_word
    )
    return courses.select(
        col("course_id").alias("query_id"), array_join(words, ",").alias("interests")
    )
