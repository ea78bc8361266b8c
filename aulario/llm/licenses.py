"""License detection using a positional inverted index of each notice's rarest words. Runs entirely in the JVM.

The first pass computes the document frequency of every word in the notices. Each notice's rarest words
become its postings, ``word -> (notice, offset)``. The second pass looks up each document's words in the
index. Two postings that agree on a notice's start position, within a few words, form a candidate match,
which is then verified. The index size depends only on the notices and it is embedded in the query plan,
so no text or word positions are shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from aulario.functions.constants import collection_literal
from aulario.llm.columns import (
    null_to_empty,
    unpack_passthrough_columns,
    pack_passthrough_columns,
)
from aulario.llm.license_notices import NOTICES, Notice

# Matches runs of ASCII letters, digits and non-ASCII characters. Assumes A-Z have already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_TYPE = (
    "map<string, array<struct<notice: int, offset: int, is_anchor: boolean>>>"
)
_TEMPLATES_TYPE = """array<struct<
    label: string, max_changes: int, idf: double,
    words: array<struct<word: string, idf: double>>, keys: array<struct<offset: int, words: array<string>>>
>>"""


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    max_changed: float = 0.2,
    max_shift: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Detect license notices and add ``n_words, matches, labels, score``, overwriting columns with those names.

    A notice is aligned on its first key phrase. It matches if its other key phrases appear intact within
    ``max_shift`` words of their expected positions, and at most a ``max_changed`` fraction of its words is
    missing within the same tolerance. This allows for word substitutions, insertions and deletions.

    ``matches`` lists all matches in order, including overlapping ones. Each has ``start`` (0-based word offset),
    ``notice`` (index into ``notices``), ``label`` and ``score`` (the IDF-weighted fraction of the notice that
    is present). ``labels`` holds the sorted distinct labels, and the row's ``score`` is the highest match score.

    Null text is treated as empty. Rows with no match get empty arrays and a score of 0. Texts are not
    truncated, duplicate rows get the same result, and empty input produces empty output.
    """
    templates = _build_templates(
        docs.select(_words(text_column).alias("words")), notices, max_changed
    )
    postings = _build_postings(templates)
    packed_df = pack_passthrough_columns(docs, words=_words(text_column))
    words = col("words")
    votes = col("votes")
    shifts = lit(list(range(-max_shift, max_shift + 1)))

    def lookup_votes(position: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            return _named_struct(
                notice=posting.notice,
                start=position - posting.offset,
                is_anchor=posting.is_anchor,
            )

        return transform(
            collection_literal(postings, _POSTINGS_TYPE)[words[position]], to_vote
        )

    def is_candidate(vote: Column, i: Column) -> Column:
        def is_aligned(neighbor: Column) -> Column:
            return (neighbor.notice == vote.notice) & (
                F.abs(neighbor.start - vote.start) <= max_shift
            )

        return vote.is_anchor & exists(
            array(get(votes, i - 1), get(votes, i + 1)), is_aligned
        )

    def matches_at(phrase: Column, position: Column) -> Column:
        return array_min(
            transform(phrase, lambda word, i: word.eqNullSafe(get(words, position + i)))
        )

    def matches_near(phrase: Column, position: Column) -> Column:
        return exists(shifts, lambda shift: matches_at(phrase, position + shift))

    def verify_candidate(vote: Column) -> Column:
        template = collection_literal(templates, _TEMPLATES_TYPE)[vote.notice]
        missing_words = F.filter(
            template.words,
            lambda expected, i: ~matches_near(array(expected.word), vote.start + i),
        )
        score = (
            1
            - aggregate(missing_words, lit(0.0), lambda acc, word: acc + word.idf)
            / template.idf
        )
        is_match = (
            matches_at(template.keys[0].words, vote.start + template.keys[0].offset)
            & forall(
                template.keys,
                lambda key: matches_near(key.words, vote.start + key.offset),
            )
            & (size(missing_words) <= template.max_changes)
        )
        return when(
            is_match,
            _named_struct(
                start=vote.start, notice=vote.notice, label=template.label, score=score
            ),
        )

    hit_positions = array_compact(
        transform(words, lambda word, position: when(word.isin(*postings), position))
    )
    packed_df = packed_df.withColumn(
        "votes", sort_array(flatten(transform(hit_positions, lookup_votes)))
    )
    matches = array_compact(transform(F.filter(votes, is_candidate), verify_candidate))
    # Wrap in explode() so the optimizer doesn't inline the expression into downstream filters and recompute it.
    packed_df = packed_df.withColumn("matches", explode(array(sort_array(matches))))
    summary_columns = {
        "n_words": size(words).cast("bigint"),
        "labels": sort_array(array_distinct("matches.label")),
        "score": coalesce(array_max("matches.score"), lit(0.0)),
    }
    return unpack_passthrough_columns(
        packed_df.withColumns(summary_columns), "n_words", "matches", "labels", "score"
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _words(text_column: str) -> Column:
    return regexp_extract_all(
        translate(null_to_empty(text_column), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _tokenize(wording: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, wording.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_templates(
    tokenized_df: DataFrame, notices: Sequence[Notice], max_changed: float
) -> list[dict]:
    """Build a match template for each notice, weighting its words by their IDF across all documents."""
    vocabulary = sorted(
        {word for notice in notices for word in _tokenize(notice.wording)}
    )
    # Append an empty-string sentinel to every document, so that its frequency is the total document count.
    doc_terms = array_append(
        array_distinct(F.filter("words", lambda word: word.isin(*vocabulary))), ""
    )
    doc_freq = defaultdict(
        int,
        tokenized_df.select(explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect(),
    )
    templates = []
    for notice in notices:
        tokens, key_phrases = _tokenize(notice.wording), _locate_key_phrases(notice)
        words = [
            {
                "word": word,
                "idf": 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word])),
            }
            for word in tokens
        ]
        n_required = len(
            {
                phrase["offset"] + i
                for phrase in key_phrases
                for i in range(len(phrase["words"]))
            }
        )
        max_changes = min(int(max_changed * len(words)), len(words) - n_required)
        total_idf = sum(word["idf"] for word in words)
        templates.append(
            {
                "label": notice.label,
                "max_changes": max_changes,
                "idf": total_idf,
                "words": words,
                "keys": key_phrases,
            }
        )
    return templates


def _locate_key_phrases(notice: Notice) -> list[dict]:
    tokens = _tokenize(notice.wording)
    key_phrases = []
    for phrase in map(_tokenize, notice.key_phrases or [notice.wording]):
        starts = [
            start
            for start in range(len(tokens))
            if phrase and tokens[start : start + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"A notice must have words and hold its key phrases: {notice}"
            )
        key_phrases.append({"offset": starts[0], "words": phrase})
    return key_phrases


def _build_postings(templates: list[dict]) -> dict[str, list[dict]]:
    """Index each notice's *anchor* (the rarest word of its first key phrase) and its rarest remaining words.

    Indexing ``max_changes + 1`` remaining words guarantees that every match has one to confirm the anchor.
    """
    postings = defaultdict(list)
    for notice_index, template in enumerate(templates):
        words, first_phrase = template["words"], template["keys"][0]
        offsets_by_idf = sorted(
            range(len(words)), key=lambda offset: -words[offset]["idf"]
        )
        anchor = next(
            offset
            for offset in offsets_by_idf
            if 0 <= offset - first_phrase["offset"] < len(first_phrase["words"])
        )
        other_offsets = [offset for offset in offsets_by_idf if offset != anchor]
        if len(other_offsets) <= template["max_changes"]:
            other_offsets = [anchor]
        for rank, offset in enumerate(
            [anchor, *other_offsets[: template["max_changes"] + 1]]
        ):
            postings[words[offset]["word"]].append(
                {"notice": notice_index, "offset": offset, "is_anchor": rank == 0}
            )
    return postings
