"""Suggest "did you mean" corrections for query words that appear in no course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, length

from aulario.functions.text import tokens
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.sources.scratch import checkpoint


def suggest_spellings(
    vocabulary: DataFrame, requests: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` corrections for each out-of-vocabulary ``word``, ranked by document frequency.

    Uses symmetric deletion: two words match if deleting at most one character from each makes them equal,
    which covers a missing, extra, wrong or displaced letter. Candidates come from an equi-join on hashes of
    the deletion variants, computed in time and space linear in word length, and are verified on the strings.
    """
    vocabulary = checkpoint(
        _with_word_id(
            vocabulary.selectExpr("term AS suggestion", "n_courses"), "suggestion"
        )
    )
    query_words = requests.select(
        "query_id", explode(tokens("interests")).alias("word")
    )
    query_words = query_words.groupBy("word").agg(
        expr("count(DISTINCT query_id) AS n_requests")
    )
    unknown_words = query_words.join(vocabulary, expr("word = suggestion"), "left_anti")
    typos = SizedFrame.of(
        _with_word_id(unknown_words, "word"), longest="coalesce(max(length(word)), 0)"
    )
    pruned_vocabulary = vocabulary.filter(
        length("suggestion") <= typos.facts["longest"] + 1
    )
    typo_variants = SizedFrame.of(_hash_deletion_variants(typos.rows, "word"))
    pairs = SizedFrame.of(
        typo_variants.attach_to(
            _hash_deletion_variants(pruned_vocabulary, "suggestion"),
            "form",
            salt_by="suggestion_id",
        )
    )
    candidates = pairs.attach_to(
        vocabulary, "suggestion_id", salt_by="suggestion"
    ).join(typos.hinted(), "word_id")
    matches = candidates.filter(
        f"{_delete_char_sql('word')} = {_delete_char_sql('suggestion')}"
    )
    matches = matches.select("word", "n_requests", "suggestion", "n_courses").distinct()
    ranked = top(matches, ["word"], [desc("n_courses"), "suggestion"], k)
    return ranked.select("word", "n_requests", "rank", "suggestion", "n_courses")


def _with_word_id(words: DataFrame, word_col: str) -> DataFrame:
    return words.selectExpr("*", f"unhex(md5({word_col})) AS {word_col}_id")


def _delete_char_sql(word_col: str) -> str:
    return f"concat(left({word_col}, {word_col}_gap), substring({word_col}, {word_col}_gap + 2))"


def _hash_deletion_variants(words: DataFrame, word_col: str) -> DataFrame:
    """Return each distinct variant's hash (``form``) and deleted position, which is past the end for the intact word.

    A variant's hash is the XOR of its (character, position) hashes, so a running XOR yields all of them.
    """
    partition_clause = f"PARTITION BY {word_col}_id"
    explode_chars = f"posexplode(split({word_col} || ' ', '')) AS (at, letter)"
    chars = deal(words, f"{word_col}_id").selectExpr(f"{word_col}_id", explode_chars)
    char_hashes = chars.selectExpr(
        "*",
        *(
            f"IF(letter = ' ', 0, xxhash64(letter, at - {offset})) AS {name}"
            for offset, name in enumerate(("kept", "moved"))
        ),
    )
    variant_hash = f"bit_xor(moved) OVER ({partition_clause}) ^ bit_xor(kept ^ moved) OVER ({partition_clause} ORDER BY at) ^ kept AS form"
    return (
        char_hashes.selectExpr("*", variant_hash)
        .groupBy(f"{word_col}_id", "form")
        .agg(F.min("at").alias(f"{word_col}_gap"))
    )
