"""Term-frequency vectors (``map<term, count>``), the basis of all similarity calculations.

Unlike index tokens, terms have at least two characters, may contain underscores, exclude stop words,
and have compatibility characters such as ligatures decomposed (NFKD).
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from aulario.functions.rowwise import nondeterministic_udf, rowwise_udf
from aulario.functions.scoring import UNSHARED_IDF
from aulario.functions.sparse import pair_cosines

# Default stop words: Spanish function words with accents removed.
SPANISH_STOP_WORDS = frozenset("""
    a al algo algunas algunos ante antes aquel aquella aquellas aquellos aqui asi aun aunque bajo
    bien cada como con contra cual cuales cuando de del desde donde dos durante e el ella ellas ello
    ellos en entre era erais eramos eran eres es esa esas ese eso esos esta estaba estabais
    estabamos estaban estoy estas este esto estos fin fue fueron fuimos ha haber habia habiais
    habiamos habian habra habran habria habrian han hasta hay haya he hemos hizo la las le les lo
    los mas me mi mis mucho muy nada ni no nos nosotras nosotros nuestra nuestras nuestro nuestros o
    os otra otras otro otros para pero poco por porque que quien quienes se sea sean segun ser si
    siempre sin sobre sois solamente solo somos son soy su sus tal tambien tampoco te ti tiene
    tienen toda todas todavia todo todos tu tus tuya tuyo un una uno unos usted ustedes va vamos van
    vosotras vosotros y ya
    """.split())

_NON_ASCII = re.compile(r"[^\x00-\x7f]")
_TERM = re.compile(r"\w\w+")


def extract_terms(text: str | None) -> list[str]:
    """Return the terms in order, including stop words. Runs in Python because Spark has no Unicode normalization."""
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    for mark in filter(unicodedata.combining, set(_NON_ASCII.findall(decomposed))):
        decomposed = decomposed.replace(mark, "")
    return _TERM.findall(decomposed)


def term_sequence(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the terms of ``text`` in order, excluding stop words."""

    def tokenize(value: str | None) -> list[str]:
        return [term for term in extract_terms(value) if term not in stop_words]

    return rowwise_udf(tokenize, "array<string>")(text)


def term_vector(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the term counts of ``text``. Keys are sorted so that equal counts produce identical maps."""

    def count_terms(value: str | None) -> list[tuple[str, int]]:
        return sorted(
            item
            for item in Counter(extract_terms(value)).items()
            if item[0] not in stop_words
        )

    return rowwise_udf(count_terms, "map<string, int>")(text)


def mass(vector: str) -> Column:
    """Return a vector's squared L2 norm (the sum of its squared values)."""
    return expr(
        f"aggregate(map_values({vector}), 0D, (total, n) -> total + double(n) * n)"
    )


def pair_tfidf_weights(a: str, b: str) -> Column:
    """Return TF-IDF weights as ``map<term, struct<a, b>>``, with IDF fitted on these two vectors only."""
    idf = f"IF(tf_a IS NULL OR tf_b IS NULL, {UNSHARED_IDF!r}D, 1D)"
    weights = f"struct(coalesce(tf_a, 0) * {idf} AS a, coalesce(tf_b, 0) * {idf} AS b)"
    return expr(f"map_zip_with({a}, {b}, (term, tf_a, tf_b) -> {weights})")


def cosine(a: str, b: str, unshared_idf: float = UNSHARED_IDF) -> Column:
    """Return the cosine similarity (0 to 1) of two vectors' ``pair_tfidf_weights``, or 0 if either is null or empty.

    For vectors that are already weighted, pass an ``unshared_idf`` of 1. Batches are vectorized with
    NumPy, which is about ten times as fast here as Spark's interpreted map functions.
    """

    def compute_cosines(batch_a: pa.Array, batch_b: pa.Array) -> pa.Array:
        return pa.array(pair_cosines(batch_a, batch_b, unshared_idf))

    return nondeterministic_udf(compute_cosines, "double")(a, b)
