"""The text rules of the full-text index and of interest lists."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
    translate,
)

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_TOKEN_CHARS = r"\p{L}\p{N}\p{Co}"
# A token as it stands in a text, with its combining accents.
RAW_TOKEN_PATTERN = rf"[{_TOKEN_CHARS}][{_TOKEN_CHARS}\x{{300}}-\x{{36f}}]*"
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))

# Lower-case Latin letters that decompose into a base letter and accents, and those base letters.
ACCENTED_LATIN = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
PLAIN_LATIN = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_LATIN
)


def strip(text: Column | str) -> Column:
    """Remove Unicode white space from both ends; ``trim`` knows only the plain space."""
    return btrim(text, lit(WHITE_SPACE))


def tokens(text: Column | str) -> Column:
    """Index tokens: runs of letters and numbers, lower-cased, without Latin accents."""
    folded = translate(lower(text), ACCENTED_LATIN + _COMBINING_ACCENTS, PLAIN_LATIN)
    return regexp_extract_all(folded, lit(f"[{_TOKEN_CHARS}]++"), 0)


def token_count(text: Column | str) -> Column:
    """The size of :func:`tokens`, without the cost of folding them."""
    return regexp_count(text, lit(RAW_TOKEN_PATTERN))


def phrase_key(text: Column | str) -> Column:
    """A phrase as the index sees it: its tokens joined by spaces, null if it has none."""
    return nullif(array_join(tokens(text), " "), lit(""))


def parse_interests(text: Column | str) -> Column:
    """Split at commas into stripped, lower-cased, non-empty interests. Repeats are kept."""
    return array_remove(transform(split(lower(text), ","), strip), "")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
