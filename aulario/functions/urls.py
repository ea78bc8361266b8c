"""Extract the site from a URL and resolve relative links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract

from aulario.functions.sql import let, literal
from aulario.functions.text import WHITE_SPACE

# Captures scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PATTERN = r"(?s)([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)"
_PART_NAMES = ("scheme", "authority", "path", "query", "fragment")
# Square brackets are only valid around an IPv6 address.
_AUTHORITY_PATTERN = (
    r"\A(?:[^\[\]]*|//(?:[^\[\]]*@)?\[[0-9A-Fa-f.]*:[0-9A-Fa-f:.]*\](?::[0-9]*)?)\z"
)


def site(url: Column | str) -> Column:
    """Return the lowercased authority (between the first ``://`` and the path), or an empty string if absent."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def resolve_url_sql(base_url: str, href: str) -> str:
    """Return SQL that resolves ``href`` against ``base_url`` per RFC 3986, preserving case, query and fragment.

    Links to another site or scheme are left unchanged. Evaluates to null for a blank link, a malformed
    host, or a relative link without an absolute base URL.
    """

    def resolve_part(part: str) -> str:
        return f"IF(parts.own.{part} = '', parts.base.{part}, parts.own.{part})"

    def is_valid_authority(authority: str) -> str:
        return f"{authority} RLIKE {literal(_AUTHORITY_PATTERN)}"

    merged_path = """IF(parts.own.authority != '' OR startswith(parts.own.path, '/'),
        parts.own.path, regexp_extract(parts.base.path, '(?s)^(.*)/') || '/' || parts.own.path)"""
    absolute_url = f"""CASE
        WHEN {base_url} IS NULL OR written = '' THEN NULL
        WHEN parts.own.scheme != '' AND (parts.own.authority = ''
            OR lower(parts.own.scheme || parts.own.authority) != lower(parts.base.scheme || parts.base.authority))
        THEN IF({is_valid_authority("parts.own.authority")}, written, NULL)
        WHEN {resolve_part("scheme")} != '' AND {is_valid_authority(resolve_part("authority"))}
        THEN {resolve_part("scheme")} || {resolve_part("authority")} || IF(
            parts.own.authority || parts.own.path = '',
            parts.base.path || {resolve_part("query")},
            {_remove_dot_segments_sql(merged_path)} || parts.own.query) || parts.own.fragment END"""
    url_parts = f"struct({_split_url_sql('written')} AS own, {_split_url_sql(base_url)} AS base)"
    return let(
        "written",
        f"btrim({href}, {literal(WHITE_SPACE)})",
        let("parts", url_parts, absolute_url),
    )


def _split_url_sql(url: str) -> str:
    parts = [
        f"regexp_extract({url}, {literal(_URL_PATTERN)}, {i}) AS {name}"
        for i, name in enumerate(_PART_NAMES, 1)
    ]
    return f"struct({', '.join(parts)})"


def _remove_dot_segments_sql(path: str) -> str:
    """Return SQL that removes dot segments. Scanning right to left, each ``..`` drops the next regular segment."""
    reduced_segments = """aggregate(
        reverse(slice(segments, 2, size(segments))),
        struct(0 AS n_up, IF(size(segments) > 1 AND element_at(segments, -1) IN ('.', '..'), '/', '') AS tail),
        (done, segment) -> struct(
            greatest(done.n_up + CASE segment WHEN '..' THEN 1 WHEN '.' THEN 0 ELSE -1 END, 0) AS n_up,
            IF(done.n_up > 0 OR segment IN ('.', '..'), done.tail, '/' || segment || done.tail) AS tail))"""
    return let(
        "segments", f"split({path}, '/')", f"segments[0] || {reduced_segments}.tail"
    )
