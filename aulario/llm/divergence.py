"""Term distribution divergence between corpus sources, using stripes and in-mapper combining (Lin and Dyer, 2010).

A *stripe* holds the statistics for one term in one language: its document frequency and its count in
each source. Each task aggregates its documents into a hash table of stripes and spills it when full,
so a term is shuffled once per spill regardless of its frequency. Stripes are then merged by key.
A merged stripe contains all sources, so its contribution to every divergence is computed without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from aulario.llm.batches import sanitize_utf8, iter_slices
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.sources.scratch import checkpoint

# A task spills once it has buffered this many distinct (term, source) pairs.
SPILL_ENTRIES = 500_000
# Target number of counts per tile of merged stripes: a fixed size or a per-source size, whichever is larger.
TILE_ENTRIES, TILE_ENTRIES_PER_SOURCE = 20_000, 32
_MATRIX_CELLS = 1 << 20

# Maps each UTF-8 byte to its normalized value, or to 0 if it is a term delimiter.
_TERM_BYTE_TABLE = np.uint8(
    [
        *(ord(char.lower()) * char.isalpha() for char in map(chr, range(128))),
        *range(128, 256),
    ]
)
_ENTRY_KEY_COLUMNS = ["lang", "term", "source"]
_STRIPE_SCHEMA = "lang string, term string, n_docs bigint, sources array<string>, counts array<bigint>"
_PARTIAL_RESULT_SCHEMA = (
    "lang string, source string, part string, item string, value bigint"
)


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing that returns probabilities as positive fixed-point integers.

    Computes ``1 + floor(scale * (count + prior) / (total + prior * n_terms))``.
    """

    prior: int = 5
    scale: int = 10**9

    def __call__(
        self, counts: np.ndarray, totals: np.ndarray | int, n_terms: int
    ) -> np.ndarray:
        counts = counts + self.prior
        if int(counts.max(initial=0)) * self.scale >= 1 << 63:
            counts = counts.astype(object)
        return (
            1 + counts * self.scale // np.maximum(totals + self.prior * n_terms, 1)
        ).astype(np.int64)


def compute_source_divergences(
    docs: DataFrame,
    min_docs: int = 30,
    top_terms: int = 50,
    smoothing: Smoothing = Smoothing(),
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Compare the term distributions of the sources in each language, using exact integer arithmetic.

    Returns ``lang, source, part, item, value, rank``. Terms are runs of lowercased ASCII letters and
    non-ASCII characters. A language's vocabulary is the terms found in at least ``min_docs`` of its documents.
    For part ``pair``, the items are all other sources in the language, and the value is the L1 distance
    between the two distributions over the vocabulary. For part ``term``, the items are the source's
    ``top_terms`` terms whose probability most exceeds the language-wide probability, and the value is
    that excess. Rows are ranked by descending value, with ties broken by UTF-8 order.

    A null text, language or source is treated as empty. A source with no vocabulary terms still gets pair
    rows, whose values are 0 if the vocabulary is empty. Texts are not truncated and rows are not deduplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    columns = {"lang": language_column, "source": source_column, "text": text_column}
    docs = docs.select(
        *(
            sanitize_utf8(col(column).cast("string")).alias(name)
            for name, column in columns.items()
        )
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _Tile(pa.Table.from_batches(list(batches)), smoothing).shares(
            top_terms
        )

    tiles = deal(
        _build_tiles(checkpoint(build_term_stripes(docs, min_docs))), "lang", "tile"
    )
    partials = checkpoint(
        tiles.groupBy("lang", "tile").applyInArrow(process_tile, _PARTIAL_RESULT_SCHEMA)
    )
    pair_sums = (
        partials.filter("part = 'pair'")
        .groupBy("lang", "part", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs = pair_sums.selectExpr(
        "lang",
        "part",
        "value",
        "stack(2, source, item, item, source) AS (source, item)",
    )
    pairs = symmetric_pairs.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank",
    )
    terms = top(
        partials.filter("part = 'term'"),
        ["lang", "source"],
        [desc("value"), "item"],
        top_terms,
    )
    return terms.unionByName(pairs)


def build_term_stripes(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return ``lang, term, n_docs, sources, counts`` for terms found in at least ``min_docs`` documents.

    ``docs`` must have non-null ``lang, source, text`` columns. Each language also gets a sentinel stripe
    for the empty term, which lists all of its sources with a count of 0.
    """
    spills = docs.mapInArrow(
        lambda batches: _aggregate_partition(batches, SPILL_ENTRIES), _STRIPE_SCHEMA
    )
    spills = spills.withColumn(
        "n_docs", expr("sum(n_docs) OVER (PARTITION BY lang, term)")
    )
    frequent_terms = spills.filter(f"n_docs >= {min_docs:d} OR term = ''")
    entries = frequent_terms.selectExpr(
        "lang",
        "term",
        "n_docs",
        "inline(arrays_zip(sources, counts)) AS (source, count)",
    )
    merged = (
        entries.groupBy("n_docs", *_ENTRY_KEY_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", "term", "n_docs")
    )
    stripes = merged.agg(expr("collect_list(struct(source, count)) AS stripe"))
    return stripes.selectExpr(
        "lang", "term", "n_docs", "stripe.source AS sources", "stripe.count AS counts"
    )


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], spill_entries: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        start = 0
        for texts in iter_slices(batch["text"]):
            buffer.append(_count_terms(batch.slice(start, len(texts))))
            start = start + len(texts)
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered >= 2 * spill_entries:
                buffer = [_sum_counts(buffer)]
                if (n_buffered := len(buffer[0])) >= spill_entries:
                    yield from _to_stripes(buffer.pop())
                    n_buffered = 0
    if buffer:
        yield from _to_stripes(_sum_counts(buffer))


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Return ``lang, term, source, n_docs, count`` for a batch. Every document adds the empty term with count 0."""
    terms, doc_idx = _tokenize(docs["text"])
    langs, sources, encoded_terms = (
        pc.dictionary_encode(values) for values in (docs["lang"], docs["source"], terms)
    )
    vocabulary = pa.concat_arrays([encoded_terms.dictionary, pa.array([""])])
    doc_idx = np.concatenate([doc_idx, np.arange(len(docs))])
    term_idx = np.concatenate(
        [encoded_terms.indices.to_numpy(), np.full(len(docs), len(vocabulary) - 1)]
    )
    group_ids = (
        langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary)
        + sources.indices.to_numpy()
    )
    # The document index is the least significant part of the key, so one sort gives term and document frequencies.
    keys, counts = np.unique(
        (group_ids[doc_idx] * len(vocabulary) + term_idx) * len(docs) + doc_idx,
        return_counts=True,
    )
    starts = np.flatnonzero(np.diff(keys // len(docs), prepend=-1))
    first_doc_idx = keys[starts] % len(docs)
    term_idx = keys[starts] // len(docs) % len(vocabulary)
    return pa.table(
        {
            "lang": docs["lang"].take(first_doc_idx),
            "term": vocabulary.take(term_idx),
            "source": docs["source"].take(first_doc_idx),
            "n_docs": np.diff(starts, append=len(keys)),
            "count": np.add.reduceat(counts, starts) * (term_idx < len(vocabulary) - 1),
        }
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into terms and return the terms with the index of the text each came from."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalized = _TERM_BYTE_TABLE[
        np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    ]
    in_term = normalized != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(normalized[in_term])
    )
    cumulative_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in encoded])
    )
    return terms, np.repeat(
        np.arange(len(texts)), np.diff(cumulative_counts, prepend=0)
    )


def _sum_counts(parts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(parts)
        .group_by(_ENTRY_KEY_COLUMNS, use_threads=False)
        .aggregate([("n_docs", "sum"), ("count", "sum")])
    )
    return sums.rename_columns({"n_docs_sum": "n_docs", "count_sum": "count"}).select(
        parts[0].column_names
    )


def _to_stripes(entries: pa.Table) -> list[pa.RecordBatch]:
    by_term = entries.group_by(["lang", "term"], use_threads=False)
    stripes = by_term.aggregate(
        [("n_docs", "sum"), ("source", "list"), ("count", "list")]
    )
    renamed = stripes.rename_columns(
        {"n_docs_sum": "n_docs", "source_list": "sources", "count_list": "counts"}
    )
    return renamed.select(["lang", "term", "n_docs", "sources", "counts"]).to_batches(
        max_chunksize=1 << 16
    )


def _build_tiles(stripes: DataFrame) -> DataFrame:
    """Hash-partition each language's stripes into tiles. Source totals go to every tile under the empty term."""
    entries = stripes.selectExpr(
        "lang", "inline(arrays_zip(sources, counts)) AS (source, count)"
    )
    totals = entries.groupBy("lang", "source").agg(expr("array(sum(count)) AS counts"))
    totals = totals.selectExpr(
        "lang", "'' AS term", "array(source) AS sources", "counts"
    )
    tile_size_expr = (
        f"greatest({TILE_ENTRIES}, {TILE_ENTRIES_PER_SOURCE}L * max(size(sources)))"
    )
    language_stats = stripes.groupBy("lang").agg(
        expr("count_if(term != '') AS n_terms"),
        expr(f"ceil(sum(size(sources)) / {tile_size_expr}) AS n_tiles"),
    )
    rows = stripes.filter("term != ''").select(*totals.columns).union(totals)
    tile_ids_expr = (
        "IF(term = '', sequence(0, n_tiles - 1), array(pmod(xxhash64(term), n_tiles)))"
    )
    with_stats = SizedFrame.of(language_stats).attach_to(
        rows, "lang", salt_by="term, sources"
    )
    return with_stats.selectExpr(
        *totals.columns, "n_terms", f"explode({tile_ids_expr}) AS tile"
    )


class _Tile:
    """A subset of one language's merged stripes, as a sparse term-by-source probability matrix with sorted axes."""

    def __init__(self, rows: pa.Table, smoothing: Smoothing):
        self.lang, self.n_terms, self.number = (
            rows[name][0].as_py() for name in ("lang", "n_terms", "tile")
        )
        source_totals, stripes = rows.filter(pc.field("term") == ""), rows.filter(
            pc.field("term") != ""
        ).sort_by("term")
        source_totals = pa.table(
            {
                name: pc.list_flatten(source_totals[name])
                for name in ("sources", "counts")
            }
        ).sort_by("sources")
        totals = source_totals["counts"].to_numpy()
        counts = pc.list_flatten(stripes["counts"]).to_numpy()
        self.sources = source_totals["sources"].combine_chunks()
        self.terms = stripes["term"].combine_chunks()
        self.widths = pc.list_value_length(stripes["counts"]).to_numpy()
        self.starts = self.widths.cumsum() - self.widths
        self.term_no = np.repeat(np.arange(len(stripes)), self.widths)
        self.source_no = pc.index_in(
            pc.list_flatten(stripes["sources"]), self.sources
        ).to_numpy()
        self.present = smoothing(counts, totals[self.source_no], self.n_terms)
        self.absent = smoothing(np.zeros_like(totals), totals, self.n_terms)
        self.overall = smoothing(
            np.add.reduceat(counts, self.starts), totals.sum(), self.n_terms
        )

    def shares(self, top_terms: int) -> Iterator[pa.RecordBatch]:
        """Yield this tile's partial pairwise distances and top terms for each source."""
        by_source = np.argsort(self.source_no, kind="stable")
        ends = np.bincount(self.source_no, minlength=len(self.sources)).cumsum()
        for source, entries in enumerate(np.split(by_source, ends[:-1])):
            distances = self._gaps(source, entries)
            other_sources = np.flatnonzero(
                (distances != 0)
                | (np.arange(len(distances)) > source) & (self.number == 0)
            )
            first = np.minimum(other_sources, source)
            second = np.maximum(other_sources, source)
            yield self._rows(
                "pair", first, self.sources.take(second), distances[other_sources]
            )
            excess = self.present[entries] - self.overall[self.term_no[entries]]
            top_idx = np.argsort(-excess, kind="stable")[
                : min(top_terms, np.count_nonzero(excess > 0))
            ]
            terms = self.terms.take(self.term_no[entries[top_idx]])
            yield self._rows(
                "term", np.full(len(top_idx), source), terms, excess[top_idx]
            )

    def _gaps(self, source: int, entries: np.ndarray) -> np.ndarray:
        """Return the contribution of a source's terms to its L1 distance from each other source.

        Tile 0 initializes each distance to a baseline that assumes neither source contains any term. Each term
        then adds a correction via the first source of the pair that contains it, so only nonzero counts are visited.
        """
        n_sources = len(self.sources)
        baseline = np.abs(self.absent - self.absent[source])
        distances = (
            self.n_terms
            * baseline
            * ((np.arange(n_sources) > source) & (self.number == 0))
        )
        for chunk in np.array_split(
            entries, 1 + len(entries) * n_sources // _MATRIX_CELLS
        ):
            widths = self.widths[self.term_no[chunk]]
            starts = self.starts[self.term_no[chunk]]
            row_idx = np.repeat(np.arange(len(chunk)), widths)
            stripe_entries = (
                np.arange(len(row_idx)) + (starts - widths.cumsum() + widths)[row_idx]
            )
            source_probs = self.present[chunk]
            other_idx = self.source_no[stripe_entries]
            diffs = np.abs(source_probs[:, None] - self.absent)
            diffs[row_idx, other_idx] = np.where(
                other_idx > source,
                np.abs(source_probs[row_idx] - self.present[stripe_entries]),
                baseline[other_idx],
            )
            distances += diffs.sum(axis=0) - len(chunk) * baseline
        return distances

    def _rows(
        self, part: str, source_idx: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        lang = pa.repeat(self.lang, len(items))
        parts = pa.repeat(part, len(items))
        names = ["lang", "source", "part", "item", "value"]
        return pa.record_batch(
            [lang, self.sources.take(source_idx), parts, items, pa.array(values)],
            names=names,
        )
