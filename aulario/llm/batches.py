"""Arrow UDF helpers that process batches of text in size-bounded slices and return the results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from aulario.functions.rowwise import nondeterministic_udf
from aulario.llm.columns import null_to_empty

SLICE_BYTES = 1 << 20
# Added to each text's size, so that slices of very short texts have a bounded row count too.
_ROW_OVERHEAD_BYTES = 1 << 10


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding ``n_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // n_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_slices(
    func: Callable[[list[str]], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Compute a column by applying ``func`` to one slice of texts at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice.to_pylist()) for text_slice in iter_slices(texts)]
        )

    return nondeterministic_udf(process_batch, result_type)(sanitize_utf8(text))


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())
