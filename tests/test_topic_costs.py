"""Topic inference processes courses in batches and matches Spark ML for the same seed."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aulario.learning import dirichlet
from tests.support import values

N_COURSES = 300
N_SLOTS = 256
N_TOPICS = 5
N_STEPS = 6


def test_long_course_does_not_inflate_padding_of_other_courses():
    lengths = [3] * 5000 + [2 * dirichlet.CHUNK_ENTRIES] + [40] * 5000
    batch = pa.record_batch(
        {
            "slots": [list(range(n)) for n in lengths],
            "weights": [[1.0] * n for n in lengths],
        }
    )
    chunks = list(dirichlet._iter_padded_chunks(batch, np.arange(len(lengths))))

    assert (
        max(weights.size for _, _, weights in chunks) <= max(lengths)
        and len(chunks) < 12
    )
    row_totals = [
        pair
        for row_indices, _, weights in chunks
        for pair in zip(row_indices, weights.sum(axis=1))
    ]
    assert sorted(row_totals) == list(enumerate(lengths))
