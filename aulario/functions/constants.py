"""Array and map literals, and binary search over sorted array literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal. It is sent to the JVM as a single JSON string, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def range_index(key: Column, starts: Sequence[int | str | None]) -> Column:
    """Binary search the ascending ``starts`` for the zero-based index of the last one that is at most ``key``.

    The first start is never compared: its range also covers all smaller keys and null.
    """
    bounds = collection_literal(
        list(starts),
        "array<string>" if isinstance(starts[-1], str) else "array<bigint>",
    )
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(starts).bit_length()))], "array<int>"
    )
    index = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(get(bounds, acc + step) <= key, acc + step).otherwise(
            acc
        ),
    )
    return index if len(starts) > 1 else lit(0)
