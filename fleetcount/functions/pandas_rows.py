"""Row-wise Python work over Arrow batches, for steps no built-in expression can do
(pixels, codecs, inference).  Spark still partitions, schedules and retries the work."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Spark hands rows over in Arrow batches of bounded size; what they decode to can be many
# times larger, so results go back in pieces of this many rows.
PIECE_ROWS = 64


def in_pieces(rows: Iterable, names: list[str]) -> Iterator[pd.DataFrame]:
    """``rows`` (dicts or tuples) as frames of at most ``PIECE_ROWS``, made as they are read."""
    rows = iter(rows)
    while piece := list(islice(rows, PIECE_ROWS)):
        yield pd.DataFrame(piece, columns=names)


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType,
             setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``fn(row, state)`` to each row (as a dict); it yields output rows as dicts.

    ``setup`` runs once per task (e.g. to build a detector) and its result is passed as
    ``state``.  Memory stays bounded by an input batch and a piece of the output.
    """
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for batch in batches:
            yield from in_pieces((out for row in batch.to_dict("records") for out in fn(row, state)), names)

    return df.mapInPandas(run, schema)


def clean(value):
    """pandas NA/NaN/NaT to None."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value
