"""Embeddings as array columns, and as matrices inside tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, floor, transform

# Embeddings are rounded down to this many steps per unit, so that their sums and distances are exact.
STEPS_PER_UNIT = 256


def is_finite(vector: str) -> Column:
    """Whether a vector is there and has no null, infinite or NaN entry. Never null."""
    # A search that finds nothing in an array with a null is null. Unlike a lambda, it stays in generated code.
    entries = col(vector).cast("array<double>")
    nan, above, below = (
        array_contains(entries, value) for value in (math.nan, math.inf, -math.inf)
    )
    return (nan | above | below).eqNullSafe(False)


def quantise(vector: str, steps: int = STEPS_PER_UNIT) -> Column:
    """Each entry as the number of whole steps that it holds."""
    return transform(vector, lambda entry: floor(entry.cast("double") * steps))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """One row per vector. Missing and null entries are zeros; no vector may be longer than `width`."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of exactly that many, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        pending = pa.Table.from_batches([*held, batch])
        while len(pending) >= rows:
            yield pending.slice(0, rows)
            pending = pending.slice(rows)
        held = pending.to_batches()
    if any(map(len, held)):
        yield pa.Table.from_batches(held)
