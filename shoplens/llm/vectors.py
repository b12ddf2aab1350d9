"""Embeddings as whole numbers, packed into blocks for array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components beyond this are cut to it; up to here doubles hold all whole numbers.
LARGEST = float(1 << 53)


def fixed_point(vector: Column, scale: int, zero_point: int = 0) -> Column:
    """``vector`` as an array of whole numbers, ``floor(scale * component) + zero_point``.

    NULL for a vector that is NULL or has a component that is NULL, NaN or infinite.
    """

    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def scaled(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * float(scale), F.lit(LARGEST)), F.lit(-LARGEST))) + F.lit(zero_point).cast("bigint")

    return F.when(~F.exists(vector, unusable), F.transform(vector, scaled))


def matrices(vectors: pa.Array, rows: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of an Arrow list array without NULLs, by length: their places in it and a matrix of at most ``rows`` rows."""
    lengths = vectors.value_lengths().to_numpy()
    values, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for at in range(0, len(places), rows):
            part = places[at : at + rows]
            yield part, values[starts[part][:, None] + np.arange(length)]
