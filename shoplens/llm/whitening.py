"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the matrix of all vectors with the mean taken off. Each step multiplies X with a right
vector v, and the transpose of X with the left vector u = Xv that results. Spark does both
products in one pass over the vectors: a left vector has an entry for each row of X, so it is
never stored, only the coefficients w with u = Xw. For the same reason its inner products with
earlier left vectors follow from numbers that are known already. Both sides are orthogonalised
against all earlier vectors. The singular values and right singular vectors of the small
bidiagonal matrix then give the deviations and the components.

The driver holds a few vectors for each step, never anything that grows with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vectors import fixed_point, matrices
from shoplens.sinks.locations import fresh_location

# Residual of a component, as a share of the largest singular value, at which it is final.
TOLERANCE = 1e-14
# Directions with a smaller share of the variance than this count as constant.
CONSTANT = 1e-20
_LONG = (1 << 63) - 1


def principal_directions(product: Callable[[np.ndarray], np.ndarray], dimensions: int, total: float, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a matrix X, squared, and its right singular vectors, as rows.

    ``product`` maps w to the transpose of X times Xw; ``total`` is the sum of the squares of X.
    The steps go on until the residuals are negligible and what the steps haven't seen is too
    little for a further component, so that equal singular values are all found.
    """
    random = np.random.default_rng(0)
    right, left, images = (np.zeros((0, dimensions)) for _ in range(3))  # v, w, and the transpose of X times Xw
    diagonal, above = [], []
    following, beta = np.zeros(dimensions), 0.0
    while True:
        if beta * beta <= CONSTANT * total:  # nothing is left in reach of the last start
            beta, following = 0.0, random.standard_normal(dimensions)
            for _ in range(2):
                following -= (right @ following) @ right
            following /= np.linalg.norm(following)
        w = following - beta * left[-1] if beta else following
        image = product(w)
        for _ in range(2):
            overlap = left @ image
            w, image = w - overlap @ left, image - overlap @ images
        square = float(w @ image)
        alpha = np.sqrt(square) if square > CONSTANT * total else 0.0
        w, image = (w / alpha, image / alpha) if alpha else (0 * w, 0 * image)
        above.append(beta)
        diagonal.append(alpha)
        right, left, images = np.vstack((right, following)), np.vstack((left, w)), np.vstack((images, image))
        rest = image - alpha * following
        for _ in range(2):
            rest -= (right @ rest) @ right
        beta = float(np.linalg.norm(rest))
        u, sizes, v = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))
        kept = min(components, len(sizes))
        unseen = total - float(sizes @ sizes)
        final = kept == components and (beta * np.abs(u[-1, :kept]) <= TOLERANCE * sizes[0]).all() and unseen < sizes[kept - 1] ** 2
        if final or len(right) == dimensions:
            varied = sizes[:kept] ** 2 > CONSTANT * total
            return sizes[:kept][varied] ** 2, (v[:kept] @ right)[varied]
        following = rest / beta if beta else rest


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in matrices(batch.column(0)):
            yield pa.RecordBatch.from_pydict({"length": [matrix.shape[1]], "n": [len(rows)], "x": [matrix.tobytes()]}, pa.schema({"length": pa.int32(), "n": pa.int64(), "x": pa.binary()}))


def _totals(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all blocks: an array that doesn't grow with their number, added up by Spark."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                part = measure(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    added = blocks.select("x").mapInArrow(sums, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(added.collect())])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """The coordinates of each vector on the leading principal components, scaled to unit variance.

    ``vector_col`` holds arrays of ``bigint`` (see :func:`shoplens.llm.vectors.fixed_point`), so that
    means and deviations are exact. Returns a row for each vector and component, from 1:

    * ``n``: the number of vectors; the covariance has it as its divisor
    * ``deviation``: the squared distance to the mean times ``n`` squared, at most the largest ``bigint``
    * ``whitened``: the coordinate, and ``explained``: the component's share of the whole variance
    * ``identity_error``: how far any entry of the covariance of ``whitened`` is off the identity matrix

    Vectors that are NULL, or not as long as most others (the longer, if two lengths are equally
    common), take no part. Repeated rows and NULL ids count like all others. There are fewer
    components if the vectors vary in fewer directions, and no rows if all are equal. Other columns
    are not read, whatever their names.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("x")).where("x IS NOT NULL")
    location = fresh_location(spark, "packed-vectors")
    rows.select("x").mapInArrow(_pack, "length int, n bigint, x binary").write.parquet(location)
    blocks = spark.read.parquet(location)
    lengths = blocks.groupBy("length").agg(F.sum("n").alias("n"))
    length, n = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0)
    blocks = blocks.where(F.col("length") == length)

    schema = f"{id_col} {rows.schema['id'].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not length:
        return spark.createDataFrame([], schema)
    # High and low parts are added up apart, which can't overflow.
    halves = _totals(blocks, length, lambda x: np.concatenate(((x >> 24).sum(axis=0), (x & 0xFFFFFF).sum(axis=0))), "bigint")
    sums = [(int(high) << 24) + int(low) for high, low in halves.reshape(2, -1).T]
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    total = float(_totals(blocks, length, lambda x: np.array([np.square(centred(x)).sum()]))[0])
    if not total:
        return spark.createDataFrame([], schema)

    def product(w: np.ndarray) -> np.ndarray:
        return _totals(blocks, length, lambda x: centred(x).T @ (centred(x) @ w))

    squares, directions = principal_directions(product, length, total, components)
    scaled = (directions / np.sqrt(squares / n)[:, None]).T
    spread = _totals(blocks, length, lambda x: np.append(y := centred(x) @ scaled, np.ones((len(x), 1)), axis=1).T.dot(y).ravel()).reshape(-1, len(squares)) / n
    error = float(np.abs(spread[:-1] - np.outer(spread[-1], spread[-1]) - np.eye(len(squares))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in matrices(batch.column(1)):
                if x.shape[1] == length:
                    k = len(squares)
                    columns = [
                        batch.column(0).take(pa.array(np.repeat(places, k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(x) * k, n)),
                        pa.array(np.repeat(_deviations(x - whole, rest, n), k)),
                        pa.array((centred(x) @ scaled).ravel()),
                        pa.array(np.tile(squares / total, len(x))),
                        pa.array(np.full(len(x) * k, error)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(coordinates, schema)


def _deviations(off: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``(n * off - rest) ** 2`` over each row, exact up to the largest ``bigint``."""
    if off.shape[1] * (n * (int(np.abs(off).max()) + 1)) ** 2 <= _LONG:
        return np.square(n * off - rest).sum(axis=1)
    exact = [sum((n * x - r) ** 2 for x, r in zip(row, rest.tolist(), strict=True)) for row in off.tolist()]
    return np.array([min(x, _LONG) for x in exact])


def whitened_embeddings(spark, tables_dir: str, components: int = 8, scale: int = 1024, zero_point: int = 100_000) -> DataFrame:
    """All embeddings on their leading components, as fixed-point numbers whose codes start at ``zero_point``."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return whiten(vectors.select("vec_id", fixed_point(F.col("embedding"), scale, zero_point).alias("embedding")), components=components)
