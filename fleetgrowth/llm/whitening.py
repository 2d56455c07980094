"""Whitening of vectors along their main directions, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X that stays on the workers.
Each step makes two products with it, ``u = Xv`` and ``X'u``, in one pass over
the data, and makes their results orthogonal to all earlier ones.  What comes out
is a small matrix with two diagonals whose singular vectors lead back to the
directions of greatest variance.

The long vectors ``u`` are never stored.  Each is X times a short vector ``y``,
and with the known products ``X'u`` short vectors are enough to keep new ones
orthogonal to those before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.llm.storage import staged

COMPONENTS = 16
NEGLIGIBLE = 1e-12


def matrix_of(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists of a column, all ``width`` long and without nulls, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sums(table: DataFrame, parts: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The element-wise sum of what ``parts`` makes of each batch of ``table``.

    Workers add up their own batches, and Spark adds up the workers'.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(sum(parts(batch) for batch in batches if batch.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.astype(float))], ["place", "value"])

    found = table.mapInArrow(added, "place int, value double").groupBy("place").agg(F.sum("value")).collect()  # as many rows as sums
    out = np.zeros(len(found))
    for place, value in found:
        out[place] = value
    return out


class Centred:
    """Distinct vectors of whole numbers less their mean, in blocks on the workers."""

    def __init__(self, distinct: DataFrame, width: int):
        whole = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
        totals = whole.agg(F.count("*").alias("n"), F.sum(F.col("entry").cast("decimal(38,0)")).alias("total")).collect()  # a row a dimension
        self.width, self.count = width, totals[0]["n"]
        self.totals = [int(t) for _, _, t in sorted(totals)]
        self.base = np.array([t // self.count for t in self.totals], np.int64)
        self.rest = np.array([float(Fraction(t % self.count, self.count)) for t in self.totals])
        base = self.base

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = matrix_of(batch.column(0), width) - base
                kind = np.result_type(np.min_scalar_type(int(near.min(initial=0))), np.min_scalar_type(-int(near.max(initial=0)) - 1))
                yield pa.RecordBatch.from_arrays([pa.array([near.astype(kind).tobytes()]), pa.array([kind.str])], ["block", "kind"])

        self.blocks = staged(distinct.select("x").mapInArrow(blocks, "block binary, kind string"), "whitening")

    def sums(self, parts: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of what ``parts`` makes of each block of centred rows."""
        width, rest = self.width, self.rest

        def each(batch: pa.RecordBatch) -> np.ndarray:
            return sum(parts(np.frombuffer(b, k).reshape(-1, width) - rest) for b, k in zip(*(c.to_pylist() for c in batch.columns)))

        return sums(self.blocks, each)

    def product(self, short: np.ndarray) -> tuple[float, np.ndarray]:
        """The length of ``u = X short``, and ``X'u``."""

        def both(rows: np.ndarray) -> np.ndarray:
            u = rows @ short
            return np.append(rows.T @ u, u @ u)

        found = self.sums(both)
        return float(np.sqrt(found[-1])), found[:-1]


def orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the columns of ``to``; the second turn removes what rounding left."""
    for _ in range(2):
        vector = vector - to @ (to.T @ vector)
    return vector


def bidiagonalised(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, wanted: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The greatest singular values of X, falling, and its right singular vectors as columns.

    Takes a step a dimension, or fewer if ``tolerance`` is above zero: then it
    stops once the ``wanted`` greatest values are as exact as that, in parts of
    the greatest.  Values that are equal are only all found without it.
    """
    rng = np.random.default_rng(0)
    fresh = lambda known: (lambda v: v / np.linalg.norm(v))(orthogonal(rng.standard_normal(width), known))
    right, short, back = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    small = np.zeros((width, width))
    v, beta, greatest = fresh(right), 0.0, 0.0
    for step in range(width):
        right = np.column_stack([right, v])
        y = v - beta * short[:, -1] if step else v
        for _ in range(2):
            y = y - short @ (back.T @ y)  # X y is then orthogonal to all earlier u
        alpha, along = product(y)
        greatest = max(greatest, alpha)
        if alpha <= NEGLIGIBLE * greatest or not alpha:
            alpha, y, along = 0.0, np.zeros(width), np.zeros(width)
        else:
            y, along = y / alpha, along / alpha
        short, back = np.column_stack([short, y]), np.column_stack([back, along])
        small[step, step] = alpha
        if step + 1 == width:
            break
        v = orthogonal(along, right)
        beta = float(np.linalg.norm(v))
        if tolerance and step + 1 >= wanted:
            left, values, _ = np.linalg.svd(small[: step + 1, : step + 1])
            if (beta * np.abs(left[-1, :wanted]) <= tolerance * values[0]).all():
                break
        if beta <= NEGLIGIBLE * greatest:
            v, beta = fresh(right), 0.0
        else:
            v = orthogonal(v / beta, right)
            v /= np.linalg.norm(v)
        small[step, step + 1] = beta
    size = right.shape[1]
    _, values, turned = np.linalg.svd(small[:size, :size])
    return values, right @ turned.T


def whitened(vectors: DataFrame, vector: str = "vector", key: str = "vec_id", components: int = COMPONENTS, tolerance: float = 0.0) -> DataFrame:
    """``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of every row and component.

    ``vector`` holds whole numbers.  Directions and variances are those of the
    distinct vectors, of which there are ``n``, and every row is measured along
    them.  ``whitened`` has mean 0 and variance 1 over the distinct vectors and
    no correlation between components; ``identity_error`` is the greatest error
    in that.  ``deviation`` is the squared distance from the mean, times n
    squared, exact.  ``explained`` is the component's share of the variance.

    Rows whose vector is null, has a null entry, or is of another length than
    most are left out.  Repeated rows and keys keep a row each.  Directions
    without variance have no component, so equal vectors alone give no rows.
    """
    kind = vectors.schema[key].dataType
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<long>").alias("x"))
    rows = rows.where("size(x) > 0 and not exists(x, e -> e is null)")
    schema = T.StructType(
        [T.StructField("key", kind), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0))]
        + [T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error")]
    )
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    width = common["width"]
    rows = rows.where(F.size("x") == width)
    centred = Centred(staged(rows.select("x").distinct(), "whitening"), width)
    count, totals, base, rest = centred.count, centred.totals, centred.base, centred.rest
    values, directions = bidiagonalised(centred.product, width, components, tolerance)
    some = values > max(values[0] * np.sqrt(NEGLIGIBLE), 0.0)
    values, directions = values[some][:components], directions[:, some][:, :components]
    scales = directions * (np.sqrt(count) / values)
    size = len(values)

    def moments(block: np.ndarray) -> np.ndarray:
        turned = block @ scales
        return np.concatenate([(turned.T @ turned).ravel(), turned.sum(axis=0), [(block * block).sum()]])

    found = centred.sums(moments)
    mean = found[size * size : -1] / count
    covariance = found[: size * size].reshape(size, size) / count - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(size)).max(initial=0))
    explained = values**2 / found[-1] if size else values

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = np.array([t - count * int(b) for t, b in zip(totals, base)], object)
        for batch in batches:
            near = matrix_of(batch.column(1), width) - base
            if (int(np.abs(near).max(initial=0)) + 1) ** 2 * count**2 * width < 1 << 63:
                apart = count * near - offset.astype(np.int64)
                squares = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                apart = count * near.astype(object) - offset
                squares = pa.array([Decimal(int(s)) for s in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            turned = (near - rest) @ scales
            again = pa.array(np.repeat(np.arange(len(near)), size))
            columns = [
                batch.column(0).take(again),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(near))),
                pa.array(np.full(len(again), count)),
                squares.take(again),
                pa.array(turned.ravel()),
                pa.array(np.tile(explained, len(near))),
                pa.array(np.full(len(again), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(measured, schema).withColumnRenamed("key", key)
