"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Two directions are followed in turn: one over the components of the centred
rows X, one over the rows.  A direction v over components is known to every
task.  A direction over rows, Xv made orthogonal to the former ones, is as long
as the table; no task keeps or sends it.  Each derives its rows' part anew from
the coefficients found so far, and passes on sums only.  So a step reads the
cached rows once, and a lost executor costs no more than its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.vectors import matrix, usable
from tavola.sources.tables import read_table

COMPONENTS = 8
#: A component x counts as the whole number floor(SCALE * x) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Whole numbers from here on are refused, so that a batch's sums fit 64 bits.
LARGEST = 1 << 40
#: A direction whose length is so small a share of the largest is no direction but rounding.
NOTHING = 1e-12


@dataclass
class Whitening:
    """Mean and leading directions of ``rows`` vectors: ``axes`` has a unit vector in each column."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole-number vectors less their mean, without loss of digits to a large mean."""
        near = np.array([total // self.rows for total in self.sums], np.int64)
        rest = np.array([total % self.rows / self.rows for total in self.sums])
        return (vectors - near) - rest

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Uncorrelated coordinates of deviation one, a row for each vector."""
        return self.centred(vectors) @ self.axes / self.deviations

    def spread(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distance from the mean, in units of one over ``rows``, squared."""
        near = np.array([total // self.rows for total in self.sums], np.int64)
        rest = np.array([total % self.rows for total in self.sums], np.int64)
        apart = vectors - near
        if len(vectors) and (self.rows * (float(np.abs(apart).max()) + 1)) ** 2 * vectors.shape[1] >= 2.0**62:
            apart, rest = apart.astype(object), rest.astype(object)
        return ((self.rows * apart - rest) ** 2).sum(axis=1).tolist()


def whole(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """``vec_id`` and ``vector`` as whole numbers, of rows with finite components only."""
    too_large = F.raise_error(F.lit("a component is too large to whiten")).cast("long")
    number = lambda x: F.when(F.abs(x * scale) >= float(LARGEST), too_large).otherwise(F.floor(x * scale) + shift)
    return usable(vectors).withColumn("vector", F.transform("vector", number))


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of rows; each task sends one list of numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for size, block in zip(batch.column("size").to_pylist(), batch.column("block")):
                own = part(np.frombuffer(block.as_buffer()).reshape(size, -1))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    return matrix(rows.mapInArrow(summed, "sums array<double>").toArrow()["sums"]).sum(axis=0)


def _totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each component."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                rows += batch.num_rows
                sums = matrix(batch.column("vector")).sum(axis=0).astype(object) + sums
        if rows:
            yield pa.record_batch([pa.array([rows]), pa.array([list(map(Decimal, sums))], pa.list_(pa.decimal128(38, 0)))], names=["rows", "sums"])

    found = vectors.select("vector").mapInArrow(summed, "rows long, sums array<decimal(38,0)>").collect()
    return sum(one["rows"] for one in found), [int(sum(column)) for column in zip(*(one["sums"] for one in found))]


def _orthogonal(direction: np.ndarray, former: np.ndarray) -> np.ndarray:
    """What is left of a direction beside the former ones; the second pass removes what rounding leaves."""
    for _ in range(2):
        direction = direction - former @ (former.T @ direction)
    return direction


def bidiagonalise(rows: DataFrame, width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions V over components, and R with X V = U R for orthonormal U over rows.

    R is bidiagonal but for rounding, which its upper part takes in.  Where a
    direction leads nowhere new, as with repeated or zero deviations, a drawn
    one goes on.
    """
    draw = np.random.Generator(np.random.PCG64(5))
    right = np.zeros((width, 0))
    upper = np.zeros((steps, steps))
    back = np.zeros((width, 0))
    direction, largest = np.zeros(width), 0.0
    for step in range(steps):
        before = float(np.linalg.norm(direction))
        if before <= NOTHING * largest:
            before, direction = 0.0, _orthogonal(draw.standard_normal(width), right)
        direction = _orthogonal(direction / np.linalg.norm(direction), right)
        right = np.column_stack([right, direction / np.linalg.norm(direction)])

        def products(block: np.ndarray) -> np.ndarray:
            over_rows = block @ right
            for at in range(step):
                over_rows[:, at] -= over_rows[:, :at] @ upper[:at, at]
                over_rows[:, at] *= 1 / upper[at, at] if upper[at, at] else 0.0
            new = over_rows[:, step] = over_rows[:, step] - (before * over_rows[:, step - 1] if step else 0)
            return np.r_[over_rows.T @ new, block.T @ new]

        sums = _added(rows, products)
        shared, square, pulled = sums[:step], sums[step], sums[step + 1 :]
        length = np.sqrt(max(square - shared @ shared, 0.0))
        largest = max(largest, length, before)
        upper[:step, step] = shared
        upper[step - 1 : step, step] += before
        if length > NOTHING * largest:
            upper[step, step] = length
            back = np.column_stack([back, (pulled - back @ shared) / length])
        else:
            back = np.column_stack([back, np.zeros(width)])
        direction = _orthogonal(back[:, step], right)
    return right, upper


def fit(vectors: DataFrame, components: int = COMPONENTS, steps: int | None = None) -> tuple[Whitening, float] | None:
    """The leading directions of whole-number ``vector`` rows, and the largest error of the whitened covariance.

    Every step reads all rows once.  As many steps as the vectors have
    components, the default, leave nothing out; fewer approximate the largest
    deviations of wide vectors.  Directions without any deviation are left
    out, and there is no result without rows.
    """
    rows, sums = _totals(vectors)
    if not rows:
        return None
    width = len(sums)
    model = Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = model.centred(matrix(batch.column("vector")))
                yield pa.record_batch([pa.array([len(block)]), pa.array([block.tobytes()], pa.binary())], names=["size", "block"])

    centred = vectors.select("vector").mapInArrow(blocks, "size long, block binary").persist()
    try:
        square = float(_added(centred, lambda block: np.array([(block**2).sum()]))[0])
        right, upper = bidiagonalise(centred, width, min(steps or width, width))
        _, lengths, turned = np.linalg.svd(upper)
        held = min(components, int((lengths > 1e-9 * np.sqrt(square)).sum()))
        model.axes, model.deviations = right @ turned[:held].T, lengths[:held] / np.sqrt(rows)
        model.explained = lengths[:held] ** 2 / square if square else np.zeros(0)
        if not held:
            return model, 0.0

        def products(block: np.ndarray) -> np.ndarray:
            found = block @ model.axes / model.deviations
            return np.vstack([found.T @ found, found.sum(axis=0)])

        found = _added(centred, products).reshape(held + 1, held) / rows
        return model, float(np.abs(found[:held] - np.outer(found[held], found[held]) - np.eye(held)).max())
    finally:
        centred.unpersist()


def whiten(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Whitened coordinates of the vectors of ``table``, from rows with ``vec_id`` and ``embedding``.

    Components count as whole numbers (see ``whole``), which makes sums exact
    in any order.  Returns for each row and component ``vec_id``,
    ``component`` (from 1, by falling deviation), ``whitened``, ``explained``
    (share of all variance), ``n`` (vectors), ``deviation`` (sum of the
    squares of n * x less the sum of all x, an error if it does not fit a
    long) and ``identity_error`` (largest difference of the whitened
    coordinates' covariance from the identity).

    Null vectors and those with a null or non-finite component take no part.
    Shorter vectors are filled up with zeros, equal ones count each, and
    equal vectors throughout, like an empty table, give no rows.
    """
    vectors = whole(table, scale, shift)
    schema = "deviation long, whitened array<double>"
    fitted = fit(vectors, components)
    model, error = fitted if fitted else (None, 0.0)

    @F.arrow_udf(schema)
    def placed(rows: pa.Array) -> pa.Array:
        own = matrix(rows) if len(rows) else np.zeros((0, len(model.sums)), np.int64)
        fields = pa.array(model.spread(own), pa.int64()), pa.array(list(model.apply(own)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(fields, ["deviation", "whitened"])

    found = placed("vector") if model else F.lit(None).cast("struct<deviation: long, whitened: array<double>>")
    explained = F.array(*map(F.lit, model.explained.tolist())) if model and len(model.explained) else F.array(F.lit(None).cast("double"))
    return vectors.select("vec_id", found.alias("found")).select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight leading whitened coordinates of every vector."""
    return whiten(read_table(spark, base_dir, "embeddings"))
