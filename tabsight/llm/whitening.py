"""Whitening of embeddings with distributed block matrices.

The centred vectors become the rows of a BlockMatrix.  Its transpose times itself
gives the scatter of the dimensions, whose eigenvectors are found on the driver
(one number per pair of dimensions); a second product projects all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.llm.tables import stored
from tabsight.operators.ordered import row_numbers

#: Numbers in a block, about 4 MB; and columns in one at most.
BLOCK_VALUES, BLOCK_COLUMNS = 1 << 19, 1_024
#: Directions with less than this share of the largest variance are rounding errors, not components.
LEAST_VARIANCE = 1e-11


class Whitening(NamedTuple):
    """Rows (index, id, values), their number, sums per dimension, and components by falling variance."""

    rows: DataFrame
    n: int
    sums: list
    vectors: np.ndarray
    variances: np.ndarray
    total: float


def doubles(numbers: Iterable[float]) -> Column:
    """An array literal, built as one expression: many single ones would slow the planning of wide vectors."""
    return F.expr(f"cast(array({', '.join(f'{float(x)!r}D' for x in numbers)}) as array<double>)")


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (id, values) whose values are all finite, without those of another length than most have."""
    finite = vectors.where(F.col("values").isNotNull() & F.forall("values", lambda c: F.coalesce(
        ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < math.inf), F.lit(False))))
    length = finite.groupBy(F.size("values").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size("values") == (length["length"] if length else 0)).where(F.size("values") > 0)


def column_sums(rows: DataFrame) -> list:
    """The sum of every dimension of ``values``; exact for whole numbers."""
    found = rows.select(F.posexplode("values").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("s")).orderBy("at")
    return [r["s"] for r in found.collect()]


def _centred_blocks(rows: DataFrame, n: int, sums: list) -> BlockMatrix:
    means = doubles(float(s) / n for s in sums)
    centred = rows.select("index", array_to_vector(F.zip_with("values", means, lambda x, m: x.cast("double") - m)).alias("row"))
    columns = min(len(sums), BLOCK_COLUMNS)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row"), n, len(sums))
    return matrix.toBlockMatrix(max(BLOCK_VALUES // columns, 1), columns)


def covariance(rows: DataFrame, n: int, sums: list) -> np.ndarray:
    """Covariance (divisor n) of the dimensions of rows (index, values), centred before they are multiplied."""
    blocks = _centred_blocks(rows, n, sums)
    # The Scala method takes the number of tasks that share the summation over rows; the Python one would use one task.
    shares = min(math.ceil(n / blocks.rowsPerBlock), 10_000)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, shares)
    scatter = BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()
    return (scatter + scatter.T) / (2 * n)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Find the main components of all usable rows of (id, values: numbers); None if there is no usable row.

    Rows with a null list, or with null or non-finite values, are left out, as are
    rows of an uncommon length.  There are fewer components than asked for where
    the vectors vary in fewer directions, and none if all are equal.
    """
    numbered = row_numbers(usable(vectors.select("id", "values")), ["id", F.xxhash64("values")], name="index")
    rows = stored(numbered.withColumn("index", F.col("index") - 1), "whitening-rows")
    n = rows.count()
    if not n:
        return None
    sums = column_sums(rows)
    found = covariance(rows, n, sums)
    variances, axes = np.linalg.eigh(found)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)]
    return Whitening(rows, n, sums, axes[:, order], variances[order], float(np.trace(found)))


def whiten(model: Whitening) -> tuple[DataFrame, float]:
    """(index, whitened: one number per component) of the fitted rows, and how far their covariance is from the identity."""
    k = len(model.variances)
    if not k:
        return model.rows.select("index", F.array().cast("array<double>").alias("whitened")), 0.0
    blocks = _centred_blocks(model.rows, model.n, model.sums)
    scaled, height = model.vectors / np.sqrt(model.variances), blocks.colsPerBlock
    parts = [((i, 0), Matrices.dense(len(p), k, p.ravel(order="F")))
             for i, p in enumerate(scaled[at : at + height] for at in range(0, len(scaled), height))]
    weights = BlockMatrix(model.rows.sparkSession.sparkContext.parallelize(parts, 1), height, k, len(scaled), k)
    product = blocks.multiply(weights).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    projected = stored(found.select("index", vector_to_array("vector").alias("values")), "whitened")
    left = covariance(projected, model.n, column_sums(projected)) - np.eye(k)
    return projected.withColumnRenamed("values", "whitened"), float(np.abs(left).max())
