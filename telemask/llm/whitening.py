"""Whitening of embeddings: centred, uncorrelated components of unit variance.

Rows are centred and indexed into the blocks of a distributed ``BlockMatrix``. Its
transpose times itself is the scatter matrix, whose eigenvectors are found on the
driver (it has as many rows and columns as a vector has entries). A second product,
with the eigenvectors over the roots of their eigenvalues, projects all rows. A
third one measures how far the result's covariance is from the identity.

Vectors that are null or hold null or non-finite entries are dropped. So are those
of another length than most. Components without variance have no whitened form and
are left out: there are none for a single vector, or for equal ones. Repeated ids
all stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.storage import saved
from telemask.sources.tables import read_table

#: Rows and columns of a block.
BLOCK = 1024
MOST_COMPONENTS = 32
#: Components with less than this share of all variance count as having none.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    #: The input's other columns, and ``whitened``: an array with one number per component.
    rows: DataFrame
    #: Each component's share of all variance, falling.
    explained: list[float]
    #: The largest absolute entry of (covariance of whitened - identity).
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def usable_rows(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows with a usable vector of the usual length (the longer one of two equally frequent), and that length."""
    rows = df.filter(usable(F.col(column)))
    usual = rows.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0
    return rows.filter(F.size(column) == usual), usual


def product(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """left * right, with the sum over their common dimension dealt to ``parts`` tasks.

    The method of the Python class lacks that argument, and would put a product of
    few blocks into one task.
    """
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def covariance(rows: BlockMatrix, n: int, parts: int) -> np.ndarray:
    """Covariance (divisor n) of the columns of centred rows."""
    return product(rows.transpose(), rows, parts).toLocalMatrix().toArray() / n


def local_blocks(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix as one that others can be multiplied with."""
    blocks = [((i // BLOCK, 0), Matrices.dense(*part.shape, part.ravel(order="F"))) for i in range(0, len(matrix), BLOCK) for part in [matrix[i : i + BLOCK]]]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, 1), BLOCK, BLOCK, *matrix.shape)


def rows_of(spark: SparkSession, matrix: BlockMatrix) -> DataFrame:
    """(index, whitened) for every row of a matrix of one column of blocks."""
    blocks = spark.createDataFrame(matrix.blocks.map(lambda block: (block[0][0], block[1].numCols, bytearray(block[1].toArray().tobytes()))),
                                   "block long, width int, numbers binary", verifySchema=False)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, width, numbers in zip(*(batch[name].to_pylist() for name in ("block", "width", "numbers"))):
                values = np.frombuffer(numbers)
                n = len(values) // width
                yield pa.RecordBatch.from_arrays([pa.array(block * BLOCK + np.arange(n)), pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(values) + 1, width), pa.int32()), pa.array(values))], ["index", "whitened"])

    return blocks.mapInArrow(split, "index long, whitened array<double>")


def whiten(df: DataFrame, column: str, most_components: int = MOST_COMPONENTS) -> Whitening:
    """Whiten the vectors (arrays of numbers) in ``column``."""
    spark = df.sparkSession
    rows, length = usable_rows(df, column)
    place = F.monotonically_increasing_id()  # the partition above bit 33, and the row in it
    rows = saved(rows.withColumn(column, F.col(column).cast("array<double>")).select(F.struct("*").alias("row"), place.alias("place")), "vectors")
    part, position = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    seen = rows.agg(F.count("*"), F.max(part), F.max(position), *[F.avg(F.col("row")[column][i]) for i in range(length)]).first()
    n, parts, largest, means = seen[0], (seen[1] or 0) + 1, seen[2] or 0, seen[3:]
    # Every partition fills its own blocks, so that no running count over all rows is needed.
    bits = max(BLOCK - 1, largest).bit_length()
    rows = rows.withColumn("index", F.shiftleft(part, bits) + position)
    nothing = Whitening(rows.limit(0).select("row.*", F.array().cast("array<double>").alias("whitened")).drop(column), [], 0.0)
    if not n:
        return nothing
    centred = F.zip_with(F.col("row")[column], F.lit(list(means)), lambda x, mean: x - mean)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector"),
                              parts << bits, length).toBlockMatrix(BLOCK, BLOCK)
    # An odd number: blocks are dealt by their number modulo this one, and each partition's first number is a multiple of a power of two.
    tasks = max(spark.sparkContext.defaultParallelism, n // (64 * BLOCK)) | 1
    variance, vectors = np.linalg.eigh(covariance(matrix, n, tasks))
    variance, vectors, total = variance[::-1], vectors[:, ::-1], variance.sum()
    k = min(most_components, int((variance > LEAST_VARIANCE * total).sum()) if total > 0 else 0)
    if not k:
        return nothing
    projected = product(matrix, local_blocks(spark, vectors[:, :k] / np.sqrt(variance[:k])), 1)
    error = float(np.abs(covariance(projected, n, tasks) - np.eye(k)).max())
    whitened = rows.join(rows_of(spark, projected), "index").select("row.*", "whitened").drop(column)
    return Whitening(whitened, (variance[:k] / total).tolist(), error)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings, on a grid of 1/64, one row per vector and component."""
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows, length = usable_rows(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.select("vec_id", grid.alias("x"))
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(length)]).first()
    # n times a vector's squared distance from the mean, in whole numbers; null beyond 64 bits.
    differences = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, s: x * n - s)
    deviation = F.aggregate(differences, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    result = whiten(rows.withColumn("deviation", deviation), "x")
    explained = F.lit(result.explained).cast("array<double>")
    return result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(result.identity_error).alias("identity_error"))
