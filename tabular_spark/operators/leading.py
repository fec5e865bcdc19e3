"""The strongest singular vectors of a sparse matrix too large to factorise, by block Lanczos steps in Spark.

The rows of the matrix lie in blocks. A step sends each block the entries of the newest vectors for the columns that it has,
multiplies them by the block and back, sums the products of all blocks, and adds what is new in them to an orthogonal basis of
the columns. So what a step shuffles depends on the different columns of each block, not on its rows. The basis is a table with
a short array per column; only products between its vectors reach the driver, and their number doesn't depend on the size of the
matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_spark.session import checkpoint_root

CELLS_A_BLOCK = 4_000_000
LEAST_CELLS = 1_000_000  # smaller blocks aren't worth a task
SPARE = 4                # vectors in a block beyond those asked for
SETTLED = 2e-3           # what a further step may change, as part of the squared value: half of it bounds the error of the value
MOST_STEPS = 60
LEAST_SHARE = 1e-6       # singular values below this part of the largest count as zero
LEAST_NEW = 1e-10        # what is new in a block counts as noise below this part of the longest vector


def _matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)


def _arrays(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _blocks(cells: DataFrame) -> DataFrame:
    """Blocks of whole rows: (block, columns, row, at, value), where ``row`` and ``at`` number a block's own rows and columns."""
    n = cells.count()
    parts = max(math.ceil(n / CELLS_A_BLOCK), min(math.ceil(n / LEAST_CELLS), cells.sparkSession.sparkContext.defaultParallelism))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        row, column = (table[c].combine_chunks().dictionary_encode() for c in ("row", "column"))
        lists = {"columns": column.dictionary, "row": row.indices, "at": column.indices, "value": table["value"].combine_chunks()}
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64())}
                        | {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in lists.items()})

    kind = cells.schema["column"].dataType.simpleString()
    return (cells.dropna().withColumn("block", F.pmod(F.xxhash64("row"), F.lit(parts))).groupBy("block")
            .applyInArrow(pack, f"block bigint, columns array<{kind}>, row array<int>, at array<int>, value array<double>")
            .checkpoint())


def _multiply(blocks: DataFrame, places: DataFrame, newest: DataFrame, width: int) -> DataFrame:
    """(column, image): the vectors ``newest`` multiplied by the matrix and back."""
    names = [f"_{i}" for i in range(width)]

    def there_and_back(block: pa.Table, vectors: pa.Table) -> pa.Table:
        row, at, value = (block[c].combine_chunks().flatten().to_numpy() for c in ("row", "at", "value"))
        columns, places = block["columns"].combine_chunks().flatten(), vectors["at"].to_numpy()
        images = []
        for name in names:
            vector = np.zeros(len(columns))
            vector[places] = vectors[name].to_numpy()
            sent = np.bincount(row, value * vector[at])
            images.append(np.bincount(at, value * sent[row], len(columns)))
        return pa.table([columns, *images], ["column", *names])

    sent = places.join(newest, "column").select("to", "at", *[F.get("newest", F.lit(i)).alias(name) for i, name in enumerate(names)])
    kind = newest.schema["column"].dataType.simpleString()
    images = blocks.groupBy("block").cogroup(sent.groupBy("to")).applyInArrow(
        there_and_back, ", ".join([f"column {kind}", *[f"{name} double" for name in names]]))
    return images.groupBy("column").agg(*[F.sum(name).alias(name) for name in names]).select("column", F.array(*names).alias("image"))


def _products(table: DataFrame, size: int, width: int, known: np.ndarray) -> np.ndarray:
    """Products of all vectors of ``basis`` and ``image`` with those of ``image``, less its part ``known`` in the basis."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + width, width))
        for batch in batches:
            basis = _matrix(batch, "basis", size)
            image = _matrix(batch, "image", width) - basis @ known
            total += np.hstack([basis, image]).T @ image
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    sums = table.mapInArrow(partial, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("at")["value"].to_numpy().reshape(size + width, width)


def _part(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For vectors with these ``products``: what turns them into orthogonal ones of length 1, and those back into them."""
    lengths = np.sqrt(np.maximum(np.diag(products), 0))
    scale = np.divide(1, lengths, out=np.zeros_like(lengths), where=lengths > 0)
    shares, turn = np.linalg.eigh(products * np.outer(scale, scale))
    kept = shares > 1e-12
    roots, turn = np.sqrt(shares[kept]), turn[:, kept]
    return scale[:, None] * turn / roots, (turn * roots).T * lengths


def _extend(table: DataFrame, size: int, width: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Add what is new in ``image`` to ``basis``. Returns the basis, the part of the image that it held, and the new part."""
    first = _products(table, size, width, np.zeros((size, width)))
    known = first[:size]
    longest = np.sqrt(first[size:].diagonal().max())
    # What the first products left in the basis by rounding is taken out by the second.
    second = _products(table, size, width, known)
    known, rest = known + second[:size], second[size:] - second[:size].T @ second[:size]
    noise = np.diag(rest) <= (LEAST_NEW * longest) ** 2
    rest[noise] = rest[:, noise] = 0
    turn, back = _part(rest)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basis = _matrix(batch, "basis", size)
            new = (_matrix(batch, "image", width) - basis @ known) @ turn
            yield pa.RecordBatch.from_arrays([batch.column("column"), _arrays(np.hstack([basis, new])), _arrays(new)],
                                             ["column", "basis", "newest"])

    kind = table.schema["column"].dataType.simpleString()
    return table.mapInArrow(add, f"column {kind}, basis array<double>, newest array<double>").checkpoint(), known, back


def leading_vectors(cells: DataFrame, row: str, column: str, value: str, k: int) -> tuple[np.ndarray, DataFrame]:
    """The ``k`` largest singular values of a sparse matrix, and (``column``, ``values``) with each column's entries in the
    right singular vectors that belong to them. A matrix of lower rank has fewer; one without cells has none."""
    checkpoint_root(cells.sparkSession)
    cells = cells.select(F.col(row).alias("row"), F.col(column).alias("column"),
                         F.col(value).cast("double").alias("value")).checkpoint()
    noise = [F.xxhash64("column", F.lit(i)) / F.lit(2.0 ** 63) for i in range(k + SPARE)]
    start = cells.select("column").distinct().select(
        "column", F.array().cast("array<double>").alias("basis"), F.array(*noise).alias("image")).checkpoint()
    if start.isEmpty():
        return np.zeros(0), start.select(F.col("column").alias(column), F.col("basis").alias("values"))

    blocks = _blocks(cells)
    places = blocks.select(F.col("block").alias("to"), F.posexplode("columns").alias("at", "column")).repartition("column").checkpoint()
    basis, _, back = _extend(start, 0, k + SPARE)
    size, width = len(back), len(back)
    squared = np.zeros((0, 0))  # the squared matrix, seen from the basis
    for _ in range(MOST_STEPS):
        image = _multiply(blocks, places, basis.select("column", "newest"), width)
        longer, known, back = _extend(basis.drop("newest").join(image, "column").checkpoint(), size, width)

        squared = np.pad(squared, (0, width))
        squared[:, size - width:] = known
        squared[size - width:] = known.T
        squares, vectors = np.linalg.eigh(squared)
        squares, vectors = squares[::-1][:k], vectors[:, ::-1][:, :k]
        off = np.linalg.norm(back @ vectors[size - width:], axis=0)
        there = squares > LEAST_SHARE ** 2 * squares[0]
        if not len(back) or (size >= k and (off <= SETTLED * squares)[there].all()):
            break
        basis, size, width = longer, size + len(back), len(back)
    else:
        raise RuntimeError(f"vectors still change after {MOST_STEPS} steps")
    vectors = vectors[:, there]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch, "basis", size) @ vectors
            yield pa.RecordBatch.from_arrays([batch.column("column"), _arrays(found)], [column, "values"])

    kind = basis.schema["column"].dataType.simpleString()
    return np.sqrt(squares[there]), basis.mapInArrow(combine, f"`{column}` {kind}, `values` array<double>")
