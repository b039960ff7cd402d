"""Vectors of whole numbers, packed into blocks that numpy multiplies at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_SCHEMA = "ids binary, labels binary, vectors binary, width int, longest double"


def embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/embeddings.parquet")


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector: every component x of `embedding` as floor(scale * x).

    `label` is 0 if `rows` has none. Rows without an id or vector, and vectors
    with a null, infinite or NaN component, are left out. Empty vectors stay.
    """
    label = F.col("label") if "label" in rows.columns else F.lit(0)
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), label.cast("bigint").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("vector"))


def padded(lists: pa.ListArray) -> np.ndarray:
    """A matrix with one row for each list; short ones end in zeros."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def tables_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of `batches` in order, in tables of `rows` rows; the last may be shorter."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - n)
            batch = batch.slice(part.num_rows)
            held.append(part)
            n += part.num_rows
            if n == rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """`vectors` (vec_id, label, vector) in blocks of up to `rows` rows, in the order they have."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_of(batches, rows):
            matrix = padded(table["vector"].chunk(0))
            yield pa.RecordBatch.from_pylist([{
                "ids": table["vec_id"].to_numpy().tobytes(),
                "labels": table["label"].to_numpy().tobytes(),
                "vectors": matrix.tobytes(), "width": matrix.shape[1],
                "longest": float(np.sqrt((matrix ** 2).sum(axis=1).max())),
            }], schema=block_schema)

    block_schema = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()),
                              ("width", pa.int32()), ("longest", pa.float64())])
    return vectors.select("vec_id", "label", "vector").mapInArrow(pack, BLOCK_SCHEMA)


def numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def matrix(data: bytes, width: int, rows: int) -> np.ndarray:
    return np.frombuffer(data).reshape(rows, width)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every row of `a` with every row of `b`; the narrower one counts as padded with zeros."""
    shared = min(a.shape[1], b.shape[1])
    return a[:, :shared] @ b[:, :shared].T


def check_exact(longest: float) -> None:
    """Doubles hold whole numbers up to 2**53 exactly; partial sums of a product stay below `longest`."""
    if longest >= 2.0 ** 53:
        raise ValueError("vectors are too long: their inner products would not be exact")
