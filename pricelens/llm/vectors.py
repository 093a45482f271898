"""Columns and arrays of embedding vectors, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for a vector that is not null and whose components are all finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def dealt(rows: DataFrame, key: str, size: int) -> tuple[DataFrame, int]:
    """``rows`` with a column ``block`` that parts them by ``key`` into blocks of about
    ``size`` rows, and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))
    return rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks
