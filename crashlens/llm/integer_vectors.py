"""Embeddings as integer vectors, whose products and distances are exact whatever order they are summed in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products and squared distances of vectors up to this squared length fit a signed 64-bit integer.
LONGEST_SQUARED = 2.0**60


def integer_vectors(vectors: DataFrame, scale: int, size: int | None = None) -> DataFrame:
    """(id long, vector array<long>): floor(scale * x) of each component x, one row for each usable row.

    ``vectors`` has columns vec_id and embedding. Rows without vec_id or embedding, with a null or non-finite component,
    or too long for exact 64-bit products are left out, with ``size`` also those of any other number of components.
    """
    x = vectors["embedding"].cast("array<double>")
    length = F.aggregate(x, F.lit(0.0), lambda total, c: total + c * c)  # null with a null, NaN with a NaN
    usable = vectors["vec_id"].isNotNull() & (length * float(scale) ** 2 < LONGEST_SQUARED)
    if size is not None:
        usable &= F.size(x) == size
    return vectors.where(usable).select(
        vectors["vec_id"].cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * float(scale))).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of ``width`` integers; shorter vectors end in zeros."""
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
