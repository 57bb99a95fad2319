"""Tables of vectors with whole-number components, as Spark columns and as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(
    table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None, parts: int = 1
) -> tuple[DataFrame, int]:
    """Rows (id, vector[, label]) with every component x as floor(scale * x), and the length of the vectors.

    Rows whose vector is NULL or holds a NULL, infinite or undefined component
    are left out. Vectors shorter than the longest one are filled up with zeros,
    as is the length up to a multiple of `parts`. Scaled components must fit 32 bits.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = table.where(vector.isNotNull() & finite).select(
        F.col(id_col).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
        *([F.col(label_col).alias("label")] if label_col else []),
    )
    shortest, longest = table.where(vector.isNotNull() & finite).agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    width = -(-max(longest or 0, 1) // parts) * parts
    if (shortest or 0) < width:
        zeros = F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))
        kept = kept.withColumn("vector", F.concat("vector", zeros))
    return kept, width


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of 64-bit integers per vector."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)
