"""Embedding columns as numpy arrays, and a bounded sample of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.samples import in_share


def usable(column: str = "embedding"):
    """Whether a vector is not null or zero and holds no null or non-finite component."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample(df: DataFrame, key: str, n_rows: int, most: int) -> np.ndarray:
    """About ``most`` of the ``n_rows`` vectors of ``df`` at most, chosen by a hash of ``key`` and in its order."""
    rows = df.filter(in_share(key, most / max(1, n_rows))).select(key, "embedding").toArrow()
    return matrix(rows.sort_by(key).column("embedding"))
