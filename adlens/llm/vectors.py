"""Vector columns as whole numbers, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers; never null."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled(vector: Column, by: int) -> Column:
    """Each component x as the whole number floor(by * x), with x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * by))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(rows.ravel()))


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in a type whose products, sums and squared distances of rows are exact.

    Floating point is fastest and suffices unless values are very large.
    """
    peak = max(int(abs(rows).max(initial=0)) for rows in matrices)
    kind = np.float64 if 4 * matrices[0].shape[-1] * peak ** 2 < 1 << 53 else object
    return [rows.astype(kind) for rows in matrices]
