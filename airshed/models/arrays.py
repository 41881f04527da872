"""Arrow helpers for window tables inside Python tasks.

Windows travel to Python workers in Arrow batches; ``x`` is a list of lists
and ``y`` a list of doubles. These helpers turn a batch into dense NumPy
matrices without per-row Python work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_matrix(arr: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A list<double> or list<list<double>> column as an (n, width) matrix.

    Returns the matrix (NaN for null elements) and a mask of rows that are
    complete: the list is non-null, has ``width`` values and none is null.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    total = _total_length(arr)
    ok = valid & (total == width)
    out = np.full((n, width), np.nan)
    if ok.any():
        flat = arr
        while pa.types.is_list(flat.type):
            flat = flat.flatten()
        values = flat.to_numpy(zero_copy_only=False).astype(float)
        lengths = np.where(valid, total, 0)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        rows = np.nonzero(ok)[0]
        out[rows] = values[starts[rows][:, None] + np.arange(width)[None, :]]
    ok &= ~np.isnan(out).any(axis=1)
    return out, ok


def _total_length(arr: pa.Array) -> np.ndarray:
    """Number of leaf values per row of a (nested) list column."""
    if not pa.types.is_list(arr.type):
        return np.ones(len(arr), dtype=np.int64)
    lengths = pc.list_value_length(arr).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    child = arr.flatten()
    if not pa.types.is_list(child.type):
        return lengths
    inner = _total_length(child)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    csum = np.concatenate([[0], np.cumsum(inner)])
    return csum[ends] - csum[starts]


def matrix_list(mat: np.ndarray, valid: np.ndarray) -> pa.Array:
    """An (n, k) matrix as a list<double> column; rows not ``valid`` are null."""
    n, k = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
    values = pa.array(mat.reshape(-1), type=pa.float64())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid))


def sum_vectors(partials: DataFrame, keys: list[str], column: str, fan_in: int = 64) -> DataFrame:
    """Element-wise sums of the list<double> ``column`` for each combination of
    ``keys``, added in two levels: first those of each run of ``fan_in`` partitions,
    then their sums. So no task holds one vector per input partition."""
    schema = T.StructType([partials.schema[k] for k in keys]).add(column, T.ArrayType(T.DoubleType()))

    def add(table: pa.Table) -> pa.Table:
        vectors = table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        total = pa.array([vectors.sum(axis=0)], pa.list_(pa.float64()))
        return table.select(keys).slice(0, 1).append_column(column, total)

    dealt = partials.withColumn("bucket", F.floor(F.spark_partition_id() / fan_in))
    return dealt.groupBy(*keys, "bucket").applyInArrow(add, schema).groupBy(*keys).applyInArrow(add, schema)
