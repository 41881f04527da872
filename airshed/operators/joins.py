"""Joins of big tables to small lookup tables.

A lookup side (per-name centroids, per-coordinate names, grid matches,
scaler rows) is written once as a table, so its rows and bytes are known before
the join is planned: within both bounds it is broadcast and the big side is never
shuffled; beyond either the join falls back to a shuffle join, where adaptive
execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import run_id, shared_dir

# Broadcast a lookup side only up to this many rows and this many bytes in its files.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20


def materialize(df: DataFrame, name: str = "lookup") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/airshed/_lookups/{name}-{run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def measure(table: DataFrame) -> tuple[int, int]:
    """Rows of a table read from files, and the bytes of the files that hold them."""
    files = table.groupBy("_metadata.file_path").agg(F.count("*").alias("n"), F.first("_metadata.file_size").alias("size"))
    n, size = files.agg(F.sum("n"), F.sum("size")).first()
    return n or 0, size or 0


def sized(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, name: str = "lookup", max_bytes: int = BROADCAST_MAX_BYTES
) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and tell whether it is small enough to broadcast."""
    table = materialize(df, name)
    rows, size = measure(table)
    return table, rows <= max_rows and size <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    name: str = "lookup",
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it when its rows and bytes
    are within the bounds."""
    table, fits = sized(small, max_rows, name, max_bytes)
    return big.join(F.broadcast(table) if fits else table, on, how)


class Lookup:
    """A lookup table written once and measured once, for several joins.

    Each join broadcasts it when it is within the bounds, and otherwise shuffles
    both sides.
    """

    def __init__(
        self, df: DataFrame, name: str = "lookup", max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
    ):
        self.table, self.fits = sized(df, max_rows, name, max_bytes)

    def side(self, *cols: str) -> DataFrame:
        t = self.table.select(*cols) if cols else self.table
        return F.broadcast(t) if self.fits else t

    def join(self, big: DataFrame, on, how: str = "left_semi") -> DataFrame:
        keys = [on] if isinstance(on, str) else list(on)
        cols = keys if how in ("left_semi", "left_anti") else []
        return big.join(self.side(*cols), on, how)
