"""Spark queries against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from airshed.plans import queries
from airshed.plans.oracle import ORACLE_SQL

TABLES = ["readings", "stations", "archive_files", "weather_responses", "pollution_responses", "forecast_requests", "gazetteer"]


def _floats(*frames: pd.DataFrame) -> set:
    """Columns that are floating point in any frame (an integer column with
    nulls turns float in one engine's frame but not the other's)."""
    return {c for df in frames for c in df.columns if pd.api.types.is_float_dtype(df[c])}


def _normal(df: pd.DataFrame, floats: set) -> pd.DataFrame:
    """Times as UTC text, other non-float values as text, rows sorted."""
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        if c in floats:
            out[c] = pd.to_numeric(col, errors="coerce").astype(float)
            continue
        if pd.api.types.is_datetime64_any_dtype(col):
            col = col.astype("datetime64[us]").astype(str)
        out[c] = col.astype(object).where(col.notna(), None).astype(str)
    keys = [c for c in out.columns if c not in floats] + [c for c in out.columns if c in floats]
    return out.sort_values(keys, na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_its_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    expected = con.sql(ORACLE_SQL[name]).df()
    got = getattr(queries, name)(spark, root).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    floats = _floats(got, expected)
    pd.testing.assert_frame_equal(_normal(got, floats), _normal(expected, floats), check_dtype=False, rtol=1e-9)
