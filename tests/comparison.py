"""Reading tables with DuckDB and comparing results row by row."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pandas as pd


def duckdb_views(folder: str):
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert(None) if v.tzinfo else v)
    if isinstance(v, (float, np.floating)):
        return str(int(v)) if float(v).is_integer() and abs(v) < 2**53 else f"{float(v):.10g}"
    if isinstance(v, (list, np.ndarray)):
        return str([_cell(x) for x in v])
    return str(v)


def as_rows(df: pd.DataFrame) -> list[tuple]:
    """Rows of a frame as sorted tuples of normalised text (doubles to 10 significant digits)."""
    frame = df.copy()
    for c in frame.columns:
        if pd.api.types.is_datetime64_any_dtype(frame[c]):
            col = frame[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert(None)
            frame[c] = col.astype("datetime64[us]")
    frame = frame.astype(object).where(pd.notna(frame), None)
    return sorted(tuple(_cell(v) for v in r) for r in frame.itertuples(index=False))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """The two frames hold the same rows, doubles equal within a relative (or tiny absolute) tolerance.

    Rows are matched by sorting on their normalised text with doubles rounded
    to 6 significant digits, then compared cell by cell.
    """
    assert len(got) == len(want)

    def frame_rows(df):
        frame = df.copy()
        for c in frame.columns:
            if pd.api.types.is_datetime64_any_dtype(frame[c]):
                col = frame[c]
                if getattr(col.dt, "tz", None) is not None:
                    col = col.dt.tz_convert(None)
                frame[c] = col.astype("datetime64[us]")
        frame = frame.astype(object).where(pd.notna(frame), None)
        rows = [tuple(r) for r in frame.itertuples(index=False)]

        def key(row):
            return tuple(f"{float(v):.6g}" if isinstance(v, (float, np.floating)) and not float(v).is_integer()
                         else _cell(v) for v in row)
        return sorted(rows, key=key)

    for a, b in zip(frame_rows(got), frame_rows(want)):
        for x, y in zip(a, b):
            if isinstance(x, (float, np.floating)) and isinstance(y, (float, np.floating)) \
                    and not (math.isnan(x) or math.isnan(y)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert _cell(x) == _cell(y), (a, b)
