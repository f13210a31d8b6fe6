"""Comparing Spark results with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(9)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same multiset of rows, columns matched by position, floats within ``tol``."""
    assert len(got.columns) == len(expected.columns), (list(got.columns), list(expected.columns))
    expected = expected.set_axis(list(got.columns), axis=1)
    a, b = normalise(got), normalise(expected)
    assert a.shape == b.shape, (a.shape, b.shape)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float), y.astype(float)
            ok = ((xf - yf).abs() <= tol) | (xf.isna() & yf.isna())
        else:
            ok = x.astype(str) == y.astype(str)
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ, e.g. {a[~ok].head(2).to_dict('records')} vs {b[~ok].head(2).to_dict('records')}"
