"""Comparing JSON texts by what they say."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def _plain(value):
    """``value`` without null members, and with whole numbers as integers however they were written."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def content(text: str) -> str:
    """One spelling for all JSON texts that differ only in key order, spacing, number format or null members.

    Any other text stands for itself.
    """
    try:
        return json.dumps(_plain(json.loads(text)), sort_keys=True)
    except (ValueError, RecursionError):
        return text


def same_json() -> Callable:
    """A column function: whether two JSON texts have the same content; null if either is null."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else content(x) == content(y) for x, y in zip(a, b)], dtype=object)

    return F.pandas_udf(compare, BooleanType())
