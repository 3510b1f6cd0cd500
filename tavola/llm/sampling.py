"""Repeatable samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 30


def share_of(rows: int, wanted: int) -> float:
    """The share that leaves about ``wanted`` of ``rows`` rows."""
    return min(1.0, wanted / max(rows, 1))


def keep_share(*keys: Column | str, share: Column | float, seed: int = 0) -> Column:
    """True for a ``share`` of all distinct ``keys``, the same ones in every run."""
    share = share if isinstance(share, Column) else F.lit(float(share))
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(_SHARES)) < share * _SHARES


def bounded_sample(df: DataFrame, *keys: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows chosen by a hash of ``keys``; all rows if there are fewer."""
    return df.filter(keep_share(*keys, share=share_of(df.count(), rows), seed=seed))
