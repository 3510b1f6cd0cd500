"""Feature preparation.

Fitted statistics (means, deviations, quantile caps, vocabularies) are small
and are learned in one aggregation pass, then applied as literal expressions
in a projection that stays inside generated code.  Splits and samples are
driven by a hash of the row key, so they are stable under repartitioning and
task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tavola.operators.profiling import quantiles

from tavola.functions.hashing import key_hash
from tavola.operators.relational import global_sequence


def fill_constants(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column."""
    return df.na.fill(dict(mapping))


def clip(df: DataFrame, lower: Mapping[str, float] | None = None, upper: Mapping[str, float] | None = None) -> DataFrame:
    """Fixed floor and/or cap per column; NULL stays NULL."""
    out = df
    for c, lo in (lower or {}).items():
        out = out.withColumn(c, F.when(F.col(c) < lo, F.lit(lo)).otherwise(F.col(c)))
    for c, hi in (upper or {}).items():
        out = out.withColumn(c, F.when(F.col(c) > hi, F.lit(hi)).otherwise(F.col(c)))
    return out


def quantile_value(df: DataFrame, col: str, p: float, approx: bool = False) -> float | None:
    """The p-quantile of a column (linear interpolation), fetched as a small statistic."""
    return quantiles(df, col, [p], approx)[0]


def ordinal_encode(df: DataFrame, scales: Mapping[str, Sequence[str | tuple[str, ...]]], unknown: int = -1) -> DataFrame:
    """Encode each column by its position in an explicit scale; unknown values get ``unknown``.

    A step of a scale may be a tuple of spellings.
    """
    out = df
    for c, scale in scales.items():
        m = F.create_map(*[x for i, step in enumerate(scale) for v in ([step] if isinstance(step, str) else step) for x in (F.lit(v), F.lit(i))])
        out = out.withColumn(c, F.coalesce(F.try_element_at(m, F.col(c)), F.lit(unknown)))
    return out


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one pass."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled_columns(cols: Sequence[str], stats: Mapping[str, tuple[float, float]]) -> list[Column]:
    """Z-scores with population deviation; a constant (or empty) column gives 0."""
    out = []
    for c in cols:
        mean, sd = stats[c]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return out


def split_label(key_cols: Sequence[str | Column], seed: int = 0, test_percent: int = 20) -> Column:
    """'test' for about ``test_percent`` % of keys by hash, else 'train'; stable under any partitioning."""
    h = key_hash(*key_cols, seed=seed)
    return F.when(F.coalesce((h % 100) < test_percent, F.lit(False)), F.lit("test")).otherwise(F.lit("train"))


def sample_n(df: DataFrame, n: int, id_col: str, seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows (all when fewer): those with the smallest seeded hash of ``id_col``, ties by id.

    Rows are numbered by a range-partitioned global sequence, so no single task
    ever holds the sample.
    """
    ranked = df.withColumn("_h", key_hash(id_col, seed=seed))
    total = df.count()
    if n >= total:
        return df
    # The hash is uniform on [0, 2^32): keep only rows under a threshold that
    # leaves a wide margin above n, and fall back to all rows if it is short.
    share = min(1.0, (n + 10 * math.sqrt(n) + 1000) / total)
    candidates = ranked.filter(F.col("_h") < F.lit(int(share * 2**32)))
    if share >= 1.0 or candidates.count() < n:
        candidates = ranked
    numbered = global_sequence(candidates, ["_h", id_col], "_rank")
    return numbered.filter(F.col("_rank") <= n).drop("_h", "_rank")


def undersample(df: DataFrame, label: str, id_col: str, seed: int = 0) -> DataFrame:
    """Every positive row plus as many negatives, chosen by a seeded hash of the id."""
    positives = df.filter(F.col(label) == 1)
    p = positives.count()
    negatives = sample_n(df.filter(F.col(label) != 1), p, id_col, seed)
    return positives.unionByName(negatives)


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Merge categories: values listed in ``mapping`` become their mapped value."""
    return df.na.replace(dict(mapping), subset=[col])
