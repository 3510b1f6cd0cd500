"""Table profiling: shape, missing values, frequencies, summaries, histograms,
box and letter values and correlations.

Each profile is computed in one aggregation pass over the table (all columns
at once) and reshaped to long form afterwards, so profiling a wide table costs
one scan, not one per column.  Exact quantiles (linear interpolation at position
p * (n - 1)) take a distributed ranking of each column instead;
``approx=True`` switches to ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quantiles_many(df: DataFrame, cols: Sequence[str], ps: Sequence[float], approx: bool = False) -> dict[str, list]:
    """Quantiles of several columns by linear interpolation at position p * (n - 1); NULLs ignored.

    Exact unless ``approx``: ranks come from distinct-value counts with a
    range-partitioned running total, so no task ever holds a whole column.
    """
    cast = [F.col(c).cast("double").alias(c) for c in cols]
    if approx:
        row = df.select(*cast).agg(*[F.percentile_approx(c, list(ps), 10000).alias(c) for c in cols]).first()
        return {c: list(row[c] or [None] * len(ps)) for c in cols}
    sizes = df.select(*cast).agg(*[F.count(c).alias(c) for c in cols]).first()
    return {
        c: _ranked_quantiles(df.select(F.col(c).cast("double").alias("v")).filter("v is not null"), sizes[c], ps) if sizes[c] else [None] * len(ps)
        for c in cols
    }


def quantiles(df: DataFrame, col: str, ps: Sequence[float], approx: bool = False) -> list[float | None]:
    """Quantiles of one column (see ``quantiles_many``)."""
    return quantiles_many(df, [col], ps, approx)[col]


def _ranked_quantiles(values: DataFrame, n: int, ps: Sequence[float]) -> list[float]:
    from tavola.operators.relational import running_total

    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_total(counts, "v", "c", "before")
    positions = [p * (n - 1) for p in ps]
    wanted = sorted({int(x // 1) for x in positions} | {int(-(-x // 1)) for x in positions})
    targets = values.sparkSession.createDataFrame([(r,) for r in wanted], "r bigint")
    hits = ranked.join(F.broadcast(targets), (F.col("r") >= F.col("before")) & (F.col("r") < F.col("before") + F.col("c")))
    at = {row["r"]: row["v"] for row in hits.select("r", "v").collect()}
    out = []
    for x in positions:
        lo, hi = int(x // 1), int(-(-x // 1))
        out.append(at[lo] + (x - lo) * (at[hi] - at[lo]))
    return out


def _long(one_row: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry of ``rows`` (lists of Columns)."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def table_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, SQL type, total rows and non-NULL rows."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = [
        [F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col("_rows"), F.col(f"_nn{i}")]
        for i, f in enumerate(fields)
    ]
    return _long(agg, rows, ["position", "column_name", "data_type", "rows", "non_null"])


def _is_missing(f) -> Column:
    c = F.col(f.name)
    if isinstance(f.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """NULL (or NaN) count per column and whether the column has any."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(_is_missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = [[F.lit(f.name), F.col(f"_n{i}"), F.col(f"_n{i}") > 0] for i, f in enumerate(fields)]
    return _long(agg, rows, ["column_name", "null_count", "has_nulls"])


def null_rate(df: DataFrame) -> DataFrame:
    """Total cells, missing cells and their percentage for a whole table."""
    fields = df.schema.fields
    missing = sum((F.when(_is_missing(f), F.lit(1)).otherwise(F.lit(0)) for f in fields), F.lit(0))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.sum(missing.cast("bigint")).alias("_missing"))
    total = (F.col("_rows") * len(fields)).cast("bigint")
    return agg.select(
        total.alias("total_cells"),
        F.coalesce(F.col("_missing"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.when(total > 0, F.lit(100.0) * F.col("_missing") / total).alias("null_percentage"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, compared exactly."""
    return df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column (NULLs ignored).

    The input is persisted while its few passes run and released afterwards;
    the result (one row per column) is built from the collected statistics.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist()
    try:
        row = data.agg(*[x for c in cols for x in (
            F.count(c).alias(f"c_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"),
            F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
        qs = quantiles_many(data, cols, [0.25, 0.5, 0.75], approx)
    finally:
        data.unpersist()
    rows = [(c, row[f"c_{c}"], row[f"m_{c}"], row[f"s_{c}"], row[f"lo_{c}"], *qs[c], row[f"hi_{c}"]) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, "
              "q75 double, max double")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per column with empty bins included; the maximum falls in the last bin.

    A constant column gives a single bin holding all its values.
    """
    values = (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], list(cols), "column_name", "v")
        .filter(F.col("v").isNotNull())
    )
    stats = values.groupBy("column_name").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    # ``stats`` has one row per column, so the join is a small broadcast.
    counts = values.join(F.broadcast(stats), "column_name").groupBy("column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = stats.select(
        "column_name", "_lo", "_w",
        F.explode(F.sequence(F.lit(1), F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.lit(bins)))).alias("bin"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, col: str, whisker: float = 1.5, approx: bool = False) -> DataFrame:
    """Quartiles, whiskers within ``whisker`` IQRs of the box, and the outlier count (one row)."""
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()).persist()
    try:
        q1, med, q3 = quantiles(values, "v", [0.25, 0.5, 0.75], approx)
        if q1 is None:
            row = (None, None, None, None, None, 0)
        else:
            iqr = q3 - q1
            lo, hi = q1 - whisker * iqr, q3 + whisker * iqr
            v = F.col("v")
            stats = values.agg(
                F.min(F.when(v >= lo, v)).alias("lw"), F.max(F.when(v <= hi, v)).alias("uw"),
                F.count_if((v < lo) | (v > hi)).alias("out"),
            ).first()
            row = (q1, med, q3, stats["lw"], stats["uw"], stats["out"])
    finally:
        values.unpersist()
    return df.sparkSession.createDataFrame(
        [row], "q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers bigint")


def letter_values(df: DataFrame, col: str, depth: int = 4, approx: bool = False) -> DataFrame:
    """Quantiles at 1/4, 1/8, ... (depth levels) and their complements, plus the median."""
    spec = [(0, "median", 0.5)]
    for d in range(1, depth + 1):
        p = 2.0 ** -(d + 1)
        spec += [(d, "lower", p), (d, "upper", 1 - p)]
    values = df.select(col).persist()
    try:
        qs = quantiles(values, col, [p for _, _, p in spec], approx)
    finally:
        values.unpersist()
    rows = [(d, side, p, q) for (d, side, p), q in zip(spec, qs)]
    return df.sparkSession.createDataFrame(rows, "depth int, side string, p double, value double")


def pairwise_corr(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation and pair count for every unordered pair of columns, in one pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        # Pearson r over complete pairs; a constant column gives NULL instead of a division error.
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs += [F.count_if(both).alias(f"_n{k}"), r.alias(f"_r{k}")]
    agg = df.agg(*aggs)
    rows = [[F.lit(a), F.lit(b), F.col(f"_n{k}"), F.col(f"_r{k}")] for k, (a, b) in enumerate(pairs)]
    return _long(agg, rows, ["col_a", "col_b", "n", "corr"])


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: n, slope, intercept and R^2."""
    return df.agg(
        F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.lit(1))).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    )


def target_by(df: DataFrame, feature: str, target: str, hue: str | None = None, bins: int | None = None) -> DataFrame:
    """Count, mean, min and max of ``target`` per category (or equal-width bin) of ``feature``.

    The table behind a scatter or strip plot of the target against a feature.
    """
    key = F.col(feature)
    if bins:
        stats = df.agg(F.min(feature).alias("lo"), F.max(feature).alias("hi")).first()
        width = ((stats["hi"] - stats["lo"]) / bins) if stats["hi"] is not None and stats["hi"] != stats["lo"] else None
        key = (F.least(F.floor((F.col(feature) - F.lit(stats["lo"])) / F.lit(width)) + 1, F.lit(bins))
               if width else F.lit(1)).cast("int")
    groups = [key.alias(feature)] + ([F.col(hue)] if hue else [])
    return df.groupBy(*groups).agg(
        F.count(F.col(target)).alias("n"),
        F.avg(target).alias("mean"),
        F.min(target).alias("min"),
        F.max(target).alias("max"),
    )
