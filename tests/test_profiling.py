import numpy as np
import pytest

from tavola.operators import profiling


@pytest.fixture(scope="module")
def numbers(spark):
    rows = [(float(v), (i % 3) + 1.0, 5.0) for i, v in enumerate([1, 2, 3, 10, 4, 4, 7, 100])] + [(None, None, 5.0)]
    return spark.createDataFrame(rows, "a double, b double, c double")


def test_describe_matches_numpy(numbers):
    got = {r.column_name: r for r in profiling.describe(numbers, ["a", "b"]).collect()}
    a = np.array([1, 2, 3, 10, 4, 4, 7, 100], dtype=float)
    r = got["a"]
    assert r["count"] == 8 and r["mean"] == pytest.approx(a.mean()) and r["std"] == pytest.approx(a.std(ddof=1))
    assert [r.q25, r.q50, r.q75] == pytest.approx(list(np.quantile(a, [0.25, 0.5, 0.75])))


def test_quantile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    lv = {(r.depth, r.side): r.value for r in profiling.letter_values(df, "x", 1).collect()}
    assert lv[(0, "median")] == 2.5
    box = profiling.box_stats(df, "x").first()
    assert box.q1 == pytest.approx(1.75) and box.q3 == pytest.approx(4.75)


def test_histogram_bins_and_constant_column(numbers):
    rows = profiling.histogram(numbers, ["a", "c"], 10).collect()
    a = sorted((r.bin, r.n) for r in rows if r.column_name == "a")
    assert len(a) == 10 and sum(n for _, n in a) == 8 and a[-1] == (10, 1)
    c = [r for r in rows if r.column_name == "c"]
    assert len(c) == 1 and c[0].bin == 1 and c[0].n == 9 and c[0].lower == c[0].upper == 5.0


def test_box_stats_whiskers(numbers):
    box = profiling.box_stats(numbers, "a").first()
    assert box.upper_whisker == 10.0 and box.outliers == 1 and box.lower_whisker == 1.0


def test_null_profiles(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, "x", 1.0), (3, "null", None)], "a int, b string, c double")
    nulls = {r.column_name: r.null_count for r in profiling.null_profile(df).collect()}
    assert nulls == {"a": 1, "b": 1, "c": 2}
    rate = profiling.null_rate(df).first()
    assert rate.total_cells == 9 and rate.null_cells == 4
    info = profiling.table_info(df).collect()
    assert [(r.position, r.data_type, r.rows, r.non_null) for r in info] == [(1, "int", 3, 2), (2, "string", 3, 2), (3, "double", 3, 2)]


def test_pairwise_corr(numbers):
    got = {(r.col_a, r.col_b): r for r in profiling.pairwise_corr(numbers, ["a", "b", "c"]).collect()}
    assert got[("a", "c")].corr is None and got[("a", "b")].n == 8


def test_distributed_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    xs = np.round(rng.normal(size=3000), 3)
    df = spark.createDataFrame([(float(x),) for x in xs] + [(None,)], "x double").repartition(6)
    ps = [0.03125, 0.25, 0.5, 0.75, 0.96875]
    assert profiling.quantiles(df, "x", ps) == pytest.approx(list(np.quantile(xs, ps)))
