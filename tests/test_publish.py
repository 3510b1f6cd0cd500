import pytest
from pyspark.errors import PySparkException

from tavola.operators.features import ordinal_encode
from tavola.operators.relational import split_by_type
from tavola.plans.house import SCALES
from tavola.sources.publish import LOG, latest_version, publish, read_latest


def test_second_version_replaces_the_first(spark, tmp_path):
    place = f"{tmp_path}/table"
    publish(spark.range(3), place)
    publish(spark.range(5), place)
    assert read_latest(spark, place).count() == 5
    with pytest.raises(PySparkException):
        spark.read.parquet(place).count()


def test_only_a_missing_log_means_unpublished(spark, tmp_path):
    assert latest_version(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken" / LOG).mkdir(parents=True)
    (tmp_path / "broken" / LOG / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        latest_version(spark, f"{tmp_path}/broken")


def test_fair_quality_ranks_above_poor(spark):
    rows = spark.createDataFrame([("Po",), ("Fa",), ("FA",), ("TA",), ("?",)], "ExterQual string")
    assert [r[0] for r in ordinal_encode(rows, {"ExterQual": SCALES["ExterQual"]}).collect()] == [0, 1, 1, 2, -1]


def test_dates_and_flags_are_not_numeric(spark):
    rows = spark.createDataFrame([], "a int, b string, c date, d boolean, e array<int>, f double")
    assert split_by_type(rows) == (["a", "f"], ["b"])
