import datetime as dt

from pyspark.sql import functions as F
from tavola.functions.text import canonical_choice, digits_to_int, int_list, null_if_marker, parse_number, parse_timestamp, split_into
from tavola.functions.timefn import minute_boundaries, week_number, weekday_name


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_number(spark):
    got = one_col(spark, ["20km", "23.4 km", "10", "null", "NaN", "unknown", None, " 7.5 "], "string",
                  lambda c: parse_number(c, "km"))
    assert got == [20.0, 23.4, 10.0, None, None, None, None, 7.5]


def test_digits_to_int(spark):
    got = one_col(spark, ["32 minutes", "€1,750 per month", "75 m²", "Price on request", None, "19 mins "], "string",
                  digits_to_int)
    assert got == [32, 1750, 75, None, None, 19]


def test_split_into_keeps_remainder(spark):
    df = spark.createDataFrame([("1011 AB Town (Old Side)",), ("1011",)], "s string")
    rows = df.select(*split_into("s", " ", 4)).collect()
    assert list(rows[0]) == ["1011", "AB", "Town", "(Old Side)"]
    assert list(rows[1]) == ["1011", None, None, None]


def test_markers_and_choices(spark):
    assert one_col(spark, ["null", "", " NaN ", " 4", None], "string", null_if_marker) == [None, None, None, "4", None]
    got = one_col(spark, ["customer cancellation ", "CUSTOMER CANCELLATION", "Weather", None], "string",
                  lambda c: canonical_choice(c, ["Restaurant Cancellation", "Customer Cancellation"]))
    assert got == ["Customer Cancellation", "Customer Cancellation", None, None]


def test_int_list_drops_non_integers(spark):
    got = one_col(spark, ["1, 4", "3,8,11", " 6 , x", None, ""], "string", int_list)
    assert got == [[1, 4], [3, 8, 11], [6], None, []]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2021-01-01 18:15:34", " 2021-01-02 01:00:00 ", "null", "2021-02-30 10:00:00", None],
                  "string", parse_timestamp)
    assert got == [dt.datetime(2021, 1, 1, 18, 15, 34), dt.datetime(2021, 1, 2, 1, 0), None, None, None]


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 10, 0, 59), dt.datetime(2021, 1, 1, 10, 1, 0)),
         (dt.datetime(2021, 1, 1, 23, 59, 0), dt.datetime(2021, 1, 2, 0, 10, 30)),
         (dt.datetime(2021, 1, 1, 10, 5, 0), dt.datetime(2021, 1, 1, 10, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(minute_boundaries("a", "b")).collect()] == [1, 11, -5]


def test_week_number_friday_start(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 7), dt.date(2021, 1, 8), dt.date(2024, 1, 5)]
    assert one_col(spark, days, "date", week_number) == [1, 1, 2, 2]


def test_weekday_name(spark):
    assert one_col(spark, [dt.date(2021, 1, 1)], "date", weekday_name) == ["Friday"]


def test_half_even_rounding(spark):
    assert one_col(spark, [2.5, 3.5, -2.5], "double", lambda c: F.bround(c, 0)) == [2.0, 4.0, -2.0]
