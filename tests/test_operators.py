import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tavola.operators import relational
from tavola.operators.features import recode
from tavola.operators.profiling import target_by
from tavola.operators.relational import (charge_once, int_avg, nearest_event,
                                         neighbouring_events, rank_where, split_by_type, top_k, with_total_row)

D = dt.date


def test_nearest_event_after_and_before(spark):
    events = spark.createDataFrame([("a", D(2021, 1, 1), 5), ("a", D(2021, 1, 5), 7), ("a", D(2021, 1, 5), 3),
                                    ("a", D(2021, 1, 9), 1), ("b", D(2021, 1, 3), 2)], "k string, d date, p int")
    anchors = spark.createDataFrame([("a", D(2021, 1, 5)), ("b", D(2021, 1, 3)), ("c", D(2021, 1, 1))], "k string, j date")
    after = {r.k: (r.d, r.p) for r in nearest_event(events, anchors, "k", "d", "j", ["p"], after=True).collect()}
    assert after == {"a": (D(2021, 1, 9), 1)}
    on_or_after = {r.k: (r.d, r.p) for r in nearest_event(events, anchors, "k", "d", "j", ["p"], after=True, strict=False).collect()}
    assert on_or_after == {"a": (D(2021, 1, 5), 3), "b": (D(2021, 1, 3), 2)}
    before = {r.k: (r.d, r.p) for r in nearest_event(events, anchors, "k", "d", "j", ["p"], after=False).collect()}
    assert before == {"a": (D(2021, 1, 1), 5)}


@pytest.mark.parametrize("strict", [True, False])
def test_neighbouring_events_equal_brute_force(spark, strict):
    """One key has most of the rows, many of them at the same time."""
    draw = random.Random(2)
    keys = ["hot"] * 12 + ["a", "b", "c"]
    events = [(draw.choice(keys), draw.randint(0, 60), draw.randint(0, 9)) for _ in range(150)]
    anchors = [(i, draw.choice([*keys, "none"]), draw.randint(-5, 65)) for i in range(150)]
    found = neighbouring_events(
        spark.createDataFrame(anchors, "id int, k string, t int"), spark.createDataFrame(events, "k string, t int, v int"), "k", "t", strict, 7
    )
    assert found.columns == ["id", "k", "t", "previous", "next"]
    got = {row.id: tuple(event and tuple(event) for event in (row.previous, row.next)) for row in found.collect()}
    for i, key, time in anchors:
        own = [event for event in events if event[0] == key]
        before = [e for e in own if e[1] < time or e[1] == time and not strict]
        after = [e for e in own if e[1] > time or e[1] == time and not strict]
        assert got[i] == (min(before, key=lambda e: (-e[1], e[2]), default=None), min(after, key=lambda e: e[1:], default=None))


def test_large_tables_spread_over_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).withColumn("half", F.expr("id div 2"))
    assert relational.enough_partitions(rows) == 40
    dealt = relational.spread(rows, "half")
    assert dealt.rdd.getNumPartitions() == 40 and dealt.exceptAll(rows).isEmpty() and dealt.count() == 2000
    assert relational.spread(rows.limit(100), "half").rdd.getNumPartitions() < 40


def test_windows_of_neighbouring_events_follow_the_partitions(spark):
    events = spark.range(3000).select(F.lit("a").alias("k"), F.col("id").alias("t"), F.col("id").alias("v"))
    found = neighbouring_events(events, events, "k", "t", partitions=60)
    assert found.filter("coalesce(previous.v, -1) = v - 1 and coalesce(next.v, 3000) = v + 1").count() == 3000
    assert found.select(F.spark_partition_id()).distinct().count() > 20


def test_rank_where_gaps_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, False), ("a", 2, True), ("a", 2, True), ("a", 3, True), ("b", 1, None)],
                               "k string, d int, ok boolean")
    got = sorted((r.k, r.d, r.rank) for r in rank_where(df, ["k"], "d", F.col("ok")).collect())
    assert got == [("a", 1, None), ("a", 2, 1), ("a", 2, 1), ("a", 3, 3), ("b", 1, None)]


def test_charge_once_and_int_avg(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, 10.0), (2, 1, 4.0)], "o int, line int, km double")
    charged = charge_once(df, "o", F.col("km") * 0.3, ["line"])
    assert charged.agg(F.sum("charge")).first()[0] == pytest.approx(4.2)
    vals = spark.createDataFrame([(-1,), (-2,), (None,)], "x int")
    assert vals.agg(int_avg("x")).first()[0] == -1


def test_small_reshapes(spark):
    df = spark.createDataFrame([("x", 1, 2.0), ("y", 3, 4.0)], "name string, a int, b double")
    assert split_by_type(df) == (["a", "b"], ["name"])
    total = {r.name: (r.a, r.b) for r in with_total_row(df, "name").collect()}
    assert total["Total"] == (4, 6.0)
    assert [r.name for r in top_k(df, [F.col("a").desc()], 1).collect()] == ["y"]
    rec = [r.name for r in recode(df, "name", {"x": "z"}).collect()]
    assert sorted(rec) == ["y", "z"]


def test_target_by_bins(spark):
    df = spark.createDataFrame([(float(x), float(2 * x)) for x in range(10)], "x double, y double")
    rows = sorted((r.x, r.n) for r in target_by(df, "x", "y", bins=5).collect())
    assert rows == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 2)]
