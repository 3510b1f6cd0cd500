import datetime as dt
import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from tavola.plans import delivery, loyalty
from tavola.session import stream_location
from tavola.streaming import jobs
from tests.tables import write

T = dt.datetime
ORDER_SCHEMA = "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, order_time timestamp_ntz"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_orders_stream_counts_late_rows_once(spark, tmp_path):
    src = str(tmp_path / "in")
    folder = os.path.join(src, "customer_orders.parquet")
    os.makedirs(folder)
    # Two arriving files; the second holds a late row for the first hour and the rest of order 2.
    write(folder, "part-0", ORDER_SCHEMA, [(1, 1, 1, None, None, T(2021, 1, 1, 10, 5)),
                                           (2, 2, 1, None, None, T(2021, 1, 1, 10, 50))])
    first = _rows(jobs.orders_hourly(spark, src))
    assert first == [(T(2021, 1, 1, 10), 2, 2)]
    write(folder, "part-1", ORDER_SCHEMA, [(2, 2, 2, None, None, T(2021, 1, 1, 10, 50)),
                                           (3, 3, 1, None, None, T(2021, 1, 3, 9, 0))])
    second = _rows(jobs.orders_hourly(spark, src))
    assert second == [(T(2021, 1, 1, 10), 3, 2), (T(2021, 1, 3, 9), 1, 1)]
    assert _rows(jobs.orders_hourly(spark, src)) == second


def test_points_and_upsert_streams_equal_batch(spark, tmp_tables):
    write(tmp_tables, "diner_sales", "customer_id string, order_date date, product_id int",
          [("A", dt.date(2021, 1, 1), 1), ("A", dt.date(2021, 1, 1), 1), ("B", dt.date(2021, 1, 2), 2),
           ("C", dt.date(2021, 1, 3), None)])
    write(tmp_tables, "diner_menu", "product_id int, product_name string, price int", [(1, "sushi", 10), (2, "curry", 15)])
    assert _rows(jobs.points_running(spark, tmp_tables)) == _rows(loyalty.points(spark, tmp_tables))
    write(tmp_tables, "runner_orders", "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
          [(1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""), (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
           (2, 1, "null", "null", "null", "Customer Cancellation")])
    assert _rows(jobs.runs_upsert(spark, tmp_tables)) == _rows(delivery.refine_runs(
        spark.read.parquet(f"{tmp_tables}/runner_orders.parquet")))
    assert len(_rows(jobs.runs_upsert(spark, tmp_tables))) == 2


def test_batches_write_only_their_buckets(spark, tmp_path):
    """Rows arrive in files; a replay and a restart change nothing."""
    schema = "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string"
    folder = tmp_path / "in" / "runner_orders.parquet"
    os.makedirs(folder)
    write(str(folder), "part-0", schema, [(i, 1, None, "5km", "9", None) for i in range(200)])
    first = _rows(jobs.runs_upsert(spark, str(tmp_path / "in")))
    write(str(folder), "part-1", schema, [(7, 1, None, "6km", "9", None)])
    write(str(folder), "part-2", schema, [(900, 1, None, "7km", "9", None)])
    second = _rows(jobs.runs_upsert(spark, str(tmp_path / "in")))
    assert second == _rows(jobs.runs_upsert(spark, str(tmp_path / "in")))
    assert sorted(set(second) - set(first)) == [(7, 1, None, 6.0, 9, None), (900, 1, None, 7.0, 9, None)] and len(second) == 201
    table = f"{stream_location(spark, str(tmp_path / 'in'), 'runs_upsert')}/table"
    buckets = sorted(len([f for f in os.listdir(v) if f.startswith("bucket=")]) for v in glob.glob(f"{table}/_versions/v=*"))
    assert buckets[0] <= 2 and buckets[-1] > 50
    updates = spark.createDataFrame([(7, 6.0)], "order_id bigint, distance_km double")
    other = str(tmp_path / "other")
    for batch_id in (0, 1, 1):
        jobs.merge_batch(updates.withColumn("distance_km", F.lit(float(batch_id))), other, "order_id", batch_id)
    assert _rows(jobs.merged_rows(spark, other)) == [(7, 1.0)] and _rows(jobs.merged_rows(spark, other, 1)) == [(7, 0.0)]


def test_merge_by_key_replaces_rows(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    upd = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    assert _rows(jobs.merge_by_key(cur, upd, "k")) == [(1, "a"), (2, "c"), (3, "d")]


def test_page_stream_holds_few_pages_at_a_time(spark, tmp_path, monkeypatch):
    def sizes():
        def extract(batches):
            for batch in batches:
                yield pd.DataFrame({name: [None] for name in names} | {"page_id": [int(batch["html"].str.len().sum())], "card_pos": [len(batch)]})[names]
        names = [field.split()[0] for field in jobs.CARD_SCHEMA.split(", ")]
        return extract

    monkeypatch.setattr(jobs, "card_extractor", sizes)
    # Another test may have set the limit already.
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    src = str(tmp_path / "in")
    folder = os.path.join(src, "listing_pages.parquet")
    os.makedirs(folder)
    # Long made-up pages without cards.
    write(folder, "a", "page_id bigint, url string, fetched_at timestamp_ntz, html string", [(i, None, None, "<p>x</p>" * 12_500) for i in range(300)])
    held = jobs.pages_cards(spark, src).collect()
    assert sum(row.card_pos for row in held) == 300
    assert max(row.page_id for row in held) < 6 << 20
