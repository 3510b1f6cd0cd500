import os

import pytest
from tests.tables import write

from tavola.plans import delivery, rentals
from tavola.sources.tables import publish_csv, read_csv

ODD_TEXTS = ["a,b", 'say "no"', "back\\slash", "ends in \\", '\\"', "two\nlines", " padded ", "", None, "null", "#x"]


def test_csv_keeps_every_text(spark, tmp_tables):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    for _ in range(2):
        back = publish_csv(spark.createDataFrame(rows, "id int, text string"), f"{tmp_tables}/texts")
        assert sorted(map(tuple, back.collect())) == rows


def test_nearby_rent_counts_others_within_the_radius(spark):
    schema = "zipcode string, address string, monthly_price_euro int, lat double, lon double"
    # 0.004 degrees of latitude are 445 m, 0.005 are 556 m.
    rows = [("A", "1", 1000, 52.0, 4.0), ("A", "2", 1200, 52.0, 4.0), ("B", "1", None, 52.004, 4.0), ("C", "1", 900, 52.005, 4.0), ("D", "1", 5, None, 4.0)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in rentals.nearby_rent(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("A", "1"): (1000, 1, 1200.0, -200.0), ("A", "2"): (1200, 1, 1000.0, 200.0),
        ("B", "1"): (None, 3, pytest.approx(3100 / 3), None), ("C", "1"): (900, 0, None, None),
    }


def test_busy_hours_count_overlaps_once_and_cut_at_full_hours(spark, tmp_tables):
    rows = [
        (1, 7, "2021-01-01 23:50:00", "5km", "20 minutes", None), (2, 7, "2021-01-01 23:55:30", "5km", "10", ""),
        (3, 7, "2021-01-02 23:00:00", "5km", "0 minutes", None), (4, 7, "2021-01-03 00:10:00", "1km", "5", "Customer Cancellation"),
        (5, None, "2021-01-03 00:10:00", "1km", "5", None),
    ]
    write(tmp_tables, "runner_orders", "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string", rows)
    found = sorted(map(tuple, delivery.runner_utilisation(spark, tmp_tables).collect()))
    assert found == [(7, 0, 10.0, 1, pytest.approx(1 / 6)), (7, 23, 10.0, 1, pytest.approx(1 / 6))]
