import datetime as dt

import pytest

from tavola.operators.relational import global_sequence
from tavola.plans import loyalty
from tests.oracle import assert_matches
from tests.tables import write

D = dt.date


@pytest.fixture(scope="module")
def diner_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("diner"))
    write(d, "diner_sales", "customer_id string, order_date date, product_id int", [
        ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2), ("A", D(2021, 1, 10), 3),
        ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
        ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1), ("B", D(2021, 1, 11), 1),
        ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
        ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
        ("D", D(2021, 1, 5), None), ("D", D(2021, 1, 5), 31),      # missing and retired products
        ("E", D(2021, 1, 9), 2),                                   # only purchase on the join day
    ])
    write(d, "diner_menu", "product_id int, product_name string, price int",
          [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12), (4, "ramen", 11)])
    write(d, "diner_members", "customer_id string, join_date date",
          [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9)), ("E", D(2021, 1, 9)), ("Z", D(2021, 1, 1))])
    return d


NAMES = ["spend", "visit_days", "first_item", "top_item", "favourite", "first_after_join", "last_before_join",
         "pre_member_spend", "points", "promo_points", "member_flag", "member_rank", "customer_summary",
         "monthly_spend", "churn_risk"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, diner_dir, name):
    assert_matches(getattr(loyalty, name)(spark, diner_dir), diner_dir, getattr(loyalty, name.upper() + "_SQL"))


def test_join_day_is_neither_before_nor_after(spark, diner_dir):
    assert "E" not in {r.customer_id for r in loyalty.first_after_join(spark, diner_dir).collect()}
    assert "E" not in {r.customer_id for r in loyalty.last_before_join(spark, diner_dir).collect()}
    flags = {(r.customer_id, r.member) for r in loyalty.member_flag(spark, diner_dir).collect()}
    assert ("E", "Y") in flags


def test_member_rank_has_gaps(spark, diner_dir):
    ranks = sorted((r.order_date, r.ranking) for r in loyalty.member_rank(spark, diner_dir).collect() if r.customer_id == "A")
    assert [x[1] for x in ranks] == [None, None, 1, 2, 3, 3]


def test_promo_week_is_eight_days(spark, tmp_tables):
    write(tmp_tables, "diner_sales", "customer_id string, order_date date, product_id int",
          [("A", D(2021, 1, 8), 2), ("A", D(2021, 1, 9), 2)])
    write(tmp_tables, "diner_menu", "product_id int, product_name string, price int", [(2, "curry", 10)])
    write(tmp_tables, "diner_members", "customer_id string, join_date date", [("A", D(2021, 1, 1))])
    assert loyalty.promo_points(spark, tmp_tables).first().total_score == 200 + 100


def test_first_item_and_spend(spark, diner_dir):
    first = {r.customer_id: r.product_name for r in loyalty.first_item(spark, diner_dir).collect()}
    assert first["A"] == "sushi" and first["D"] is None
    spend = {r.customer_id: r.total_sales for r in loyalty.spend(spark, diner_dir).collect()}
    assert spend["D"] is None and spend["C"] == 36


def test_global_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("id % 97 AS k", "id").repartition(13)
    rows = global_sequence(df, ["k", "id"], "seq").orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 5001))
    keys = [(r.k, r.id) for r in rows]
    assert keys == sorted(keys)
