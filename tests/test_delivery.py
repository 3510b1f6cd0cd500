import datetime as dt

import pytest

from tavola.plans import delivery
from tests.oracle import assert_matches
from tests.tables import write

T = dt.datetime


@pytest.fixture(scope="module")
def pizza_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("pizza"))
    write(d, "customer_orders", "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, order_time timestamp_ntz", [
        (1, 101, 1, "", "", T(2021, 1, 1, 18, 5, 2)),
        (2, 101, 1, "", "null", T(2021, 1, 1, 19, 0, 52)),
        (3, 102, 1, "4, 1", "6", T(2021, 1, 2, 23, 51, 23)),
        (3, 102, 2, "NaN", None, T(2021, 1, 2, 23, 51, 23)),
        (4, 103, 1, "4", "1, 4", T(2021, 1, 4, 13, 23, 46)),
        (4, 103, 1, "4", "1, 4", T(2021, 1, 4, 13, 23, 46)),   # two equal pizzas in one order
        (4, 103, 2, "4", "10", T(2021, 1, 4, 13, 23, 46)),
        (5, 104, None, None, "4", T(2021, 1, 8, 21, 0, 29)),    # missing pizza id
        (6, 101, 99, " 15 ", "1,2,3,4,5,6,7,8,9,11,12,13", T(2021, 1, 8, 21, 3, 13)),  # unknown pizza and topping
        (7, 105, 2, None, "1", T(2021, 1, 8, 21, 20, 29)),      # order without a run
    ])
    write(d, "runner_orders", "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string", [
        (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2021-01-01 19:10:54", "20", "27 minutes", "NaN"),
        (3, 1, " 2021-01-03 00:12:37 ", "13.4km", "20 mins", None),
        (4, 2, "2021-01-04 13:53:03", "23.4", "40", "null"),
        (4, 2, "2021-01-04 13:53:03", "23.4", "40", "null"),      # re-sent copy
        (5, 3, "null", "null", "null", " restaurant cancellation"),
        (6, None, "2021-01-08 21:30:45", "unknown", "15 minute", "Weather"),
    ])
    write(d, "pizza_names", "pizza_id int, pizza_name string", [(1, "Meat Feast"), (2, "Garden Veggie"), (3, "Supreme Extra")])
    write(d, "pizza_recipes", "pizza_id int, toppings string", [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12, 15")])
    write(d, "pizza_toppings", "topping_id int, topping_name string", [
        (i, n) for i, n in enumerate(["Smoked Ham", "BBQ Sauce", "Beef", "Mozzarella", "Chicken", "Button Mushrooms",
                                      "Onions", "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"], start=1)])
    return d


SQL_CASES = [
    (delivery.lines, delivery.LINES_SQL), (delivery.by_runner, delivery.BY_RUNNER_SQL),
    (delivery.by_product, delivery.BY_PRODUCT_SQL), (delivery.customer_mix, delivery.CUSTOMER_MIX_SQL),
    (delivery.success_rate, delivery.SUCCESS_RATE_SQL), (delivery.pickup_wait, delivery.PICKUP_WAIT_SQL),
    (delivery.recipes, delivery.RECIPES_SQL), (delivery.top_extras, delivery.TOP_EXTRAS_SQL),
    (delivery.top_exclusions, delivery.TOP_EXCLUSIONS_SQL), (delivery.item_label, delivery.ITEM_LABEL_SQL),
    (delivery.report, delivery.REPORT_SQL), (delivery.runner_scorecard, delivery.RUNNER_SCORECARD_SQL),
    (delivery.quarantine_runs, delivery.QUARANTINE_RUNS_SQL), (delivery.quarantine_orders, delivery.QUARANTINE_ORDERS_SQL),
    (delivery.extend_menu, delivery.EXTEND_MENU_SQL), (delivery.daily_revenue, delivery.DAILY_REVENUE_SQL),
    (delivery.topping_demand, delivery.TOPPING_DEMAND_SQL), (delivery.runner_weekly, delivery.RUNNER_WEEKLY_SQL),
    (delivery.customer_retention, delivery.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_reference_sql(spark, pizza_dir, query, sql):
    assert_matches(query(spark, pizza_dir), pizza_dir, sql)


def test_refined_runs(spark, pizza_dir):
    rows = {r.order_id: r for r in delivery.clean_runs(spark, pizza_dir).collect()}
    assert len(rows) == 6
    assert rows[1].distance_km == 20.0 and rows[1].duration_min == 32 and rows[1].cancellation is None
    assert rows[3].pickup_time == T(2021, 1, 3, 0, 12, 37)
    assert rows[5].cancellation == "Restaurant Cancellation" and rows[5].pickup_time is None
    assert rows[6].cancellation is None and rows[6].distance_km is None


def test_revenue_and_extras(spark, pizza_dir):
    # delivered lines: orders 1, 2, 3, 4 (x3), 6: prices 12, 12, 12 + 10, 12 + 12 + 10, 10
    assert delivery.revenue(spark, pizza_dir).first()[0] == 90
    # extras: '6' -> 1, '1, 4' -> 3 (twice), '10' -> 1, 12 extras incl. topping 4 -> 13
    assert delivery.revenue_extras(spark, pizza_dir).first()[0] == 90 + 1 + 3 + 3 + 1 + 13


def test_speed_is_km_per_hour(spark, pizza_dir):
    speeds = {r.order_id: r.speed_km_per_hour for r in delivery.speed(spark, pizza_dir).collect()}
    assert speeds[1] == pytest.approx(20 / 32 * 60)
    assert speeds[6] is None


def test_net_income_charges_each_order_once(spark, tmp_tables):
    write(tmp_tables, "customer_orders", "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
          [(1, 1, 1, None, None, T(2021, 1, 1)), (1, 1, 2, None, None, T(2021, 1, 1))])
    write(tmp_tables, "runner_orders", "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
          [(1, 1, "2021-01-01 00:10:00", "10km", "10", None)])
    assert delivery.net_income(spark, tmp_tables).first()[0] == pytest.approx(19.0)


def test_item_label_example(spark, pizza_dir):
    labels = {(r.order_id, r.pizza_id): r.order_item for r in delivery.item_label(spark, pizza_dir).collect()}
    assert labels[(3, 1)] == "Meat Feast - Exclude Smoked Ham, Mozzarella - Extra Button Mushrooms"
    assert labels[(1, 1)] == "Meat Feast"
    assert labels[(5, None)] is None


def test_weekly_signups(spark):
    runners = spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)),
                                     (4, dt.date(2021, 1, 15))], "runner_id int, registration_date date")
    got = {r.week_num: r.register_count for r in delivery.weekly_signups(runners).collect()}
    assert got == {1: 2, 2: 1, 3: 1}


def test_refresh_is_repeatable(spark, pizza_dir):
    first = sorted(map(tuple, delivery.refresh(spark, pizza_dir).collect()), key=str)
    second = sorted(map(tuple, delivery.refresh(spark, pizza_dir).collect()), key=str)
    assert first == second and len(first) == 8


def test_approximate_counts_are_close(spark, pizza_dir):
    approx = delivery.distinct_customers_approx(spark, pizza_dir).collect()
    assert all(r.approx_customers <= r.lines for r in approx)
    q = {r.runner_id: r for r in delivery.duration_quantiles_approx(spark, pizza_dir).collect()}
    assert q[1].runs == 3 and q[1].p50_min <= q[1].p90_min


def test_topping_demand_counts_recipe_minus_exclusions_plus_extras(spark, pizza_dir):
    used = {r.topping_name: r.times_used for r in delivery.topping_demand(spark, pizza_dir).collect()}
    # BBQ Sauce (2) is in the Meat Feast recipe: orders 1, 2, 3 (exclusions 4 and 1 only) and the two
    # Meat Feasts of order 4, plus order 6's list of extras: 1 + 1 + 1 + 2 + 1.
    assert used["BBQ Sauce"] == 6
    # Smoked Ham (1): recipe in orders 1, 2 and twice in order 4 (excluded in order 3), extra twice
    # in order 4 and once in order 6: 1 + 1 + 2 + 2 + 1.
    assert used["Smoked Ham"] == 7


def test_unmatched_orders_name_the_problem_and_its_sales(spark):
    orders = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (3, None), (4, 1)], "order_id bigint, pizza_id int")
    runs = spark.createDataFrame(
        [(2, 7, None, None), (3, 7, None, "Customer Cancellation"), (4, 8, 5.0, None), (5, 8, None, None)],
        "order_id bigint, runner_id bigint, distance_km double, cancellation string",
    )
    found = sorted(tuple(r) for r in delivery.unmatched_orders(orders, runs).collect())
    assert found == [(1, "no run", None, 3, 32), (2, "no distance", 7, 1, 12), (5, "no order", 8, 0, 0)]
