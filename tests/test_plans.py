"""Physical-plan checks: built-in expressions only, no all-pairs joins, pruned scans."""

import os

import pytest

from tavola.plans import baskets, delivery, loyalty, profiles, racing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    delivery.report, delivery.item_label, delivery.runner_scorecard, delivery.revenue_extras, delivery.quarantine_orders,
    loyalty.first_item, loyalty.member_rank, loyalty.customer_summary, loyalty.favourite,
    racing.driver_season, baskets.lists, profiles.nulls,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__module__.split(".")[-1] + "." + q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = delivery.by_runner(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "pickup_time" not in text.split("ReadSchema")[1].split("\n")[0]


def test_results_survive_repartitioning(spark, data_dir):
    from tavola.operators.relational import first_per_group

    from pyspark.sql import functions as F

    sales = spark.read.parquet(os.path.join(data_dir, "sf0.001", "diner_sales.parquet"))

    def pick(df):
        return sorted(map(tuple, first_per_group(df, ["customer_id"], [F.col("order_date"), F.col("product_id")],
                                                  ["order_date", "product_id"]).collect()), key=str)

    assert pick(sales.repartition(1)) == pick(sales.repartition(17, "order_date"))
