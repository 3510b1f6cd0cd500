"""Queries with reference SQL, run over the shared small and odd tables."""

import os

import pytest

from tavola.plans import baskets, delivery, loyalty, profiles, racing
from tavola.streaming import jobs
from tests.oracle import assert_matches

CASES = []
for module, names in [
    (delivery, ["clean_runs", "clean_orders", "lines", "item_count", "customer_count", "by_runner", "by_product",
                "customer_mix", "largest_order", "success_rate", "changes", "both_changes", "by_hour", "by_weekday",
                "pickup_wait", "prep_time", "avg_distance", "duration_range", "speed", "recipes", "top_extras",
                "top_exclusions", "item_label", "revenue", "revenue_extras", "daily_revenue", "ratings", "report",
                "net_income", "runner_scorecard", "extend_menu", "quarantine_runs", "quarantine_orders",
                "runner_weekly", "customer_retention", "topping_demand", "runner_utilisation", "after_cancellation"]),
    (loyalty, ["spend", "visit_days", "first_item", "top_item", "favourite", "first_after_join", "last_before_join",
               "pre_member_spend", "points", "promo_points", "member_flag", "member_rank", "customer_summary",
               "monthly_spend", "churn_risk", "refresh"]),
    (racing, ["race_id", "poles", "wins", "best_finish", "driver_season", "circuit_records"]),
    (baskets, ["lists", "itemsets", "all_rules", "rules", "recommend"]),
    (profiles, ["table_info", "nulls", "null_rate", "value_counts"]),
    (jobs, ["orders_hourly", "points_running", "runs_upsert"]),
]:
    for name in names:
        CASES.append((module, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, module, name):
    base = os.path.join(data_dir, folder)
    assert_matches(getattr(module, name)(spark, base), base, getattr(module, name.upper() + "_SQL"))
