import datetime as dt
import itertools

import pytest

from tavola.operators.mining import association_rules, baskets, frequent_itemsets, top_rules
from tavola.plans import baskets as basket_plan
from tests.oracle import assert_matches
from tests.tables import write


def test_three_identical_baskets_give_twelve_rules(spark):
    df = spark.createDataFrame([(b, i) for b in range(3) for i in "abc"], "b int, item string")
    sets = frequent_itemsets(baskets(df, ["b"], "item"), 0.5)
    rules = association_rules(sets, 0.3).collect()
    assert len(rules) == 12
    assert all(r.confidence == 1.0 and r.conviction is None for r in rules)


def test_rules_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    items = "abcdef"
    rows = [(b, x) for b in range(60) for x in rnd.sample(items, rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "b int, item string")
    sets = {tuple(r.items): r.support for r in frequent_itemsets(baskets(df, ["b"], "item"), 0.1).collect()}
    bask = {}
    for b, x in rows:
        bask.setdefault(b, set()).add(x)
    want = {}
    for k in range(1, 7):
        for combo in itertools.combinations(items, k):
            s = sum(set(combo) <= v for v in bask.values()) / len(bask)
            if s >= 0.1:
                want[combo] = s
    assert set(sets) == set(want)
    for combo, s in want.items():
        assert sets[combo] == pytest.approx(s)
    got = association_rules(frequent_itemsets(baskets(df, ["b"], "item"), 0.1), 0.3)
    assert top_rules(got, 5).count() == min(5, got.count())


def test_rules_of_a_large_set_match_all_its_splits(spark):
    """Twelve items bought together at times, half of them mostly alone."""
    items = "abcdefghijkl"
    baskets_of = [items] * 9 + [items[:6]] + ["a", "b", "cd", "e"] * 3
    df = spark.createDataFrame([(b, i) for b, held in enumerate(baskets_of) for i in held], "b int, item string")
    sets = frequent_itemsets(baskets(df, ["b"], "item"), 0.3).checkpoint()
    support = {frozenset(r["items"]): r.support for r in sets.collect()}
    assert len(support) == 2**12 - 1
    want = {}
    for whole, held in support.items():
        if len(whole) > 9 or len(whole) < 4:
            for size in range(1, len(whole)):
                for left in itertools.combinations(sorted(whole), size):
                    if held / support[frozenset(left)] >= 0.95:
                        want[left, tuple(sorted(whole - set(left)))] = held / support[frozenset(left)]
    got = {(tuple(r.antecedents), tuple(r.consequents)): r.confidence for r in association_rules(sets, 0.95).collect()}
    got = {rule: x for rule, x in got.items() if not 4 <= len(rule[0]) + len(rule[1]) <= 9}
    assert got == want and want


@pytest.fixture(scope="module")
def visits_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("visits"))
    sales = []
    for c in range(40):
        day = dt.date(2021, 1, 1 + c % 20)
        for p in ([1, 2] if c % 2 else [1, 3, 3]) + ([4] if c % 5 == 0 else []) + ([None] if c % 7 == 0 else []):
            sales.append((f"M{c:03d}", day, p))
    write(d, "diner_sales", "customer_id string, order_date date, product_id int", sales)
    write(d, "diner_menu", "product_id int, product_name string, price int",
          [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12), (4, "ramen", 11)])
    return d


@pytest.mark.parametrize("name", ["lists", "itemsets", "all_rules", "rules"])
def test_basket_plans_match_sql(spark, visits_dir, name):
    assert_matches(getattr(basket_plan, name)(spark, visits_dir), visits_dir, getattr(basket_plan, name.upper() + "_SQL"))
