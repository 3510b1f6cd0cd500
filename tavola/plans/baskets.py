"""Market baskets of restaurant visits and the dish association rules mined from them.

A basket is one visit, all sales of one (customer, day), reduced to its
distinct known dish names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.mining import association_rules, baskets, frequent_itemsets, top_rules
from tavola.sources.tables import read_table

MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.3
TOP_RULES = 10


def lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of dish names bought in each visit."""
    sales = read_table(spark, base_dir, "diner_sales").join(read_table(spark, base_dir, "diner_menu"), "product_id")
    return baskets(sales, ["customer_id", "order_date"], "product_name")


def itemsets(spark: SparkSession, base_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Dish sets bought together in at least ``min_support`` of visits."""
    return frequent_itemsets(lists(spark, base_dir), min_support)


def all_rules(
    spark: SparkSession, base_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Every association rule of the frequent dish sets at the confidence threshold."""
    return association_rules(itemsets(spark, base_dir, min_support), min_confidence)


def rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten strongest dish rules."""
    return top_rules(all_rules(spark, base_dir), TOP_RULES)


def recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes that the rules suggest to each customer and that the customer never bought.

    A rule meets only customers who bought its first antecedent, and applies
    to those who bought all of them, on whatever days.
    """
    sales = read_table(spark, base_dir, "diner_sales").join(read_table(spark, base_dir, "diner_menu"), "product_id")
    bought = baskets(sales, ["customer_id"], "product_name").withColumnRenamed("items", "bought")
    found = all_rules(spark, base_dir).select(F.col("antecedents")[0].alias("dish"), "antecedents", "consequents", "confidence")
    applying = (
        bought.withColumn("dish", F.explode("bought")).join(found, "dish")
        .filter(F.size(F.array_except("antecedents", "bought")) == 0)
    )
    return (
        applying.select("customer_id", F.explode(F.array_except("consequents", "bought")).alias("product_name"), "confidence")
        .groupBy("customer_id", "product_name")
        .agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules"))
    )


# Reference SQL (DuckDB): brute-force enumeration of every subset of every basket.
LISTS_SQL = """
SELECT s.customer_id, s.order_date, list_sort(list(DISTINCT m.product_name)) AS items
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id GROUP BY 1, 2"""
ITEMSETS_SQL = f"""
WITH b AS ({LISTS_SQL}),
n AS (SELECT count(*) AS n FROM b),
subsets AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS items
  FROM b, range(1, CAST(pow(2, len(items)) AS BIGINT)) t(mask))
SELECT items, count(*) AS freq, count(*) / (SELECT n FROM n) AS support
FROM subsets GROUP BY items HAVING count(*) >= 0.03 * (SELECT n FROM n)"""
ALL_RULES_SQL = f"""
WITH fi AS ({ITEMSETS_SQL}),
splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents, support
  FROM fi, range(1, CAST(pow(2, len(items)) AS BIGINT) - 1) t(mask) WHERE len(items) >= 2),
r AS (
  SELECT s.antecedents, s.consequents, a.support AS antecedent_support, c.support AS consequent_support,
         s.support, s.support / a.support AS confidence
  FROM splits s JOIN fi a ON a.items = s.antecedents JOIN fi c ON c.items = s.consequents)
SELECT *, confidence / consequent_support AS lift, support - antecedent_support * consequent_support AS leverage,
       CASE WHEN confidence <> 1 THEN (1 - consequent_support) / (1 - confidence) END AS conviction
FROM r WHERE confidence >= 0.3"""
RULES_SQL = ALL_RULES_SQL + """
ORDER BY confidence DESC, lift DESC, array_to_string(antecedents, ','), array_to_string(consequents, ',') LIMIT 10"""

RECOMMEND_SQL = f"""
WITH rules AS ({ALL_RULES_SQL}),
bought AS (SELECT s.customer_id, list(DISTINCT m.product_name) AS dishes
           FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id GROUP BY 1),
offers AS (SELECT customer_id, dishes, confidence, unnest(consequents) AS product_name
           FROM bought, rules WHERE list_has_all(dishes, antecedents))
SELECT customer_id, product_name, max(confidence) AS confidence, count(*) AS rules
FROM offers WHERE NOT list_contains(dishes, product_name) GROUP BY 1, 2"""
