"""Restaurant loyalty analyses over sales, menu and members.

Per-customer picks (first dish, first dish after joining, last before
joining) are aggregations of ``min(struct(...))`` with map-side partial
aggregation, so the regular customer holding a large share of the sales never
forms one task.  Ranks and "most purchased" ties are computed on aggregated
(customer, date) or (customer, dish) rows, whose groups are small, and joined
back.  Transaction numbers come from a range-partitioned global sequence, not
an unpartitioned window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.relational import (first_per_group, global_sequence, modes_per_group, nearest_event, nulls_last,
                                        rank_where, top_with_ties)
from tavola.session import table_location
from tavola.sources.tables import read_table, write_table

# Points: 10 per currency unit, 20 for the bonus dish (matched exactly, case-sensitive).
BONUS_PRODUCT = "sushi"
BASE_MULTIPLIER = 10
BONUS_MULTIPLIER = 20
# Promotion: double points from the join day to join day + 7 (eight days), for purchases up to the cutoff.
PROMO_DAYS = 7
PROMO_CUTOFF = date(2021, 1, 30)


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "diner_sales")


def _menu(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "diner_menu")


def _members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "diner_members")


def _priced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows with a known dish (inner join to the menu)."""
    return _sales(spark, base_dir).join(_menu(spark, base_dir), "product_id", "inner")


def points_expr(name: Column | str = "product_name", price: Column | str = "price") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    price = F.col(price) if isinstance(price, str) else price
    mult = F.when(name == BONUS_PRODUCT, F.lit(BONUS_MULTIPLIER)).otherwise(F.lit(BASE_MULTIPLIER))
    return price.cast("bigint") * mult


def score_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer, the points of all sales with a known dish."""
    return (
        sales.join(menu, "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(points_expr()).alias("total_score"))
    )


def spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount spent per customer (NULL when nothing was priced)."""
    return (
        _sales(spark, base_dir)
        .join(_menu(spark, base_dir), "product_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_sales"))
    )


def visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visit days per customer (visits are pre-reduced to (customer, day))."""
    return (
        _sales(spark, base_dir)
        .select("customer_id", "order_date")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("visited_days"))
    )


def first_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first dish: earliest day, then the smallest product id (NULL last)."""
    first = first_per_group(
        _sales(spark, base_dir),
        ["customer_id"],
        [F.col("order_date"), *nulls_last("product_id")],
        ["order_date", "product_id"],
    )
    return first.join(_menu(spark, base_dir), "product_id", "left").select(
        "customer_id", "order_date", "product_name", F.lit(1).alias("row_num")
    )


def top_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most purchased dish name(s) overall with the count; ties all returned."""
    counts = _priced(spark, base_dir).groupBy("product_name").agg(F.count(F.lit(1)).alias("total_count"))
    return top_with_ties(counts, "total_count")


def favourite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most purchased dish name(s); ties kept."""
    counts = (
        _priced(spark, base_dir)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return modes_per_group(counts, ["customer_id"], "order_count")


def _daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number ``n`` of each dish a customer bought on a day, which leaves little of a very frequent customer to join."""
    return _sales(spark, base_dir).groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def _member_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily_sales(spark, base_dir).join(_members(spark, base_dir), "customer_id", "inner")


def nearest_purchase(spark: SparkSession, base_dir: str, after: bool) -> DataFrame:
    """First purchase strictly after joining, or last strictly before (smallest product id that day)."""
    return nearest_event(_daily_sales(spark, base_dir), _members(spark, base_dir), "customer_id", "order_date",
                         "join_date", ["product_id"], after=after, strict=True)


def first_after_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """First dish each member bought after the join day."""
    pick = nearest_purchase(spark, base_dir, after=True)
    return pick.join(_menu(spark, base_dir), "product_id", "left").select("customer_id", "order_date", "product_name")


def last_before_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last dish each member bought before the join day."""
    pick = nearest_purchase(spark, base_dir, after=False)
    return pick.join(_menu(spark, base_dir), "product_id", "left").select("customer_id", "order_date", "product_name")


def pre_member_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and amount each member bought before joining."""
    return (
        _member_sales(spark, base_dir)
        .filter(F.col("order_date") < F.col("join_date"))
        .join(_menu(spark, base_dir), "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("total_item"), F.sum(F.col("n") * F.col("price")).cast("bigint").alias("total_spent"))
    )


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty points per customer."""
    return score_sales(_sales(spark, base_dir), _menu(spark, base_dir))


def promo_points(
    spark: SparkSession, base_dir: str, cutoff: date = PROMO_CUTOFF, promo_days: int = PROMO_DAYS
) -> DataFrame:
    """Members' points up to ``cutoff`` with double points in the first week after joining."""
    in_promo = (F.col("order_date") >= F.col("join_date")) & (
        F.col("order_date") <= F.date_add("join_date", promo_days)
    )
    mult = F.when(in_promo | (F.col("product_name") == BONUS_PRODUCT), F.lit(BONUS_MULTIPLIER)).otherwise(
        F.lit(BASE_MULTIPLIER)
    )
    return (
        _member_sales(spark, base_dir)
        .filter(F.col("order_date") <= F.lit(cutoff))
        .join(_menu(spark, base_dir), "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(F.col("n") * F.col("price") * mult).alias("total_score"))
    )


def _flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    member = F.when(
        F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), F.lit("Y")
    ).otherwise(F.lit("N"))
    return (
        _sales(spark, base_dir)
        .join(_menu(spark, base_dir), "product_id", "left")
        .join(_members(spark, base_dir), "customer_id", "left")
        .withColumn("member", member)
    )


def member_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with dish, price, membership at the time and a transaction number."""
    flagged = _flagged(spark, base_dir).withColumn("_pnull", F.col("product_id").isNull())
    numbered = global_sequence(flagged, ["order_date", "customer_id", "_pnull", "product_id"], "transaction_id")
    return numbered.select("transaction_id", "customer_id", "order_date", "product_name", "price", "member")


def member_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of each member purchase by date (ties share, gaps follow); NULL for non-member rows.

    The rank is 1 + the number of the customer's member rows on earlier days,
    computed on (customer, day) counts and joined back (``rank_where``).
    """
    ranked = rank_where(_flagged(spark, base_dir), ["customer_id"], "order_date", F.col("member") == "Y", "ranking")
    return ranked.select("customer_id", "order_date", "product_name", "price", "member", "ranking")


def customer_profiles(priced: DataFrame, members: DataFrame) -> DataFrame:
    """Spend, visit days, points, join date, first and last visit of each customer.

    ``priced`` holds all sales; those of an unknown dish have no name and no
    price and count as visits only.  Sales are first reduced to
    (customer, day) rows, then to customers.
    """
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.sum("price").cast("bigint").alias("_spend"), F.sum(points_expr()).alias("_score")
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.sum("_spend").alias("total_sales"),
        F.count(F.lit(1)).alias("visited_days"),
        F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
    )
    return per_customer.join(members, "customer_id", "left").select(
        "customer_id", "total_sales", "visited_days", "total_score", "join_date", "first_visit", "last_visit"
    )


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per customer: spend, visit days, points, join date, first and last visit."""
    priced = _sales(spark, base_dir).join(_menu(spark, base_dir), "product_id", "left")
    return customer_profiles(priced, _members(spark, base_dir))


def refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole loyalty job: set bad sales aside, publish priced sales and customer profiles.

    Sales without a dish of the menu go to ``diner_sales_quarantine`` as they
    came.  ``diner_sales_priced`` holds all sales, and the returned profiles,
    published as ``customer_profiles``, are computed from it.
    """
    bad = _sales(spark, base_dir).join(_menu(spark, base_dir), "product_id", "left_anti").select("customer_id", "order_date", "product_id")
    write_table(bad, table_location(spark, base_dir, "diner_sales_quarantine"))
    flagged = _flagged(spark, base_dir).select("customer_id", "order_date", "product_id", "product_name", "price", "member")
    priced = write_table(flagged, table_location(spark, base_dir, "diner_sales_priced"))
    return write_table(customer_profiles(priced, _members(spark, base_dir)), table_location(spark, base_dir, "customer_profiles"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# --------------------------------------------------------------------------

_POINTS_SQL = "CAST(m.price AS BIGINT) * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END"

SPEND_SQL = """
SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_sales
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id GROUP BY s.customer_id"""
VISIT_DAYS_SQL = "SELECT customer_id, count(DISTINCT order_date) AS visited_days FROM diner_sales GROUP BY customer_id"
FIRST_ITEM_SQL = """
WITH r AS (SELECT customer_id, order_date, product_id,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id NULLS LAST) AS rn
           FROM diner_sales)
SELECT r.customer_id, r.order_date, m.product_name, 1 AS row_num
FROM r LEFT JOIN diner_menu m ON r.product_id = m.product_id WHERE rn = 1"""
TOP_ITEM_SQL = """
WITH c AS (SELECT m.product_name, count(*) AS total_count
           FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id GROUP BY m.product_name)
SELECT * FROM c WHERE total_count = (SELECT max(total_count) FROM c)"""
FAVOURITE_SQL = """
WITH c AS (SELECT s.customer_id, m.product_name, count(*) AS order_count
           FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id GROUP BY 1, 2)
SELECT customer_id, product_name, order_count FROM c
WHERE order_count = (SELECT max(order_count) FROM c c2 WHERE c2.customer_id = c.customer_id)"""


def _nearest_sql(after: bool) -> str:
    op, order = (">", "s.order_date") if after else ("<", "s.order_date DESC")
    return f"""
WITH r AS (SELECT s.customer_id, s.order_date, s.product_id,
             row_number() OVER (PARTITION BY s.customer_id ORDER BY {order}, s.product_id NULLS LAST) AS rn
           FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
           WHERE s.order_date {op} b.join_date)
SELECT r.customer_id, r.order_date, m.product_name
FROM r LEFT JOIN diner_menu m ON r.product_id = m.product_id WHERE rn = 1"""


FIRST_AFTER_JOIN_SQL = _nearest_sql(True)
LAST_BEFORE_JOIN_SQL = _nearest_sql(False)
PRE_MEMBER_SPEND_SQL = """
SELECT s.customer_id, count(*) AS total_item, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
JOIN diner_menu m ON s.product_id = m.product_id
WHERE s.order_date < b.join_date GROUP BY s.customer_id"""
POINTS_SQL = f"""
SELECT s.customer_id, CAST(sum({_POINTS_SQL}) AS BIGINT) AS total_score
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id GROUP BY s.customer_id"""
PROMO_POINTS_SQL = """
SELECT s.customer_id,
  CAST(sum(CAST(m.price AS BIGINT) * CASE WHEN (s.order_date BETWEEN b.join_date AND b.join_date + 7)
                                            OR m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS total_score
FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
JOIN diner_menu m ON s.product_id = m.product_id
WHERE s.order_date <= DATE '2021-01-30' GROUP BY s.customer_id"""
_FLAGGED_SQL = """
SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price,
  CASE WHEN b.join_date IS NOT NULL AND s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
LEFT JOIN diner_members b ON s.customer_id = b.customer_id"""
MEMBER_FLAG_SQL = f"""
SELECT row_number() OVER (ORDER BY order_date, customer_id, product_id NULLS LAST) AS transaction_id,
  customer_id, order_date, product_name, price, member
FROM ({_FLAGGED_SQL})"""
MEMBER_RANK_SQL = f"""
SELECT customer_id, order_date, product_name, price, member,
  CASE WHEN member = 'Y' THEN CAST(rank() OVER (PARTITION BY customer_id, member ORDER BY order_date) AS INTEGER) END
    AS ranking
FROM ({_FLAGGED_SQL})"""
CUSTOMER_SUMMARY_SQL = f"""
SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_sales, count(DISTINCT s.order_date) AS visited_days,
  CAST(coalesce(sum({_POINTS_SQL}), 0) AS BIGINT) AS total_score, any_value(b.join_date) AS join_date,
  min(s.order_date) AS first_visit, max(s.order_date) AS last_visit
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
LEFT JOIN diner_members b ON s.customer_id = b.customer_id GROUP BY s.customer_id"""


def monthly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, visit days and points per customer per calendar month, split by membership at the time."""
    flagged = _flagged(spark, base_dir).withColumn("month", F.trunc("order_date", "month"))
    per_day = flagged.groupBy("customer_id", "month", "member", "order_date").agg(
        F.sum("price").cast("bigint").alias("_spend"), F.sum(points_expr()).alias("_score")
    )
    return per_day.groupBy("customer_id", "month", "member").agg(
        F.sum("_spend").alias("total_sales"),
        F.count(F.lit(1)).alias("visited_days"),
        F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint").alias("total_score"),
    )


MONTHLY_SPEND_SQL = f"""
SELECT customer_id, date_trunc('month', order_date)::DATE AS month, member,
  CAST(sum(price) AS BIGINT) AS total_sales, count(DISTINCT order_date) AS visited_days,
  CAST(coalesce(sum(CAST(price AS BIGINT) * CASE WHEN product_name = 'sushi' THEN 20 ELSE 10 END), 0) AS BIGINT) AS total_score
FROM ({_FLAGGED_SQL}) GROUP BY 1, 2, 3"""


def churn_risk(spark: SparkSession, base_dir: str, factor: float = 3.0) -> DataFrame:
    """Members whose days since their last visit exceed ``factor`` times their usual gap between visits.

    The usual gap is the mean gap between consecutive visit days, which equals
    (last visit - first visit) / (visit days - 1), so one aggregation over
    distinct (customer, day) rows is enough.  "Now" is the latest sale date in
    the table.  One row per member with at least two visit days.
    """
    sales = _sales(spark, base_dir)
    as_of = sales.select(F.max("order_date")).scalar()
    visits = (
        sales.select("customer_id", "order_date").distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("visit_days"), F.min("order_date").alias("first_visit"),
             F.max("order_date").alias("last_visit"))
        .filter(F.col("visit_days") >= 2)
    )
    mean_gap = F.datediff("last_visit", "first_visit") / (F.col("visit_days") - 1)
    since = F.datediff(as_of, F.col("last_visit"))
    return visits.join(_members(spark, base_dir), "customer_id", "inner").select(
        "customer_id", "join_date", "visit_days", "last_visit",
        mean_gap.alias("mean_gap_days"), since.alias("days_since_last"),
        (since > F.lit(factor) * mean_gap).alias("at_risk"),
    )


CHURN_RISK_SQL = """
WITH v AS (SELECT customer_id, count(*) AS visit_days, min(order_date) AS first_visit, max(order_date) AS last_visit
           FROM (SELECT DISTINCT customer_id, order_date FROM diner_sales) GROUP BY 1 HAVING count(*) >= 2),
n AS (SELECT max(order_date) AS as_of FROM diner_sales)
SELECT v.customer_id, b.join_date, v.visit_days, v.last_visit,
       date_diff('day', v.first_visit, v.last_visit) / (v.visit_days - 1) AS mean_gap_days,
       date_diff('day', v.last_visit, n.as_of) AS days_since_last,
       date_diff('day', v.last_visit, n.as_of) > 3.0 * (date_diff('day', v.first_visit, v.last_visit) / (v.visit_days - 1)) AS at_risk
FROM v JOIN diner_members b ON v.customer_id = b.customer_id CROSS JOIN n"""
REFRESH_SQL = CUSTOMER_SUMMARY_SQL
