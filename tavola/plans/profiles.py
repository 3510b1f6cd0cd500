"""Profiles of the raw feeds and of the refined listings, as the tables behind
the usual exploratory charts (info, missing values, frequencies, describe,
histograms, box and boxen plots, scatter matrix)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import profiling
from tavola.plans.rentals import listings
from tavola.sources.tables import read_table

LISTING_NUMBERS = ["area_square_meter", "room", "monthly_price_euro"]
RENT = "monthly_price_euro"


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, types and non-NULL counts of the raw runner table."""
    return profiling.table_info(read_table(spark, base_dir, "runner_orders"))


def nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw order lines."""
    return profiling.null_profile(read_table(spark, base_dir, "customer_orders"))


def null_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing cells in the raw order lines."""
    return profiling.null_rate(read_table(spark, base_dir, "customer_orders"))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each raw cancellation text."""
    return profiling.value_counts(read_table(spark, base_dir, "runner_orders"), "cancellation")


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the numeric listing columns."""
    return profiling.describe(listings(spark, base_dir), LISTING_NUMBERS)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric listing column."""
    return profiling.histogram(listings(spark, base_dir), LISTING_NUMBERS, 10)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of monthly rent."""
    return profiling.box_stats(listings(spark, base_dir), RENT)


def letter_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letter values of monthly rent to depth 4."""
    return profiling.letter_values(listings(spark, base_dir), RENT, 4)


def pairwise_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of numeric listing columns."""
    return profiling.pairwise_corr(listings(spark, base_dir), LISTING_NUMBERS)


# Reference SQL (DuckDB) for the profiles of the raw tables.
TABLE_INFO_SQL = """
SELECT * FROM (VALUES
  (1, 'order_id', 'bigint', (SELECT count(*) FROM runner_orders), (SELECT count(order_id) FROM runner_orders)),
  (2, 'runner_id', 'bigint', (SELECT count(*) FROM runner_orders), (SELECT count(runner_id) FROM runner_orders)),
  (3, 'pickup_time', 'string', (SELECT count(*) FROM runner_orders), (SELECT count(pickup_time) FROM runner_orders)),
  (4, 'distance', 'string', (SELECT count(*) FROM runner_orders), (SELECT count(distance) FROM runner_orders)),
  (5, 'duration', 'string', (SELECT count(*) FROM runner_orders), (SELECT count(duration) FROM runner_orders)),
  (6, 'cancellation', 'string', (SELECT count(*) FROM runner_orders), (SELECT count(cancellation) FROM runner_orders))
) t(position, column_name, data_type, "rows", non_null)"""
NULLS_SQL = """
SELECT column_name, null_count, null_count > 0 AS has_nulls FROM (
  SELECT 'order_id' AS column_name, count(*) - count(order_id) AS null_count FROM customer_orders
  UNION ALL SELECT 'customer_id', count(*) - count(customer_id) FROM customer_orders
  UNION ALL SELECT 'pizza_id', count(*) - count(pizza_id) FROM customer_orders
  UNION ALL SELECT 'exclusions', count(*) - count(exclusions) FROM customer_orders
  UNION ALL SELECT 'extras', count(*) - count(extras) FROM customer_orders
  UNION ALL SELECT 'order_time', count(*) - count(order_time) FROM customer_orders)"""
NULL_RATE_SQL = """
SELECT count(*) * 6 AS total_cells,
  (count(*) * 6 - count(order_id) - count(customer_id) - count(pizza_id) - count(exclusions) - count(extras)
   - count(order_time)) AS null_cells,
  CASE WHEN count(*) > 0 THEN 100.0 * (count(*) * 6 - count(order_id) - count(customer_id) - count(pizza_id)
    - count(exclusions) - count(extras) - count(order_time)) / (count(*) * 6) END AS null_percentage
FROM customer_orders"""
VALUE_COUNTS_SQL = """
SELECT cancellation AS value, count(*) AS n FROM runner_orders WHERE cancellation IS NOT NULL GROUP BY 1"""
