"""Pizza delivery operations: refine the raw order and runner feeds, stage one
row per ordered pizza with its run, and answer order, runner, ingredient and
revenue questions over it.

Every question is a lazy plan over the raw tables.  The raw feeds are read
with explicit all-text schemas, refined with built-in expressions (no Python),
and joined on ``order_id``; aggregations are partial/final hash aggregates so
the hot customer and hot runner are pre-reduced map-side.  Menu dimensions
(``pizza_names``, ``pizza_toppings``, ``pizza_recipes``) are small fixed tables;
topping lookups on order lines use a one-row map built from the toppings table
(a scalar subquery), so order lines are never shuffled for a lookup.

"Delivered" means the refined cancellation is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.text import (
    canonical_choice,
    digits_to_int,
    int_list,
    is_marker,
    is_number,
    null_if_marker,
    parse_number,
    parse_timestamp,
)
from tavola.functions.timefn import minute_boundaries, week_number, weekday_name
from tavola.operators.relational import enough_partitions, neighbouring_events, spread
from tavola.session import table_location
from tavola.sources.tables import read_table, write_table

# The two cancellation reasons the business recognises, in their canonical spelling.
KNOWN_CANCELLATIONS = ("Restaurant Cancellation", "Customer Cancellation")
# Fixed menu prices: pizza 1 costs 12, any other pizza 10; extras cost 1, topping 4 one more.
PREMIUM_PIZZA_ID = 1
PREMIUM_PRICE = 12
STANDARD_PRICE = 10
EXTRA_PRICE = 1
SURCHARGE_TOPPING_ID = 4
# Runner pay per kilometre, paid once per order.
PAY_PER_KM = 0.3

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
RUN_COLUMNS = ["runner_id", "pickup_time", "distance_km", "duration_min", "cancellation"]


# --------------------------------------------------------------------------
# refinement
# --------------------------------------------------------------------------

def refine_runs(raw_runs: DataFrame) -> DataFrame:
    """One typed row per order from the raw runner feed.

    Re-sent rows are exact copies, so one row per order_id is kept.  The
    de-duplication is keyed on order_id after the projection, so a question
    that needs only some columns reads only those from the scan.
    """
    return raw_runs.select(
        "order_id",
        "runner_id",
        parse_timestamp("pickup_time").alias("pickup_time"),
        parse_number("distance", "km").alias("distance_km"),
        digits_to_int("duration").alias("duration_min"),
        canonical_choice("cancellation", KNOWN_CANCELLATIONS).alias("cancellation"),
    ).dropDuplicates(["order_id"])


def refine_orders(raw_orders: DataFrame) -> DataFrame:
    """Order lines with missing-value markers in exclusions/extras turned into NULL."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        null_if_marker("exclusions").alias("exclusions"),
        null_if_marker("extras").alias("extras"),
        "order_time",
    )


def stage_lines(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per ordered pizza with its order's run; orders without a run drop out."""
    return orders.join(runs, "order_id", "inner").select(*LINE_COLUMNS, *RUN_COLUMNS)


def delivered(df: DataFrame) -> DataFrame:
    return df.filter(F.col("cancellation").isNull())


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    # Joins on order_id take over the partitions of the runs.
    return refine_runs(spread(read_table(spark, base_dir, "runner_orders"), "order_id"))


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return refine_orders(read_table(spark, base_dir, "customer_orders"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_lines(_orders(spark, base_dir), _runs(spark, base_dir))


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pizza_names")


def _topping_map(spark: SparkSession, base_dir: str) -> Column:
    """map<topping_id, topping_name> of the toppings dimension as a scalar subquery."""
    toppings = read_table(spark, base_dir, "pizza_toppings")
    return toppings.select(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name"))),
            F.create_map().cast("map<int,string>"),
        )
    ).scalar()


def line_price(pizza_id: Column | str = "pizza_id") -> Column:
    pid = F.col(pizza_id) if isinstance(pizza_id, str) else pizza_id
    return F.when(pid == PREMIUM_PIZZA_ID, F.lit(PREMIUM_PRICE)).otherwise(F.lit(STANDARD_PRICE))


def extras_charge(extras: Column | str = "extras") -> Column:
    """1 per listed extra (unknown ids and repeats included) and 1 more for topping 4."""
    ids = int_list(extras)
    return (
        F.coalesce(F.size(ids), F.lit(0)) * EXTRA_PRICE
        + F.when(F.coalesce(F.array_contains(ids, SURCHARGE_TOPPING_ID), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    )


def speed_kmh(distance: Column | str = "distance_km", duration: Column | str = "duration_min") -> Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    t = F.col(duration) if isinstance(duration, str) else duration
    return F.when(t != 0, d / t * 60)


# --------------------------------------------------------------------------
# refined tables
# --------------------------------------------------------------------------

def clean_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refined runs, written as the ``runner_orders_refined`` table."""
    return write_table(_runs(spark, base_dir), table_location(spark, base_dir, "runner_orders_refined"))


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refined order lines, written as the ``customer_orders_refined`` table."""
    return write_table(_orders(spark, base_dir), table_location(spark, base_dir, "customer_orders_refined"))


def busy_hours(runs: DataFrame) -> DataFrame:
    """Per runner and hour of day, the minutes spent on deliveries and the share of the active hours.

    Runs are cut at full hours.  Of runs that start in the same second only
    the longest counts, so one runner's clock hour has at most 3600 rows.
    """
    at = F.col("pickup_time")
    begin = F.unix_date(at.cast("date")).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    spans = (
        delivered(runs).filter("runner_id is not null and pickup_time is not null and duration_min > 0")
        .select("runner_id", begin.alias("begin"), (begin + F.col("duration_min").cast("bigint") * 60).alias("end"))
        .withColumn("hour", F.explode(F.expr("sequence(begin div 3600, (end - 1) div 3600)")))
        .select("runner_id", "hour", F.greatest("begin", F.col("hour") * 3600).alias("begin"), F.least("end", (F.col("hour") + 1) * 3600).alias("end"))
        .groupBy("runner_id", "hour", "begin").agg(F.max("end").alias("end"))
    )
    earlier = Window.partitionBy("runner_id", "hour").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    return (
        spans.withColumn("seconds", fresh).groupBy("runner_id", "hour").agg(F.sum("seconds").alias("seconds"))
        .groupBy("runner_id", F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"))
        .agg((F.sum("seconds") / 60).alias("busy_minutes"), F.count(F.lit(1)).alias("active_hours"))
        .withColumn("utilisation", F.col("busy_minutes") / (60 * F.col("active_hours")))
    )


def runner_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes on deliveries per runner and hour of day, against the hours in which the runner was active."""
    return busy_hours(_runs(spark, base_dir))


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with their run attached (the staging table of the questions)."""
    return _lines(spark, base_dir)


# --------------------------------------------------------------------------
# order and runner questions
# --------------------------------------------------------------------------

def item_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas ordered (every order line, repeats and cancellations included)."""
    return read_table(spark, base_dir, "customer_orders").agg(F.count(F.lit(1)).alias("order_count"))


def customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers who ordered (named as orders, as the question has it)."""
    return read_table(spark, base_dir, "customer_orders").agg(
        F.count_distinct("customer_id").alias("unique_customer_order")
    )


def by_runner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders per runner."""
    return delivered(_runs(spark, base_dir)).groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered_order"))


def by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas per pizza name; lines without a known pizza count 0 under NULL."""
    dl = delivered(_lines(spark, base_dir)).select("pizza_id")
    return (
        dl.join(_names(spark, base_dir), "pizza_id", "left")
        .groupBy("pizza_name")
        .agg(F.count("pizza_name").alias("delivered_pizza"))
    )


def customer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas of each kind per customer, cancelled orders included."""
    return (
        _lines(spark, base_dir).select("customer_id", "pizza_id")
        .join(_names(spark, base_dir), "pizza_id", "left")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("ordered_pizza"))
    )


def largest_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most pizzas delivered in one order."""
    per_order = delivered(_lines(spark, base_dir)).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.max("n").alias("max_delivered_pizza"))


def _success_columns(runs: DataFrame) -> DataFrame:
    done = F.count_if(F.col("cancellation").isNull())
    total = F.count(F.lit(1))
    return runs.groupBy("runner_id").agg(
        total.alias("total_orders"),
        done.alias("delivered_orders"),
        F.when(done > 0, F.lit(100.0) * done / total).alias("delivery_percentage"),
    )


def success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each runner's orders delivered, in percent (NULL when none)."""
    return _success_columns(_runs(spark, base_dir)).select("runner_id", "delivery_percentage")


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas per customer with and without recipe changes."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return (
        delivered(_lines(spark, base_dir))
        .select("customer_id", F.when(changed, "Changed").otherwise("No changes").alias("pizza_change"))
        .groupBy("customer_id", "pizza_change")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def both_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered(_lines(spark, base_dir)).agg(F.count_if(both).alias("exclu_extra_count"))


def by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas ordered per hour of the day over all dates."""
    return (
        read_table(spark, base_dir, "customer_orders")
        .groupBy(F.hour("order_time").alias("day_hour"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas ordered per day of the week."""
    return (
        read_table(spark, base_dir, "customer_orders")
        .groupBy(weekday_name("order_time").alias("day_day"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def weekly_signups(runners: DataFrame, first_day: str = "friday") -> DataFrame:
    """Runner registrations per week number (weeks start on ``first_day``; year not in the key).

    ``runners`` has a ``registration_date`` column.
    """
    return runners.groupBy(week_number("registration_date", first_day).alias("week_num")).agg(
        F.count(F.lit(1)).alias("register_count")
    )


def _order_waits(lines_df: DataFrame) -> DataFrame:
    wait = minute_boundaries("order_time", "pickup_time")
    return (
        lines_df.filter(F.col("pickup_time").isNotNull())
        .groupBy("order_id", "runner_id")
        .agg(F.sum(wait).alias("_s"), F.count(wait).alias("_n"))
        .select("order_id", "runner_id", F.expr("_s div _n").alias("order_wait"))
    )


def _runner_waits(lines_df: DataFrame) -> DataFrame:
    return (
        _order_waits(lines_df)
        .groupBy("runner_id")
        .agg(F.expr("sum(order_wait) div count(order_wait)").alias("avg_pickup_min"))
    )


def pickup_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean minutes from order to pickup per runner: per order, then per runner, truncated."""
    return _runner_waits(_lines(spark, base_dir))


def prep_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas per order against minutes until pickup."""
    return (
        _lines(spark, base_dir)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("pizza_count_in_order"),
            F.min("order_time").alias("_ot"),
            F.min("pickup_time").alias("_pt"),
        )
        .select("order_id", "pizza_count_in_order", minute_boundaries("_ot", "_pt").alias("pickup_duration_min"))
    )


def avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance per customer over lines (an order weighs by its pizzas)."""
    return _lines(spark, base_dir).groupBy("customer_id").agg(F.avg("distance_km").alias("avg_distance_km"))


def duration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest minus shortest refined duration."""
    return _runs(spark, base_dir).agg((F.max("duration_min") - F.min("duration_min")).alias("max_min_diff"))


def speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed of each delivered run in km/h."""
    return delivered(_runs(spark, base_dir)).select("runner_id", "order_id", speed_kmh().alias("speed_km_per_hour"))


# --------------------------------------------------------------------------
# ingredients
# --------------------------------------------------------------------------

def recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed ingredient of each recipe, with pizza and topping names."""
    rec = read_table(spark, base_dir, "pizza_recipes")
    tops = read_table(spark, base_dir, "pizza_toppings")
    return (
        rec.select("pizza_id", F.explode(int_list("toppings")).alias("topping_id"))
        .join(_names(spark, base_dir), "pizza_id", "left")
        .join(tops, "topping_id", "left")
        .select("pizza_name", "topping_name")
    )


def _topping_frequency(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    tmap = _topping_map(spark, base_dir)
    ids = _orders(spark, base_dir).select(F.explode(int_list(column)).alias("topping_id"))
    # Count per id first (map-side partial aggregation), then name the few ids.
    per_id = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.select(F.try_element_at(tmap, F.col("topping_id")).alias("topping_name"), "n")
        .groupBy("topping_name")
        .agg(F.sum("n").alias("extras_count"))
    )


def top_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each topping was added as an extra (cancelled orders included)."""
    return _topping_frequency(spark, base_dir, "extras")


def top_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each topping was excluded; the count keeps the name ``extras_count``."""
    return _topping_frequency(spark, base_dir, "exclusions")


def _named_toppings(ids: Column, tmap: Column) -> Column:
    known = F.array_sort(F.array_distinct(F.filter(ids, lambda x: F.map_contains_key(tmap, x))))
    return F.array_join(F.transform(known, lambda x: F.try_element_at(tmap, x)), ", ")


def item_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line labelled 'Name - Exclude a, b - Extra c' (known toppings only)."""
    # The map is projected into a column first: a subquery cannot sit inside a lambda.
    tmap = F.col("_tmap")
    excl = _named_toppings(F.coalesce(int_list("exclusions"), F.array().cast("array<int>")), tmap)
    extra = _named_toppings(F.coalesce(int_list("extras"), F.array().cast("array<int>")), tmap)
    label = F.concat(
        F.col("pizza_name"),
        F.when(excl != "", F.concat(F.lit(" - Exclude "), excl)).otherwise(F.lit("")),
        F.when(extra != "", F.concat(F.lit(" - Extra "), extra)).otherwise(F.lit("")),
    )
    return (
        _orders(spark, base_dir)
        .join(_names(spark, base_dir), "pizza_id", "left")
        .withColumn("_tmap", _topping_map(spark, base_dir))
        .select(*LINE_COLUMNS, label.alias("order_item"))
    )


# --------------------------------------------------------------------------
# revenue and reporting
# --------------------------------------------------------------------------

def revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue at fixed prices."""
    return delivered(_lines(spark, base_dir)).agg(
        F.coalesce(F.sum(line_price()), F.lit(0)).cast("bigint").alias("total_sales")
    )


def unmatched_orders(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Orders without a run, without lines or without a distance, and what their lines earn."""
    sold = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas"), F.sum(line_price()).cast("bigint").alias("sales"))
    ran = runs.select("order_id", "runner_id", "distance_km", "cancellation", F.lit(True).alias("ran"))
    problem = (
        F.when(F.col("ran").isNull(), "no run")
        .when(F.col("pizzas").isNull(), "no order")
        .when(F.col("cancellation").isNull() & F.col("distance_km").isNull(), "no distance")
    )
    return sold.join(ran, "order_id", "full").select(
        "order_id",
        problem.alias("problem"),
        "runner_id",
        F.coalesce("pizzas", F.lit(0)).cast("bigint").alias("pizzas"),
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
    ).filter("problem is not null")


def reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that the delivery figures leave out, why, and the sales they stand for."""
    return unmatched_orders(_orders(spark, base_dir), _runs(spark, base_dir))


def after_cancellation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cancelled order with its customer's orders just before and after it, and the hours until the next."""
    lines_df = read_table(spark, base_dir, "customer_orders").select("order_id", "customer_id", "order_time")
    orders = spread(lines_df, "order_id").distinct()
    cancelled = orders.join(_runs(spark, base_dir).filter("cancellation is not null").select("order_id", "cancellation"), "order_id")
    microseconds = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("next.order_time"))
    return neighbouring_events(cancelled, orders, "customer_id", "order_time", partitions=enough_partitions(lines_df)).select(
        "order_id", "customer_id", "order_time", "cancellation",
        F.col("previous.order_id").alias("previous_order_id"), F.col("previous.order_time").alias("previous_order_time"),
        F.col("next.order_id").alias("next_order_id"), F.col("next.order_time").alias("next_order_time"),
        (microseconds / 3.6e9).alias("hours_until_next"),
    )


def revenue_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue including extra-topping charges."""
    return delivered(_lines(spark, base_dir)).agg(
        F.coalesce(F.sum(line_price() + extras_charge()), F.lit(0)).cast("bigint").alias("total_sales")
    )


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas and revenue with extras per order date."""
    return (
        delivered(_lines(spark, base_dir))
        .groupBy(F.to_date("order_time").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("delivered_pizzas"),
            F.sum(line_price() + extras_charge()).cast("bigint").alias("total_sales"),
        )
    )


def build_ratings(runs: DataFrame) -> DataFrame:
    """Ratings for delivered orders.

    No rating feed exists, so each delivered order gets a deterministic score
    of ``order_id mod 5 + 1`` (1 to 5).
    """
    return delivered(runs).select("order_id", (F.pmod("order_id", F.lit(5)) + 1).cast("int").alias("score"))


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings table, written as ``order_score``."""
    return write_table(build_ratings(_runs(spark, base_dir)), table_location(spark, base_dir, "order_score"))


def build_report(lines_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """One row per delivered pizza with rating, times, order size and speed."""
    # Lines come from a join on order_id, so the per-order count needs no further shuffle.
    sized = lines_df.withColumn("total_number_pizza", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    return (
        delivered(sized)
        .join(ratings_df, "order_id", "left")
        .select(
            "customer_id",
            "order_id",
            "runner_id",
            "score",
            "order_time",
            "pickup_time",
            minute_boundaries("order_time", "pickup_time").alias("order_pickup_diff_minute"),
            "duration_min",
            "total_number_pizza",
            speed_kmh().alias("speed_km_per_hour"),
        )
    )


def report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pizza delivery report."""
    runs = _runs(spark, base_dir)
    return build_report(stage_lines(_orders(spark, base_dir), runs), build_ratings(runs))


def net_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue less runner pay per km, paid once per order.

    Pay is charged once per order by aggregating lines to orders first; orders
    without a distance are dropped with their revenue.
    """
    per_order = (
        delivered(_lines(spark, base_dir))
        .filter(F.col("distance_km").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(line_price()).alias("_rev"), F.min("distance_km").alias("_km"))
    )
    return per_order.agg(F.sum(F.col("_rev") - F.lit(PAY_PER_KM) * F.col("_km")).alias("net_income"))


def runner_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per runner: orders, deliveries, success rate, mean speed and pickup wait."""
    runs = _runs(spark, base_dir)
    rates = _success_columns(runs)
    speeds = (
        delivered(runs).groupBy("runner_id")
        .agg(F.avg(speed_kmh()).alias("avg_speed_km_per_hour"))
        .withColumnRenamed("runner_id", "_r1")
    )
    waits = _runner_waits(stage_lines(_orders(spark, base_dir), runs)).withColumnRenamed("runner_id", "_r2")
    return (
        rates.join(speeds, F.col("runner_id").eqNullSafe(F.col("_r1")), "left")
        .join(waits, F.col("runner_id").eqNullSafe(F.col("_r2")), "left")
        .select(
            "runner_id",
            "total_orders",
            "delivered_orders",
            "delivery_percentage",
            "avg_speed_km_per_hour",
            "avg_pickup_min",
        )
    )


def distinct_customers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per pizza name (HyperLogLog++), exact line counts."""
    agg = (
        read_table(spark, base_dir, "customer_orders")
        .select("customer_id", "pizza_id")
        .join(_names(spark, base_dir), "pizza_id", "left")
        .groupBy("pizza_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("customer_id", rsd).alias("_approx"))
    )
    return agg.select("pizza_name", "lines", F.least("_approx", "lines").alias("approx_customers"))


def duration_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per runner."""
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    return (
        _runs(spark, base_dir)
        .filter(F.col("duration_min").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select("runner_id", "runs", F.col("_q")[0].alias("p50_min"), F.col("_q")[1].alias("p90_min"))
    )


# --------------------------------------------------------------------------
# validation
# --------------------------------------------------------------------------

def flag_bad_runs(raw_runs: DataFrame) -> DataFrame:
    """Distinct raw runner rows with a field that is neither a marker nor parseable."""
    checks = [
        ("pickup_time", ~is_marker("pickup_time") & parse_timestamp("pickup_time").isNull()),
        ("distance", ~is_marker("distance") & ~is_number("distance", "km")),
        ("duration", ~is_marker("duration") & ~F.col("duration").rlike("[0-9]")),
        (
            "cancellation",
            ~is_marker("cancellation") & canonical_choice("cancellation", KNOWN_CANCELLATIONS).isNull(),
        ),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return raw_runs.distinct().withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def quarantine_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw runner rows that fail validation, written to the ``runner_orders_quarantine`` table."""
    bad = flag_bad_runs(read_table(spark, base_dir, "runner_orders"))
    return write_table(bad, table_location(spark, base_dir, "runner_orders_quarantine"))


def flag_bad_orders(raw_orders: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Order lines naming an unknown pizza or topping, with the failing fields."""
    ids_subquery = toppings.select(
        F.coalesce(F.collect_set("topping_id"), F.array().cast("array<int>"))
    ).scalar()
    known_ids = F.col("_known_ids")
    pizzas = names.select("pizza_id", F.lit(True).alias("_known"))

    def bad_list(c: str) -> Column:
        cleaned = null_if_marker(c)
        parts = F.transform(F.split(cleaned, ","), lambda p: F.trim(p))
        bad_part = F.exists(
            parts,
            lambda p: ~(p.rlike(r"^[+-]?[0-9]+$") & F.coalesce(F.array_contains(known_ids, p.try_cast("int")), F.lit(False))),
        )
        return cleaned.isNotNull() & bad_part

    checks = [
        ("pizza_id", F.col("_known").isNull()),
        ("exclusions", bad_list("exclusions")),
        ("extras", bad_list("extras")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in checks]), lambda x: x.isNotNull())
    return (
        raw_orders.join(pizzas, "pizza_id", "left")
        .withColumn("_known_ids", ids_subquery)
        .select(*LINE_COLUMNS, reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def quarantine_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines that fail validation, written to the ``customer_orders_quarantine`` table."""
    bad = flag_bad_orders(
        read_table(spark, base_dir, "customer_orders"),
        _names(spark, base_dir),
        read_table(spark, base_dir, "pizza_toppings"),
    )
    return write_table(bad, table_location(spark, base_dir, "customer_orders_quarantine"))


# --------------------------------------------------------------------------
# menu maintenance and the whole job
# --------------------------------------------------------------------------

def extend_menu_frames(names: DataFrame, recipes_df: DataFrame, toppings: DataFrame, new_name: str = "Supreme"):
    """Names and recipes with a pizza listing every topping added once.

    The new pizza takes the next free id; nothing is added when a pizza of
    that name already exists, so reruns are no-ops.
    """
    exists = names.filter(F.col("pizza_name") == new_name).select(F.count(F.lit(1)) > 0).scalar()
    new_id = names.select((F.coalesce(F.max("pizza_id"), F.lit(0)) + 1).cast("int")).scalar()
    all_toppings = toppings.select(
        F.array_join(F.transform(F.array_sort(F.collect_list("topping_id")), lambda x: x.cast("string")), ", ")
    ).scalar()
    one = names.sparkSession.range(1).select(new_id.alias("pizza_id"))
    new_names = names.unionByName(one.select("pizza_id", F.lit(new_name).alias("pizza_name")).filter(~exists))
    new_recipes = recipes_df.unionByName(
        one.select("pizza_id", all_toppings.alias("toppings")).filter(~exists)
    )
    return new_names, new_recipes


def extend_menu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the every-topping pizza, write both menu tables and return the new menu."""
    names, recs = extend_menu_frames(
        _names(spark, base_dir),
        read_table(spark, base_dir, "pizza_recipes"),
        read_table(spark, base_dir, "pizza_toppings"),
    )
    names = write_table(names, table_location(spark, base_dir, "pizza_names"))
    recs = write_table(recs, table_location(spark, base_dir, "pizza_recipes"))
    return names.join(recs, "pizza_id", "left").select("pizza_id", "pizza_name", "toppings")


def refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole delivery job.

    Reads both raw feeds with explicit schemas, writes the refined runs and
    order lines, stages lines from the written tables, writes the ratings and
    the per-pizza report, and returns the written report.  Each write replaces
    its table completely, so a rerun (also after a failure part-way) leaves
    every table as a single clean run does.
    """
    runs = write_table(_runs(spark, base_dir), table_location(spark, base_dir, "runner_orders_refined"))
    orders = write_table(_orders(spark, base_dir), table_location(spark, base_dir, "customer_orders_refined"))
    rates = write_table(build_ratings(runs), table_location(spark, base_dir, "order_score"))
    rep = build_report(stage_lines(orders, runs), rates)
    return write_table(rep, table_location(spark, base_dir, "delivery_report"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests as an
# independent statement of what each question returns.
# --------------------------------------------------------------------------

REFINED_RUNS_SQL = r"""
SELECT DISTINCT order_id, runner_id,
  CASE WHEN regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
  CASE WHEN regexp_matches(trim(replace(distance, 'km', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) END AS distance_km,
  TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min,
  CASE lower(trim(cancellation))
       WHEN 'restaurant cancellation' THEN 'Restaurant Cancellation'
       WHEN 'customer cancellation' THEN 'Customer Cancellation' END AS cancellation
FROM runner_orders
"""

REFINED_ORDERS_SQL = """
SELECT order_id, customer_id, pizza_id,
  CASE WHEN exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan') THEN NULL ELSE trim(exclusions) END AS exclusions,
  CASE WHEN extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan') THEN NULL ELSE trim(extras) END AS extras,
  order_time
FROM customer_orders
"""

_LINES_WITH = f"""
WITH runs AS ({REFINED_RUNS_SQL}),
orders AS ({REFINED_ORDERS_SQL}),
lines AS (
  SELECT o.order_id, o.customer_id, o.pizza_id, o.exclusions, o.extras, o.order_time,
         r.runner_id, r.pickup_time, r.distance_km, r.duration_min, r.cancellation
  FROM orders o JOIN runs r ON o.order_id = r.order_id),
dl AS (SELECT * FROM lines WHERE cancellation IS NULL)
"""


def _sql_int_list(col: str) -> str:
    return (
        f"list_transform(list_filter(list_transform(string_split({col}, ','), lambda p: trim(p)), "
        f"lambda p: regexp_matches(p, '^[+-]?[0-9]+$')), lambda p: CAST(p AS INTEGER))"
    )


def _sql_minutes(a: str, b: str) -> str:
    return f"date_diff('minute', date_trunc('minute', {a}), date_trunc('minute', {b}))"


_PRICE_SQL = "CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END"
_EXTRAS_SQL = (
    f"coalesce(len({_sql_int_list('extras')}), 0) + "
    f"CASE WHEN coalesce(list_contains({_sql_int_list('extras')}, 4), false) THEN 1 ELSE 0 END"
)
_SPEED_SQL = "CASE WHEN duration_min <> 0 THEN distance_km / duration_min * 60 END"

AFTER_CANCELLATION_SQL = f"""
WITH runs AS ({REFINED_RUNS_SQL}),
orders AS (SELECT DISTINCT order_id, customer_id, order_time FROM customer_orders),
cancelled AS (SELECT o.*, r.cancellation FROM orders o JOIN runs r USING (order_id) WHERE r.cancellation IS NOT NULL),
ranked AS (
  SELECT c.*, o.order_id AS other_id, o.order_time AS other_time, o.order_time > c.order_time AS later,
    row_number() OVER (PARTITION BY c.order_id, c.customer_id, c.order_time, o.order_time > c.order_time
      ORDER BY abs(epoch_us(o.order_time) - epoch_us(c.order_time)), o.order_id) AS place
  FROM cancelled c JOIN orders o ON o.customer_id = c.customer_id AND o.order_time <> c.order_time)
SELECT c.*, p.other_id AS previous_order_id, p.other_time AS previous_order_time, n.other_id AS next_order_id,
  n.other_time AS next_order_time, (epoch_us(n.other_time) - epoch_us(c.order_time)) / 3.6e9 AS hours_until_next
FROM cancelled c
LEFT JOIN ranked p ON (p.order_id, p.customer_id, p.order_time) = (c.order_id, c.customer_id, c.order_time) AND p.place = 1 AND NOT p.later
LEFT JOIN ranked n ON (n.order_id, n.customer_id, n.order_time) = (c.order_id, c.customer_id, c.order_time) AND n.place = 1 AND n.later
"""
CLEAN_RUNS_SQL = REFINED_RUNS_SQL
CLEAN_ORDERS_SQL = REFINED_ORDERS_SQL
LINES_SQL = _LINES_WITH + "SELECT * FROM lines"
ITEM_COUNT_SQL = "SELECT count(*) AS order_count FROM customer_orders"
CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS unique_customer_order FROM customer_orders"
BY_RUNNER_SQL = (
    f"WITH runs AS ({REFINED_RUNS_SQL}) SELECT runner_id, count(*) AS delivered_order "
    "FROM runs WHERE cancellation IS NULL GROUP BY runner_id"
)
BY_PRODUCT_SQL = _LINES_WITH + """
SELECT n.pizza_name, count(n.pizza_name) AS delivered_pizza
FROM dl LEFT JOIN pizza_names n ON dl.pizza_id = n.pizza_id GROUP BY n.pizza_name"""
CUSTOMER_MIX_SQL = _LINES_WITH + """
SELECT l.customer_id, n.pizza_name, count(*) AS ordered_pizza
FROM lines l LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id GROUP BY l.customer_id, n.pizza_name"""
LARGEST_ORDER_SQL = _LINES_WITH + """
SELECT max(n) AS max_delivered_pizza FROM (SELECT order_id, count(*) AS n FROM dl GROUP BY order_id)"""
SUCCESS_RATE_SQL = f"""
WITH runs AS ({REFINED_RUNS_SQL})
SELECT runner_id,
  CASE WHEN count_if(cancellation IS NULL) > 0
       THEN 100.0 * count_if(cancellation IS NULL) / count(*) END AS delivery_percentage
FROM runs GROUP BY runner_id"""
CHANGES_SQL = _LINES_WITH + """
SELECT customer_id,
  CASE WHEN exclusions IS NOT NULL OR extras IS NOT NULL THEN 'Changed' ELSE 'No changes' END AS pizza_change,
  count(*) AS total_count
FROM dl GROUP BY 1, 2"""
BOTH_CHANGES_SQL = _LINES_WITH + """
SELECT count_if(exclusions IS NOT NULL AND extras IS NOT NULL) AS exclu_extra_count FROM dl"""
BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS day_hour, count(*) AS total_count FROM customer_orders GROUP BY 1"""
BY_WEEKDAY_SQL = "SELECT dayname(order_time) AS day_day, count(*) AS total_count FROM customer_orders GROUP BY 1"
PICKUP_WAIT_SQL = _LINES_WITH + f"""
, per_order AS (
  SELECT order_id, runner_id,
         CAST(trunc(sum({_sql_minutes('order_time', 'pickup_time')}) / count(*)) AS BIGINT) AS w
  FROM lines WHERE pickup_time IS NOT NULL GROUP BY order_id, runner_id)
SELECT runner_id, CAST(trunc(sum(w) / count(w)) AS BIGINT) AS avg_pickup_min FROM per_order GROUP BY runner_id"""
PREP_TIME_SQL = _LINES_WITH + f"""
SELECT order_id, count(*) AS pizza_count_in_order,
       {_sql_minutes('min(order_time)', 'min(pickup_time)')} AS pickup_duration_min
FROM lines GROUP BY order_id"""
AVG_DISTANCE_SQL = _LINES_WITH + "SELECT customer_id, avg(distance_km) AS avg_distance_km FROM lines GROUP BY customer_id"
DURATION_RANGE_SQL = f"""
WITH runs AS ({REFINED_RUNS_SQL}) SELECT max(duration_min) - min(duration_min) AS max_min_diff FROM runs"""
SPEED_SQL = f"""
WITH runs AS ({REFINED_RUNS_SQL})
SELECT runner_id, order_id, {_SPEED_SQL} AS speed_km_per_hour FROM runs WHERE cancellation IS NULL"""
RECIPES_SQL = f"""
SELECT n.pizza_name, t.topping_name
FROM (SELECT pizza_id, unnest({_sql_int_list('toppings')}) AS topping_id FROM pizza_recipes) r
LEFT JOIN pizza_names n ON r.pizza_id = n.pizza_id
LEFT JOIN pizza_toppings t ON r.topping_id = t.topping_id"""


def _frequency_sql(column: str) -> str:
    return f"""
WITH orders AS ({REFINED_ORDERS_SQL}),
ids AS (SELECT unnest({_sql_int_list(column)}) AS topping_id FROM orders)
SELECT t.topping_name, count(*) AS extras_count
FROM ids LEFT JOIN pizza_toppings t ON ids.topping_id = t.topping_id GROUP BY t.topping_name"""


TOP_EXTRAS_SQL = _frequency_sql("extras")
TOP_EXCLUSIONS_SQL = _frequency_sql("exclusions")


def _names_sql(column: str) -> str:
    return f"""(SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id)
    FROM (SELECT DISTINCT unnest({_sql_int_list('o.' + column)}) AS tid) x
    JOIN pizza_toppings t ON t.topping_id = x.tid)"""


ITEM_LABEL_SQL = f"""
WITH orders AS ({REFINED_ORDERS_SQL})
SELECT o.order_id, o.customer_id, o.pizza_id, o.exclusions, o.extras, o.order_time,
  n.pizza_name
  || CASE WHEN {_names_sql('exclusions')} IS NOT NULL THEN ' - Exclude ' || {_names_sql('exclusions')} ELSE '' END
  || CASE WHEN {_names_sql('extras')} IS NOT NULL THEN ' - Extra ' || {_names_sql('extras')} ELSE '' END
  AS order_item
FROM orders o LEFT JOIN pizza_names n ON o.pizza_id = n.pizza_id"""
REVENUE_SQL = _LINES_WITH + f"SELECT CAST(coalesce(sum({_PRICE_SQL}), 0) AS BIGINT) AS total_sales FROM dl"
REVENUE_EXTRAS_SQL = _LINES_WITH + (
    f"SELECT CAST(coalesce(sum({_PRICE_SQL} + {_EXTRAS_SQL}), 0) AS BIGINT) AS total_sales FROM dl"
)
DAILY_REVENUE_SQL = _LINES_WITH + f"""
SELECT CAST(order_time AS DATE) AS order_date, count(*) AS delivered_pizzas,
       CAST(sum({_PRICE_SQL} + {_EXTRAS_SQL}) AS BIGINT) AS total_sales
FROM dl GROUP BY 1"""
RATINGS_SQL = f"""
WITH runs AS ({REFINED_RUNS_SQL})
SELECT order_id, CAST(((order_id % 5) + 5) % 5 + 1 AS INTEGER) AS score FROM runs WHERE cancellation IS NULL"""
REPORT_SQL = _LINES_WITH + f"""
, sizes AS (SELECT order_id, count(*) AS total_number_pizza FROM lines GROUP BY order_id)
SELECT dl.customer_id, dl.order_id, dl.runner_id,
       CAST(((dl.order_id % 5) + 5) % 5 + 1 AS INTEGER) AS score,
       dl.order_time, dl.pickup_time,
       {_sql_minutes('dl.order_time', 'dl.pickup_time')} AS order_pickup_diff_minute,
       dl.duration_min, s.total_number_pizza,
       CASE WHEN dl.duration_min <> 0 THEN dl.distance_km / dl.duration_min * 60 END AS speed_km_per_hour
FROM dl JOIN sizes s ON dl.order_id = s.order_id"""
REFRESH_SQL = REPORT_SQL
NET_INCOME_SQL = _LINES_WITH + f"""
, per_order AS (
  SELECT order_id, sum({_PRICE_SQL}) AS rev, min(distance_km) AS km
  FROM dl WHERE distance_km IS NOT NULL GROUP BY order_id)
SELECT sum(rev - 0.3 * km) AS net_income FROM per_order"""
RUNNER_SCORECARD_SQL = _LINES_WITH + f"""
, rates AS (
  SELECT runner_id, count(*) AS total_orders, count_if(cancellation IS NULL) AS delivered_orders,
         CASE WHEN count_if(cancellation IS NULL) > 0
              THEN 100.0 * count_if(cancellation IS NULL) / count(*) END AS delivery_percentage,
         avg(CASE WHEN cancellation IS NULL THEN {_SPEED_SQL} END) AS avg_speed_km_per_hour
  FROM runs GROUP BY runner_id),
per_order AS (
  SELECT order_id, runner_id,
         CAST(trunc(sum({_sql_minutes('order_time', 'pickup_time')}) / count(*)) AS BIGINT) AS w
  FROM lines WHERE pickup_time IS NOT NULL GROUP BY order_id, runner_id),
waits AS (SELECT runner_id, CAST(trunc(sum(w) / count(w)) AS BIGINT) AS avg_pickup_min FROM per_order GROUP BY runner_id)
SELECT r.runner_id, r.total_orders, r.delivered_orders, r.delivery_percentage, r.avg_speed_km_per_hour,
       w.avg_pickup_min
FROM rates r LEFT JOIN waits w ON r.runner_id IS NOT DISTINCT FROM w.runner_id"""
EXTEND_MENU_SQL = """
WITH flag AS (SELECT count(*) > 0 AS present FROM pizza_names WHERE pizza_name = 'Supreme'),
new_names AS (
  SELECT pizza_id, pizza_name FROM pizza_names
  UNION ALL SELECT CAST(coalesce(max(pizza_id), 0) + 1 AS INTEGER), 'Supreme' FROM pizza_names
  HAVING NOT (SELECT present FROM flag)),
new_recipes AS (
  SELECT pizza_id, toppings FROM pizza_recipes
  UNION ALL SELECT (SELECT CAST(coalesce(max(pizza_id), 0) + 1 AS INTEGER) FROM pizza_names),
                   string_agg(CAST(topping_id AS VARCHAR), ', ' ORDER BY topping_id)
  FROM pizza_toppings HAVING NOT (SELECT present FROM flag))
SELECT n.pizza_id, n.pizza_name, r.toppings FROM new_names n LEFT JOIN new_recipes r ON n.pizza_id = r.pizza_id"""
QUARANTINE_RUNS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM runner_orders),
f AS (
  SELECT r.*,
    NOT (pickup_time IS NULL OR lower(trim(pickup_time)) IN ('', 'null', 'nan'))
      AND NOT coalesce(regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                       AND try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_p,
    NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan'))
      AND NOT coalesce(regexp_matches(trim(replace(distance, 'km', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS bad_d,
    NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan'))
      AND NOT regexp_matches(duration, '[0-9]') AS bad_u,
    NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan'))
      AND lower(trim(cancellation)) NOT IN ('restaurant cancellation', 'customer cancellation') AS bad_c
  FROM r)
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
  list_filter([CASE WHEN bad_p THEN 'pickup_time' END, CASE WHEN bad_d THEN 'distance' END,
               CASE WHEN bad_u THEN 'duration' END, CASE WHEN bad_c THEN 'cancellation' END],
              lambda x: x IS NOT NULL) AS reasons
FROM f WHERE bad_p OR bad_d OR bad_u OR bad_c"""


def _bad_list_sql(col: str) -> str:
    cleaned = f"CASE WHEN {col} IS NULL OR lower(trim({col})) IN ('', 'null', 'nan') THEN NULL ELSE trim({col}) END"
    return f"""({cleaned} IS NOT NULL AND len(list_filter(list_transform(string_split({cleaned}, ','), lambda p: trim(p)),
        lambda p: NOT (regexp_matches(p, '^[+-]?[0-9]+$')
                       AND coalesce(list_contains(k.ids, TRY_CAST(p AS INTEGER)), false)))) > 0)"""


QUARANTINE_ORDERS_SQL = f"""
WITH k AS (SELECT coalesce(list(topping_id), []) AS ids FROM pizza_toppings),
f AS (
  SELECT o.*, (o.pizza_id IS NULL OR o.pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) AS bad_p,
         {_bad_list_sql('o.exclusions')} AS bad_x, {_bad_list_sql('o.extras')} AS bad_e
  FROM customer_orders o CROSS JOIN k)
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time,
  list_filter([CASE WHEN bad_p THEN 'pizza_id' END, CASE WHEN bad_x THEN 'exclusions' END,
               CASE WHEN bad_e THEN 'extras' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE bad_p OR bad_x OR bad_e"""


def runner_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per runner and order week (Friday start, year in the key): orders, deliveries, mean speed and pickup wait.

    The week of an order is that of its order time; waits follow the
    per-order truncated mean of the pickup-wait question.
    """
    lines_df = _lines(spark, base_dir)
    per_order = lines_df.groupBy("order_id", "runner_id").agg(
        F.min("order_time").alias("order_time"),
        F.min("cancellation").alias("cancellation"),
        F.min("distance_km").alias("distance_km"),
        F.min("duration_min").alias("duration_min"),
        F.sum(minute_boundaries("order_time", "pickup_time")).alias("_s"),
        F.count("pickup_time").alias("_c"),
    ).withColumn("wait", F.expr("_s div _c"))
    week = F.year("order_time").alias("year"), week_number(F.to_date("order_time")).alias("week_num")
    return per_order.groupBy("runner_id", *week).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("cancellation").isNull()).alias("delivered_orders"),
        F.avg(F.when(F.col("cancellation").isNull(), speed_kmh())).alias("avg_speed_km_per_hour"),
        F.expr("sum(wait) div count(wait)").alias("avg_pickup_min"),
    )


RUNNER_WEEKLY_SQL = _LINES_WITH + f"""
, per_order AS (
  SELECT order_id, runner_id, min(order_time) AS order_time, min(cancellation) AS cancellation,
         min(distance_km) AS distance_km, min(duration_min) AS duration_min,
         CAST(trunc(sum({_sql_minutes('order_time', 'pickup_time')}) / count(pickup_time)) AS BIGINT) AS wait
  FROM lines GROUP BY order_id, runner_id)
SELECT runner_id, CAST(year(order_time) AS INTEGER) AS year,
  CAST(floor((dayofyear(order_time) - 1 + ((dayofweek(date_trunc('year', order_time)) - 5 + 7) % 7)) / 7) + 1 AS INTEGER) AS week_num,
  count(*) AS orders, count(*) FILTER (WHERE cancellation IS NULL) AS delivered_orders,
  avg(CASE WHEN cancellation IS NULL THEN {_SPEED_SQL} END) AS avg_speed_km_per_hour,
  CAST(trunc(sum(wait) / count(wait)) AS BIGINT) AS avg_pickup_min
FROM per_order GROUP BY 1, 2, 3"""


def customer_retention(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Per month of a customer's first order: customers, and those ordering again within ``days`` days.

    Lines are first reduced to orders (customer, order_time); the first order
    time per customer is an aggregation, and the join back to orders is on
    customer_id, whose hot keys adaptive execution splits (skew join).  A
    repeat is a later order time no more than ``days`` days after the first.
    """
    orders = read_table(spark, base_dir, "customer_orders").select("customer_id", "order_time").distinct()
    firsts = orders.groupBy("customer_id").agg(F.min("order_time").alias("first_time"))
    repeat = F.col("order_time") > F.col("first_time")
    within = F.col("order_time") <= F.col("first_time") + F.expr(f"INTERVAL {int(days)} DAYS")
    per_customer = (
        orders.join(firsts, "customer_id")
        .groupBy("customer_id", "first_time")
        .agg(F.max(F.when(repeat & within, F.lit(1)).otherwise(F.lit(0))).alias("_again"))
    )
    return per_customer.groupBy(F.trunc(F.to_date("first_time"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_again").cast("bigint").alias("returned_within_30_days"),
    )


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_time FROM customer_orders),
f AS (SELECT customer_id, min(order_time) AS first_time FROM o GROUP BY 1),
c AS (SELECT f.customer_id, f.first_time,
             max(CASE WHEN o.order_time > f.first_time AND o.order_time <= f.first_time + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS again
      FROM f JOIN o ON f.customer_id = o.customer_id GROUP BY 1, 2)
SELECT date_trunc('month', first_time)::DATE AS cohort_month, count(*) AS customers,
       CAST(sum(again) AS BIGINT) AS returned_within_30_days
FROM c GROUP BY 1"""


def topping_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toppings used by delivered pizzas: each recipe topping not excluded, plus each extra.

    The recipe of each pizza is joined to the delivered lines (a small fixed
    dimension); per line the used ids are the distinct recipe ids minus the
    excluded ids, followed by every listed extra (repeats counted).  Counts are
    taken per id, map-side first, then named.
    """
    recipe = read_table(spark, base_dir, "pizza_recipes").select(
        "pizza_id", F.array_distinct(int_list("toppings")).alias("_recipe")
    )
    empty = F.array().cast("array<int>")
    used = F.concat(
        F.array_except(F.coalesce(F.col("_recipe"), empty), F.coalesce(int_list("exclusions"), empty)),
        F.coalesce(int_list("extras"), empty),
    )
    ids = (
        delivered(_lines(spark, base_dir))
        .select("pizza_id", "exclusions", "extras")
        .join(recipe, "pizza_id", "left")
        .select(F.explode(used).alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        ids.withColumn("_tmap", _topping_map(spark, base_dir))
        .select(F.try_element_at(F.col("_tmap"), F.col("topping_id")).alias("topping_name"), "n")
        .groupBy("topping_name")
        .agg(F.sum("n").alias("times_used"))
    )


TOPPING_DEMAND_SQL = _LINES_WITH + f"""
, rec AS (SELECT pizza_id, list_distinct({_sql_int_list('toppings')}) AS r FROM pizza_recipes),
used AS (
  SELECT unnest(list_concat(
           list_filter(coalesce(rec.r, []), lambda x: NOT list_contains(coalesce({_sql_int_list('dl.exclusions')}, []), x)),
           coalesce({_sql_int_list('dl.extras')}, []))) AS topping_id
  FROM dl LEFT JOIN rec ON dl.pizza_id = rec.pizza_id)
SELECT t.topping_name, count(*) AS times_used
FROM used LEFT JOIN pizza_toppings t ON used.topping_id = t.topping_id GROUP BY t.topping_name"""

# Every second that a runner is busy, counted once.
RUNNER_UTILISATION_SQL = f"""
WITH busy AS (
  SELECT DISTINCT runner_id, unnest(generate_series(pickup_time, pickup_time + to_seconds(duration_min * 60 - 1), INTERVAL 1 SECOND)) AS t
  FROM ({CLEAN_RUNS_SQL}) WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration_min > 0)
SELECT runner_id, CAST(hour(t) AS INTEGER) AS hour_of_day, count(*) / 60 AS busy_minutes,
       count(DISTINCT date_trunc('hour', t)) AS active_hours, count(*) / 3600 / count(DISTINCT date_trunc('hour', t)) AS utilisation
FROM busy GROUP BY 1, 2"""
