"""Incremental jobs on Structured Streaming.

Each job reads a table as a file stream (files in arrival order), keeps its
progress in a checkpoint folder under the session's shared output root, and
writes results so that replaying a micro-batch after a failure cannot count a
row twice:

* ``orders_hourly``: per micro-batch, lines are reduced to
  (hour, order_id) counts and published under the batch id (a replay adds an
  identical attempt, and one attempt per batch id is read); the hourly table
  is rebuilt from these partial counts, so late rows land in their own hour.
* ``points_running``: a stateful streaming aggregation (state kept in the
  checkpoint) whose changed totals are merged into the table of all totals.
* ``pages_cards``: stateless card extraction appended through the file sink,
  whose commit log makes the output exactly-once.
* ``runs_upsert``: each micro-batch is merged into the refined-runs table by
  order_id.

Merged tables lie in buckets by key.  A batch writes only the buckets it
touches, each built from the newest one of an earlier batch, so a replayed
batch yields the same content.

All jobs run with ``availableNow`` triggers: they process what has arrived
and stop; running them again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.words import bound_batches
from tavola.plans.delivery import REFINED_RUNS_SQL, refine_runs
from tavola.plans.loyalty import points_expr
from tavola.session import stream_location
from tavola.sources.cards import CARD_SCHEMA, card_extractor
from tavola.sources.publish import publish, version_path, versions
from tavola.sources.tables import SCHEMAS, read_table, write_table


#: Buckets of a merged table.  A table keeps the number it began with.
BUCKETS = 64


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """A table as a file stream with its declared schema, oldest files first.

    The glob pattern lets the file source accept the table as one file or as
    a folder of files.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")
    )


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Hourly pizzas and distinct orders from (window_start, order_id, n) partial counts."""
    per_order = partials.groupBy("window_start", "order_id").agg(F.sum("n").alias("n"))
    return per_order.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("pizzas"), F.count(F.lit(1)).alias("orders")
    )


def orders_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly pizza and order counts maintained from the order lines stream."""
    root = stream_location(spark, base_dir, "orders_hourly")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.window("order_time", "1 hour").start.alias("window_start"), "order_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        publish(partial, f"{root}/partials", key=batch_id)

    stream = read_stream(spark, base_dir, "customer_orders")
    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint"))
    return write_table(hourly_counts(committed_batches(spark, f"{root}/partials")), f"{root}/hourly")


def committed_batches(spark: SparkSession, location: str) -> DataFrame:
    """Rows of per-batch outputs published under ``location``, one completed attempt per batch.

    A replayed micro-batch publishes a second, identical attempt; only the
    first logged attempt of each batch id is read.
    """
    log = versions(spark, location)
    chosen = log.groupBy("key").agg(F.min("version").alias("v"))
    every = spark.read.option("basePath", f"{location}/_versions").parquet(version_path(location, "*"))
    return every.join(F.broadcast(chosen.select("v")), "v", "left_semi").drop("v")


def points_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty points per customer kept current from the sales stream."""
    root = stream_location(spark, base_dir, "points_running")
    menu = read_table(spark, base_dir, "diner_menu")
    totals = (
        read_stream(spark, base_dir, "diner_sales")
        .join(menu, "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(points_expr()).alias("total_score"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{root}/totals", "customer_id", batch_id)

    _run(
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    current = merged_rows(spark, f"{root}/totals")
    return current if current is not None else totals_empty(spark)


def totals_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "customer_id string, total_score bigint")


def pages_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing cards extracted as pages arrive, appended exactly once to the raw listings table."""
    root = stream_location(spark, base_dir, "pages_cards")
    pages = read_stream(spark, base_dir, "listing_pages").select("page_id", "html")
    bound_batches(pages)
    cards = pages.mapInPandas(card_extractor(), CARD_SCHEMA)
    _run(
        cards.writeStream.format("parquet")
        .option("path", f"{root}/cards")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    return spark.read.parquet(f"{root}/cards")


def merge_by_key(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not updated, plus the updates (one row per key)."""
    latest = updates.dropDuplicates([key])
    if current is None:
        return latest
    return current.join(latest.select(key), key, "left_anti").unionByName(latest)


def merged_rows(spark: SparkSession, table: str, before_key: int | None = None, bucketed: bool = False) -> DataFrame | None:
    """The table kept by ``merge_batch``: every bucket's newest rows, or those before a batch; None without any."""
    log = versions(spark, table)
    if log is None:
        return None
    written = log.select(F.col("version").alias("v"), "key")
    if before_key is not None:
        written = written.filter(F.col("key") < before_key)
    if written.isEmpty():
        return None
    every = spark.read.option("basePath", f"{table}/_versions").parquet(version_path(table, "*"))
    newest = every.select("v", "bucket").distinct().join(F.broadcast(written), "v").groupBy("bucket").agg(F.max_by("v", F.struct("key", "v")).alias("v"))
    rows = every.join(F.broadcast(newest), ["v", "bucket"], "left_semi").drop("v")
    return rows if bucketed else rows.drop("bucket")


def merge_batch(updates: DataFrame, table: str, key: str, batch_id: int) -> None:
    """Replace or add rows by ``key``; only the buckets of these keys are read and written."""
    updates = updates.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")).persist()
    try:
        touched = [row["bucket"] for row in updates.select("bucket").distinct().collect()]
        if touched:
            current = merged_rows(updates.sparkSession, table, batch_id, bucketed=True)
            current = current.filter(F.col("bucket").isin(touched)) if current is not None else None
            publish(merge_by_key(current, updates, key).repartition("bucket"), table, key=batch_id, partition_by=["bucket"])
    finally:
        updates.unpersist()


def runs_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refined runs table kept current by merging arriving runner rows on order_id."""
    root = stream_location(spark, base_dir, "runs_upsert")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(refine_runs(batch), f"{root}/table", "order_id", batch_id)

    stream = read_stream(spark, base_dir, "runner_orders")
    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint"))
    current = merged_rows(spark, f"{root}/table")
    if current is None:
        return refine_runs(read_table(spark, base_dir, "runner_orders").limit(0))
    return current


# Reference SQL (DuckDB): what the streams converge to over the whole tables.
ORDERS_HOURLY_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, count(*) AS pizzas, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1"""
POINTS_RUNNING_SQL = """
SELECT s.customer_id, CAST(sum(CAST(m.price AS BIGINT) * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT)
  AS total_score
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id GROUP BY s.customer_id"""
RUNS_UPSERT_SQL = REFINED_RUNS_SQL
