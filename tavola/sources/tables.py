"""Reading the raw tables with explicit schemas and writing result tables.

Raw inputs are read with declared schemas (never inferred) so that a dirty
text column stays text and types do not drift between files.  Writes publish
a new version of the table; the returned DataFrame reads the written files
back, which also cuts the lineage of long job chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tavola.sources.publish import log_version, new_version, publish, read_latest, version_path

# Declared schemas of the operational tables, as the jobs receive them.
SCHEMAS = {
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
        "extras string, order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, distance string, "
        "duration string, cancellation string"
    ),
    "pizza_names": "pizza_id int, pizza_name string",
    "pizza_recipes": "pizza_id int, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
    "diner_sales": "customer_id string, order_date date, product_id int",
    "diner_menu": "product_id int, product_name string, price int",
    "diner_members": "customer_id string, join_date date",
    "race_results": (
        "series string, season int, round int, circuit_id string, driver string, "
        "grid int, podium int"
    ),
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "postcode_areas": "neighborhood string, zipcode_num string",
    "postcode_points": "postcode string, hit_no int, lat double, lon double",
    "rent_requests": (
        "request_id bigint, sent_at timestamp_ntz, type string, interior string, "
        "neighborhood string, room int, area_square_meter int"
    ),
    "input_output_flows": "home string, sector_code string, country string, input_code string, value bigint",
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a table, with its declared schema when one is known."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the new current version of the table at ``path``; return the written rows.

    The previous version stays in place (see ``tavola.sources.publish``).
    """
    return publish(df, path, partition_by=partition_by)


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a table written with ``write_table``, or None."""
    return read_latest(spark, path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """Header CSV with quoted fields; types are inferred only without a schema.

    An empty field is NULL and a quoted empty one an empty text.
    """
    # Spark takes texts that equal nullValue for NULL, by default empty ones too.
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline).option("nullValue", "\0")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Export a table as header CSV files into a new folder, or add files to it with ``append``.

    Blanks around a text, quotes, backslashes and line breaks are kept.  A NULL
    is an empty field and an empty text a quoted one.
    """
    writer = df.write.mode("append" if append else "errorifexists").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def publish_csv(df: DataFrame, location: str) -> DataFrame:
    """Export ``df`` as the new current version of the CSV table at ``location``; return the rows read back."""
    version = new_version()
    path = version_path(location, version)
    write_csv(df, path)
    log_version(df.sparkSession, location, version)
    return read_csv(df.sparkSession, path, df.schema, multiline=True)
