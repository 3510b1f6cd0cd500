"""What the searches over embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One query's best rows of a part of the table: the score's negative, then the id, so that the natural order is the ranking.
FOUND = "query_id long, found array<struct<worse: {kind}, vec_id: long>>"


def usable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose ``embedding`` has finite components only.

    Shorter vectors are filled up with zeros to the length of the longest.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(F.col("embedding").isNotNull() & finite).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(query_ids: list[int], found: list[tuple[np.ndarray, np.ndarray]], schema: pa.Schema) -> pa.Table:
    """A table of ``FOUND`` rows from the scores and ids found for each query."""
    sizes = np.cumsum([0, *(len(ids) for _, ids in found)])
    none = np.empty(0, np.int64)
    kind = schema.field("found").type.value_type
    worse = pa.array(-np.concatenate([none, *(scores for scores, _ in found)]), kind.field("worse").type)
    ids = pa.array(np.concatenate([none, *(ids for _, ids in found)]), pa.int64())
    lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays([worse, ids], fields=list(kind)))
    return pa.table([pa.array(query_ids, pa.int64()), lists], schema=schema)


def found_schema(kind: pa.DataType) -> pa.Schema:
    """Arrow schema of ``FOUND`` rows."""
    pair = pa.struct([("worse", kind), ("vec_id", pa.int64())])
    return pa.schema([("query_id", pa.int64()), ("found", pa.list_(pair))])


def ranked(found: DataFrame, k: int, copies: int = 1) -> DataFrame:
    """The ``k`` best of all rows found for each query but the query itself; ties go to the smaller id.

    A row may have been found up to ``copies`` times.
    """
    best = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    best = best.withColumn("found", F.array_distinct(F.slice("found", 1, copies * (k + 1))))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return best.select("query_id", F.posexplode(others).alias("place", "one")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.worse")).alias("score")
    )
