"""Relational building blocks that avoid skew-prone plans.

Per-group picks use aggregation (with map-side partial aggregation) instead of
a window over raw rows, so a customer holding a large share of the rows never
lands in one task.  Windows are only used over already-aggregated rows whose
partitions are small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


#: Rows of a large table that one task handles after a shuffle, at most about.
ROWS_PER_TASK = 250_000


def session_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def enough_partitions(stored: DataFrame) -> int:
    """The session's number of shuffle partitions, or more if ``stored`` has too many rows for these.

    A task's memory then stays the same however large the table gets.  Counting
    the rows of Parquet files reads no columns.
    """
    return max(session_partitions(stored), -(-stored.count() // ROWS_PER_TASK))


def spread(stored: DataFrame, key: str) -> DataFrame:
    """``stored`` dealt by ``key`` over enough partitions; a table that the session's number suits stays as it is."""
    n = enough_partitions(stored)
    return stored.repartition(n, key) if n > session_partitions(stored) else stored


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``carry`` columns of the row that sorts first by ``order``.

    ``order`` holds sort keys (ascending; negate or use helper columns for
    descending).  Runs as ``min(struct(order..., carry...))`` with partial
    aggregation, so hot keys are pre-reduced before the shuffle.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def nulls_last(c: Column | str) -> list[Column]:
    """Sort keys putting NULL after every value when used with ``first_per_group``."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def modes_per_group(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Rows of an aggregated table whose ``count_col`` equals the group's maximum (ties kept)."""
    w = Window.partitionBy(*keys)
    return counts.withColumn("_max", F.max(count_col).over(w)).filter(F.col(count_col) == F.col("_max")).drop("_max")


def top_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Every row whose ``metric`` equals the global maximum (a scalar subquery)."""
    top = df.select(F.max(metric)).scalar()
    return df.filter(F.col(metric) == top)


def global_sequence(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ascending ``order`` without a single-task window.

    Rows are range-partitioned and sorted on ``order`` and their in-partition
    position is saved to the shared checkpoint folder; each partition's row
    count is summed into an offset (one small row per partition, broadcast),
    and a row's number is its partition offset plus its position.  Rows equal
    on ``order`` take consecutive numbers in any order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The position id depends on the physical layout, so it is computed once
    # and saved with a reliable checkpoint before it is used twice; adaptive
    # re-planning of later joins can then never shift it.
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned("_mid", 33))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def prefix_lookup(df: DataFrame, col: str, n: int, dim: DataFrame, dim_key: str, value: str) -> DataFrame:
    """Left join ``dim.value`` on the first ``n`` characters of ``col``.

    The dimension is reduced to one row per key first, so a repeated key can
    never multiply the facts.
    """
    one = dim.groupBy(dim_key).agg(F.min(value).alias(value))
    return df.join(one, F.substring(F.col(col), 1, n) == one[dim_key], "left").drop(one[dim_key])


def running_total(df: DataFrame, order: str, weight: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows that sort strictly before each row by ``order``.

    ``order`` must be unique per row (for example distinct values with their
    counts).  Rows are range-partitioned on ``order`` and checkpointed once;
    each partition's total becomes an offset (one small row per partition,
    broadcast) and a window over each range partition adds the running sum.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.sum(weight).alias("_size"))
    w_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(w_parts), F.lit(0)).alias("_offset"))
    w_rows = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.coalesce(F.sum(weight).over(w_rows), F.lit(0))).cast("bigint"))
        .drop("_part", "_offset")
    )


def nearest_event(events: DataFrame, anchors: DataFrame, key: str, event_time: str, anchor_time: str,
                  carry: Sequence[str], after: bool = True, strict: bool = True) -> DataFrame:
    """As-of pick: per key, the first event after (or last before) the key's anchor date.

    ``anchors`` has one row per key.  The join is an equi-join on ``key``
    followed by an inequality filter; the pick is a ``min(struct)``
    aggregation, so a key with many events is reduced map-side.  Ties on time
    take the smallest ``carry`` values.
    """
    joined = events.join(anchors.select(key, anchor_time), key, "inner")
    t, a = F.col(event_time), F.col(anchor_time)
    if after:
        cond = t > a if strict else t >= a
        order = [t]
    else:
        cond = t < a if strict else t <= a
        order = [-F.datediff(t, F.lit("1970-01-01").cast("date"))]
    kept = joined.filter(cond)
    order_cols = [*order, *[x for c in carry for x in nulls_last(c)]]
    return first_per_group(kept, [key], order_cols, [event_time, *carry])


def neighbouring_events(anchors: DataFrame, events: DataFrame, key: str, time: str, strict: bool = True,
                        partitions: int | None = None) -> DataFrame:
    """As-of join: every anchor with the ``previous`` and the ``next`` event of its key, NULL if there is none.

    Both tables have ``key`` and ``time``; a key may have any number of rows in
    each.  An event is a struct of its row.  Of events at the same time the
    least row counts.  With ``strict``, events at an anchor's own time are
    neither before nor after it; otherwise they are both.

    Events and anchors are sorted together once, by ranges of (key, time), so a
    key with many rows spreads over many tasks.  What a range sees of the
    events before and after it is one row for each range.
    """
    n = partitions or session_partitions(anchors)
    others = [c for c in events.columns if c not in (key, time)]
    least = events.groupBy(key, time).agg(F.min(F.struct(*others)).alias("_rest"))
    event = F.struct(key, time, *[F.col(f"_rest.{c}").alias(c) for c in others])
    # An event stands on both sides of the anchors of its time: one row is seen from later anchors, the other from earlier ones.
    seen_later, seen_earlier = (1, -1) if strict else (-1, 1)
    events_twice = least.select(key, time, event.alias("_event"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("_side")).select(
        key, time, "_side",
        F.when(F.col("_side") == seen_later, F.col("_event")).alias("_before"),
        F.when(F.col("_side") == seen_earlier, F.col("_event")).alias("_after"),
    )
    every = events_twice.unionByName(
        anchors.select(key, time, F.lit(0).alias("_side"), F.struct(*anchors.columns).alias("_anchor")), allowMissingColumns=True
    )
    order = [key, time, "_side"]
    ranged = every.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # The session's number of partitions would put many ranges into one task.
    dealt = ranged.repartition(n, "_part") if n > session_partitions(anchors) else ranged
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = ranged.groupBy("_part").agg(F.max("_before").alias("_before"), F.min("_after").alias("_after")).select(
        "_part", F.max("_before").over(earlier).alias("_far_before"), F.min("_after").over(later).alias("_far_after")
    )
    up_to_here = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("_part").orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, 0)
    found = dealt.withColumn("_before", F.max("_before").over(up_to_here)).withColumn("_after", F.min("_after").over(from_here))
    nearest = found.filter("_anchor is not null").join(F.broadcast(beyond), "_part").select(
        key, "_anchor", F.coalesce("_before", "_far_before").alias("_before"), F.coalesce("_after", "_far_after").alias("_after")
    )
    return nearest.select("_anchor.*", *[
        F.when(F.col(f"{side}.{key}") == F.col(key), F.col(side)).alias(name) for side, name in (("_before", "previous"), ("_after", "next"))
    ])


def rank_where(df: DataFrame, keys: Sequence[str], order: str, cond: Column, name: str = "rank") -> DataFrame:
    """``rank()`` by ascending ``order`` among the rows of each key group meeting ``cond``; NULL elsewhere.

    Equal values share a rank and leave gaps.  The rank is 1 + the number of
    qualifying rows with a smaller ``order``, computed on per-(keys, order)
    counts and joined back, so a hot key is never one window partition of raw rows.
    """
    flagged = df.withColumn("_q", F.coalesce(cond, F.lit(False)))
    counts = flagged.filter("_q").groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(order).alias("_o"),
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name),
        F.lit(True).alias("_rq"),
    )
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col(order) == F.col("_o"), F.col("_q") == F.col("_rq")]
    cond_all = on[0]
    for c in on[1:]:
        cond_all = cond_all & c
    return flagged.join(ranks, cond_all, "left").drop(*[f"_k_{k}" for k in keys], "_o", "_rq", "_q")


def charge_once(df: DataFrame, key: str, amount: Column, order: Sequence[str], name: str = "charge") -> DataFrame:
    """Put a per-key amount on exactly one row of each key (the first by ``order``), 0 elsewhere."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.when(F.row_number().over(w) == 1, amount).otherwise(F.lit(0)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a take-ordered plan: per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def int_avg(col: str) -> Column:
    """Average of an integer column truncated toward zero (NULL when there is no value)."""
    return F.expr(f"sum({col}) div nullif(count({col}), 0)")


def with_total_row(df: DataFrame, label_col: str, label: str = "Total") -> DataFrame:
    """Append one row labelled ``label`` holding the sum of every numeric column."""
    numeric = [f.name for f in df.schema.fields if f.name != label_col and f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "decimal")]
    total = df.agg(*[F.sum(c).alias(c) for c in numeric]).withColumn(label_col, F.lit(label))
    return df.unionByName(total, allowMissingColumns=True)


def split_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Names of the numeric and of the text columns, in table order; columns of other types are in neither."""
    numeric, text = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, (NumericType, StringType)):
            (text if isinstance(f.dataType, StringType) else numeric).append(f.name)
    return numeric, text
