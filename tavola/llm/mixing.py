"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its source has sent up to and including it,
divided by the source's target; documents leave all queues in the order of
these times until the budget is spent.  A source whose target exceeds its size
sends its documents again, shuffled anew, up to ``max_repeats`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.operators.relational import running_total
from tavola.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target size of each source, from rows with ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes by them.  No target exceeds ``max_repeats`` times
    its source's size; what is cut off goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    placed = running_total(
        totals.withColumns({"_place": F.struct(F.col("source").isNull(), "source"), "_one": F.lit(1)}), "_place", "_one", "_before"
    )
    weighed = placed.select(
        "source",
        "source_size",
        "source_rows",
        F.element_at(F.array(*map(F.lit, weights)), (F.col("_before") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most"),
    )
    full = F.lit(False)
    level = -1.0
    while True:
        now = weighed.agg(
            F.sum("source_size").alias("budget"),
            F.sum(F.when(full, F.col("most"))).alias("capped"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        share = ((now.budget or 0) - (now.capped or 0)) / now.open if now.open else level
        if share <= level:
            break
        level = share
        full = F.col("weight") * level >= F.col("most")
    return weighed.select(
        "source", "source_size", "source_rows", F.least(F.col("weight") * F.lit(max(level, 0.0)), "most").cast("double").alias("target")
    )


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, from rows with ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's) and ``copies``.  The budget is the number of all
    words.  A null text counts 0 words and is taken only with others of its
    source; a null source is a source; rows that share an id count as one
    document, the longest.  Equal input gives an equal mix.
    """
    sizes = (
        docs.select("doc_id", F.struct(word_count("text").alias("size"), "source").alias("_row"))
        .groupBy("doc_id").agg(F.max("_row").alias("_row")).select("doc_id", "_row.source", "_row.size")
    ).checkpoint()
    targets = source_targets(sizes, weights, max_repeats)
    source = targets.select(F.col("source").alias("_source"), "source_size", "source_rows", "target")
    times_sent = F.greatest(F.lit(1), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int")
    sent = (
        sizes.join(source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), times_sent)))
        .withColumn("_draw", F.xxhash64("doc_id", "copy", F.lit(seed)))
        .withColumn("_part", F.pmod("_draw", F.ceil(F.sqrt("source_rows"))))
    )
    # A queue of n documents has about sqrt(n) parts of sqrt(n) documents: no window sorts more rows than that.
    part = ["source", "copy", "_part"]
    in_part = Window.partitionBy(*part).orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("source").orderBy("copy", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sent.groupBy(*part).agg(F.sum("size").alias("_sum")).select(
        *[F.col(c).alias(f"_of_{c}") for c in part], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_ahead")
    )
    same = F.lit(True)
    for c in part:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    timed = sent.withColumn("_within", F.sum("size").over(in_part)).join(parts, same).select(
        "doc_id", "source", "size", "source_size", "target",
        F.struct(((F.col("_ahead") + F.col("_within")) / F.greatest("target", F.lit(1e-9))).alias("finish"), "_draw", "doc_id", "copy").alias("_turn"),
    )
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    queued = running_total(timed, "_turn", "size", "_spent")
    return queued.groupBy("doc_id").agg(
        *[F.first(c).alias(c) for c in ("source", "size", "source_size", "target")],
        F.count_if(F.col("_spent") + F.col("size") <= budget).alias("copies"),
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
