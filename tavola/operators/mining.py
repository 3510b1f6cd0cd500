"""Frequent itemsets and association rules.

Itemsets come from MLlib's parallel FP-growth.  The rules of a frequent set
grow by their consequent: moving one more item into it never raises the
confidence, so that a consequent is only tried if smaller ones within it were
confident enough.  Supports are looked up by joining back to the itemsets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(df: DataFrame, keys: list[str], item: str, name: str = "items") -> DataFrame:
    """Distinct items per basket key, sorted ascending (by code point)."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(item)).alias(name))


def frequent_itemsets(baskets_df: DataFrame, min_support: float, items: str = "items") -> DataFrame:
    """Every item set contained in at least ``min_support`` of the baskets.

    Returns ``items`` (sorted), ``freq`` and ``support`` = freq / number of baskets.
    """
    n_baskets = baskets_df.select(F.count(F.lit(1)).cast("double")).scalar()
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0).fit(baskets_df.select(items))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / n_baskets).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """All rules A -> C with A + C a frequent set, with support, confidence, lift,
    leverage and conviction; rules below ``min_confidence`` are dropped."""
    sizes = itemsets.select("items", "support")
    antecedents = sizes.select(F.col("items").alias("antecedents"), F.col("support").alias("antecedent_support"))
    splits = sizes.filter(F.size("items") >= 2).select("*", F.explode(F.transform("items", lambda item: F.array(item))).alias("consequents"))
    rules, held = None, 1
    while True:
        strong = (
            splits.withColumn("antecedents", F.array_except("items", "consequents")).join(antecedents, "antecedents")
            .withColumn("confidence", F.col("support") / F.col("antecedent_support")).filter(F.col("confidence") >= min_confidence).checkpoint()
        )
        rules = strong if rules is None else rules.unionByName(strong)
        if strong.isEmpty():
            break
        # Two strong consequents that differ in their last item make one of the next size.
        held += 1
        last = F.array_sort(F.collect_list(F.element_at("consequents", -1)))
        splits = (
            strong.filter(F.size("items") > held).groupBy("items", "support", F.slice("consequents", 1, held - 2).alias("_same")).agg(last.alias("_last"))
            .select("*", F.posexplode("_last").alias("_place", "_item"))
            .select("items", "support", "_same", "_item", F.explode(F.slice("_last", F.col("_place") + 2, F.size("_last"))).alias("_next"))
            .select("items", "support", F.concat("_same", F.array("_item", "_next")).alias("consequents"))
        )
    consequents = sizes.select(F.col("items").alias("consequents"), F.col("support").alias("consequent_support"))
    return (
        rules.join(consequents, "consequents")
        .select("antecedents", "consequents", "antecedent_support", "consequent_support", "support", "confidence")
        .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
        .withColumn("leverage", F.col("support") - F.col("antecedent_support") * F.col("consequent_support"))
        .withColumn(
            "conviction",
            F.when(F.col("confidence") != 1, (1 - F.col("consequent_support")) / (1 - F.col("confidence"))),
        )
    )


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` strongest rules: confidence, then lift, descending; item names break ties."""
    return rules.orderBy(
        F.col("confidence").desc(),
        F.col("lift").desc(),
        F.array_join("antecedents", ","),
        F.array_join("consequents", ","),
    ).limit(k)
