"""Allow or block pages by their URL: rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path.  Its labelled URLs are those that a rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.sampling import bounded_sample
from tavola.sources.tables import read_table

#: Host and path beginning, and what becomes of such pages; the longest rule that fits decides.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Labelled URLs that the classifier learns from, at most about.
TRAINING_URLS = 10_000
NGRAM = 3
BUCKETS = 1 << 14


def host_of(url: Column | str) -> Column:
    """Host of a URL with A-Z in lower case; empty for a null or a text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = None
    for of_host, of_path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(of_path)
        found = F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return fitting if fitting is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def fit(labelled: DataFrame, ngram: int = NGRAM, buckets: int = BUCKETS) -> PipelineModel | None:
    """Fit the classifier on rows with ``host``, ``path`` and ``label`` (1: block).

    Returns None unless both labels occur.
    """
    if labelled.select("label").distinct().count() < 2:
        return None
    stages = []
    for part in ("host", "path"):
        stages += [
            RegexTokenizer(inputCol=part, outputCol=f"{part}_letters", pattern="(?s).", gaps=False, toLowercase=False),
            NGram(inputCol=f"{part}_letters", outputCol=f"{part}_ngrams", n=ngram),
            HashingTF(inputCol=f"{part}_ngrams", outputCol=f"{part}_counts", numFeatures=buckets, binary=True),
        ]
    stages += [
        VectorAssembler(inputCols=["host_counts", "path_counts"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=40, standardization=False),
    ]
    return Pipeline(stages=stages).fit(labelled)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``page_id`` and ``url``.

    Pages that no rule fits get the classifier's verdict; if the rules decide
    no URL, or all alike, there is nothing to learn and those pages are
    allowed.  Other columns are left out.
    """
    host, path = F.col("host"), F.col("path")
    split = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    ruled = split.withColumn("_found", matching_rule(host, path, rules))
    labelled = ruled.filter("_found is not null").select(
        "host", "path", (F.col("_found.verdict") == "block").cast("double").alias("label")
    )
    training = bounded_sample(labelled, "host", "path", rows=training_urls).persist()
    model = fit(training)
    training.unpersist()
    judged = model.transform(ruled) if model else ruled.withColumn("prediction", F.lit(0.0))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", learned).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(read_table(spark, base_dir, "pages"))
