"""Toxicity categories by a chain of classifiers.

Each category has a logistic regression on the words and word beginnings that
tell its texts from others.  Every model but the first also sees what the
models before it predict.  In training these are out-of-fold predictions, so
that a later model doesn't learn to trust answers its predecessor knew.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.linear import logistic_regression
from tavola.llm.sampling import keep_share, share_of
from tavola.llm.words import bound_batches
from tavola.sources.tables import read_table

TERM = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Lengths of word beginnings, which catch endings not seen in training.
STEMS = (4, 5, 6)
#: Texts with and without a category that its model learns from, at most about, each.
TRAINING_TEXTS = 2000
#: Terms that tell a category apart best.
TERMS = 300
#: Labelled texts that a term must occur in.
LEAST_TEXTS = 5
FOLDS = 3
#: Words whose terms a worker remembers at a time.
REMEMBERED = 100_000


def _terms_of(word: str) -> frozenset[str]:
    return frozenset([word, *(word[:size] + "*" for size in STEMS if len(word) > size)])


def words(text: str | None) -> set[str]:
    """Distinct words and runs of signs of a text in lower case; none for a null."""
    return {m[0] for m in TERM.finditer(text.lower())} if text else set()


@dataclass
class Link:
    """One category's model: weights of its terms, of the categories before it, and the offset."""

    category: str
    weights: dict[str, float]
    before: list[float]
    offset: float


class _KnownTerms(dict):
    """The chain's terms that a word holds, worked out on first use."""

    def __init__(self, chain: Sequence[Link]):
        super().__init__()
        self.terms = frozenset().union(*(link.weights for link in chain))

    def __missing__(self, word: str) -> frozenset[str]:
        if len(self) >= REMEMBERED:
            self.clear()
        known = self[word] = self.terms & _terms_of(word)
        return known


def chances(found: frozenset[str], chain: Sequence[Link]) -> list[float]:
    """Probability of each category of the chain for a text with these terms."""
    out: list[float] = []
    for link in chain:
        logit = link.offset + sum(link.weights[t] for t in sorted(found & link.weights.keys())) + sum(map(float.__mul__, link.before, out))
        out.append(1 / (1 + math.exp(-min(max(logit, -50.0), 50.0))))
    return out


def _term_column(text: str) -> Column:
    @F.arrow_udf("array<string>")
    def listed(texts: pa.Array) -> pa.Array:
        found = [sorted(frozenset().union(*map(_terms_of, words(value.as_py())))) for value in texts]
        return pa.array(found, pa.list_(pa.string()))

    return listed(text)


def _telling_terms(sample: DataFrame, category: str) -> list[str]:
    """Terms whose presence depends most on the category, by the chi-squared statistic."""
    sizes = sample.agg(F.count_if(F.col(category) == 1).alias("with"), F.count_if(F.col(category) == 0).alias("without")).first()
    counted = sample.select(category, F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum(category).alias("a"), F.sum(1 - F.col(category)).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    apart = F.pow(a * sizes["without"] - b * sizes["with"], 2) / ((a + b) * (sizes["with"] + sizes["without"] - a - b + 1))
    return [r["term"] for r in counted.filter(a + b >= LEAST_TEXTS).orderBy(apart.desc(), "term").limit(TERMS).collect()]


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], training_texts: int = TRAINING_TEXTS) -> list[Link]:
    """Learn the chain from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and a 0/1 column for each category).

    A category that no labelled text has, or that all have, gets a constant
    probability near 0 or 1, and one half without any label.  A document that
    is labelled more than once counts as the highest label; one with a missing
    label is left out.
    """
    bound_batches(docs)
    labels = labels.groupBy("doc_id").agg(*[F.max(F.col(c).cast("double")).alias(c) for c in categories]).na.drop()
    sizes = labels.agg(*[F.count_if(F.col(c) == value).alias(f"{c} {value}") for c in categories for value in (0, 1)]).first()
    chosen = F.lit(False)
    for category in categories:
        for value in (0, 1):
            share = share_of(sizes[f"{category} {value}"], training_texts)
            chosen = chosen | ((F.col(category) == value) & keep_share("doc_id", share=share))
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.filter(chosen)), "doc_id").select(
        "doc_id", *categories, _term_column("text").alias("terms")
    ).persist()
    telling = {category: _telling_terms(sample, category) for category in categories}
    every = sorted(set().union(*telling.values()))
    rows = sample.select("doc_id", *categories, F.array_intersect("terms", F.array(*map(F.lit, every)).cast("array<string>")).alias("terms"))
    rows = rows.orderBy("doc_id").toPandas()
    sample.unpersist()
    place = {term: i for i, term in enumerate(every)}
    present = np.zeros((len(rows), len(every)))
    for i, found in enumerate(rows["terms"]):
        present[i, [place[term] for term in found]] = 1
    fold = np.arange(len(rows)) % FOLDS
    before = np.zeros((len(rows), 0))
    chain: list[Link] = []
    for category in categories:
        positive = rows[category].to_numpy(dtype=float)
        if len(set(positive)) < 2:
            sure = 7.0 * (2 * positive[0] - 1) if len(positive) else 0.0
            chain.append(Link(category, {}, [0.0] * len(chain), sure))
            before = np.hstack([before, np.full((len(rows), 1), 1 / (1 + np.exp(-sure)))])
            continue
        terms_here = telling[category]
        seen = np.hstack([present[:, [place[term] for term in terms_here]], before])
        weights, offset = logistic_regression(seen, positive)
        chain.append(Link(category, dict(zip(terms_here, weights.tolist())), weights[len(terms_here) :].tolist(), offset))
        unseen = np.zeros(len(rows))
        for i in range(FOLDS):
            learned, base = logistic_regression(seen[fold != i], positive[fold != i])
            unseen[fold == i] = 1 / (1 + np.exp(-np.clip(seen[fold == i] @ learned + base, -50, 50)))
        before = np.hstack([before, unseen[:, None]])
    return chain


def rate(text: Column | str, chain: Sequence[Link]) -> Column:
    """A struct with the probability of each category for each text; a null text counts as an empty one."""
    chain = list(chain)
    known = _KnownTerms(chain)

    @F.arrow_udf(", ".join(f"`{link.category}` double" for link in chain))
    def rated(texts: pa.Array) -> pa.Array:
        found = np.array([chances(frozenset().union(*map(known.__getitem__, words(x.as_py()))), chain) for x in texts])
        return pa.StructArray.from_arrays([pa.array(column) for column in found.reshape(-1, len(chain)).T], [link.category for link in chain])

    return rated(text)


def label_categories(labels: DataFrame) -> DataFrame:
    """The chain's categories from a table of labels: poor quality first, then toxicity."""
    return labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("poor"), "toxic")


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the struct ``rated`` with the probabilities ``poor`` and ``toxic`` to every document."""
    return docs.withColumn("rated", rate("text", fit(docs, label_categories(labels), ["poor", "toxic"])))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and whether it exceeds one half."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rated = rated_documents(docs, read_table(spark, base_dir, "labels"))
    return rated.select(
        "doc_id", (F.col("rated.toxic") > 0.5).alias("toxic"), F.col("rated.toxic").alias("toxic_score"), F.col("rated.poor").alias("poor_score")
    )
