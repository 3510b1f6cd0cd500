"""What text filters remove alone, together and in every order.

Each document fails or passes each of five filters.  The documents of a part
are counted by these outcomes, which gives a tensor of 2 x 2 x 2 x 2 x 2 cells
whatever their number.  Every figure of the audit is a contraction of it: along
each axis, a filter's, it takes those that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.words import bound_batches
from tavola.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: The filters, in the order of the tensor's axes; the last one removes repeated texts.
FILTERS = "ABCDE"
_PASS, _FAIL, _ALL = range(3)
_TAKES = np.array([[1, 0], [0, 1], [1, 1]])
_MEASURES = ["documents", "good", "toxic"]


def content_failures(text: Column) -> list[Column]:
    """Whether a text is short, repeats its words, has many capitals, or holds signs of markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def outcome_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` (the source) by ``cell``, the number whose binary digits say which filters they fail.

    All documents first count as repeating a text.  Then the first one of each
    text moves to the cell beside it.  No task sees more than one row for each
    text and part, however often a text is repeated.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(fails, 1 << place).otherwise(0) for fails, place in zip(content_failures(F.col("text")), (4, 3, 2, 1))), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", failed.cast("int").alias("cell"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = judged.join(known, "doc_id", "left").select(
        "doc_id", "part", "cell", "digest", F.lit(1).alias("documents"),
        *[F.when(F.col(name) == 1, 1).otherwise(0).alias(measure) for name, measure in (("quality", "good"), ("toxic", "toxic"))],
    ).checkpoint()

    def counted(some: DataFrame, sign: int, place: int) -> DataFrame:
        sums = [(sign * F.sum(measure)).alias(measure) for measure in _MEASURES]
        return some.groupBy("part", (F.col("cell") + place).alias("cell")).agg(*sums)

    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "cell", *_MEASURES)).alias("first")).select("first.*")
    moved = counted(rows, 1, 1).union(counted(first, -1, 1)).union(counted(first, 1, 0))
    return moved.groupBy("part", "cell").agg(*[F.sum(measure).alias(measure) for measure in _MEASURES])


def contract(tensors: np.ndarray, takes: np.ndarray) -> np.ndarray:
    """Sums of each tensor, a row for each row of ``takes``, which says what to take along each axis."""
    return np.einsum("tabcde,ra,rb,rc,rd,re->rt", tensors, *(_TAKES[takes[:, axis]] for axis in range(len(FILTERS))), optimize=True)


def audit_part(tensors: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of each order and step, from a part's tensors of all, good and toxic documents."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    own = orders.ravel()
    at, step = np.arange(len(own)), np.tile(np.arange(len(FILTERS)), len(orders))
    position = orders.argsort(axis=1).repeat(len(FILTERS), axis=0)
    before = np.where(position < step[:, None], _PASS, _ALL)

    def taken(others: np.ndarray | int, outcome: int) -> np.ndarray:
        takes = np.broadcast_to(others, before.shape).copy()
        takes[at, own] = outcome
        return contract(tensors, takes)

    removed = taken(before, _FAIL)
    return {
        "kept": taken(before, _PASS)[:, 0],
        "removed": removed[:, 0],
        "redundant": taken(_ALL, _FAIL)[:, 0] - removed[:, 0],
        "unique_fails": taken(_PASS, _FAIL)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": np.bincount(own, removed[:, 0], len(FILTERS)).astype(np.int64)[own],
    }


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of five filters for every part, order of the filters and step in it.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Returns ``part``, ``filter_order``, ``step``
    and, in documents of the part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed ones
    with that label), and ``shapley``, what the filter removes over all orders.

    Null texts are empty, and a null source counts as an empty one.  Of rows
    that share an id and a text one counts as the first.  A document without
    labels is neither good nor toxic.  No documents give no rows.
    """
    bound_batches(docs)
    orders = ["".join(order) for order in permutations(FILTERS)]
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{name} long" for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                tensors = np.zeros((len(_MEASURES), 2 ** len(FILTERS)), np.int64)
                for cell in cells:
                    tensors[:, cell["cell"]] = [cell[measure] for measure in _MEASURES]
                figures = audit_part(tensors.reshape(-1, *[2] * len(FILTERS)))
                steps = len(orders) * len(FILTERS)
                named = {
                    "part": pa.array([part] * steps), "filter_order": pa.array(np.repeat(orders, len(FILTERS)).tolist()),
                    "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))),
                }
                yield pa.RecordBatch.from_pydict(named | {name: pa.array(values) for name, values in figures.items()})

    cells = outcome_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("cell", *_MEASURES)).alias("cells"))
    return cells.mapInArrow(audited, schema)


def document_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the filters over all documents, by source."""
    return audit(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
