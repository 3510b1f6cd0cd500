"""Approximate nearest neighbours from balanced posting lists.

Centroids are fitted on a bounded sample.  Every vector joins the list of its
nearest centroid and, near a boundary, those of others about as near.  A query
walks a graph of the centroids and searches the lists whose distance is within
a ratio of the nearest one's, and farther ones while these hold too few rows.  Long lists are cut into parts of bounded size.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.sampling import bounded_sample
from tavola.llm.vectors import FOUND, found_schema, matrix, packed, ranked, usable
from tavola.sources.tables import read_table

#: Vectors that the centroids are fitted on, at most about.
TRAINING_VECTORS = 20_000
MOST_LISTS = 4096
PART_ROWS = 8192
#: Lists that a vector may join, and how much farther than the nearest they may be.
COPIES = 3
COPY_RATIO = 1.05
#: How much farther than the nearest list a searched list may be.
SEARCH_RATIO = 1.3
GRAPH_LINKS = 12


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * rows @ centroids.T
    return np.sqrt(np.maximum(squares, 0))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``lists`` clusters (k-means); distinct rows of the sample if there are fewer."""
    distinct = np.unique(sample, axis=0)
    draw = np.random.Generator(np.random.PCG64(0))
    centroids = distinct[draw.permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = _distances(sample, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones, and in a ring so that every one can be reached."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        near = _distances(centroids, centroids).argsort(axis=1)[:, : GRAPH_LINKS + 1]
        ring = np.arange(len(centroids))[:, None]
        self.links = np.hstack([near, (ring + 1) % len(centroids), (ring - 1) % len(centroids)])

    def search(self, vector: np.ndarray, sizes: np.ndarray, wanted: int, ratio: float = SEARCH_RATIO) -> list[int]:
        """Lists within ``ratio`` of the nearest, found by walking from near to far, and on until ``wanted`` rows are held."""
        seen = np.zeros(len(self.centroids), dtype=bool)
        seen[0] = True
        start = float(np.linalg.norm(self.centroids[0] - vector))
        found, ahead, nearest = [(start, 0)], [(start, 0)], start
        least, held = GRAPH_LINKS, 0
        while ahead:
            distance, at = heapq.heappop(ahead)
            if distance > ratio * nearest and least <= 0 and held >= wanted:
                break
            least -= 1
            held += sizes[at]
            new = np.unique(self.links[at][~seen[self.links[at]]])
            seen[new] = True
            for one in zip(np.linalg.norm(self.centroids[new] - vector, axis=1).tolist(), new.tolist()):
                heapq.heappush(ahead, one)
                found.append(one)
                nearest = min(nearest, one[0])
        found.sort()
        before = np.cumsum([0, *(sizes[place] for _, place in found[:-1])])
        return [place for (distance, place), rows in zip(found, before) if distance <= ratio * nearest or rows < wanted]


def search(table: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``, and the vectors should be about
    equally long.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``,
    the inner product in double precision.  A query does not find the row of
    its own id, ties go to the smaller id, and vectors that are null, zero or
    hold a null or non-finite component take no part.
    """
    rows = usable(table).filter(F.exists("vector", lambda x: x != 0))
    lists = min(MOST_LISTS, max(4, round(math.sqrt(rows.count()) / 4)))
    sample = bounded_sample(rows, "vec_id", rows=TRAINING_VECTORS).toArrow()
    if not sample.num_rows:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    centroids = fit_centroids(matrix(sample["vector"]), lists)

    @F.arrow_udf("array<int>")
    def joined_lists(vectors: pa.Array) -> pa.Array:
        distances = _distances(matrix(vectors), centroids)
        order = distances.argsort(axis=1)[:, :COPIES]
        near = np.take_along_axis(distances, order, axis=1)
        return pa.array([o[n <= COPY_RATIO * n[0]] for o, n in zip(order, near)], pa.list_(pa.int32()))

    schema = found_schema(pa.float64())

    def answer(part: pa.Table, asking: pa.Table) -> pa.Table:
        if not part.num_rows or not asking.num_rows:
            return schema.empty_table()
        vectors, ids = matrix(part["vector"]), part["vec_id"].to_numpy()
        found = []
        for query in matrix(asking["vector"]):
            near = vectors @ query
            least = np.partition(near, -k - 1)[-k - 1] if len(near) > k else near.min()
            top = np.flatnonzero(near >= least - 1e-9 * abs(least))
            scores = (vectors[top] * query).sum(axis=1)
            order = np.lexsort((ids[top], -scores))[: k + 1]
            found.append((scores[order], ids[top][order]))
        return packed(asking["vec_id"].to_pylist(), found, schema)

    members = rows.withColumn("list", F.explode(joined_lists("vector")))
    sizes = np.zeros(len(centroids), np.int64)
    for row in members.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    parts = table.sparkSession.createDataFrame([(i, -(-n // PART_ROWS)) for i, n in enumerate(sizes.tolist()) if n], "list int, parts int")
    graph: list[CentroidGraph] = []

    @F.arrow_udf("array<int>")
    def searched_lists(vectors: pa.Array) -> pa.Array:
        if not graph:
            graph.append(CentroidGraph(centroids))
        # A vector may be in several lists, so that this many rows hold k others for sure.
        return pa.array([graph[0].search(vector, sizes, COPIES * (k + 1)) for vector in matrix(vectors)], pa.list_(pa.int32()))

    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").withColumn("list", F.explode(searched_lists("vector")))
    part, every_part = F.pmod(F.hash("vec_id"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    filed, sent = [
        side.join(F.broadcast(parts), "list").withColumn("part", of_side).select(*[F.col(c).alias(c) for c in ("list", "part", "vec_id", "vector")])
        for side, of_side in ((members, part), (asked, every_part))
    ]
    met = filed.groupBy("list", "part").cogroup(sent.groupBy("list", "part"))
    return ranked(met.applyInArrow(answer, FOUND.format(kind="double")), k, COPIES)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector."""
    table = read_table(spark, base_dir, "embeddings")
    return search(table, table.filter(F.col("vec_id") % 20 == 0))
