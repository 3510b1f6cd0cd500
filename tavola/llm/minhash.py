"""Near-duplicate documents by compressed minimum hashes.

A document's sketch keeps, for each bucket of its hashed word shingles, how
many zeros lead the least hash and the bits that follow them, in one byte.
Documents that agree in a band of these bytes are compared by their sketches,
and those that may be similar enough by their full shingle sets.  Documents
with equal sets are treated as one throughout, and of a clique of near copies
only as many pairs are compared as tie it together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import components
from tavola.llm.words import bound_batches, cuts, hash_words, mix
from tavola.sources.tables import read_table

SHINGLE = 5
#: Least similarity of linked documents, in percent, unless another is asked for.
LEAST_PERCENT = 85
#: One byte for each bucket; four bits of it follow the leading one.
BUCKETS = 512
FRACTION = 16
#: Bands of eight bytes by the similarity, in percent, from which on they do: documents share none with a probability of about 1e-5.
BANDS = {85: 36, 80: 64}
#: Chance that different least hashes leave the same byte.
COLLISIONS = 1 / (3 * FRACTION)
#: The estimate errs by 0.02 at most on average; four times that stay on either side of the least similarity.
MARGIN = 0.08
#: Documents of one band key in a block; a task compares two blocks.
BLOCK_ROWS = 400
_PLACES = np.array([pow(0x9E3779B97F4A7C15, 2 * k + 1, 1 << 64) for k in range(SHINGLE)], dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    A text of fewer words than a shingle has one, all its words; a null or
    blank text has none.
    """
    for start, end in cuts(texts):
        words, bounds = hash_words(texts.slice(start, end - start))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            size = min(SHINGLE, high - low)
            if not size:
                yield np.empty(0, np.uint64)
                continue
            sums = words[low : high - size + 1] * _PLACES[0]
            for k in range(1, size):
                sums = sums + words[low + k : high - size + 1 + k] * _PLACES[k]
            yield np.unique(mix(sums + np.uint64(size)))


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bucket, how early it borrows from each other bucket."""
    return np.random.Generator(np.random.PCG64(11)).random((BUCKETS, BUCKETS), dtype=np.float32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each bucket of a set of at least one shingle; empty buckets borrow from filled ones."""
    bucket = (shingles >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    filled = bucket[first]
    fraction, exponent = np.frexp((shingles[first] << np.uint64(9)).astype(np.float64) + 1)
    zeros = np.clip(64 - exponent, 0, 14)
    out = np.zeros(BUCKETS, dtype=np.uint8)
    out[filled] = zeros * FRACTION + np.minimum((fraction - 0.5) * 2 * FRACTION, FRACTION - 1).astype(int) + 1
    empty = np.flatnonzero(out == 0)
    if len(empty):
        out[empty] = out[filled[_lenders()[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def _band_count(least_percent: int) -> int:
    return next(count for least, count in BANDS.items() if least_percent >= least)


def similar_pairs(sketches: np.ndarray, band: int, least_percent: int = LEAST_PERCENT) -> Iterator[tuple[int, int]]:
    """Pairs of rows to compare in full among documents that agree in ``band``.

    Rows that are surely similar form clusters, of which only a spanning tree
    is returned, less what an earlier band in which two of them agree has tied
    together.  Of other pairs, those of one cluster and those that agree in an
    earlier band are left out.
    """
    bands = sketches[:, : 8 * _band_count(least_percent)].view(np.uint64)
    maybe, surely = least_percent / 100 - MARGIN, least_percent / 100 + MARGIN
    cluster = np.arange(len(sketches))
    unsure: list[tuple[int, np.ndarray]] = []
    for row in range(1, len(sketches)):
        agreeing = np.count_nonzero(sketches[:row] == sketches[row], axis=1) / BUCKETS
        estimate = (agreeing - COLLISIONS) / (1 - COLLISIONS)
        near = np.flatnonzero(estimate >= surely)
        tied = (bands[near, :band] == bands[row, :band]).any(axis=1)
        near, tied = near[order := np.argsort(~tied, kind="stable")], tied[order]
        for first in np.unique(cluster[near], return_index=True)[1]:
            if not tied[first]:
                yield int(near[first]), row
            cluster[cluster == cluster[row]] = cluster[near[first]]
        unsure.append((row, np.flatnonzero((estimate >= maybe) & (estimate < surely))))
    for row, others in unsure:
        others = others[cluster[others] != cluster[row]]
        if len(others):
            new = ~(bands[others, :band] == bands[row, :band]).any(axis=1)
            yield from ((int(other), row) for other in others[new])


def _sketched(text: Column | str, least_percent: int) -> Column:
    """Size and digest of each shingle set, and its sketch if one shingle more can leave it similar enough."""

    @F.arrow_udf("n_shingles long, digest binary, sketch binary")
    def sketched(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            sketches.append(sketch(shingles).tobytes() if len(shingles) * (100 - least_percent) >= least_percent else None)
        fields = pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "sketch"])

    return sketched(text)


def _bands(column: str, count: int) -> Column:
    @F.arrow_udf("array<long>")
    def keys(sketches: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x.as_py(), np.int64, count) for x in sketches], pa.list_(pa.int64()))

    return keys(column)


def _candidates(distinct: DataFrame, least_percent: int) -> DataFrame:
    """Documents to compare in full, from ``doc_id`` and ``sketch``.

    Near copies share the keys of many bands.  Documents that share several
    keys with just the same others are compared under the first one only.  A
    key that many documents share is cut into blocks, and each pair of blocks
    is a cell, a task's work of bounded size.  Returns for each ``cell``
    with similar documents their ids ``docs`` and the places in it of each pair
    to compare, one after the other, the surest pairs first.
    """
    keyed = distinct.select("doc_id", F.posexplode(_bands("sketch", _band_count(least_percent))).alias("band", "key"))
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    shared = (
        keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), *members).filter("n > 1")
        .groupBy("n", "members_1", "members_2").agg(F.min(F.struct("band", "key")).alias("first")).select("first.*", "n")
    )
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.hash("doc_id"), blocks)
    met = (
        keyed.join(shared, ["band", "key"])
        .select("doc_id", "band", "key", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .join(distinct, "doc_id")
        .groupBy(F.struct("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).alias("cell"))
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("docs"))
        .filter(F.size("docs") > 1).select("cell", F.col("cell.band").alias("band"), "docs")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, docs_of, pairs_of = [], [], []
            for row, (band, docs) in enumerate(zip(batch.column("band").to_pylist(), batch.column("docs"))):
                ids = docs.values.field("doc_id").to_numpy()
                order = ids.argsort()
                sketches = np.frombuffer(b"".join(docs.values.field("sketch").to_pylist()), np.uint8).reshape(-1, BUCKETS)
                pairs = np.array(list(similar_pairs(sketches[order], band, least_percent)), dtype=np.int32)
                if len(pairs):
                    used, places = np.unique(pairs, return_inverse=True)
                    kept.append(row)
                    docs_of.append(ids[order[used]])
                    pairs_of.append(places.ravel().astype(np.int32))
            columns = [batch.column("cell").take(pa.array(kept, pa.int32())), pa.array(docs_of, pa.list_(pa.int64())), pa.array(pairs_of, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["cell", "docs", "pairs"])

    return met.mapInArrow(compared, "cell struct<band: int, key: long, low: int, high: int>, docs array<long>, pairs array<int>")


def _confirmed(cells: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """Links ``a`` and ``b`` between documents whose full shingle sets are similar enough.

    The sets of a cell meet in one task.  A pair that earlier links of the cell
    connect already is not compared.
    """

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([found.view(np.int64) for found in shingle_sets(texts)], pa.list_(pa.int64()))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for docs, pairs, sets in zip(*(batch.column(name) for name in ("docs", "pairs", "sets"))):
                ids, pairs = docs.values.to_numpy(), pairs.values.to_numpy().reshape(-1, 2)
                lists = sets.values.field("shingles")
                own = dict(zip(sets.values.field("place").to_pylist(), (one.values.to_numpy() for one in lists)))
                group = np.arange(len(ids))
                for a, b in pairs.tolist():
                    if group[a] != group[b]:
                        common = len(np.intersect1d(own[a], own[b], assume_unique=True))
                        if 100 * common >= least_percent * (len(own[a]) + len(own[b]) - common):
                            links.append((int(ids[a]), int(ids[b])))
                            group[group == group[b]] = group[a]
            yield pa.record_batch([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    members = cells.select("cell", F.posexplode("docs").alias("place", "doc_id"))
    sets = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", shingles("text").alias("shingles"))
    met = members.join(sets, "doc_id").groupBy("cell").agg(F.collect_list(F.struct("place", "shingles")).alias("sets"))
    return met.join(cells, "cell").select("docs", "pairs", "sets").mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to, from rows with ``doc_id`` (integer) and ``text``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links of a similarity of ``least_percent`` (80 to 100) lead to.  A null or blank text has no
    shingles and is alone in its group; rows that share an id and a text are
    copies of each other.
    """
    if not min(BANDS) <= least_percent <= 100:
        raise ValueError(f"least_percent must be {min(BANDS)} to 100, not {least_percent}")
    bound_batches(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = texts.select("doc_id", _sketched("text", least_percent).alias("s")).select("doc_id", "s.*").checkpoint()
    classes = sketched.filter("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "sketch")).alias("first"), F.count(F.lit(1)).alias("n")
    ).select("digest", "first.*", "n").checkpoint()
    cells = _candidates(classes.filter("sketch is not null").select("doc_id", "sketch"), least_percent).checkpoint()
    linked = components(_confirmed(cells, texts, least_percent))
    grouped = (
        classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .filter("n > 1 or component is not null")
        .select("digest", F.coalesce("component", "doc_id").alias("component"))
    )
    return sketched.join(grouped, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
