"""Exact top rows by integer inner product, from a bit-sliced index.

The table is cut into blocks.  In a block every bit of every component is a
bitmap over the rows.  A query adds the bitmaps of its components, shifted by
the binary digits of its own values, and reads the top rows off the sum from
the highest bit down; rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.vectors import FOUND, found_schema, matrix, packed, ranked, usable
from tavola.sources.tables import read_table

BLOCK_ROWS = 16_384
QUERY_ROWS = 256
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def bitmaps(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least value of each column, and its excess as bitmaps by column and bit, 64 rows a word."""
    low = values.min(axis=0)
    excess = values.view(np.uint64) - low.view(np.uint64)
    bits = max(1, int(excess.max(initial=0)).bit_length())
    rows = -(-len(values) // 64) * 64
    out = np.zeros((values.shape[1], bits, rows // 64), dtype=np.uint64)
    for bit in range(bits):
        held = np.zeros((values.shape[1], rows), dtype=bool)
        held[:, : len(values)] = ((excess >> np.uint64(bit)) & np.uint64(1)).T
        out[:, bit] = np.packbits(held, axis=1, bitorder="little").view(np.uint64)
    return low, out


def signed_digits(value: int) -> Iterator[tuple[int, int]]:
    """Binary places of a value with digits 1 and -1, never two in a row."""
    place = 0
    while value:
        if value & 1:
            digit = 2 - (value & 3)
            yield place, digit
            value -= digit
        value >>= 1
        place += 1


def sliced_products(query: np.ndarray, low: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of every row's inner product with the query, lowest bit first, and what to add to the sum they hold."""
    bits = slices.shape[1]
    full = (1 << bits) - 1
    terms = [(column, *digit) for column, value in enumerate(query.tolist()) for digit in signed_digits(value)]
    width = max(1, sum(full << place for _, place, _ in terms).bit_length()) + 1
    total = np.zeros((width, slices.shape[2]), dtype=np.uint64)
    carry = np.zeros_like(total)
    base = int(sum(a * b for a, b in zip(query.tolist(), low.tolist())))
    for column, place, digit in terms:
        added = slices[column]
        if digit < 0:
            added = ~added
            base -= full << place
        sums = total[place:] ^ carry[place:]
        carries = total[place:] & carry[place:]
        carries[:bits] |= sums[:bits] & added
        sums[:bits] ^= added
        total[place:] = sums
        carry[place + 1 :] = carries[:-1]
        carry[place] = 0
    over = np.zeros(slices.shape[2], dtype=np.uint64)
    for bit in range(width):
        either = total[bit] ^ carry[bit]
        over, total[bit] = (total[bit] & carry[bit]) | (either & over), either ^ over
    return total, base


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(total: np.ndarray, rows: int, k: int) -> np.ndarray:
    """The ``k`` rows of the highest sums; among equal sums the first rows."""
    tied = np.full(total.shape[1], _ONES)
    if rows % 64:
        tied[-1] = np.uint64((1 << rows % 64) - 1)
    sure = np.zeros_like(tied)
    for bitmap in total[::-1]:
        higher = tied & bitmap
        reached = int(np.bitwise_count(sure | higher).sum())
        if reached >= k:
            tied = higher
        else:
            sure |= higher
            tied = tied & ~bitmap
    chosen = _rows_of(sure)
    return np.concatenate([chosen, _rows_of(tied)[: k - len(chosen)]])


def sums_at(total: np.ndarray, base: int, rows: np.ndarray) -> np.ndarray:
    """The inner products of some rows; raises an ``OverflowError`` if one does not fit a long."""
    held = (total[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
    kind = np.int64 if len(total) < 62 and abs(base) < 1 << 62 else object
    places = np.array([1 << place for place in range(len(total))], dtype=kind)
    return ((held.astype(kind) * places[:, None]).sum(axis=0) + base).astype(np.int64)


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    low, slices = bitmaps(matrix(rows["vector"]))
    return pa.table({
        "block": rows["block"].slice(0, 1), "ids": [rows["vec_id"].to_numpy().tobytes()], "low": [low.tobytes()],
        "slices": [slices.tobytes()], "bits": pa.array([slices.shape[1]], pa.int32()),
    })


def search(table: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest integer inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a component x counts as
    ``floor(scale * x)``.  Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``.  A query does not find the row of its own id, ties go to the
    smaller id, and vectors that are null or hold a null or non-finite
    component take no part.  It is an error if a component or a score found
    does not fit a long.
    """
    too_large = F.raise_error(F.lit("a component does not fit a long")).cast("long")
    whole = F.transform("vector", lambda x: F.when(F.abs(x * scale) >= float(1 << 63), too_large).otherwise(F.floor(x * scale)))
    rows = usable(table).withColumn("vector", whole)
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    counts = [max(1, math.ceil(n / size)) for n, size in ((rows.count(), BLOCK_ROWS), (asked.count(), QUERY_ROWS))]
    every_block, every_set = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in counts]
    index = (
        rows.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(counts[0]))).groupBy("block")
        .applyInArrow(_index_block, "block int, ids binary, low binary, slices binary, bits int")
    )
    sets = (
        asked.groupBy(F.pmod(F.hash("vec_id", F.lit(1)), F.lit(counts[1])).alias("set"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    )
    schema = found_schema(pa.int64())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in ("ids", "low", "slices", "bits", "queries")}
                ids, low = (np.frombuffer(one[name].as_py(), np.int64) for name in ("ids", "low"))
                slices = np.frombuffer(one["slices"].as_py(), np.uint64).reshape(len(low), one["bits"].as_py(), -1)
                asking = one["queries"].values
                found = []
                for query in matrix(asking.field("vector")):
                    total, base = sliced_products(query, low, slices)
                    top = top_rows(total, len(ids), k + 1)
                    found.append((sums_at(total, base, top), ids[top]))
                yield from packed(asking.field("vec_id").to_pylist(), found, schema).to_batches()

    met = index.withColumn("set", every_set).join(sets.withColumn("block", every_block), ["block", "set"])
    return ranked(met.mapInArrow(answer, FOUND.format(kind="long")), k)


def vector_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every twentieth vector."""
    table = read_table(spark, base_dir, "embeddings")
    return search(table, table.filter(F.col("vec_id") % 20 == 0))
