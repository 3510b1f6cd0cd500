"""Packing documents into as few training sequences as possible.

A packing depends on the documents' lengths alone, of which there are no more
than a sequence has tokens.  So it is searched on the number of documents of
each length, whatever the size of the corpus: a filling is a set of lengths
that share a sequence, used as often as the documents last.  The documents then
take their places by their number among those of their length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tavola.llm.words import bound_batches, slices
from tavola.sources.tables import read_table

#: Tokens of a sequence, and the token that ends a document.
ROOM, END = 2048, 0
#: Fillings tried around a largest document, and steps of the search in all.
BRANCHES, MOST_STEPS = 4, 20_000
#: Fillings of more documents are not compared with others.
COMPARED = 6
#: Documents of one length that are numbered together.
NUMBERED = 20_000
#: The encoding library fails on white space that runs on for longer than this, so longer texts are split beforehand.
LONG = 1 << 19
#: ``SPLIT_PATTERN`` written so that long runs of one kind need no steps back.
_QUICK_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=1)
def encoder(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    """Byte-level BPE without special tokens, from the tokens in the order of their ranks."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("packed", pat_str=_QUICK_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, encoding: tiktoken.Encoding) -> array:
    """Ids of a whole text by byte-level BPE; markers of special tokens in it are ordinary text."""
    if len(text) < LONG:
        return array("I", encoding.encode_ordinary(text))
    pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, text))
    return array("I", chain.from_iterable(map(encoding.encode_ordinary, pieces)))


def cut_documents(docs: DataFrame, tokens: list[bytes], room: int = ROOM) -> DataFrame:
    """Token ids of whole texts, cut where a document is longer than a sequence.

    ``docs`` has ``doc_id`` (integer) and ``text``; ``tokens`` are those of a
    byte-level BPE in the order of their ranks.  Every document ends with the
    token ``END``, which is all that a null or empty one has.  Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (unsigned 32-bit numbers, little-endian).  All pieces but the first of a
    longer document fill a sequence.
    """
    bound_batches(docs)
    names = ["doc_id", "piece", "start", "length", "ids"]
    tokens = tuple(tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(tokens)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py() or "", encoding)
                ids.append(END)
                total = len(ids)
                bounds = [0, *range((total - 1) % room + 1, total + 1, room)]
                for piece, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, low, high - low, ids[low:high].tobytes()))
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


#: Lengths that share a sequence with the number of each, and how many sequences they fill so.
Filling = tuple[dict[int, int], int]


def least_sequences(counts: np.ndarray) -> int:
    """Fewest sequences that could hold ``counts[length]`` documents of each length.

    Documents of more than half a sequence each need their own; what smaller
    ones, down to any length, cannot fit beside those needs more.
    """
    room = len(counts) - 1
    lengths = np.arange(room + 1)
    documents, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half = room // 2
    best = -(-int(tokens[-1]) // room)
    small = np.arange(1, half + 1)
    alone = documents[-1] - documents[room - small]
    middle, held = documents[room - small] - documents[half], tokens[room - small] - tokens[half]
    beside = tokens[half] - tokens[small - 1] - (middle * room - held)
    return max([best, *(alone + middle + np.maximum(0, -(-beside // room))).tolist()])


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Put the longest documents first where the least room is left that holds them."""
    room = len(counts) - 1
    open_: list[tuple[int, int, dict[int, int]]] = []
    for length in range(room, 0, -1):
        left = int(counts[length])
        after = []
        for free, times, held in sorted(open_, key=lambda one: one[0]):
            each = min(free // length, left)
            if each:
                full = min(times, left // each)
                after.append((free - each * length, full, held | {length: each}))
                left -= full * each
                times -= full
                if times and left and free // length:
                    after.append((free - left * length, 1, held | {length: left}))
                    left, times = 0, times - 1
            if times:
                after.append((free, times, held))
        each = room // length
        if left >= each:
            after.append((room - each * length, left // each, {length: each}))
        if left % each:
            after.append((room - left % each * length, 1, {length: left % each}))
        open_ = after
    return [(held, times) for _, times, held in open_]


def _fits(documents: list[int], spaces: list[int]) -> bool:
    """Whether the documents, longest first, can share out the spaces."""
    if not documents:
        return True
    return any(
        _fits(documents[1:], spaces[:place] + [space - documents[0]] + spaces[place + 1 :])
        for place, space in enumerate(spaces) if space >= documents[0] and space not in spaces[:place]
    )


def _spelled(held: dict[int, int]) -> list[int]:
    return [length for length, times in held.items() for _ in range(times)]


def fillings(counts: np.ndarray, free: int, waste: int, most: int = BRANCHES) -> list[dict[int, int]]:
    """Up to ``most`` ways to fill the ``free`` room that leave at most ``waste`` of it, fullest and longest documents first.

    Left out are those that another one dominates: whose documents would fit
    into the places of the other's, so that swapping them loses nothing.
    """
    if not free or counts[free]:
        return [{free: 1}] if free else [{}]
    pairs = np.flatnonzero((counts[1:free] > 0) & (counts[free - 1 : 0 : -1] > 0)) + 1
    pairs = [longer for longer in pairs[2 * pairs >= free][::-1].tolist() if 2 * longer > free or counts[longer] > 1]
    if pairs:
        return [{longer: 1, free - longer: 1} if 2 * longer > free else {longer: 2} for longer in pairs[:most]]
    lengths = np.flatnonzero(counts[: free + 1]).tolist()
    within = (1 << free + 1) - 1
    reached = [1]
    for length in lengths:
        sums, times, step = reached[-1], min(int(counts[length]), free // length), 1
        while times:
            step = min(step, times)
            sums |= sums << step * length & within
            times -= step
            step *= 2
        reached.append(sums)

    def spelled(below: int, total: int) -> Iterator[dict[int, int]]:
        if not total:
            yield {}
        for place in range(min(below, bisect_right(lengths, total)) - 1, -1, -1):
            if not reached[place + 1] >> total & 1:
                return
            length = lengths[place]
            for times in range(min(int(counts[length]), total // length), 0, -1):
                if reached[place] >> total - times * length & 1:
                    for rest in spelled(place, total - times * length):
                        yield {length: times} | rest

    found: list[dict[int, int]] = []
    fullest = reached[-1].bit_length() - 1
    totals = (total for total in range(fullest, max(free - waste, 0) - 1, -1) if reached[-1] >> total & 1)
    for held in islice((held for total in totals for held in spelled(len(lengths), total)), 2 * most):
        few = sum(held.values()) <= COMPARED
        if not (few and any(_fits(_spelled(held), _spelled(other)) for other in found if sum(other.values()) <= COMPARED)):
            found.append(held)
    return found[:most]


def complete(counts: np.ndarray, most_steps: int = MOST_STEPS) -> list[Filling]:
    """Fillings for ``counts[length]`` documents of each length, by branch and bound.

    The best packing so far starts as that of ``best_fit``.  Each step fills
    the room around the longest document left, as often as the documents last.
    A branch ends where its waste leaves no way to need fewer sequences than
    the best.  The search ends when no packing can be better, or after
    ``most_steps``.
    """
    room = len(counts) - 1
    best = best_fit(counts)
    fewest, least = sum(times for _, times in best), least_sequences(counts)
    ahead: list[tuple[np.ndarray, list[Filling] | tuple, int]] = [(counts, (), 0)]
    steps = 0
    while ahead and fewest > least and steps < most_steps:
        steps += 1
        left, before, used = ahead.pop()
        longest = int(np.flatnonzero(left)[-1]) if left.any() else 0
        if not longest:
            if used < fewest:
                fewest, best = used, []
                while before:
                    before, filling = before
                    best.append(filling)
            continue
        if used + least_sequences(left) >= fewest:
            continue
        others = left.copy()
        others[longest] -= 1
        spare = (fewest - 1 - used) * room - int(left @ np.arange(room + 1))
        branches = []
        for held in fillings(others, room - longest, spare):
            held = held | {longest: held.get(longest, 0) + 1}
            times = min(int(left[length]) // each for length, each in held.items())
            after = left.copy()
            for length, each in held.items():
                after[length] -= times * each
            branches.append((after, (before, (held, times)), used + times))
        ahead.extend(reversed(branches))
    return best


@dataclass
class Places:
    """Where the documents of each length go, by their number among these."""

    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, packing: list[Filling]) -> Places:
        """Number the sequences of a packing and lay out each one, longest documents first."""
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for held, times in packing:
            offset = 0
            for length, each in sorted(held.items(), reverse=True):
                rows.append((length, taken.get(length, 0), each, sequence, offset))
                taken[length] = taken.get(length, 0) + times * each
                offset += length * each
            sequence += times
        length, first, each, sequences, offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        return cls(first, each, sequences, offset, length)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents by length and number."""
        at = np.zeros(len(length), np.int64)
        for one in np.unique(length):
            own = length == one
            low, high = np.searchsorted(self.length, [one, one + 1])
            at[own] = low + np.searchsorted(self.first[low:high], number[own], side="right") - 1
        beside = number - self.first[at]
        return self.sequence[at] + beside // self.each[at], self.offset[at] + beside % self.each[at] * length


def pack(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """Give each piece its ``sequence_id`` and the ``offset`` in it, in as few sequences as the search finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``room``), and
    may have more columns, which stay.  Sequences have no gaps between pieces.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    sizes = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not 1 <= length <= room for length in sizes):
        raise ValueError(f"pieces must have 1 to {room} tokens")
    counts = np.bincount(list(sizes), list(sizes.values()), room + 1).astype(np.int64) if sizes else np.zeros(room + 1, np.int64)
    places = Places.of(complete(counts))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(map(pa.array, places.find(length.to_numpy(), number.to_numpy())), ["sequence_id", "offset"])

    groups = F.get(F.lit((counts // NUMBERED + 1).tolist()), F.col("length").cast("int"))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    before = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")).selectExpr(
        "length", "_group", "sum(_n) over (partition by length order by _group) - _n as _before"
    )
    numbered = dealt.selectExpr("*", "row_number() over (partition by length, _group order by doc_id, piece) - 1 as _own").join(before, ["length", "_group"])
    return numbered.withColumn("_placed", placed("length", F.col("_own") + F.col("_before"))).select(*pieces.columns, "_placed.*")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces with their ``ids``: ``sequence_id``, ``length`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document in sequences of 2048 tokens."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = cut_documents(read_table(spark, base_dir, "documents"), tokens)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
