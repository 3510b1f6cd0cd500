"""Scoring texts with a probabilistic suffix tree over words.

The root holds the count of every word.  Below it, a context of one or more
preceding words is kept if its next words were seen repeatedly and are
distributed differently enough from what the shorter context says.  A word's
probability comes from the longest context kept; what that context has never
seen repeatedly is left to the shorter one, down to the root.

The logarithm of a text's probability is a sum over its word sequences: what a
sequence gains over the shorter context's say, and what it leaves as a context.
Sequences are therefore looked up by their hash, each on its own.  The most
frequent ones, whose number is bounded whatever the size of the corpus, travel
with the tasks.  All others grow with the corpus and stay distributed.  Each
length is counted in a job of its own, and texts are scored in parts, so that
shuffled data leave the disk before more arrive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.words import bound_batches, hash_words, mix, slices
from tavola.session import saved
from tavola.sources.tables import read_table

#: Least share of all tokens of a sequence that travels with the tasks: at most a million for each length.
CARRIED_SHARE = 1e-6
#: Least count of a context with its next word, for a corpus of any size.
LEAST_COUNT = 2
#: Longest context in words.
DEPTH = 2
#: Least divergence (nats) of a context's next-word distribution from the shorter context's.
LEAST_DIVERGENCE = 0.02
DISCOUNT = 0.75
#: Stands for the end of a text.
END = np.int64(-7046029254386353131)
#: Distinct counts, or tokens with their sequences, that a task gathers before it passes them on.
GATHERED = 2_000_000
#: Sequences are dealt by hash to this many buckets, and one more for so many bytes of text.
BUCKETS, BUCKET_BYTES = 32, 16 << 20
#: Texts are scored in so many parts, one after the other.
PARTS = 4
_PLACE = np.uint64(0xC2B2AE3D27D4EB4F)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of each text and its end, and the bounds of each text's tokens."""
    hashes, bounds = hash_words(texts)
    return np.insert(hashes.view(np.int64), bounds[1:], END), bounds + np.arange(len(bounds))


def sequences(found: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For 2 words and more: the tokens that end a sequence of that length, and its hash.

    Between them are the hashes of its context, which lacks the last word, and
    of its shorter form, which lacks the first.
    """
    place = np.arange(len(found)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = found.view(np.uint64)
    for depth in range(1, DEPTH + 1):
        ends = np.flatnonzero(place >= depth)
        context, shorter = keys[ends - 1], keys[ends]
        keys = np.zeros_like(keys)
        keys[ends] = mix(context * _PLACE + shorter)
        yield ends, context.view(np.int64), shorter.view(np.int64), keys[ends].view(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1]])


def _by_place(places: np.ndarray, size: int) -> np.ndarray:
    """Stable order of places below ``size``; NumPy sorts short integers in one pass."""
    return np.argsort(places.astype(np.min_scalar_type(size)), kind="stable")


def _sums(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(keys, return_counts=True)
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, place, -1)


def _count(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """How often each key occurs in all texts; every task adds up its own before the shuffle."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches, "text"):
            gathered.append(_sums(keys_of(batch.column("text"))))
            if sum(len(keys) for keys, _ in gathered) > GATHERED:
                merged = _sums(*map(np.concatenate, zip(*gathered)))
                gathered = [merged] if len(merged[0]) < GATHERED / 2 else []
                if not gathered:
                    yield pa.record_batch(list(map(pa.array, merged)), schema=schema)
        if gathered:
            yield pa.record_batch(list(map(pa.array, _sums(*map(np.concatenate, zip(*gathered))))), schema=schema)

    return texts.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _buckets(texts: DataFrame) -> int:
    return BUCKETS + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES


def _dealt(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of keys, with its part of every column as bytes."""
    bucket = keys % buckets
    order = _by_place(bucket, buckets)
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = {name: column[order] for name, column in columns.items()}
    for one in np.flatnonzero(np.diff(cuts)).tolist():
        parts = [pa.array([column[cuts[one] : cuts[one + 1]].tobytes()], pa.binary()) for column in columns.values()]
        yield pa.record_batch([pa.array([one], pa.int32()), *parts], names=["bucket", *columns])


def _repeated(texts: DataFrame, depth: int, buckets: int) -> DataFrame:
    """Sequences of ``depth`` + 1 words that occur often enough: ``context``, ``shorter`` and ``n``.

    Tasks pass on their counts packed by bucket, as most sequences occur once.
    These take most disk for the longest sequences, whose sums are saved first.
    """
    names = ["context", "shorter", "n"]

    def packed(gathered: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        context, shorter, keys = map(np.concatenate, zip(*gathered))
        order, starts = _runs(keys)
        first, n = order[starts], np.diff(starts, append=len(keys))
        yield from _dealt(keys[first], buckets, context=context[first], shorter=shorter[first], n=n.astype(np.int32))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[list[np.ndarray]] = []
        for batch in slices(batches, "text"):
            _, *columns = next(islice(sequences(*tokens(batch.column("text"))), depth - 1, None))
            gathered.append(columns)
            if sum(len(keys) for *_, keys in gathered) > GATHERED:
                yield from packed(gathered)
                gathered.clear()
        if gathered:
            yield from packed(gathered)

    def added(pieces: pa.Table) -> pa.Table:
        context, shorter = (np.frombuffer(b"".join(pieces[name].to_pylist()), np.uint64) for name in ("context", "shorter"))
        order, starts = _runs(mix(context * _PLACE + shorter))
        n = np.add.reduceat(np.frombuffer(b"".join(pieces["n"].to_pylist()), np.int32)[order], starts, dtype=np.int64)
        often = n >= LEAST_COUNT
        first = order[starts[often]]
        sums = context[first].view(np.int64), shorter[first].view(np.int64), n[often]
        return pa.table([[column.tobytes()] for column in sums] if depth == DEPTH else list(sums), names=names)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield pa.record_batch([np.frombuffer(part.as_buffer(), np.int64) for part in row], names=names)

    pieces = texts.select("text").mapInArrow(counted, "bucket int, context binary, shorter binary, n binary")
    if depth < DEPTH:
        return pieces.groupBy("bucket").applyInArrow(added, "context long, shorter long, n long")
    often = saved(pieces.groupBy("bucket").applyInArrow(added, "context binary, shorter binary, n binary"))
    return often.mapInArrow(unpacked, "context long, shorter long, n long")


def _judged(grams: pa.Table, contexts: pa.Table) -> pa.Table:
    """What sequences gain over their shorter forms, and what their contexts leave to the shorter ones.

    ``contexts`` has the count of every context.  One whose next words are
    distributed too much like the shorter context's says changes nothing.  Rows
    of contexts have no ``chance``.
    """
    context, last, n, shorter = (grams[name].to_numpy() for name in ("context", "shorter", "n", "chance"))
    keys = mix(context.view(np.uint64) * _PLACE + last.view(np.uint64)).view(np.int64)
    order = np.argsort(contexts["key"].to_numpy())
    (held, before), size = np.unique(context, return_inverse=True), grams.num_rows
    times = contexts["n"].to_numpy()[order[np.searchsorted(contexts["key"].to_numpy()[order], held)]] if size else np.empty(0, np.int64)
    own = (n - DISCOUNT) / times[before]
    left = np.clip(1 - np.bincount(before, own, len(held)), 1e-12, 1)
    chance = own + left[before] * shorter
    apart = np.bincount(before, chance * np.log(chance / shorter), len(held))
    apart = apart + np.maximum(1 - np.bincount(before, shorter, len(held)), 0) * left * np.log(left)
    kept = apart >= LEAST_DIVERGENCE
    gain = np.where(kept[before], np.log10(chance / shorter / left[before]), 0.0)
    none = np.zeros(int(kept.sum()))
    columns = [
        np.r_[keys, held[kept]], np.r_[n, times[kept]], np.r_[np.where(kept[before], chance, shorter), none],
        np.r_[gain, none], np.r_[np.zeros(size), np.log10(left[kept])],
    ]
    return pa.table(columns, names=["key", "n", "chance", "gain", "rest"])


@dataclass
class SuffixTree:
    """The most frequent sequences by their sorted hashes, with decimal logarithms.

    ``word`` is that of a single word's count plus one half over that of an
    unseen word, and 0 for longer sequences; ``gain`` is added where a sequence
    ends, and ``rest`` to what follows it.
    """

    total: int
    distinct: int
    keys: np.ndarray
    word: np.ndarray
    gain: np.ndarray
    rest: np.ndarray

    @property
    def base(self) -> float:
        """What the count of a word plus one half is divided by at the root."""
        return self.total + 0.5 * (self.distinct + 1)

    def chances(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent sequences, and its probability as far as these tell.

        For a word that is not frequent it is the factor of the root's probability.
        """
        word = _find(self.keys, found)
        known = word >= 0
        chance, rest = np.zeros(len(found)), np.zeros(len(found))
        if len(self.keys):
            chance[known] = self.word[word[known]] + math.log10(0.5 / self.base)
            rest[known] = self.rest[word[known]]
            for ends, _, _, keys in sequences(found, bounds):
                place = _find(self.keys, keys)
                ends, place = ends[place >= 0], place[place >= 0]
                chance[ends] += self.gain[place]
                rest[ends] += self.rest[place]
        after = np.r_[0.0, rest[:-1]]
        after[bounds[:-1]] = 0
        return word, 10 ** (chance + after)


def _merged(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Sorted keys, and the sums of every other column for each."""
    keys = rows["key"].to_numpy()
    order, starts = _runs(keys)
    return keys[order[starts]], *(np.add.reduceat(rows[name].to_numpy()[order], starts) for name in rows.column_names if name != "key")


def fit(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """Learn from the column ``text``.

    Returns the tree with its most frequent sequences, and the others by their
    hash ``key`` with ``word``, ``gain`` and ``rest``.
    """
    bound_batches(texts)
    counts = saved(_count(texts, lambda column: tokens(column)[0]))
    sizes = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    tree = SuffixTree(sizes["total"] or 0, sizes["distinct"], *[np.empty(0)] * 4)
    dealt, buckets = _buckets(texts), BUCKETS + tree.total // GATHERED
    none, telling = F.lit(0.0), "gain <> 0 or rest <> 0"
    lower = counts.filter(F.col("n") >= LEAST_COUNT).select("key", "n", ((F.col("n") + 0.5) / tree.base).alias("chance"))
    parts = [counts.select("key", "n", F.log10(2 * F.col("n") + 1).alias("word"), none.alias("gain"), none.alias("rest"))]
    for depth in range(1, DEPTH + 1):
        own = _repeated(texts, depth, dealt).join(lower.select(F.col("key").alias("shorter"), "chance"), "shorter")
        judged = (
            own.groupBy(F.pmod("context", F.lit(buckets)))
            .cogroup(lower.select("key", "n").groupBy(F.pmod("key", F.lit(buckets))))
            .applyInArrow(_judged, "key long, n long, chance double, gain double, rest double")
        )
        # Longer sequences build on all chances, but nothing does on those of the longest.
        judged = saved(judged if depth < DEPTH else judged.filter(telling).drop("chance"))
        if depth < DEPTH:
            lower = judged.filter("chance > 0").select("key", "n", "chance")
        parts.append(judged.filter(telling).select("key", "n", none.alias("word"), "gain", "rest"))
    known = parts[0]
    for part in parts[1:]:
        known = known.union(part)
    carried = F.col("n") >= CARRIED_SHARE * tree.total
    tree.keys, tree.word, tree.gain, tree.rest = _merged(known.filter(carried).drop("n").toArrow())
    return tree, known.filter(~carried).drop("n")


def score(docs: DataFrame, tree: SuffixTree, others: DataFrame) -> DataFrame:
    """Log10 probability of each text, from rows with ``doc_id`` (integer) and ``text``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``base_score`` (each word by its own frequency) and
    ``score`` (the tree's).  A null text is an empty one, which has only its
    end; rows that share an id are scored as one.
    """
    bound_batches(docs)
    buckets = _buckets(docs)
    names = ["bucket", "ids", "sizes", "keys", "sums"]

    def sums_of(table: tuple[np.ndarray, ...], keys: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text the known words, their logarithms and what sequences add; and which keys the table lacks."""
        place = _find(table[0], keys)
        found = place >= 0
        place, owner = place[found], owner[found]
        if not len(place):
            return np.zeros((3, size)), ~found
        word = table[1][place]
        return np.stack([np.bincount(owner, column, size) for column in (word > 0, word, table[2][place])]), ~found

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = tree.keys, tree.word, tree.gain + tree.rest
        for batch in slices(batches, "text"):
            found, bounds = tokens(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            size, lengths = len(ids), np.diff(bounds)
            text = np.repeat(np.arange(size), lengths)
            sums, missing = np.zeros((3, size)), []
            for ends, keys in [(slice(None), found), *((ends, keys) for ends, _, _, keys in sequences(found, bounds))]:
                own, lacks = sums_of(carried, keys, text[ends], size)
                sums += own
                missing.append((keys[lacks], text[ends][lacks]))
            keys, owner = map(np.concatenate, zip(*missing))
            bucket = keys % buckets
            order = _by_place(owner, size)
            order = order[_by_place(bucket[order], buckets)]
            sizes = np.bincount(bucket * size + owner, minlength=buckets * size).reshape(buckets, size)
            cuts = np.r_[0, sizes.sum(axis=1).cumsum()]
            home = int(ids[0] % buckets)
            for one in range(buckets):
                if one == home or cuts[one] < cuts[one + 1]:
                    own = np.vstack([lengths, sums]).tobytes() if one == home else b""
                    parts = ids.tobytes(), sizes[one].astype(np.int32).tobytes(), keys[order[cuts[one] : cuts[one + 1]]].tobytes(), own
                    yield pa.record_batch([pa.array([one], pa.int32()), *(pa.array([part], pa.binary()) for part in parts)], names=names)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.RecordBatch] = []
        for batch in batches:
            gathered.append(batch)
            if sum(one.num_rows for one in gathered) > GATHERED / 2:
                yield from packed(gathered)
                gathered.clear()
        if gathered:
            yield from packed(gathered)

    def packed(gathered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value, single = (np.concatenate([batch.column(name).to_numpy(zero_copy_only=False) for batch in gathered]) for name in ("key", "value", "single"))
        for kind in (True, False):
            of_kind = single == kind
            for row in _dealt(key[of_kind], buckets, key=key[of_kind], value=value[of_kind]):
                yield row.append_column("single", pa.array([kind]))

    def answered(pieces: pa.Table, rows: pa.Table) -> pa.Table:
        key, value = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("key", np.int64), ("value", np.float64)))
        single = np.repeat(np.array(rows["single"].to_pylist(), bool), [len(keys) // 8 for keys in rows["key"].to_pylist()])
        table = _merged(pa.table({"key": key, "word": np.where(single, value, 0), "more": np.where(single, 0, value)}))
        ids_of, out = [np.empty(0, np.int64)], [np.empty((4, 0))]
        for ids, sizes, keys, own in zip(*(pieces[name] for name in names[1:])):
            ids, sizes, keys = (np.frombuffer(x.as_buffer(), kind) for x, kind in ((ids, np.int64), (sizes, np.int32), (keys, np.int64)))
            sums, _ = sums_of(table, keys, np.repeat(np.arange(len(ids)), sizes), len(ids))
            sums = np.vstack([np.zeros(len(ids)), sums])
            if len(own.as_buffer()):
                sums = sums + np.frombuffer(own.as_buffer(), np.float64).reshape(4, -1)
            used = sums.any(axis=0)
            ids_of.append(ids[used])
            out.append(sums[:, used])
        return pa.table([np.concatenate(ids_of), *np.hstack(out)], names=["doc_id", "tokens", "known", "word", "more"])

    def sums_in(texts: DataFrame) -> DataFrame:
        pieces = texts.mapInArrow(asked, "bucket int, ids binary, sizes binary, keys binary, sums binary")
        return (
            pieces.groupBy("bucket").cogroup(table.groupBy("bucket"))
            .applyInArrow(answered, "doc_id long, tokens double, known double, word double, more double")
            .groupBy("doc_id").agg(*[F.sum(name).alias(name) for name in ("tokens", "known", "word", "more")])
        )

    # Each row has one logarithm besides zeros.
    others = others.select("key", F.expr("word + gain + rest").alias("value"), (F.col("word") > 0).alias("single"))
    table = others.mapInArrow(dealt, "bucket int, key binary, value binary, single boolean")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sums, *more = [saved(sums_in(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part))) for part in range(PARTS)]
    for part in more:
        sums = sums.union(part)
    base = F.col("word") + F.col("tokens") * math.log10(0.5 / tree.base)
    return sums.select(
        "doc_id", F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        base.alias("base_score"), (base + F.col("more")).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a tree learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    tree, others = fit(docs.filter(~held_out))
    return score(docs, tree, others).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
