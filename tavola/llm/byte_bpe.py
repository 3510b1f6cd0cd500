"""Byte-level BPE token ids of whole texts, and their bytes back.

The merge table comes from a rank file (one base64 token and its rank a line).
It is written out as a sentencepiece BPE model: every byte stands for one
letter, a token's score is its negative rank, and the text is not normalised,
so the piece library merges in exactly the order of the ranks.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.llm.words import bound_batches, slices
from tavola.sources.tables import read_table

#: Pieces of text that are merged separately: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers at a time.
REMEMBERED = 250_000
#: Pieces looked up together, which bounds the working memory.
TOGETHER = 400_000
_FIRST_LETTER = 0x100


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in rank order; the ranks must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _letters(data: bytes) -> str:
    pairs = bytearray([_FIRST_LETTER >> 8]) * (2 * len(data))
    pairs[::2] = data
    return pairs.decode("utf-16-le")


def _bytes(piece: str) -> bytes:
    return bytes(ord(letter) - _FIRST_LETTER for letter in piece)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``; one unknown piece follows them."""
    pieces = [
        _message(1, _message(1, _letters(token).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    ]
    unknown = _message(1, _message(1, b"<unk>") + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(40, len(tokens)))
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join([*pieces, unknown, trainer, normaliser])


class _PieceIds:
    """Packed ids by piece of text; new pieces are worked out together."""

    def __init__(self, model: bytes):
        self.known: dict[str, bytes] = {}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def packed(self, runs: list[list[str]]) -> Iterator[bytes]:
        """Ids of all pieces of each run, four bytes each."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set().union(*runs).difference(self.known)):
            found = self.processor.encode([_letters(piece.encode()) for piece in new], num_threads=1)
            self.known.update(zip(new, (array("i", ids).tobytes() for ids in found)))
        for run in runs:
            yield b"".join(map(self.known.__getitem__, run))


@lru_cache(maxsize=2)
def _piece_ids(model: bytes) -> _PieceIds:
    return _PieceIds(model)


@lru_cache(maxsize=2)
def _token_bytes(model: bytes) -> pa.BinaryArray:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pa.array([_bytes(processor.id_to_piece(i)) for i in range(processor.get_piece_size() - 1)], pa.binary())


def _pieces(text: str, pattern: regex.Pattern) -> Iterator[list[str]]:
    """The pieces of a text, those of a very long one by and by."""
    if len(text) < 1 << 20:
        yield pattern.findall(text)
        return
    found = pattern.finditer(text)
    while some := [m[0] for m in islice(found, 100_000)]:
        yield some


def encode(texts: pa.Array, model: bytes, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Token ids of each whole text; a null or empty text has none.

    ``model`` is what ``serialise_model`` returns.  Markers of special tokens
    in a text are ordinary text.
    """
    known, split = _piece_ids(model), regex.compile(pattern)
    packed, sizes = [], np.zeros(len(texts) + 1, np.int64)
    rows, runs, waiting = [], [], 0

    def look_up() -> None:
        for row, ids in zip(rows, known.packed(runs)):
            packed.append(ids)
            sizes[row + 1] += len(ids) // 4

    for row, text in enumerate(texts.to_pylist()):
        for run in _pieces(text or "", split):
            rows.append(row)
            runs.append(run)
            waiting += len(run)
            if waiting > TOGETHER:
                look_up()
                rows, runs, waiting = [], [], 0
    look_up()
    return pa.ListArray.from_arrays(pa.array(sizes.cumsum(), pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def decode(ids: pa.ListArray, model: bytes) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    _, ends, data = (tokens := _token_bytes(model).take(ids.values)).buffers()
    bounds = np.frombuffer(ends, np.int32)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int32)
    offsets = np.ascontiguousarray(bounds[ids.offsets.to_numpy()])
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])


def with_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes they stand for; columns of these names are replaced."""
    bound_batches(docs)
    kept = docs.drop("token_ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids = encode(batch.column(text), model)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, decode(ids, model)], names=schema.names)

    return kept.mapInArrow(encoded, schema)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = serialise_model(read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    return with_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
