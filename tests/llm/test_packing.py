import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tavola.llm import packing
from tavola.llm.byte_bpe import read_ranks

DOCS = "doc_id long, text string, length string"


@pytest.fixture(scope="module")
def tokens():
    return tuple(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def _expected_ids(texts):
    """Ids by another library, from its own file of the same vocabulary."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    return [[*whole.encode(text or "", add_special_tokens=False).ids, packing.END] for text in texts]


def test_ids_equal_those_of_whole_texts(tokens):
    draw = random.Random(1)
    signs = [" ", "  ", "\n", "\n\n", "\t", "\r", "a", "B9", "é", " ", "　", "\x1c", "\x85", ".", "'s", "<|endoftext|>", "١", "​"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 9))) for _ in range(5000)]
    assert [packing.token_ids(text, packing.encoder(tokens)).tolist() for text in texts] == [ids[:-1] for ids in _expected_ids(texts)]


def test_long_runs_of_one_sign(tokens):
    spaces = packing.token_ids(" " * 2_000_000 + "b", packing.encoder(tokens))
    assert set(spaces[:-1]) == {220} and len(spaces) == 2_000_000
    assert len(packing.token_ids("a" * 1_000_000, packing.encoder(tokens))) == 250_000


def test_packed_pieces_make_up_the_documents(spark, tokens):
    """Invented texts: empty, repeated, and longer than a sequence."""
    texts = [None, "", "a word", "a word", "one two  three\n" * 300, *(" ".join(["river"] * size) for size in range(5, 400, 7))]
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(texts)], DOCS).repartition(3)
    packed = packing.pack(packing.cut_documents(docs, tokens, room=256), room=256)
    rows = sorted(packed.collect(), key=lambda row: (row["doc_id"], row["piece"]))
    for doc_id, ids in enumerate(_expected_ids(texts)):
        own = [row for row in rows if row["doc_id"] == doc_id]
        assert np.frombuffer(b"".join(row["ids"] for row in own), "<u4").tolist() == ids
        assert [row["start"] for row in own] == [sum(row["length"] for row in own[:i]) for i in range(len(own))]
        assert all(row["length"] == 256 for row in own[1:])
    joined = {row["sequence_id"]: row for row in packing.join_sequences(packed).collect()}
    for row in rows:
        assert joined[row["sequence_id"]]["ids"][4 * row["offset"] :].startswith(row["ids"])
    assert sum(row["length"] for row in joined.values()) == sum(row["length"] for row in rows)
    assert all(len(row["ids"]) == 4 * row["length"] <= 1024 for row in joined.values())
    assert len(joined) <= packing.least_sequences(np.bincount([row["length"] for row in rows], minlength=257)) + 1


def _fewest(lengths, room):
    """Try every way to fill the sequence of the longest document."""

    @lru_cache(maxsize=None)
    def need(left):
        if not left:
            return 0
        best = len(left)

        def fill(start, free, rest):
            nonlocal best
            best = min(best, 1 + need(rest))
            for i in range(start, len(rest)):
                if rest[i] <= free:
                    fill(i, free - rest[i], rest[:i] + rest[i + 1 :])

        fill(0, room - left[0], left[1:])
        return best

    return need(tuple(sorted(lengths, reverse=True)))


@pytest.mark.parametrize("seed", range(40))
def test_search_equals_trying_all_packings(seed):
    draw = random.Random(seed)
    room = draw.choice([10, 17, 30])
    lengths = [draw.randint(1, room if seed % 2 else room // 2) for _ in range(draw.randint(1, 10))]
    counts = np.bincount(lengths, minlength=room + 1)
    found = packing.complete(counts)
    placed = [length for held, times in found for length, each in held.items() for _ in range(times * each)]
    assert sorted(placed) == sorted(lengths)
    assert all(sum(length * each for length, each in held.items()) <= room for held, _ in found)
    fewest = _fewest(lengths, room)
    assert packing.least_sequences(counts) <= fewest == sum(times for _, times in found)


def test_empty_tables_and_wrong_lengths(spark, tokens):
    assert packing.pack(packing.cut_documents(spark.createDataFrame([], DOCS), tokens)).count() == 0
    with pytest.raises(ValueError, match="1 to 2048"):
        packing.pack(spark.createDataFrame([(1, 0, 2049)], "doc_id long, piece int, length long"))


def test_checksum_of_the_ids(spark, tokens, tmp_path):
    spark.createDataFrame([(7, "some words", "x")], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    row = packing.packed_documents(spark, str(tmp_path)).first()
    ids = _expected_ids(["some words"])[0]
    assert (row["ids_crc32"], row["length"], row["offset"]) == (zlib.crc32(np.array(ids, "<u4").tobytes()), len(ids), 0)
