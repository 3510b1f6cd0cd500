"""From raw documents to token ids for training, in stages that each write their result.

Documents without a determinable language go first, then toxic ones, then all
but one of each group of near copies.  What is left is mixed from its sources
by weight and encoded.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import byte_bpe, language_id, minhash, mixing, toxicity
from tavola.session import output_root
from tavola.sources.tables import read_table

#: Least similarity of documents that count as near copies, in percent.
NEAR_COPY_PERCENT = 80


def _new_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return max(docs.columns, key=len) + "_"


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and fill in a missing ``lang``.

    Documents without a letter, empty and null ones among them, are rejected.
    """
    found = _new_name(docs)
    known = docs.withColumn(found, language_id.identify("text", language_id.fit(docs))).filter(F.col(found)["lang"] != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).drop(found)


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic; without any label all stay."""
    chain = toxicity.fit(docs, toxicity.label_categories(read_table(spark, base_dir, "labels")), ["poor", "toxic"])
    return docs.filter(toxicity.rate("text", chain)["toxic"] <= 0.5)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = minhash.near_duplicates(docs, NEAR_COPY_PERCENT).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once or repeatedly."""
    times = _new_name(docs)
    taken = mixing.mix(docs).filter("copies > 0").select("doc_id", F.sequence(F.lit(1), F.col("copies").cast("int")).alias(times))
    return docs.join(taken, "doc_id").withColumn(times, F.explode(times)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    model = byte_bpe.serialise_model(ranks)
    encoded = byte_bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), model)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", identify_languages),
    ("toxicity", reject_toxic),
    ("near copies", remove_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
