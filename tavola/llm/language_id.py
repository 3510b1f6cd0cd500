"""Language of whole texts: the family first, then the language within it.

Texts are counted as hashed letter n-grams.  A multinomial logistic regression
picks the language family; within a family, one linear support vector machine
for each pair of languages casts a vote.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.linear import softmax_regression, support_vector_machine
from tavola.llm.sampling import keep_share, share_of
from tavola.llm.words import bound_batches
from tavola.sources.tables import read_table

#: Languages by family; a language that is missing here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
#: Texts of each language that the classifiers learn from, at most about.
TRAINING_TEXTS = 600
BUCKETS = 1024
#: Letters counted in one step, which bounds the working memory.
WINDOW = 1 << 17


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed letter n-grams of length 1 to 3; None for a text without a letter.

    Case is ignored, and whatever is not a letter counts as one gap.
    """
    counts = np.zeros(BUCKETS)
    letters = 0
    for low in range(0, len(text or ""), WINDOW):
        codes = np.frombuffer(text[low : low + WINDOW].lower().encode("utf-32-le", "replace"), np.uint32)
        alike = _is_letter()[codes]
        letters += int(alike.sum())
        codes = np.where(alike, codes, 0)[np.r_[True, alike[1:] | alike[:-1]]] if len(codes) else codes
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
        grams = codes * np.uint32(0x9E3779B1)
        for size in range(3):
            if size:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[size:] * np.uint32(0xC2B2AE3D)
            counts += np.bincount(grams >> np.uint32(32 - 10), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()) if letters else None


@dataclass
class LanguageModel:
    """Weights of the family classifier and of one support vector machine for each pair of languages."""

    families: list[str]
    members: dict[str, list[str]]
    weights: np.ndarray
    offsets: np.ndarray
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1: the family's probability times the mean support in its votes."""
        profile = ngram_profile(text) if self.families else None
        if profile is None:
            return UNDETERMINED, 0.0
        logits = self.weights @ profile + self.offsets
        chances = np.exp(logits - logits.max())
        family = int(chances.argmax())
        languages = self.members[self.families[family]]
        support = dict.fromkeys(languages, 0.0)
        votes = dict.fromkeys(languages, 0)
        for a, b in combinations(languages, 2):
            weights, offset = self.pairs[a, b]
            for_b = 1 / (1 + np.exp(-np.clip(4 * (weights @ profile + offset), -50, 50)))
            support[a] += 1 - for_b
            support[b] += for_b
            votes[b if for_b > 0.5 else a] += 1
        best = max(languages, key=lambda x: (votes[x], support[x]))
        return best, float(chances[family] / chances.sum() * (support[best] / (len(languages) - 1) if len(languages) > 1 else 1.0))


def fit(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; a null ``lang`` and a text without letters are left out.

    A language is known by its texts with letters; without any such text every
    language is undetermined.
    """
    bound_batches(labelled)
    rows = labelled.filter(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    @F.arrow_udf("binary")
    def profiles(texts: pa.Array) -> pa.Array:
        found = (ngram_profile(text.as_py()) for text in texts)
        return pa.array([None if one is None else one.astype(np.float32).tobytes() for one in found], pa.binary())

    if not counts:
        return LanguageModel([], {}, np.zeros((0, BUCKETS)), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, share_of(n, training_texts))])
    chosen = rows.filter(keep_share("doc_id", share=shares[F.col("lang")]))
    sample = chosen.select("lang", profiles("text").alias("profile")).filter("profile is not null").toPandas()
    seen = np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(-1, BUCKETS)
    language = sample["lang"].to_numpy()
    family_of = {language: family for family, members in FAMILIES.items() for language in members}
    members: dict[str, list[str]] = defaultdict(list)
    for one in sorted(set(language)):
        members[family_of.get(one, one)].append(one)
    families = sorted(members)
    model = LanguageModel(families, dict(members), np.zeros((len(families), BUCKETS)), np.zeros(len(families)))
    if len(families) > 1:
        family = sample["lang"].map({lang: i for i, f in enumerate(families) for lang in members[f]}).to_numpy()
        weights, offsets = softmax_regression(seen, family)
        model.weights, model.offsets = weights, offsets
    for languages in members.values():
        for pair in combinations(languages, 2):
            of_pair = np.isin(language, pair)
            model.pairs[pair] = support_vector_machine(seen[of_pair], language[of_pair] == pair[1])
    return model


def identify(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang`` (``und`` for a null or a text without a letter) and ``score`` for each text."""

    @F.arrow_udf("lang string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"]
        )

    return languages(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
