"""What the fitted text models say, against plain versions of their methods or held-out rows."""

import math
import os
import tempfile
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm import suffix_tree, url_filter


def _plain_scores(training, asked):
    """Scores by a suffix tree held in dictionaries, built and read word by word."""
    end, counts = object(), Counter()
    for text in training:
        found = [*text.lower().split(), end]
        counts.update(tuple(found[i : i + size]) for size in (1, 2, 3) for i in range(len(found) - size + 1))
    words = {key[0]: n for key, n in counts.items() if len(key) == 1}
    base = sum(words.values()) + 0.5 * (len(words) + 1)
    nodes = {}

    def chance(context, word):
        if not context:
            return (words.get(word, 0) + 0.5) / base
        shorter = chance(context[1:], word)
        if context not in nodes:
            return shorter
        following, left = nodes[context]
        return following.get(word, left * shorter)

    for size in range(1, suffix_tree.DEPTH + 1):
        following = {}
        for key, n in counts.items():
            if len(key) == size + 1 and n >= suffix_tree.LEAST_COUNT:
                following.setdefault(key[:-1], {})[key[-1]] = n
        fitted = {}
        for context, seen in following.items():
            own = {word: (n - suffix_tree.DISCOUNT) / counts[context] for word, n in seen.items()}
            left = max(1 - sum(own.values()), 1e-12)
            shorter = {word: chance(context[1:], word) for word in seen}
            new = {word: own[word] + left * shorter[word] for word in seen}
            apart = sum(new[word] * math.log(new[word] / shorter[word]) for word in seen)
            if apart + max(1 - sum(shorter.values()), 0) * left * math.log(left) >= suffix_tree.LEAST_DIVERGENCE:
                fitted[context] = new, left
        nodes.update(fitted)
    scores = []
    for text in asked:
        found = [*text.lower().split(), end]
        scores.append(sum(math.log10(chance(tuple(found[max(0, i - suffix_tree.DEPTH) : i]), word)) for i, word in enumerate(found)))
    return scores, len(nodes)


@pytest.mark.parametrize("share", [0, 0.01])
def test_suffix_tree_scores_match_a_plain_tree(spark, monkeypatch, share):
    monkeypatch.setattr(suffix_tree, "CARRIED_SHARE", share)
    draw = np.random.default_rng(8)
    texts = [" ".join(f"w{(a * 7 + b) % 40}" for a, b in enumerate(draw.zipf(1.6, 30) % 6)) for _ in range(150)]
    texts += ["", "same words again and again", "same words again and again", "new words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = [text for i, text in enumerate(texts) if i % 4]
    wanted, contexts = _plain_scores(training, texts)
    tree, others = suffix_tree.fit(docs.filter("doc_id % 4 <> 0"))
    found = {row.doc_id: row.score for row in suffix_tree.score(docs, tree, others).collect()}
    assert contexts > 50
    assert [found[i] for i in range(len(texts))] == pytest.approx(wanted, rel=1e-6)


def test_fitting_leaves_no_shuffled_sequences_on_disk(spark):
    def kept():
        root = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
        return {path: path.stat().st_size for path in Path(root).glob("**/blockmgr-*/*/shuffle_*.data") if path.exists()}

    texts = spark.range(0, 400, 1, 4).select(F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.hash("id", i))).alias("text"))
    before = kept()
    suffix_tree.fit(texts)
    for _ in range(50):
        # Spark removes the files in the background.
        left = sum(size for path, size in kept().items() if path not in before)
        if left < 1 << 20:
            break
        time.sleep(0.2)
    assert left < 1 << 20


def test_only_the_longest_sequences_are_saved_before_they_are_judged(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.glob("rdd-*"))
    suffix_tree.fit(spark.createDataFrame([("a b c a b c a b c",)], "text string"))
    # The words, what sequences of each length say, and the sums of the longest.
    assert len(set(folder.glob("rdd-*")) - before) == 1 + suffix_tree.DEPTH + 1


def test_equal_sequences_are_brought_together():
    for keys, lengths in ([5, -3, 5, 9, -3, 5], {-3: 2, 5: 3, 9: 1}), ([], {}):
        keys = np.array(keys, np.int64)
        order, starts = suffix_tree._runs(keys)
        assert dict(zip(keys[order[starts]].tolist(), np.diff(starts, append=len(keys)).tolist())) == lengths


def test_urls_without_a_rule_follow_those_with_one(spark):
    """Made-up URLs: what the ruled hosts publish tells which paths to block elsewhere."""
    draw = np.random.default_rng(3)
    topics = {"block": ["casino", "jackpot", "betting"], "allow": ["library", "history", "science"]}
    rows = []
    for i in range(900):
        verdict = "block" if i % 2 else "allow"
        host = f"site{draw.integers(40)}.example" if i % 3 == 0 else f"www.{verdict}ed.example"
        rows.append((i, f"https://{host}/{draw.choice(topics[verdict])}-{draw.choice(topics[verdict])}/{draw.integers(1000)}?q=1", verdict))
    pages = spark.createDataFrame(rows, "page_id long, url string, wanted string")
    rules = [("blocked.example", "/", "block"), ("allowed.example", "/", "allow")]
    found = {row.page_id: row for row in url_filter.judge(pages, rules).collect()}
    open_rows = [(i, wanted) for i, _, wanted in rows if found[i].rule is None]
    assert len(open_rows) == 300 and len(found) == 900
    assert sum(found[i].verdict == wanted for i, wanted in open_rows) >= 0.95 * len(open_rows)
    assert all(row.verdict == "allow" for row in url_filter.judge(pages, []).collect())
    assert url_filter.judge(pages.limit(0), rules).count() == 0
