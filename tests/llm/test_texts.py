"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tavola.llm import byte_bpe, html_text, language_id, minhash, mixing, suffix_tree, toxicity, url_filter, words
from tavola.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, extra int"
ODD = [None, "", " \n", "12 %% 34", "x", "The the THE", "é É\x00\x0b tab\tend", "word " * 3000, "a" * 50_000, "12 %% 34"]


def odd_docs(spark):
    return spark.createDataFrame([(i, t, None, None if i % 2 else "s", i) for i, t in enumerate(ODD)], DOCS)


def test_word_hashes_match_split_words(monkeypatch):
    monkeypatch.setattr(words, "WINDOW", 7)
    words._tables.clear()
    hashes, bounds = words.hash_words(pa.array(ODD, pa.string()))
    by_hash = {}
    for i, text in enumerate(ODD):
        found = (text or "").encode().lower().split()
        own = hashes[bounds[i] : bounds[i + 1]].tolist()
        assert len(own) == len(found)
        for word, value in zip(found, own):
            assert by_hash.setdefault(value, word) == word
    assert len(by_hash) == len(set(by_hash.values()))
    words._tables.clear()


def test_tokens_equal_the_rank_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    wanted = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "It's <|endoftext|> 2024, naïve 日本語 🙂  \n\n  done"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit("replaced"))
    for row in byte_bpe.with_tokens(docs, byte_bpe.serialise_model(tokens)).collect():
        assert row.token_ids == wanted.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


@pytest.mark.parametrize("least", [85, 80])
def test_near_duplicates_match_brute_force(spark, least):
    draw = np.random.Generator(np.random.PCG64(3))
    base = [f"w{i}" for i in draw.integers(0, 500, 200)]
    texts = [" ".join(base)] * 3
    for edits in [1, 1, 2, 3, 3, 4, 6, 9, 12] * 4:
        copy = list(base)
        for at in draw.integers(0, len(base), edits):
            copy[at] = f"new{draw.integers(0, 9999)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"v{i}" for i in draw.integers(0, 500, 60)) for _ in range(20)] + ODD
    texts += [" ".join(f"{start}{i}" for i in range(size)) for start in "pqrs" for size in (8, 9, 10, 11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, least).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_pipeline_drops_copies_of_four_fifths(spark):
    texts = [" ".join(f"{start}{i}" for i in range(size)) for start, size in (("a", 8), ("a", 9), ("b", 7), ("b", 8))]
    docs = spark.createDataFrame([(i, text, "en", "s", i) for i, text in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.remove_near_copies(spark, docs, "").collect()) == [0, 2, 3]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_scores_are_probabilities_and_base_is_exact(spark):
    texts = ["a b a b c", "b a b", "a b c a b c", None, "", "c c A"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tree, counts = suffix_tree.fit(docs)
    known = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total = sum(known.values())
    scores = {r.doc_id: r for r in suffix_tree.score(docs, tree, counts).collect()}
    for i, text in enumerate(texts):
        found = [*(text or "").lower().split(), None]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in found)
        assert scores[i].n_tokens == scores[i].n_known == len(found)
        assert math.isclose(scores[i].base_score, base, rel_tol=1e-9)
    for context in ("", "a ", "b ", "a b "):
        asked = spark.createDataFrame([(i, context + w) for i, w in enumerate(["a", "b", "c", "unseen"])] + [(9, context)], "doc_id long, text string")
        hashes, bounds = suffix_tree.tokens(pa.array([r.text for r in asked.collect()]))
        word, chance = tree.chances(hashes, bounds)
        at = len(context.split())
        following = [chance[low + at] * (1 if word[low + at] >= 0 else 0.5 / tree.base) for low in bounds[:-1]]
        assert math.isclose(sum(following), 1, rel_tol=1e-6)


def test_repeated_contexts_count_in_a_large_corpus(spark):
    filler = " ".join(f"w{i}" for i in range(1000))
    texts = spark.range(1200).select(F.lit(filler).alias("text")).union(spark.createDataFrame([("left right",)] * 10 + [("one left right",)] * 3, "text string"))
    tree, others = suffix_tree.fit(texts)
    asked = spark.createDataFrame([(0, "left right"), (1, "right left")], "doc_id long, text string")
    scores = {r.doc_id: r.score - r.base_score for r in suffix_tree.score(asked, tree, others).collect()}
    certain = math.log10(tree.base / 13.5) + math.log10(tree.base / 1213.5)
    assert abs(scores[0] - certain) < 0.1 and scores[1] < 0


def test_scores_do_not_depend_on_what_travels_with_the_tasks(spark, monkeypatch):
    draw = np.random.Generator(np.random.PCG64(8))
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.5, 40) % 50) for _ in range(200)] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for share in (0, 0.01, 1):
        monkeypatch.setattr(suffix_tree, "CARRIED_SHARE", share)
        found.append(sorted(suffix_tree.score(docs, *suffix_tree.fit(docs.filter("doc_id < 150"))).collect()))
    for rows in found[1:]:
        assert [r[:3] for r in rows] == [r[:3] for r in found[0]]
        assert np.allclose([r[3:] for r in rows], [r[3:] for r in found[0]])


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 7), None, ["a", "b", "c", None][min(i % 8, 3)], 0) for i in range(4000)] + [(9000, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    total = sum(r.size for r in mixed)
    assert math.isclose(sum(target.values()), total, rel_tol=1e-6)
    assert all(abs(taken[s] - target[s]) < 0.02 * total for s in target)
    assert sorted(mixing.mix(docs.repartition(5)).collect()) == sorted(mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    sets = {"en": "the house and this water with that", "de": "das Haus und dieses Wasser mit der", "fr": "la maison et cette eau avec les", "es": "la casa y esta agua con los"}
    draw = np.random.Generator(np.random.PCG64(5))
    rows = [(i, " ".join(draw.choice(sets[lang].split(), 12)), lang) for i, lang in enumerate(list(sets) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 120"))
    found = docs.filter("doc_id >= 120").select("lang", language_id.identify("text", model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.95 * len(found)
    odd = odd_docs(spark).select("doc_id", language_id.identify("text", model).alias("f")).collect()
    assert [r.doc_id for r in odd if r.f.lang == "und"] == [0, 1, 2, 3, 9]
    assert language_id.fit(docs.limit(0)).predict("text") == ("und", 0.0)


def test_toxicity_chain_flags_insults_with_new_endings(spark):
    draw = np.random.Generator(np.random.PCG64(6))
    clean = [f"word{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(300):
        found = list(draw.choice(clean, 30))
        if i % 3 == 0:
            found[4] = "grumpf" + "abcdefgh"[i // 3 % 8]
        rows.append((i, " ".join(found)))
        labels.append((i, int(i % 3 == 0), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "grumpfzz word1 word2")], "doc_id long, text string")
    chain = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int, other int"), ["other", "toxic"])
    got = {r.doc_id: r.f.toxic > 0.5 for r in docs.select("doc_id", toxicity.rate("text", chain).alias("f")).collect()}
    assert got == {**{i: i % 3 == 0 for i in range(300)}, 900: False, 901: True}


def test_toxicity_without_labels_is_one_half(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = toxicity.rated_documents(odd_docs(spark), labels).select("rated.*").collect()
    assert len(found) == len(ODD) and {tuple(row) for row in found} == {(0.5, 0.5)}


def test_languages_without_letters_are_not_learned(spark):
    """Two languages of one family have texts of digits only; another has words."""
    rows = [(1, "12 34", "de"), (2, "56", "en"), (3, "un mot et un autre", "fr"), (4, None, "nl"), (5, "encore des mots", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select(language_id.identify("text", language_id.fit(docs)).alias("found")).select("found.lang").collect()
    assert [row.lang for row in found] == ["und", "und", "fr", "und", "fr"]
    only_digits = language_id.fit(docs.filter("doc_id < 3"))
    assert only_digits.predict("a word") == ("und", 0.0)


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["doc_id", "text", "lang", "rated", "_found", "_copies", "found", "doc"]
    docs = spark.createDataFrame([(i, f"plain words {'and more ' * i}", "en", *"abcde") for i in range(6)], ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    docs = docs.withColumn("source", F.lit("web"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [*names, "source"]
        assert {tuple(row)[3:] for row in docs.collect()} == {(*"abcde", "web")}


def test_main_text_without_what_surrounds_it():
    page = """<html><body><header>Site</header><div id="menu"><ul><li>One<li>Two</ul></div><div class="cookie-notice">We use
    cookies on this site</div><main><h1>Title &amp; more</h1><p>First   part with a <a href=x>link</a><br>and more text.<p>Short.
    <form><input><button>Send</button></form><div class="comments"><p>I like this a lot</p></div></main><aside><p>Other</p></aside>
    <footer>&copy; me</footer><script>var x="<p>hi</p>"</script>"""
    assert html_text.extract(page) == "Title & more\nFirst part with a link and more text.\nShort."
    assert [html_text.extract(x) for x in (None, "", "<nav>a</nav>", "plain", "<article><p>x</art")] == ["", "", "", "plain", "x"]


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{0}</article><div class='sidebar'><p>Other news of the day</p></div></div>",
    "<div class='ad-free'><div class='text'>{0}</div><div class='comments'><p>I like this a lot</p></div></div>",
    "<nav><a>Home</a></nav><div class='intro'>{1}</div><div class='body'>{2}</div><footer>Imprint</footer>",
])
def test_names_and_neighbours_of_the_main_text(page):
    """Made-up pages whose layout is named after what it lacks or holds besides, and one with its introduction apart."""
    blocks = [f"Sentence {i} of the made-up story, long enough to count as running text on its own." for i in range(9)]
    blocks[4] = "A term to look up"
    marked = [f"<p class='{'search-term' if i == 4 else 'text'}'>{block}</p>" for i, block in enumerate(blocks)]
    assert html_text.extract(page.format("".join(marked), marked[0], "".join(marked[1:]))) == "\n".join(blocks)


def test_url_rules_and_parts(spark):
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://b.net/es/2#t", "http://c.net", None, "nothing", "http://notcom/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [got[i].host for i in range(7)] == ["a.example.com", "www.example.com", "b.net", "c.net", "", "", "notcom"]
    assert [got[i].path for i in range(7)] == ["/en/1", "/en/", "/es/2", "", "", "", "/x"]
    assert [got[i].rule for i in range(7)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert [got[i].verdict for i in range(3)] == ["block", "allow", "block"]


def test_long_runs_of_pieces_and_slices_decode_exactly(monkeypatch):
    monkeypatch.setattr(byte_bpe, "TOGETHER", 3)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 2)
    model = byte_bpe.serialise_model([bytes([i]) for i in range(256)] + [b"ab", b" ab"])
    texts = [None, "ab ab  é\n", "", "one two three four five six", "ab"]
    ids = byte_bpe.encode(pa.array(texts), model)
    assert ids.to_pylist()[4] == [256]
    assert byte_bpe.decode(ids, model).to_pylist() == [(text or "").encode() for text in texts]
    assert byte_bpe.decode(ids.slice(3), model).to_pylist() == [text.encode() for text in texts[3:]]
