"""The learned operators: exact statistics by brute force, held-out accuracy for the rest."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfeat.llm import language_id, language_model, quality, toxicity
from reelfeat.llm.samples import labelled_sample

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, words, n=60):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def tokens(text):
    return [*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_score_is_exact(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", 1000)
    docs = odd_docs.unionByName(odd_docs.where("doc_id = 11"))
    found = language_model.score(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(found) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    seen = Counter(t for r in docs.collect() if r["doc_id"] % 3 for t in tokens(r["text"]))
    total = sum(seen.values())
    for r in found:
        own = tokens(texts[r["doc_id"]])
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in seen for t in own))
        assert r["train_tokens"] == total and r["base_score"] == pytest.approx(base)
        assert r["score"] <= 0
    assert language_model.score(no_docs, F.lit(True)).count() == 0
    assert language_model.score(odd_docs, F.lit(False)).count() == odd_docs.count()


def test_bigrams_help_on_held_out_texts(spark):
    rng = random.Random(0)
    pairs = [(f"a{i}", f"b{i}") for i in range(50)]
    docs = spark.createDataFrame(
        [(i, " ".join(w for _ in range(40) for w in rng.choice(pairs))) for i in range(400)],
        "doc_id long, text string")
    base, score = language_model.score(docs, F.col("doc_id") < 300).where("doc_id >= 300").agg(
        F.sum("base_score"), F.sum("score")).first()
    assert score > base * 0.75


@pytest.mark.parametrize("block, segment", [(1 << 24, 1 << 23), (1 << 24, 100), (1, 500), (300, 1 << 23)])
def test_every_bigram_counts(spark, monkeypatch, block, segment):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(language_model.W.blocks, "__defaults__", (min(block, 1 << 20),))
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[int(60 * rng.random() ** 3)] for _ in range(30)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_model.score(docs, F.col("doc_id") < 30).collect()
    single, double = Counter(), Counter()
    for text in texts[:30]:
        single.update(tokens(text))
        double.update(zip(tokens(text), tokens(text)[1:]))
    total = sum(single.values()) + len(single) + 1
    assert 1 in double.values() and len(found) == 40
    for r in found:
        own = tokens(texts[r["doc_id"]])
        wanted = math.log10((single[own[0]] + 1) / total)
        for a, b in zip(own, own[1:]):
            n, share = double[a, b], language_model.PRIOR * (single[b] + 1) / total
            near = min(1.4 * 2 ** int(math.log2(n)), single[a], single[b]) if n > 1 else n
            wanted += math.log10((near + share) / (single[a] + language_model.PRIOR))
        assert r["score"] == pytest.approx(wanted, abs=0.01)


def test_filter_reads_levels_back():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    levels = rng.integers(1, 12, 5000)
    bits = language_model.frequency_filter(keys, levels)
    read = language_model.read_levels(bits, keys)
    assert (read >= levels).all() and (read > levels).mean() < 0.02
    assert (language_model.read_levels(bits, keys + np.uint64(1)) > 0).mean() < 0.02


def ranked_grams(texts, size):
    """The most frequent runs of one to three letters, 0 for a border, with their places."""
    counts = Counter()
    for text in texts:
        x = [0, *[b if chr(b).isalpha() or b > 127 else 0 for b in re.sub(
            "[A-Z]", lambda m: m[0].lower(), text or "").encode()], 0, 0]
        for a, b, c in zip(x, x[1:], x[2:]):
            counts.update([(1, b)] * (b > 0) + [(2, a, b)] * (a > 0 or b > 0) + [(3, a, b, c)] * (b > 0))
    return {g: i for i, (g, _) in enumerate(sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:size])}


def test_out_of_place_distances_equal_brute_force(spark, monkeypatch):
    """Made-up languages; blocks of one and of many texts give the same scores."""
    rng, size = random.Random(4), 40
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 7))) for _ in range(30)]
             for lang, letters in (("aa", "abcdeé"), ("bb", "cdefgh"), ("cc", "aeiouß"))}
    texts = [(i, " ".join(rng.choice(words[lang]) for _ in range(rng.randrange(1, 30))), lang)
             for i, lang in enumerate(rng.choice(sorted(words)) for _ in range(90))]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string").coalesce(1)
    profiles = {lang: ranked_grams([t for _, t, own in texts if own == lang], size) for lang in words}
    for block_bytes in (1, 1 << 20):
        monkeypatch.setattr(language_id.W.blocks, "__defaults__", (block_bytes,))
        found = language_id.identify(docs, language_id.learn_profiles(docs, size), size=size).collect()
        assert len(found) == len(texts)
        for r in found:
            own = ranked_grams([r["text"]], size)
            off = {lang: sum(abs(profile[g] - i) if g in profile else size for g, i in own.items())
                   for lang, profile in profiles.items()}
            assert r["lang_pred"] == min(sorted(off), key=off.get)
            assert r["score"] == pytest.approx(1 - min(off.values()) / size / len(own))


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(0)
    speech = {"en": "the of and to that with this have from they".split(),
              "de": "der die und nicht mit eine über für auch wird".split()}
    rows = [(i, prose(rng, speech[lang]), lang) for i in range(100) for lang in [rng.choice(list(speech))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id < 50"))
    found = language_id.identify(docs.where("doc_id >= 50"), profiles)
    assert found.where("lang <> lang_pred OR score NOT BETWEEN 0 AND 1").count() == 0
    odd = {r["doc_id"]: r for r in language_id.identify(odd_docs, profiles).collect()}
    assert odd[0]["part"] == 0 and odd[11]["text"].startswith("Gr")
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {0, 1, 2, 14}
    assert language_id.identify(odd_docs, language_id.learn_profiles(no_docs)).where(
        "lang_pred <> 'und'").count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: shouting and repeated words are bad, two invented insults are toxic."""
    rng = random.Random(0)
    calm = [f"{a}{b}" for a in ("ba", "te", "ri", "so") for b in ("n", "lo", "mer", "s", "ta")]
    docs, labels = [], []
    for i in range(600):
        text, bad, toxic = prose(rng, calm), i % 4 == 0, i % 5 == 0
        if bad:
            text += " " + (text.upper().replace(" ", "!! ") if i % 8 else "lo " * 60)
        if toxic:
            text = text.replace(" ", f" {rng.choice(['zorgface', 'blunthead'])} ", 2)
        docs.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(found, labels, score, label):
    return found.join(labels, "doc_id").agg(
        F.avg(((F.col(score) >= 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]


def test_quality_of_held_out_texts(labelled, odd_docs, no_docs):
    docs, labels = labelled
    network = quality.fit(labelled_sample(docs, labels, ["quality"], F.col("doc_id") < 400, 1000), "quality")
    held_out = quality.score_quality(docs.where("doc_id >= 400"), network)
    assert accuracy(held_out, labels.withColumnRenamed("quality", "wanted"), "score", "wanted") > 0.95
    odd = quality.score_quality(odd_docs, network)
    assert odd.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    untrained = quality.fit(labelled_sample(no_docs, labels, ["quality"], F.lit(True), 10), "quality")
    assert {r["score"] for r in quality.score_quality(odd_docs, untrained).collect()} == {0.5}


def test_toxicity_of_held_out_texts(labelled, odd_docs, no_docs):
    docs, labels = labelled
    names = ["quality", "toxic"]
    chain = toxicity.fit(labelled_sample(docs, labels, names, F.col("doc_id") < 400, 1000), names)
    assert [len(link.earlier) for link in chain] == [0, 1]
    held_out = toxicity.score_toxicity(docs.where("doc_id >= 400"), chain, names)
    wanted = labels.select("doc_id", F.col("toxic").alias("wanted"))
    assert accuracy(held_out, wanted, "toxic", "wanted") > 0.98
    assert toxicity.score_toxicity(odd_docs, chain, names).where(
        "toxic BETWEEN 0 AND 1").count() == odd_docs.count()
    untrained = toxicity.fit(labelled_sample(no_docs, labels, names, F.lit(True), 10), names)
    assert toxicity.score_toxicity(odd_docs, untrained, names).agg(F.max("toxic")).first()[0] == 0
