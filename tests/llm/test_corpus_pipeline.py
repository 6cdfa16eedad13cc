"""Stages of the corpus pipeline on made-up documents."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from reelfeat.llm import packing

SPEECH = {"en": "the of and to that with this have from they".split(),
          "de": "der die und nicht mit eine über für auch wird".split()}
DOCUMENT = "doc_id long, text string, lang string"


def speech(rng, lang):
    return " ".join(rng.choice(SPEECH[lang]) for _ in range(60))


def test_profiles_decide_on_languages(spark):
    rng = random.Random(0)
    rows = [(i, speech(rng, lang), lang) for i in range(60) for lang in [rng.choice(list(SPEECH))]]
    # Made up: a wrong and a missing language, a text in neither language, one without letters.
    rows += [(100, speech(rng, "de"), "en"), (101, speech(rng, "en"), None),
             (102, "東京都は日本の首都です " * 9, None), (103, "12 34 -- !!", "en"), (104, None, "en")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {i: lang for i, _, lang in rows[:60]} | {100: "de", 101: "en"}


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 34", None), (3, None, None)], DOCUMENT)
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_sequences_hold_the_tokens(spark):
    rng = random.Random(1)
    texts = {i: speech(rng, "en") * (1 + i % 9) for i in range(40)}
    found = corpus_pipeline.training_sequences(
        spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    sequences = defaultdict(bytes)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(sequences[r["sequence_id"]]) == 4 * r["offset"]
        sequences[r["sequence_id"]] += r["ids"]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    held = []
    for raw in sequences.values():
        ids = np.frombuffer(raw, "<u4")
        held += [own.tolist() for own in np.split(ids, np.flatnonzero(ids == 0) + 1) if len(own)]
    assert sorted(held) == sorted(
        [*model.encode(t, add_special_tokens=False).ids, 0] for t in texts.values())


def test_stages_keep_the_columns_of_odd_documents(spark, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, "")
        assert kept.columns == odd_docs.columns, name
        texts = {r["doc_id"]: r for r in odd_docs.collect()}
        assert all(r == texts[r["doc_id"]] or name.startswith("language") for r in kept.collect())
        assert stage(spark, no_docs, "").count() == 0


def test_whole_pipeline_on_written_tables(spark, odd_docs, no_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/odd-corpus/documents.parquet")
    no_docs.write.parquet(f"{scratch}/no-corpus/documents.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/odd-corpus").collect()
    assert found and {r["doc_id"] for r in found} <= set(range(16))
    assert corpus_pipeline.run(spark, f"{scratch}/no-corpus").count() == 0
