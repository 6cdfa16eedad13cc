"""Chunked encoding and token alignment against the tokenizers' own results, text by text."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelfeat.llm import byte_bpe, chunked_bpe, token_alignment


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(path(chunked_bpe.TOKENIZER_FILE))


#: Pieces of made-up texts that tokenizers split in different ways.
PARTS = [" ", "  ", "\n", " ", "　", "'", "'re", "r", "e", "é", "中", " ", "1", ".",
         "!!", "\t", " a", " the", "\U0001f600", "▁", "\x00"]


def made_up(rng, length):
    return "".join(rng.choice(PARTS) for _ in range(length))


def test_small_chunks_are_joined_exactly(library, monkeypatch):
    for name, value in {"WINDOW": 4, "LEAST": 1, "EVERY": 3, "MEMORY_BYTES": 4000}.items():
        monkeypatch.setattr(chunked_bpe, name, value)
    with open(path(chunked_bpe.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = chunked_bpe.ChunkEncoder(byte_bpe.ByteBpe(f.read()))
    rng = random.Random(4)
    for _ in range(3000):
        text = made_up(rng, rng.randrange(80))
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert encoder.bpe.decode(ids) == text


def test_shared_chunks_are_encoded_once():
    with open(path(chunked_bpe.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = chunked_bpe.ChunkEncoder(byte_bpe.ByteBpe(f.read()))
    rng = random.Random(5)
    shared = " ".join(str(rng.random()) for _ in range(2000))
    encoder.encode("One beginning. " + shared)
    before = len(encoder.known)
    encoder.encode("Quite another one! " + shared)
    assert before > 10 and len(encoder.known) - before <= 2


def test_long_blank_text(library):
    with open(path(chunked_bpe.TOKENIZER_FILE), encoding="utf-8") as f:
        bpe = byte_bpe.ByteBpe(f.read())
    text = "a" + "\n" * 1_200_000 + "b"
    assert bpe.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_corpus_encoding_round_trip(odd_docs, no_docs, library):
    file = path(chunked_bpe.TOKENIZER_FILE)
    encoded = chunked_bpe.encode(odd_docs.withColumnRenamed("_id", "ids"), file)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    assert found == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    decoded = chunked_bpe.decode(encoded, file)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == texts
    assert "part" in decoded.columns and "score" in decoded.columns
    assert chunked_bpe.decode(chunked_bpe.encode(no_docs, file), file).count() == 0


def brute_alignment(texts, library, pieces):
    """Groups of every text by comparing byte offsets one by one, then counts over all texts."""
    library.encode_special_tokens = True
    letters = byte_bpe._byte_letters()
    groups = {}
    for key, text in texts.items():
        groups[key] = []
        raw = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in library.id_to_token(i)))
             for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in pieces.encode(text or ""):
            piece = pieces.id_to_piece(i)
            byte = re.fullmatch("<0x(..)>", piece)
            b.append((i, bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            continue
        left, right, done = [], [], [0, 0]
        while a or b:
            side = 0 if done[0] <= done[1] else 1
            number, token = (a, b)[side].pop(0)
            (left, right)[side].append(number)
            done[side] += len(token)
            if done[0] == done[1]:
                groups[key].append((left, right))
                left, right = [], []
    library.encode_special_tokens = False
    links = Counter((g[0][-1], g[1][-1]) for own in groups.values() for g in own)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    out = {}
    for key, own in groups.items():
        counts = [(links[g[0][-1], g[1][-1]], best[g[1][-1]]) for g in own]
        out[key] = (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(own),
                    sum(n == most for n, most in counts), sum(n for n, _ in counts),
                    ";".join("|".join(",".join(map(str, side)) for side in g) for g in own))
    return out


@pytest.mark.parametrize("block_bytes", [60, 4 << 20])
def test_alignment_equals_brute_force(spark, odd_docs, no_docs, library, block_bytes):
    rng = random.Random(6)
    odd = [r["text"] for r in odd_docs.collect()]
    texts = dict(enumerate(odd + [made_up(rng, rng.randrange(40)) for _ in range(60)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    files = path(token_alignment.BYTE_FILE), path(token_alignment.PIECE_FILE)
    found = {r[0]: tuple(r[1:]) for r in token_alignment.align(
        docs, *files, block_bytes=block_bytes).collect()}
    assert found == brute_alignment(
        texts, library, sentencepiece.SentencePieceProcessor(model_file=files[1]))
    digests = {r["doc_id"]: r["groups"] for r in token_alignment.align(docs, *files, digest=True)
               .collect()}
    assert digests == {k: v[-1] and hashlib.sha256(v[-1].encode()).hexdigest()
                       for k, v in found.items()}
    assert token_alignment.align(no_docs, *files).count() == 0
