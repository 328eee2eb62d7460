"""Fingerprints, trigram and n-gram models against plain loops. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from bizlens.llm import language, quality, queries, simhash, texts, token_counts
from bizlens.llm.storage import shared_folder

RNG = random.Random(23)
MASK = (1 << 64) - 1
ODD = [None, "", " ", "a", "Ab c!!", "é中 x", "one one one two", "a1 -- b_2\n\tc"]


def words(n: int, letters: str = "aeioulmnrst") -> str:
    return " ".join("".join(RNG.choices(letters, k=RNG.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize("block", [2, simhash.HASHED])
def test_fingerprints_follow_their_definition(monkeypatch, block):
    monkeypatch.setattr(simhash, "HASHED", block)
    for text in ["One TWO three four", "É one\x0btwo", "x y", "a b c " * 5, "a\x00b \x85 c d e", words(70)]:
        own, word = [], ""
        for c in text + " ":
            if c in " \t\n\x0b\x0c\r":
                own, word = own + [word] * bool(word), ""
            else:
                word += c.lower() if "A" <= c <= "Z" else c
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)
        assert simhash.simhash(text, 3) % 2**64 == wanted


def plain_trigrams(text: str | None) -> Counter:
    kept = [b if b >= 128 or chr(b).isalpha() else 32 for b in f" {(text or '').lower()} ".encode()]
    found = [t for t in zip(kept, kept[1:], kept[2:]) if t != (32, 32, 32)]
    return Counter(((a << 16 | b << 8 | c) * 0x9E3779B1 % 2**32) >> 17 for a, b, c in found)


def test_language_models_count_every_trigram(spark):
    rows = [(RNG.choice([*ODD, words(20)]), RNG.choice(["x", "y", None])) for _ in range(1500)]
    names, table = language.learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    assert names == ["x", "y"]
    for name, found in zip(names, table):
        counts = sum((plain_trigrams(t) for t, lang in rows if lang == name), Counter())
        wanted = np.full(language.BUCKETS, language.SMOOTHING)
        for bucket, n in counts.items():
            wanted[bucket] += n
        assert np.allclose(found, np.log(wanted / wanted.sum()))


def test_mixtures_are_the_likeliest_ones():
    rng = np.random.default_rng(4)
    for _ in range(20):
        likelihoods, counts = rng.dirichlet(np.ones(50), 2).T, rng.integers(1, 9, 50)
        share, reached = language.proportions(likelihoods, counts, steps=2000)
        tried = [counts @ np.log(likelihoods @ [s, 1 - s]) for s in np.linspace(0.001, 0.999, 999)]
        assert abs(share.sum() - 1) < 1e-9 and reached > max(tried) - 0.05


def plain_ngrams(text: str | None) -> Counter:
    runs, last = [], None
    for b in (text or "").encode():
        kind = 0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2
        if kind and kind == last:
            runs[-1].append(b)
        elif kind:
            runs.append([b])
        last = kind

    def mix(h: int) -> int:
        h = (h ^ h >> 31) * 0xBF58476D1CE4E5B9 & MASK
        return h ^ h >> 29

    hashes = [mix(sum((b + 1) * pow(texts.BASE, i, 1 << 64) for i, b in enumerate(run)) & MASK) for run in runs]
    pairs = [2] + [1 if a == b else (3 * a + b) & MASK for a, b in zip(hashes, hashes[1:])]
    return Counter(h >> 46 for pair in zip(hashes, map(mix, pairs)) for h in pair)


def test_quality_weights_follow_the_update_rule():
    rows = [(t, RNG.randint(0, 1)) for t in [*ODD, *(words(RNG.randint(1, 12)) for _ in range(60))]]
    found = quality.train(pa.array([t for t, _ in rows]), np.array([y for _, y in rows], float))
    z, n = Counter(), Counter()

    def weight(i: int) -> float:
        if abs(z[i]) <= quality.L1:
            return 0.0
        return -(z[i] - quality.L1 * (1 if z[i] > 0 else -1)) / ((quality.BETA + sqrt(n[i])) / quality.ALPHA + quality.L2)

    for _ in range(quality.EPOCHS):
        for text, label in rows:
            own = plain_ngrams(text)
            x = {i: c / sqrt(max(1, own.total())) for i, c in own.items()} | {quality.BUCKETS: 1.0}
            w = {i: weight(i) for i in x}
            error = 1 / (1 + exp(-sum(w[i] * x[i] for i in x))) - label
            for i in x:
                g = error * x[i]
                z[i] += g - (sqrt(n[i] + g * g) - sqrt(n[i])) / quality.ALPHA * w[i]
                n[i] += g * g
    wanted = np.array([weight(i) for i in range(quality.BUCKETS + 1)])
    assert np.allclose(found, wanted, atol=1e-5) and np.count_nonzero(found) > 100


def test_held_out_rows_teach_nothing(spark):
    crc = lambda i: zlib.crc32(str(i).encode())
    rows = [(i, words(12), "held" if crc(i) % 4 == 2 else "taught") for i in range(400)]
    marks = [(i, int(i % 2)) for i, _, _ in rows]
    folders = []
    for hidden in (0, 1):  # the same rows, with the held-out labels turned round the second time
        folder = shared_folder(spark, "models-test")
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{folder}/documents.parquet")
        turned = [(i, y ^ hidden if crc(i) % 5 == 0 else y) for i, y in marks]
        spark.createDataFrame(turned, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
        folders.append(folder)
    found = queries.document_languages(spark, folders[0]).collect()
    assert {r.lang_pred for r in found} == {"taught"} and {r.doc_id for r in found if r.held_out} == {i for i, _, x in rows if x == "held"}
    first, second = (sorted(map(tuple, queries.document_quality(spark, f).collect())) for f in folders)
    assert first == second and {r[0] for r in first if r[1]} == {i for i, _ in marks if crc(i) % 5 == 0}


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_long_words_have_the_same_counts(monkeypatch):
    own = token_counts.UnigramCounter(model_file())
    sample = ["a", "é🙂中", *(words(k).replace(" ", "") for k in (1, 3, 20, 40)), "training" * 30, "zq" * 90, "🙂é" * 50]
    for walked in (7, token_counts.WALKED):
        monkeypatch.setattr(token_counts, "WALKED", walked)
        assert [own.count_long(w) for w in sample] == own.count(sample).tolist()


def test_a_text_without_spaces_is_counted_in_seconds(spark):
    text = "".join(RNG.choices("aeioulmnrst", k=1_000_000))
    rows = [(1, text, 0), (2, None, 0), (3, "", 0), (4, " a  a ", 0), (4, " a  a ", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    start = time.time()
    found = sorted(map(tuple, token_counts.count_tokens(docs, model_file()).collect()))
    assert time.time() - start < 60
    assert found[0][:2] == (1, 1) and 100_000 < found[0][2] < 1_000_000
    assert found[1:3] == [(2, 0, 0), (3, 0, 0)] and found[3] == found[4] == (4, 2, found[3][2])
    assert token_counts.count_tokens(docs.limit(0), model_file()).count() == 0
