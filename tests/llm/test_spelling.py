"""Spelling variants against brute force. All texts and words are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bizlens.llm import spelling

RNG = random.Random(13)
DOCS = "doc_id bigint, text string, n string"  # a name that clashes with an output


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def words_like(n: int, letters: str, longest: int) -> list[str]:
    return sorted({"".join(RNG.choices(letters, k=RNG.randint(1, longest))) for _ in range(n)})


@pytest.mark.parametrize("letters,longest", [("ab", 7), ("abé", 5), ("abcdefgh", 4), ("a", 12)])
def test_the_scan_finds_every_pair(letters, longest):
    words = words_like(300, letters, longest)
    for length in range(longest + 1):
        wanted = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if len(a) == length and one_edit(a, b)
                  and (len(b) == length and j > i or len(b) == length + 1)}
        found = list(spelling.one_edit_pairs(words, length))
        assert len(found) == len(set(found)) and set(found) == wanted


@pytest.mark.parametrize("group", [1, 40, spelling.GROUP])
def test_groups_lose_and_repeat_no_pair(spark, group):
    words = sorted({*words_like(250, "ab", 9), *words_like(250, "abcdeéß", 6), "", "a"})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint").repartition(3)
    found = list(map(tuple, spelling.near_words(table, group).collect()))
    assert sorted(found) == sorted((a, b, j) for a in words for j, b in enumerate(words) if one_edit(a, b))


def plain_counts(rows, every):
    counts = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if every and h % every == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


@pytest.fixture(scope="module")
def rows():
    vocabulary = words_like(120, "abcdeé", 8) + ["Straße", "ÉTÉ", "Étéàa", "x×y÷zab", "naïve", "NAÏVE", "coöperate"]
    texts = [" ".join(RNG.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=60)) for _ in range(150)]
    texts += [" ".join(["lanterns"] + ["lantern"] * (i < 16) + ["lanter"] * (i < 6)) for i in range(60)]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(7, None, "x"), (8, "", "x"), (9, texts[0], "x"), (9, texts[0], "x"),
                                                         (10, "abcde" * 9000 + " mixed中文words😀mixed", "x")]


@pytest.mark.parametrize("every", [0, 5])
def test_words_are_counted(spark, rows, every):
    found = spelling.count_words(spark.createDataFrame(rows, DOCS).repartition(3), drop_every=every).collect()
    assert len(found) == len(dict(found)) and dict(found) == plain_counts(rows, every)


def test_variants_match_brute_force(spark, rows):
    counts = plain_counts(rows, 5)
    form, near = {}, {}
    for word, n in counts.items():
        close = [(-m, w) for w, m in counts.items() if one_edit(word, w)]
        near[word] = len(close)
        if close and -min(close)[0] >= 2 * n:
            form[word] = min(close)[1]

    def root(word):
        return root(form[word]) if word in form else word

    table = spelling.count_words(spark.createDataFrame(rows, DOCS), drop_every=5)
    found = {r.word: r for r in spelling.group_variants(table).collect()}
    assert {w: tuple(r)[1:] for w, r in found.items()} == {
        w: (form.get(w), root(w), n, near[w], counts.get(form.get(w))) for w, n in counts.items()
    }
    assert sum(r.form != r.root for r in found.values() if r.form) > 0  # chains of forms


def test_nothing_to_group(spark):
    empty = spark.createDataFrame([], DOCS)
    assert spelling.group_variants(spelling.count_words(empty)).count() == 0
    alone = spark.createDataFrame([("alone", 4), (None, 3)], "word string, n bigint")
    assert [tuple(r) for r in spelling.group_variants(alone).collect()] == [("alone", None, "alone", 4, 0, None)]


def test_long_chains_of_forms_end_in_one_root(spark):
    chain = [("a" * 5 + "b" * i, 2**i) for i in range(20)]
    found = spelling.group_variants(spark.createDataFrame(chain, "word string, n bigint")).select(F.col("root")).distinct()
    assert [r.root for r in found.collect()] == [chain[-1][0]]
