"""Secret spans against Python's regular expressions. All texts and credentials are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from bizlens.llm import arrays, secret_scan

RNG = random.Random(11)
DOCS = "doc_id bigint, text string, spans string"  # a name that clashes with an output
ASSIGN = re.compile(
    r"""(?ia:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)


def known_spans(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, end, ("assign", "access", "hex")[kind]) for start, kind, end in sorted(found)]


def scan(spark, texts, ratios=None):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)
    found = secret_scan.find_secrets(rows, ratios or [0.0] * 128 * 128)
    return [[tuple(s) for s in r.spans] for r in found.orderBy("doc_id").collect()]


def test_known_forms_match_regular_expressions(spark):
    parts = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", " ", "  ", ":", "=", "é", "中", "😀", "\n", "AKIA",
             "ABCDEF012345", "0123456789abcdef" * 2, "deadbeef", "abc", "x.y-z/9", "ſecret", "passwd = ", "token=token: "]
    texts = ["".join(RNG.choices(parts, k=RNG.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "token = pass", "token = api_key: 'abcdefghijkl'", "AKIA" * 9, "a" * 31, "a" * 32, "a" * 100_000]
    assert scan(spark, texts) == [known_spans(t or "") for t in texts]
    assert sum(map(len, scan(spark, texts))) > 300


@pytest.mark.parametrize("word", ["password", "passwd", "secret", "token", "api_key", "apikey"])
def test_every_word_is_found_in_any_case(spark, word):
    texts = [f"x{w}{sep}abcd1234" for w in (word, word.upper(), word.title(), word.swapcase()[:2] + word[2:]) for sep in ("=", "' : \"")]
    assert scan(spark, texts) == [[(1, len(t), "assign")] for t in texts]


def test_classes_tried_at_every_place_list_their_characters():
    hexadecimal = secret_scan.FORMS["hex"][0]
    for characters in (secret_scan.CHARACTERS, hexadecimal[1:hexadecimal.index("]")]):
        assert not re.search(".-.", characters) and len(set(characters)) == len(characters)
    assert secret_scan.ALPHABET == len(secret_scan.CHARACTERS)
    assert re.match(r"\(\?=\[", secret_scan.FORMS["assign"][0])  # the first letters decide before the words


def test_a_text_full_of_secrets(spark):
    text = " ".join(f"é{RNG.getrandbits(128):032x}" for _ in range(20_000))
    assert scan(spark, [text]) == [known_spans(text)]


@pytest.mark.parametrize("n", [0, 1, 2, arrays.BLOCK, arrays.BLOCK + 1, 5 * arrays.BLOCK + 3])
def test_running_total(spark, n):
    values = [RNG.randint(-5, 9) for _ in range(n)]
    row = spark.createDataFrame([(values,)], "v array<int>").select(arrays.running_total(F.col("v"))).first()
    assert row[0] == list(accumulate(values))


@pytest.fixture(scope="module")
def ratios(spark):
    words = ["customer", "order", "value", "index", "name", "from", "request", "list", "total", "update", "price", "2024"]
    texts = [" ".join(RNG.choices(words, k=80)) + f" token={RNG.getrandbits(160):040x}" for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], DOCS)
    return secret_scan.learn_ratios(secret_scan.labelled_samples(docs, texts=200))


def test_random_strings_are_told_from_identifiers(spark, ratios):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(RNG.choices(letters, k=40)) for _ in range(100)] + [f"{RNG.getrandbits(160):040X}" for _ in range(100)]
    names = ["updateCustomerOrderPriceFromRequest", "total_value_from_customer_list", "customer-order-index-2024-update",
             "orderorderorderorderorder", "-" * 60, "2024" * 10]
    found = scan(spark, [f"é {k}, ok" for k in keys] + names, ratios)
    random_spans = [[s for s in spans if s[2] == secret_scan.RANDOM] for spans in found]
    assert sum(spans == [(2, 42, "random")] for spans in random_spans[:200]) >= 198
    assert not any(random_spans[200:])


def test_long_runs_are_judged_in_pieces(spark, ratios):
    run = "".join(RNG.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=10_000))
    assert scan(spark, [run], ratios) == [[(0, 4096, "random"), (4096, 8192, "random"), (8192, 10_000, "random")]]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    assert set(secret_scan.learn_ratios(secret_scan.labelled_samples(empty))) == {0.0}
    assert secret_scan.find_secrets(empty, [0.0] * 128 * 128).count() == 0


def test_spans_as_text(spark):
    spans = [(3, 9, "hex"), (5, 8, "assign")]
    rows = spark.createDataFrame([(spans,), ([],)], "s array<struct<start:int,end:int,kind:string>>")
    assert [r[0] for r in rows.select(secret_scan.spans_text(F.col("s"))).collect()] == ["hex:3:9,assign:5:8", ""]


def test_no_python_runs_on_the_rows(spark, ratios):
    docs = spark.createDataFrame([(1, "a", "b")], DOCS)
    plan = secret_scan.find_secrets(docs, ratios)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
