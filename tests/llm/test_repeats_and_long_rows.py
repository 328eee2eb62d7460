"""Operators on repeated rows and on very long ones. All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from bizlens.llm import chat, suffix_dedup, topk

RNG = random.Random(17)
TURNS = "conv_id bigint, turn int, role string, text string"


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("aeioulmnrst", k=RNG.randint(2, 7))) for _ in range(n))


def test_repeated_vectors_do_not_displace_others(spark):
    rows = [(5, [9, 1])] * 12 + [(6, [9, 1]), (7, [9, 1]), (8, [3, 3]), (8, [3, 3]), (1, [1, 0]), (1, [1, 0])]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>").repartition(3)
    found = topk.top_inner_products(table, table.where("id = 1"), k=3).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 5, 9), (1, 2, 6, 9), (1, 3, 7, 9)]


@pytest.mark.parametrize("meeting", [1, suffix_dedup.MEETING])
def test_repeated_rows_give_one_set_of_spans(spark, meeting):
    shared, own = words(80), words(80)
    rows = [(1, f"{own} {shared}")] * 40 + [(2, shared + words(60)), (3, words(90))]
    table = spark.createDataFrame(rows, "document bigint, text string").repartition(4)
    found = {r.document: r.spans for r in suffix_dedup.repeated_spans(table, 200, meeting).collect()}
    covered = lambda i: {p for s in found.get(i, ()) for p in range(s.start, s.end)}
    assert covered(1) == set(range(len(rows[0][1]))) and len(covered(2)) in (len(shared), len(shared) + 1) and not covered(3)


def test_texts_of_repeated_rows_are_searched_once(spark):
    text = words(600)
    seconds = []
    for same in (0, 1):
        rows = [(i * (1 - same), text) for i in range(3000)]
        table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
        start = time.time()
        assert suffix_dedup.remove_repeats(table).agg(F.sum("n_removed")).first()[0] == 3000 * len(text)
        seconds.append(time.time() - start)
    assert seconds[1] < 3 * seconds[0] + 5


def test_conversations_are_digested_as_defined(spark):
    turns = [(c, t, RNG.choice(["user", "assistant", "assistant", "tool"]), RNG.choice(["", "a\\", "<turn:x>", "</turn>\n", words(3)]))
             for c in range(30) for t in range(RNG.randint(1, 12))]
    found = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(turns, TURNS))).collect()
    for r in found:
        own = [(role, text) for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), sha(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
    assert len(found) == 30


def test_rows_without_a_conversation_stay_apart(spark):
    rows = [(None, 1, "user", "a"), (None, 1, "user", "a"), (None, 2, "assistant", None), (1, 1, "user", "b")]
    found = chat.format_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id or 0, r.formatted) for r in found) == [
        (0, "<turn:assistant></turn>\n"), (0, "<turn:user>a</turn>\n"), (0, "<turn:user>a</turn>\n"), (1, "<turn:user>b</turn>\n"),
    ]


def test_long_conversations_take_time_in_proportion(spark):
    def seconds(n: int) -> float:
        turns = spark.range(n).select(
            F.lit(1).cast("bigint").alias("conv_id"), F.col("id").cast("int").alias("turn"),
            F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.lit("some words").alias("text"),
        )
        start = time.time()
        row = chat.format_conversations(turns).select(F.size("loss_spans"), F.length("formatted")).first()
        assert row[0] == n // 2
        return time.time() - start

    seconds(100)
    assert seconds(40_000) < 8 * seconds(10_000) + 2
