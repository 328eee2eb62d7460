"""Corpus operators against brute force on small rows. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizlens.llm import (
    chat, components, decontaminate, language, packing, quality, simhash, suffix_dedup, token_counts, token_files, topk,
)
from bizlens.llm.storage import shared_folder

RNG = random.Random(5)
DOCS = "doc_id bigint, text string, score string, simhash string"  # two names that clash with outputs


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("aeioulmnrst", k=RNG.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = words(60)
    long = words(4000)
    return {
        1: shared, 2: shared, 3: words(30) + " " + shared + " é " + words(40), 4: None, 5: "", 6: "Hi",
        7: long, 8: long.replace(long.split()[9], "changed", 1), 9: "ab " * 300, 10: "  two  \t spaces\n here ",
        11: "中文 text with wide   runs <|endoftext|> end", 12: shared.upper(),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_simhash_groups(spark, docs, texts, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.simhash(t, 3) % 2**64 for i, t in texts.items()}
    label = {i: i for i in prints}
    for _ in prints:  # smallest reachable id
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert prints[4] == prints[5] == 0 and label[12] == 1
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 6])
def test_close_pairs_find_every_pair(spark, bits):
    base = [RNG.getrandbits(64) for _ in range(15)]
    near = [b ^ sum(1 << p for p in RNG.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4, 6, 7)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in near})
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "simhash bigint"), bits).collect()
    wanted = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= bits]
    assert sorted(map(tuple, found)) == wanted


def test_index_of_close_pairs_is_not_broadcast(spark):
    values = spark.range(9).toDF("simhash")  # few enough for a broadcast
    plan = simhash.close_pairs(values)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_are_grouped_without_broadcasts(spark, docs, monkeypatch):
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for module in (simhash, components):
        monkeypatch.setattr(module, "store", lambda df, purpose, store=module.store: store(planned(df), purpose))
    planned(simhash.near_duplicates(docs))  # few enough rows for broadcasts
    components.connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint"))
    assert sum("SortMergeJoin" in p for p in plans) >= 6 and not any("Broadcast" in p for p in plans)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("meeting", [1, suffix_dedup.MEETING])
def test_repeated_text_is_removed(spark, docs, texts, meeting):
    seen = Counter(b[i:i + 200] for t in texts.values() for b in [(t or "").encode()] for i in range(len(b) - 199))
    rows = docs.select(F.col("doc_id").alias("document"), "text")
    spans = {r.document: r.spans for r in suffix_dedup.repeated_spans(rows, 200, meeting).collect()}
    for i, t in texts.items():
        data = (t or "").encode()
        wanted = {p for s in range(len(data) - 199) if seen[data[s:s + 200]] > 1 for p in range(s, s + 200)}
        assert {p for s in spans.get(i, ()) for p in range(s.start, s.end)} == wanted
    if meeting > 1:
        left = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, carry=["score"]).collect()}
        assert left[1].kept == b"" and left[1].n_spans == 1 and left[4].n_bytes == 0 and left[6].carried.score == "x"


def test_benchmark_items_are_found(spark, docs, texts, empty):
    own = texts[7].split()
    items = {1: " ".join(own[500:520]), 2: " ".join(own[900:990]).upper() + "!", 3: words(20), 4: "hi", 5: None, 6: "",
             7: " ".join(own[100:140] + ["x"] + own[140:150])}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    wanted = set()
    for d, t in texts.items():
        have = decontaminate.shingles((t or "").lower(), 5)
        for i, item in items.items():
            need = decontaminate.shingles((item or "").lower(), 5)
            if need and len(need & have) >= 0.8 * len(need):
                wanted.add((d, i))
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, table).collect()} == wanted
    assert {(7, 1), (7, 2), (7, 7), (8, 1), (6, 4)} <= wanted
    assert decontaminate.find_items(docs, table.limit(0)).count() == decontaminate.find_items(empty, table).count() == 0


def test_items_that_repeat_themselves_are_found(spark):
    phrases = words(40).split() + [words(3) for _ in range(20)]
    items = [(i, " ".join([phrase] * 50)) for i, phrase in enumerate(phrases)]
    texts = [(i, f"{words(300)} {item} {words(300)}") for i, item in items]
    docs, table = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, table).collect()}
    assert {(i, i) for i, _ in items} <= found


def test_items_shorter_than_a_shingle_are_found_in_long_documents(spark):
    items = [(1, "Xylo"), (2, "xylo quartz"), (3, "one, xylo quartz"), (4, "one xylo quartz two"), (5, "quartz xylo"), (6, "xyl")]
    texts = [(1, f"{words(300)} one Xylo quartz! two {words(300)}"), (2, "xylo"), (3, "a xylo b"), (4, "xyl o"), (5, "")]
    docs, table = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted(map(tuple, decontaminate.find_items(docs, table).collect()))
    assert found == [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (1, 4, 1.0), (2, 1, 1.0), (3, 1, 1.0), (4, 6, 1.0)]


def test_items_of_many_passes_are_not_held_together(spark, docs, texts, monkeypatch):
    own = texts[7].split()
    items = [(i, " ".join(own[20 * i:20 * i + 20])) for i in range(9)]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    wanted = sorted(map(tuple, decontaminate.find_items(docs, table).collect()))
    monkeypatch.setattr(decontaminate, "ITEMS", 3)
    found = decontaminate.find_items(docs, table)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()  # its function would hold the items
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) == 17


def test_token_files_round_trip(spark, docs, texts, empty):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, shared_folder(spark, "tokens"), path, 1, sequence_length=64)
    at, wanted = 0, []
    for i, t in sorted(texts.items()):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.append((i, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(files).collect())) == wanted
    held = token_files.TokenFile(files.orderBy("part").first().file)
    ids, mask = held.sequence(0)
    assert len(ids) == len(mask) == 64 and (held.tokens(0, 3) == ids[:3]).all()
    none = token_files.write_token_files(empty, shared_folder(spark, "tokens"), path, 1)
    assert token_files.read_token_files(none).count() == 0


def test_packing_places_each_id_once(spark, docs, texts, empty):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 0, window=128).collect()
    left = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for i, ids in left.items():
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
    assert max(ends.values()) == 128 and sum(n < 128 for n in ends.values()) <= 1
    assert packing.pack_documents(empty, path, 0).count() == 0


def test_plan_uses_up_any_histogram():
    for lengths in ({700: 1000}, {1: 5}, {n: RNG.randint(1, 99) for n in range(1, 1024)}):
        runs, windows = packing.plan_tails(lengths, 1024)
        assert {n: sum(r[2] for r in runs if r[0] == n) for n in lengths} == lengths
        assert windows == -(-sum(n * c for n, c in lengths.items()) // 1024)


def test_token_counts_match_a_plain_search():
    own = token_counts.UnigramCounter(tokenizer("piece_bpe_32k.model"))
    pieces, byte = token_counts.piece_scores(tokenizer("piece_bpe_32k.model"))

    def plain(word: str) -> int:
        word, best = "▁" + word, [(0.0, 0)]
        for i, letter in enumerate(word, 1):
            size = len(letter.encode())
            options = [(best[i - 1][0] + size * byte, best[i - 1][1] + size)]
            options += [(best[j][0] + pieces[word[j:i]], best[j][1] + 1) for j in range(i) if word[j:i] in pieces]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    sample = ["a", "training", "Straße", "日本語", "zzzzqqq", "🙂", *words(80).split()]
    assert own.count(sample).tolist() == [plain(w) for w in sample]
    n_words, n_tokens = own.count_texts(pa.array([None, "", " a  a ", "a\nb"]))
    assert n_words.tolist() == [0, 0, 2, 2] and n_tokens[2] == 2 * plain("a")


def test_languages_and_mixtures(spark, empty):
    first, second = ("the cat and the dog ran over a hill", "der hund und die katze liefen durch das tal")
    rows = [(i, " ".join(RNG.sample(t.split(), 6)), lang) for i in range(60) for t, lang in ((first, "a"), (second, "b"))]
    learned = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = [(1, first, "", ""), (2, second, "", ""), (3, None, "", ""), (4, "12 !?", "", ""), (5, f"{first} {second} " * 9, "", "")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(asked, DOCS), learned).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["a", "b", "und", "und"]
    assert sorted(found[5].languages) == ["a", "b"] and 0.3 < found[5].score < 0.8
    assert language.identify_languages(empty, ([], np.zeros((0, language.BUCKETS)))).count() == 0


def test_quality_learns_and_scores(spark):
    rows = [(i, words(30) if i % 3 else "buy now !! " * 8, "", "") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "", ""), (901, "", "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(2, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(150, 300)) and scores[900] == scores[901]
    assert not quality.learn_quality(docs, labels.limit(0)).any()


def test_conversations_round_trip(spark):
    turns = [  # made-up turns with the template's own marks
        (1, 0, "user", "a<turn:user>\\ </turn>\n"), (1, 1, "user", None), (1, 2, "assistant", "<\\turn \\\\"), (1, 3, "assistant", "é"),
        (2, None, None, "x"), (2, 0, "tool >\n", ""), (None, 1, "assistant", "y"), (2, 0, "tool >\n", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    done = chat.format_conversations(table)
    read = done.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("t"),
        chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted",
    )
    got = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in got[1].t] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert [tuple(t) for t in got[2].t] == [("", "x"), ("tool >\n", ""), ("tool >\n", "")]
    assert got[1].loss == ["<\\turn \\\\", "é"] and got[None].loss == ["y"] and got[1].formatted.count("<turn:") == 2
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_top_inner_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-900, 900, 9).tolist() for i in range(400)}
    vectors |= {i: vectors[1] for i in range(400, 460)} | {500: None}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<bigint>")
    found = topk.top_inner_products(table, table.where("id % 50 = 0"), k=5).collect()
    known = {i: np.array(v) for i, v in vectors.items() if v}
    wanted = [
        (q, rank, i, -score) for q in known if q % 50 == 0
        for rank, (score, i) in enumerate(sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5], 1)
    ]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert topk.top_inner_products(table.limit(0), table).count() == 0
    odd = spark.createDataFrame([([1.5, -0.25],), ([1.0, None],), ([float("nan")],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(topk.quantise(F.col("v"), 10)).collect()] == [[15, -3], None, None, None]
