"""The corpus pipeline on a small folder of odd rows. All texts here are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from bizlens.llm.storage import shared_folder

RNG = random.Random(11)
#: Extra columns named like columns that the operators add.
COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, document string, "
    "carried int, spans array<int>, score double, component_id bigint, rejected_key bigint, kept string"
)


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("aeioulmnrst", k=RNG.randint(3, 8))) for _ in range(n))


def folder(spark, documents: list[tuple], items: list[tuple]) -> str:
    path = shared_folder(spark, "pipeline-test")
    rows = [(i, t, lang, None, None, "r", None, 1, [1], 0.5, 7, i, "k") for i, t, lang in documents]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def stages(spark):
    """Ids and texts after each stage, and the packed pieces."""
    item, passage, twin, long = words(25), words(60), words(80), words(20_000)
    documents = [
        (1, twin, "a"), (2, twin, "a"), (3, twin + " more", None),  # copies
        (4, f"{words(40)} {item} {words(40)}", "a"),  # holds a benchmark item
        (5, f"{words(50)} {passage} {words(50)}", "a"), (6, f"{words(50)} {passage} {words(50)}", "a"),
        (7, None, "a"), (8, "", "a"), (9, "12 !?", None),
        (10, long, "a"),
        (11, words(70), "a"), (12, words(70), "a"), (12, None, "a"),  # an id used twice
        (None, words(70), "a"), (None, f"{words(9)} {item}", "a"), (None, None, None),
    ]
    documents.append(documents[10])  # a repeated row
    path = folder(spark, documents, [(1, item), (2, None), (3, ""), (None, "x")])
    docs, seen = spark.read.parquet(f"{path}/documents.parquet"), {"input": documents, "passage": passage}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.store(stage(spark, docs, path), name)
        if name == "packed":
            seen[name] = docs.collect()
        else:
            assert docs.columns == before
            seen[name] = [(r.doc_id, r.text) for r in docs.collect()]
    return seen


def ids(rows: list[tuple]) -> list:
    return sorted((r[0] for r in rows), key=lambda i: (i is None, i))


def test_texts_without_a_language_go(stages):
    assert ids(stages["known_language"]) == [1, 2, 3, 4, 5, 6, 10, 11, 11, 12, None, None]


def test_one_of_each_group_of_copies_stays(stages):
    left = ids(stages["one_of_near_copies"])
    assert [i for i in left if i in (1, 2, 3)] in ([1], [2], [3])
    assert [i for i in left if i not in (1, 2, 3)] == [4, 5, 6, 10, 11, 12, None, None]


def test_repeated_passages_are_cut_and_other_text_stays(stages):
    before, after = dict(stages["one_of_near_copies"]), dict(stages["without_repeated_text"])
    assert before.keys() == after.keys()
    for i in before.keys() - {None}:
        if i in (5, 6):
            assert stages["passage"] in before[i] and stages["passage"] not in after[i]
            assert after[i][:200] == before[i][:200] and after[i][-200:] == before[i][-200:]
        else:
            assert after[i] == before[i]


def test_documents_with_a_benchmark_item_go(stages):
    assert [i for i in ids(stages["without_benchmark_items"]) if i not in (1, 2, 3)] == [5, 6, 10, 11, 12, None]


def test_all_that_is_left_is_packed(stages):
    assert {r.doc_id for r in stages["packed"]} == {i for i, _ in stages["without_benchmark_items"]}


def test_an_empty_table_gives_an_empty_result(spark):
    assert corpus_pipeline.run(spark, folder(spark, [], [])).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_stay_where_no_label_names_a_language(spark, label):
    documents = [(1, words(30), label), (2, "中文", label), (3, None, label), (4, "", label), (5, "12 !?", label)]
    path = folder(spark, documents, [])
    left = corpus_pipeline.known_language(spark, spark.read.parquet(f"{path}/documents.parquet"), path)
    assert ids([(r.doc_id, r.text) for r in left.collect()]) == [1, 2]


def test_only_characters_split_by_a_cut_go(spark):
    # The replacement characters are made up for the test, and so are the letters around the repeated
    # words: д and ô end in the same byte, ж and е start with the same one. A cut splits all four.
    repeated, start, other = words(60), f"\ufffd {words(9)}", words(9)
    texts = {1: f"{words(9)} \ufffd {words(9)}", 2: f"{start}д{repeated}ж", 3: f"{other}ô{repeated}е\ufffd"}
    path = folder(spark, [(i, t, "a") for i, t in texts.items()], [])
    left = corpus_pipeline.without_repeated_text(spark, spark.read.parquet(f"{path}/documents.parquet"), path)
    assert {r.doc_id: r.text for r in left.collect()} == {1: texts[1], 2: start, 3: f"{other}\ufffd"}


def test_texts_in_untaught_languages_go(spark):
    # Made up like the rest: labelled texts of two languages, and sentences of others.
    german = ["der Hund und die Katze sind nicht in der Stadt", "wir haben das Haus und den Garten gesehen"]
    english = ["the dog and the cat are not in the town", "we have seen the house and the garden"]
    labelled = [(i, " ".join(RNG.choices(texts, k=600)), lang) for lang, texts in (("de", german), ("en", english)) for i in range(20)]
    asked = [(101, "Собака и кошка не живут в этом городе", None), (102, "猫和狗不在城里，也不在花园里面", None), (103, "ok", None),
             (104, "the cat and the garden", None), (105, "die Katze und der Garten", None)]
    path = folder(spark, labelled + asked, [])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    stay = lambda **kwargs: {r.doc_id for r in corpus_pipeline.known_language(spark, docs, path, **kwargs).collect()} - set(range(20))
    assert stay() == {103, 104, 105}
    assert stay(languages=["en"]) - {103} == {104} and stay(languages=[]) == set()


def test_short_items_count_where_they_are_most_of_a_document(spark):
    documents = [(1, "Yes.", "a"), (2, f"yes {words(30)}", "a"), (3, "New York City!", "a"), (4, "in New York City today", "a"),
                 (5, "near new york city today now", "a"), (6, words(30), "a"), (7, None, "a"), (8, "yes no", "a")]
    path = folder(spark, documents, [(1, "yes"), (2, "New York City"), (3, None), (4, ""), (None, "no")])
    left = corpus_pipeline.without_benchmark_items(spark, spark.read.parquet(f"{path}/documents.parquet"), path)
    assert ids([(r.doc_id,) for r in left.collect()]) == [2, 5, 6, 7, 8]
