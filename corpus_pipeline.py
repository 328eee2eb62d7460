"""A raw document table cleaned and packed for training, in stages that can be rerun one by one.

Each stage takes a session, the documents its predecessor kept and the folder of raw tables. All
but the last return documents with the columns they came with; the last returns the packed pieces.
``run`` writes each stage's result to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontaminate, language, packing, simhash, suffix_dedup
from bizlens.llm.storage import store

#: Evidence for the taught languages under which a text is in none of them: odds of 1 to 70 billion.
UNEXPLAINED = -25.0
#: A word of a benchmark item: letters, digits and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _keyed(documents: DataFrame) -> DataFrame:
    """Texts under a ``doc_id`` made from id and text, so that each row is judged by itself.

    Rows without an id, or with the id of a different text, are then not mixed up. Only rows equal in
    both share a key.
    """
    return documents.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not a ``doc_id`` of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("rejected_key")).distinct()
    own = F.xxhash64(documents["doc_id"], documents["text"])
    return documents.join(keys, own == keys["rejected_key"], "left_anti")


def known_language(
    spark: SparkSession, documents: DataFrame, data_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; blank ones and mere symbols go.

    A text goes if random trigrams would explain it much better than all taught languages do. Very
    short texts stay, and so do all where the labelled texts are too few to tell (below some ten
    thousand words). ``languages`` names the main languages to keep, by default all of them.
    The label ``und`` counts as none. Where no label teaches a language, every text with a letter stays.
    """
    taught = language.learn_languages(documents.where(F.col("lang") != language.UNKNOWN))
    if not taught[0]:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(_keyed(documents), taught)
    foreign = (F.col("lang_pred") == language.UNKNOWN) | (F.col("evidence") < UNEXPLAINED)
    if languages is not None:
        foreign |= ~F.col("lang_pred").isin(*languages)
    return _without(documents, found.where(foreign))


def one_of_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest key.

    A row that repeats another, id and text, is a copy too.
    """
    groups = simhash.near_duplicates(_keyed(documents), shingle_words=3, max_bits=3)
    kept = _without(documents, groups.where(F.col("doc_id") != F.col("component_id")))
    return kept.dropDuplicates(["doc_id", "text"])


def without_repeated_text(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut byte strings of 200 that also start elsewhere; documents with nothing left go.

    A cut can split a character of several bytes; what is left of it goes too.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    left = suffix_dedup.remove_repeats(documents, length=200, carry=others, as_text=True)
    kept = left.where(F.col("kept") != "").select(F.col("kept").alias("text"), "doc_id", *(f"carried.`{c}`" for c in others))
    if "n_chars" in others:
        kept = kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return kept.select(documents.columns)


def without_benchmark_items(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    An item of one to four words can be a common phrase, so it counts only where it makes up more than
    half of a document's words.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").withColumn("words", F.regexp_count("text", F.lit(WORD)))
    keyed = _keyed(documents)
    found = [decontaminate.find_items(keyed, items.where(F.col("words") >= 5), words=5, containment=0.8)]
    lengths = [r[0] for r in items.where(F.col("words").between(1, 4)).select("words").distinct().collect()]
    if lengths:
        brief = keyed.withColumn("words", F.regexp_count("text", F.lit(WORD))).where(F.col("words") < 2 * max(lengths))
        brief = store(brief, "brief")
        for n in lengths:
            found.append(decontaminate.find_items(
                brief.where(F.col("words") < 2 * n), items.where(F.col("words") == n), words=5, containment=0.8
            ))
    for pairs in found:
        documents = _without(documents, pairs)
    return documents


def packed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(documents, tokenizer, end_id=0, window=1024)


STAGES = [
    ("known_language", known_language),
    ("one_of_near_copies", one_of_near_copies),
    ("without_repeated_text", without_repeated_text),
    ("without_benchmark_items", without_benchmark_items),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = store(stage(spark, documents, data_dir), name.replace("_", "-"))
    return documents
