"""The corpus operators applied to a folder of raw tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import (
    decontaminate, language, packing, quality, secret_scan, simhash, spelling, suffix_dedup, token_counts,
    token_files, topk, whitening,
)
from bizlens.llm.storage import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document: three-word shingles, at most three differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding, over all the others."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantise(F.col("embedding"), 1024).alias("vector")
    )
    found = topk.top_inner_products(vectors, vectors.where(F.col("id") % 100 == 0), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded, written to Arrow token files and read back from them."""
    files = token_files.write_token_files(
        _table(spark, data_dir, "documents"), shared_folder(spark, "tokens"), _tokenizer("word_bpe_49k.json"), end_id=1
    )
    return token_files.read_token_files(files)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, one row per piece."""
    packed = packing.pack_documents(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0, window=1024
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _remainder(divisor: int) -> Column:
    """crc32 of the document's id as text, modulo ``divisor``; 0 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document; a quarter of them is held out of the training."""
    documents = _table(spark, data_dir, "documents")
    learned = language.learn_languages(documents.where(_remainder(4) != 2))
    found = language.identify_languages(documents, learned)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out of the training."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_remainder(5) != 0)
    found = quality.score_quality(documents, quality.learn_quality(documents, labels))
    return found.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item of which it holds at least 80 % of the five-word shingles."""
    return decontaminate.find_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), words=5, containment=0.8
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram-model tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that also start elsewhere."""
    left = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight most varied components of all embeddings, each with variance one."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whitening.quantise(F.col("embedding"), 1024, 100_000).alias("vector")
    )
    found = whitening.whiten(vectors, components=8)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("bigint"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans with those the models add."""
    documents = _table(spark, data_dir, "documents")
    ratios = secret_scan.learn_ratios(secret_scan.labelled_samples(documents))
    found = secret_scan.find_secrets(documents, ratios)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id",
        *map(count, secret_scan.FORMS),
        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their likely right forms; one run in 97 first loses a character."""
    words = spelling.count_words(_table(spark, data_dir, "documents"), shortest=5, fewest=3, drop_every=97)
    return spelling.group_variants(words, times=2)
