"""Text quality by logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, one document at a time, and a
text's score is a sparse dot product of its n-grams with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.texts import mix, text_bytes, word_hashes

BUCKETS = 1 << 18
#: Most labelled documents to train on: a sample by hash of their ids if there are more.
TRAINING_ROWS = 20_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: Letters and digits form words, other marks form words of their own, white space separates.
_CLASSES = np.array(
    [0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8
)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word pairs, and n + 1 offsets.

    All words that repeat the one before them share a pair, so repetition is seen whatever the word.
    """
    words, offsets = word_hashes(*text_bytes(texts), _CLASSES)
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = np.where(words[1:] == words[:-1], np.uint64(1), words[:-1] * np.uint64(3) + words[1:])
    pairs[offsets[:-1][offsets[:-1] < len(words)]] = 2  # a first word has no pair
    both = np.stack([words, mix(pairs)], 1).ravel()
    return (both >> np.uint64(64 - 18)).astype(np.int64), offsets * 2


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of the n-gram buckets; the last one is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    examples = []
    for at in range(0, len(texts), 500):
        buckets, offsets = ngrams(texts[at:at + 500])
        for a, b, label in zip(offsets, offsets[1:], labels[at:at + 500]):
            own, counts = np.unique(buckets[a:b], return_counts=True)
            x = np.append(counts / np.sqrt(max(1, b - a)), 1.0)
            examples.append((np.append(own, BUCKETS).astype(np.int32), x.astype(np.float32), label))

    def weights(own) -> np.ndarray:
        shrunk = np.sign(z[own]) * np.maximum(np.abs(z[own]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[own])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for own, x, label in examples:
            w = weights(own)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[own] += g - (np.sqrt(n[own] + g * g) - np.sqrt(n[own])) / ALPHA * w
            n[own] += g * g
    return weights(slice(None))


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    Training is sequential and runs in one task, on about ``rows`` labelled documents at most. Rows
    with a NULL label or id are left out. Without any labelled row the weights are zero.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        "doc_id", F.col("quality").cast("double").alias("quality")
    )
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("quality", pa.float64())]))
        held = held.combine_chunks()
        texts = held["text"].combine_chunks() if len(held) else pa.array([], pa.string())
        yield pa.RecordBatch.from_pydict({"weights": [train(texts, held["quality"].to_numpy()).tobytes()]})

    examples = (
        documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
        .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text", "quality").select("text", "quality")
    )
    found = examples.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0].weights) if found else np.zeros(BUCKETS + 1)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of each whole text: how likely its quality label is 1.

    A NULL text scores like an empty one, which is the bias alone.
    """
    table = np.asarray(weights, np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                piece = batch.slice(at, 1000)
                buckets, offsets = ngrams(piece["text"])
                sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=float)])
                sizes = np.diff(offsets)
                dots = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(1, sizes)) + table[BUCKETS]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(dots, -30, 30))))], ["doc_id", "score"]
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, score double")
