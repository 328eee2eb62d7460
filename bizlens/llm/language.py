"""The languages of a document and their shares.

Each language is a distribution over hashed byte trigrams, learned from labelled documents. A text
is taken as a mixture of languages: expectation-maximisation finds the proportions that make its
trigrams likeliest, and a language joins the document's set only if that raises the log-likelihood
by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.texts import text_bytes

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Log-likelihood that one more language must add, times the log of the number of trigrams.
PENALTY = 3.0
#: Added to each trigram count, so that unseen ones stay possible.
SMOOTHING = 0.5
_LETTERS = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each text's lower-cased trigrams that hold a letter, and n + 1 offsets."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), " ", "")
    data, offsets = text_bytes(padded)
    b = _LETTERS[data]
    joined = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    used = joined != 0x202020
    used[offsets[1:-1] - 1] = used[offsets[1:-1] - 2] = False  # these would span two texts
    counts = np.concatenate([[0], np.cumsum(used)])
    buckets = (joined[used] * np.uint32(0x9E3779B1)) >> np.uint32(17)
    return buckets, counts[np.minimum(offsets, len(used))]


def learn_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their log trigram probabilities, from all rows with ``text`` and ``lang``.

    The counts are summed by Spark; what reaches the driver is one row per language and trigram
    bucket, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        slices = (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500))
        for batch in slices:
            buckets, offsets = trigrams(batch["text"])
            names = batch["lang"].dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            for i, name in enumerate(names.dictionary.to_pylist()):
                own = np.bincount(buckets[owner == i], minlength=BUCKETS)
                sums[name] = sums.get(name, 0) + own
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())],
                ["lang", "bucket", "n"],
            )

    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    rows = (
        known.mapInArrow(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((len(names), BUCKETS), SMOOTHING)
    place = {name: i for i, name in enumerate(names)}
    counts[[place[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return names, np.log(counts / counts.sum(1, keepdims=True))


def proportions(likelihoods: np.ndarray, counts: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation-maximisation, and their log-likelihood.

    ``likelihoods`` has a row per distinct trigram and a column per language; ``counts`` says how
    often each trigram occurs.
    """
    weights = counts / counts.sum()
    share = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(steps):
        new = share * ((weights / (likelihoods @ share)) @ likelihoods)
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(counts @ np.log(likelihoods @ share))


def language_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float = PENALTY
) -> tuple[list[int], np.ndarray, float]:
    """The languages of one text, most of it first, the proportions over all, and the log-likelihood."""
    single = counts @ np.log(likelihoods)
    chosen, reached = [int(single.argmax())], float(single.max())
    share, best = proportions(likelihoods, counts)
    need = penalty * np.log(counts.sum() + 1)
    if best - reached > need:  # else no larger set can pay for itself
        for other in np.argsort(-share, kind="stable").tolist():
            if other not in chosen:
                wider = [*chosen, other]
                own, likely = proportions(likelihoods[:, wider], counts)
                if likely - reached <= need:
                    break
                chosen, reached = [wider[i] for i in np.argsort(-own, kind="stable")], likely
    return chosen, share, reached


def identify_languages(documents: DataFrame, languages: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``languages`` and ``evidence`` of each whole text.

    ``languages`` lists the selected set, most of the text first; ``lang_pred`` is its first, and
    ``score`` that language's proportion of the text. ``evidence`` is the log-likelihood of the text in
    these languages less that of trigrams drawn at random: well below 0, the text is in none of them.
    A NULL text, one without any letter, or a model without languages gives ``und`` with score and
    evidence 0 and no languages.
    """
    names, table = languages
    table = np.ascontiguousarray(np.exp(table.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            preds, scores, sets, evidence = [], [], [], []
            for at in range(0, len(batch), 500):
                texts = batch["text"][at:at + 500].fill_null("")
                buckets, offsets = trigrams(texts)
                letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
                for i, has_letter in enumerate(letters):
                    chosen, share, better = [], None, 0.0
                    if has_letter and names:
                        own, counts = np.unique(buckets[offsets[i]:offsets[i + 1]], return_counts=True)
                        chosen, share, reached = language_mixture(table[own], counts)
                        better = reached + float(counts.sum() * np.log(BUCKETS))
                    preds.append(names[chosen[0]] if chosen else UNKNOWN)
                    scores.append(min(1.0, float(share[chosen[0]])) if chosen else 0.0)
                    sets.append([names[c] for c in chosen])
                    evidence.append(better)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(preds, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.list_(pa.string())), pa.array(evidence, pa.float64())],
                ["doc_id", "lang_pred", "score", "languages", "evidence"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double, languages array<string>, evidence double")
