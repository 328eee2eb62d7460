"""Spelling variants: frequent words grouped with the words that differ from them by one character.

The vocabulary is sorted, and each word scans it with an edit matrix whose rows follow the listed
words. Neighbours in the list share a prefix, so the rows of that prefix are kept, and where a
prefix is already more than one edit away the scan jumps over all words that begin with it.

To spread the work, words first meet in groups. Cut the shorter word of a pair in two: one edit lies
in one of the halves, and both words agree in the other. Groups that are still too large are cut
again in the half that may differ, until what is left of their words is one or two characters.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import store

#: Words of a group that one scan takes. More than the 8,190 strings of one or two letters, so that
#: cutting always leads to groups of this size.
GROUP = 20_000
#: Distinct words that a task counts before it passes their counts on.
COUNTED = 200_000

_RUN = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])+")  # UTF-8 of a-z and U+00C0 to U+00FF


def shortened(word: bytes, h: int) -> bytes:
    """``word`` without its character number ``h`` modulo its length."""
    letters = word.decode()
    at = h % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def count_words(documents: DataFrame, shortest: int = 5, fewest: int = 3, drop_every: int = 0) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``shortest`` characters and ``fewest`` occurrences.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, a NULL text has no words and
    repeated rows all count. A word is a run of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with only
    A-Z in lower case.

    ``drop_every`` leaves one character out of one in so many words of a document, chosen by the
    CRC-32 of its id and the word. This gives a corpus spelling errors with known corrections; 0
    takes texts as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(counts, pa.binary()).cast(pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch.filter(pa.compute.greater_equal(pa.compute.utf8_length(words), shortest))

        for batch in batches:
            for document, text in zip(batch.column(0), batch.column(1)):
                words = Counter(_RUN.findall((text.as_py() or "").encode().lower()))  # bytes: only A-Z change
                if drop_every:
                    start = zlib.crc32(f"{'' if document.as_py() is None else document.as_py()}:".encode())
                    for word, n in words.items():
                        h = zlib.crc32(word, start)
                        counts[word if h % drop_every else shortened(word, h)] += n
                else:
                    counts.update(words)
                if len(counts) >= COUNTED:
                    yield counted()
        yield counted()

    words = documents.select("doc_id", "text").mapInArrow(run, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _shared(a: str, b: str) -> int:
    """The length of the common prefix of two strings."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def one_edit_pairs(words: list[str], length: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions in the sorted, distinct ``words`` that are one edit apart.

    The first of each pair has ``length`` characters; the second comes later in the list or is longer.
    """
    size = len(words)
    shared = [0, *map(_shared, words, words[1:])]  # with the word before
    after, stack = [size] * size, []  # the next word that shares less with the word before it
    for i in range(size - 1, -1, -1):
        while stack and shared[stack[-1]] >= shared[i]:
            stack.pop()
        after[i] = stack[-1] if stack else size
        stack.append(i)
    for q, query in enumerate(words):
        if len(query) != length:
            continue
        query += "\0\0\0"  # beyond its end nothing matches
        # Row i: edits from the first i characters of a word to the first i - 1, i and i + 1 of the query
        rows = [(2, 0, 1)]
        at = 0
        while at < size:
            word = words[at]
            del rows[shared[at] + 1:]
            i = len(rows)
            fewer, same, more = rows[-1]
            while i <= len(word) and (fewer < 2 or same < 2 or more < 2):
                letter = word[i - 1]
                fewer = min(fewer + (query[i - 2] != letter), same + 1)
                same = min(same + (query[i - 1] != letter), fewer + 1, more + 1)
                more = min(more + (query[i] != letter), same + 1)
                rows.append((fewer, same, more))
                i += 1
            if fewer > 1 and same > 1 and more > 1:  # nothing that begins like this is near
                at += 1
                while at < size and shared[at] >= i - 1:
                    at = after[at]
                continue
            if len(word) == length and same == 1 and at > q or len(word) == length + 1 and fewer == 1:
                yield q, at
            at += 1


KEY = ["short", "head", "tail", "limit", "left", "right"]


def _cut(rows: DataFrame) -> DataFrame:
    """Each word in two groups: one agrees in the first half of the open middle, one in the second.

    ``short`` is the length of the shorter word of a pair, ``head`` and ``tail`` count the characters
    on which a group agrees. Pairs that agree in both halves count in the first group only: in the
    other, the first difference must lie before ``limit``.
    """
    half = F.floor((F.col("short") - F.col("head") - F.col("tail")) / 2).cast("int")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.col("limit"))
    second = F.struct(
        F.col("head"), (F.col("short") - F.col("head") - half).alias("tail"), (F.col("head") + half).alias("limit")
    )
    return rows.select("word", "n", "short", F.explode(F.array(first, second)).alias("g")).select(
        "word", "n", "short", "g.*",
        F.substring("word", F.lit(1), F.col("g.head")).alias("left"),
        F.right("word", F.col("g.tail")).alias("right"),
    )


def _scan(rows: DataFrame) -> DataFrame:
    """The near words of every word within its groups: ``word``, ``near`` and ``near_n``."""

    def pairs(key: tuple, words: list[str], counts: list[int]) -> Iterator[tuple]:
        short, head, tail, limit, _, _ = key
        middles = [w[head:len(w) - tail] for w in words]
        if len(words) > 1:
            for a, b in one_edit_pairs(middles, short - head - tail):
                if _shared(middles[a], middles[b]) < limit - head:
                    yield words[a], words[b], counts[b]
                    yield words[b], words[a], counts[a]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                ["word", "near", "near_n"],
            )

        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found = []
        for key, group in groupby(rows, key=lambda r: r[:-2]):
            group = list(group)
            for pair in pairs(key, [r[-2] for r in group], [r[-1] for r in group]):
                found.append(pair)
                if len(found) == 10_000:
                    yield batch(found)
                    found.clear()
        yield batch(found)

    dealt = rows.select(*KEY, "word", "n").repartition(*KEY).sortWithinPartitions(*KEY, "word")
    return dealt.mapInArrow(run, "word string, near string, near_n bigint")


def near_words(words: DataFrame, group: int = GROUP) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct, not NULL ``word`` and ``n``. Returns ``word``, ``near`` and ``near_n``, every
    pair in both directions.
    """
    lengths = F.array(F.length("word"), F.length("word") - 1)
    zero = F.lit(0)
    rows = _cut(words.select(
        "word", "n", F.explode(lengths).alias("short"), zero.alias("head"), zero.alias("tail"),
    ).withColumn("limit", F.col("short") + 2))
    found = None
    while True:
        open_middle = F.col("short") - F.col("head") - F.col("tail")
        large = store(
            rows.groupBy(*KEY).count().where((F.col("count") > group) & (open_middle > 1)).select(*KEY), "large"
        )
        last = large.isEmpty()
        pairs = _scan(rows if last else rows.join(large, KEY, "left_anti"))
        found = pairs if found is None else found.union(pairs)
        if last:
            return found
        rows = store(_cut(rows.join(large, KEY, "left_semi")), "cut")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the more frequent word that it is probably a variant of.

    ``words`` has distinct ``word`` and ``n``, as `count_words` returns them. A word's ``form`` is the
    most frequent word one character away, ties by code points, if it occurs at least ``times`` as
    often; else NULL. ``root`` follows forms to the last and is the word itself without one. Also
    returns ``n``, ``n_near`` (words one character away) and ``form_n``.
    """
    words = store(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= F.lit(times) * F.col("n")
    table = store(words.join(near, "word", "left").select(
        "word", "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n"),
    ), "variants")
    roots = table.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # every step doubles the number of forms that are followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = store(roots.join(further, "root", "left"), "roots")
        roots = steps.select("word", F.coalesce("further", "root").alias("root"))
        if steps.where(F.col("further").isNotNull()).isEmpty():
            break
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
