"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus is out of reach, but a repeated string of 200 bytes holds the same
32 bytes with the lowest hash, its anchor, wherever it occurs. So:

1. each text is cut into runs of neighbouring 200-byte windows that have the same anchor;
2. runs whose anchor occurs nowhere else cannot repeat and are set aside;
3. the rest meet by anchor. Equal runs are stored once with their number of copies, and the
   different ones are joined into texts of moderate size;
4. each such text gets a Burrows-Wheeler transform, on which a breadth-first search extends strings
   backwards, one byte at a time. Each step finds the suffixes that first differ from their
   neighbour at that length. The search stops at 200 bytes: suffixes not parted by then repeat.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import store
from bizlens.llm.texts import power_tables, mix, text_bytes

#: Bytes of an anchor, and the text size from which a transform is made.
ANCHOR, CHUNK = 32, 1_000_000
#: Most bytes of different runs that meet at one anchor; beyond it they meet window by window.
MEETING = 4_000_000
#: Bits for a position in the packed sort keys of ``suffix_order``.
PLACE = 21
#: Length of the strings from which the search for repeats starts.
SHORT = 12
SEPARATOR = 0xFF  # not a byte of UTF-8


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: first start, windows, anchor hash, content hash.

    A run's content is the bytes its windows cover. Of equal anchors in a window the first counts,
    so the choice depends on the window's bytes alone. Windows that cross texts are left out.
    """
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    power, inverse = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(data) + 1 - ANCHOR])
    place = np.uint64((1 << 31) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchors = (least & place).astype(np.int64)
    crossing = np.zeros(len(anchors) + 1, np.int64)
    np.add.at(crossing, np.clip(np.maximum(offsets[1:] - length + 1, offsets[:-1]), 0, len(anchors)), 1)
    np.add.at(crossing, np.clip(offsets[1:], 0, len(anchors)), -1)
    inside = np.cumsum(crossing[:-1]) == 0
    first = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    starts = np.flatnonzero(first)
    windows = np.diff(np.append(starts, len(anchors)))[inside[starts]]
    starts = starts[inside[starts]]
    content = mix((sums[starts + windows + length - 1] - sums[starts]) * inverse[starts])
    return starts, windows, grams[anchors[starts]].view(np.int64), content.view(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a cyclic text ordered by the ``depth`` bytes or more that start there.

    Doubles the sorted length each round and sorts only positions that are still tied. Ranks and
    the position are packed into one integer, which sorts far faster than an index.
    """
    n = len(text)
    bits = PLACE if n < 1 << PLACE else 31
    used = np.flatnonzero(np.bincount(text, minlength=256))
    letter_bits = max(1, int(len(used) - 1).bit_length())
    codes = np.zeros(256, np.int64)
    codes[used] = np.arange(len(used))
    width = (63 - bits) // letter_bits
    letters, key = codes[text], np.zeros(n, np.int64)
    for i in range(width):
        key = (key << letter_bits) | np.roll(letters, -i)
    key = (key << bits) | np.arange(n)
    key.sort()
    low = (1 << bits) - 1
    own = key & low
    order, tied, rank = own.copy(), np.arange(n), np.empty(n, np.int64)
    key >>= bits
    while True:
        first = np.append(True, key[1:] != key[:-1])
        rank[own] = np.maximum.accumulate(np.where(first, tied, 0))
        open_ties = ~(first & np.append(first[1:], True))
        tied, own = tied[open_ties], own[open_ties]
        if width >= depth or not len(tied):
            return order
        after = rank[(own + width) % n]
        if bits == PLACE:
            key = (rank[own] << (2 * bits)) | (after << bits) | own
            key.sort()
            own = key & low
            key >>= bits
        else:
            by = np.lexsort((after, rank[own]))
            key, own = (rank[own] << bits | after)[by], own[by]
        order[tied] = own
        width *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, ``most`` at most, each suffix in order shares with the one before it; -1 for the first."""
    shared, same = np.zeros(len(text), np.int16), np.ones(len(text), bool)
    same[0], shared[0] = False, -1
    wrapped = np.append(text, text[np.arange(most) % len(text)])
    for i in range(most):
        letters = wrapped[i:][order]
        same[1:] &= letters[1:] == letters[:-1]
        shared += same
    return shared


def parted_suffixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in order differs from the one before it within ``depth`` bytes.

    Breadth-first backward extension: an interval of suffixes that start with a string gives, for
    each byte before it, the interval of the longer string. An interval whose end is new parts two
    suffixes at just this length; one whose end is known adds nothing and is dropped. Nearly every
    suffix is parted from its neighbour within a few bytes, so the search starts from the intervals
    of all strings of ``SHORT`` bytes, which are read off the text.
    """
    n, start = len(text), min(SHORT, depth)
    before = text[order - 1]
    by = np.argsort(before, kind="stable")
    extend = np.empty(n, np.int32)
    extend[by] = np.arange(n, dtype=np.int32)
    letter, owner = before[by], np.empty(n, np.int32)
    shared = common_prefixes(text, order, start)
    parted = np.append(shared < start, True)
    begins, high = np.flatnonzero(parted[:-1]), np.flatnonzero(shared == start - 1)
    low = begins[np.searchsorted(begins, high) - 1]
    for _ in range(start, depth):
        if not len(low):
            break
        size = high - low
        member = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        to = extend[member]
        owner[to] = np.repeat(np.arange(len(low), dtype=np.int32), size)
        to.sort()
        of, by = owner[to], letter[to]
        same = (to[1:] == to[:-1] + 1) & (of[1:] == of[:-1]) & (by[1:] == by[:-1])
        first = np.flatnonzero(np.append(True, ~same))
        low, high = to[first], to[np.append(first[1:], len(to)) - 1] + 1
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
    return parted[:-1]


def repeated_windows(pieces: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of window starts whose ``length`` bytes occur twice or more, counting copies.

    Returns the piece, and the first and last start within it, of each stretch.
    """
    mark = bytes([SEPARATOR])
    text = np.frombuffer(mark.join(pieces) + mark, np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    is_window = np.arange(len(text)) + length < (begins + sizes)[piece]
    order = suffix_order(text, length)
    group = np.cumsum(parted_suffixes(text, order, length)) - 1
    total = np.bincount(group, np.where(is_window, copies[piece], 0)[order])
    repeats = np.zeros(len(text) + 1, bool)
    repeats[order] = total[group] >= 2
    repeats[:-1] &= is_window
    change = np.flatnonzero(np.diff(repeats, prepend=False))
    first, last = change[::2], change[1::2] - 1
    return piece[first], first - begins[piece[first]], last - begins[piece[first]]


def _by_window(pieces: DataFrame, length: int) -> DataFrame:
    """One row per window of each piece, with its place ``at`` in the piece."""
    windows = F.transform(
        F.sequence(F.lit(0), F.length("bytes") - length), lambda i: F.substring("bytes", i + 1, F.lit(length))
    )
    return pieces.select("anchor", "content", "copies", F.posexplode(windows).alias("at", "bytes"))


def repeated_spans(documents: DataFrame, length: int = 200, meeting: int = MEETING) -> DataFrame:
    """Byte ranges of strings of ``length`` bytes that also start elsewhere, by ``document``.

    ``documents`` has ``document``, a hash of the row, and ``text``. Returns ``document`` and
    ``spans``, an array of ``start`` and ``end``, which may overlap.

    Where a common line gives very many different runs the same anchor, more than ``meeting`` bytes
    of them, they are taken apart: each window then meets only its equals, which are counted before
    they are shuffled. The result is the same.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                data, offsets = text_bytes(batch["text"][at:at + 100])
                starts, windows, anchor, content = anchor_runs(data, offsets, length)
                row = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["document"][at:at + 100].take(pa.array(row)), pa.array(starts - offsets[row]),
                     pa.array(windows), pa.array(anchor), pa.array(content)],
                    ["document", "start", "windows", "anchor", "content"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def found() -> pa.RecordBatch:
            anchor, content, copies, pieces = zip(*held)
            which, first, final = repeated_windows(list(pieces), np.array(copies), length)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(anchor)[which]), pa.array(np.array(content)[which]), pa.array(first), pa.array(final)],
                ["anchor", "content", "first", "last"],
            )

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "copies", "bytes"))):
                if size >= CHUNK and row[0] != last:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]), row[0]
        if held:
            yield found()

    def searched(pieces: DataFrame) -> DataFrame:
        return store(
            pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor bigint, content bigint, first bigint, last bigint"),
            "repeats",
        )

    runs = store(
        documents.mapInArrow(cut, "document bigint, start bigint, windows bigint, anchor bigint, content bigint"), "runs"
    )
    anchors = store(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = store(runs.join(anchors, "anchor", "left_semi"), "shared-runs")
    contents = store(
        shared.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("document", "start", "windows")).alias("at")
        ),
        "contents",
    )
    # A row that repeats another has the same runs; its text is needed once
    repeated = store(
        shared.groupBy("document", "start").count().where("count > 1").select("document").distinct(), "repeated"
    )
    texts = documents
    if not repeated.isEmpty():
        once = documents.join(repeated, "document", "left_semi").dropDuplicates(["document"])
        texts = documents.join(repeated, "document", "left_anti").unionByName(once)
    crowded = store(
        contents.groupBy("anchor").agg(F.sum(F.col("at.windows") + length - 1).alias("bytes"))
        .where(F.col("bytes") > meeting).select("anchor"),
        "crowded",
    )
    piece = lambda r: F.struct(
        r["anchor"].alias("anchor"), r["content"].alias("content"), r["copies"].alias("copies"),
        F.substring("bytes", (r["start"] + 1).cast("int"), (r["windows"] + length - 1).cast("int")).alias("bytes"),
    )

    def pieces(wanted: DataFrame) -> DataFrame:
        listed = wanted.groupBy("at.document").agg(
            F.collect_list(F.struct("anchor", "content", "copies", "at.start", "at.windows")).alias("runs")
        )
        return (
            texts.join(listed, "document").select(F.col("text").cast("binary").alias("bytes"), "runs")
            .select(F.explode(F.transform("runs", piece)).alias("p")).select("p.*")
        )

    if crowded.isEmpty():
        repeats = searched(pieces(contents))
    else:
        windows = store(_by_window(pieces(contents.join(crowded, "anchor", "left_semi")), length), "windows")
        equal = windows.groupBy("bytes").agg(F.sum("copies").alias("copies"))
        equal = equal.select(F.xxhash64("bytes").alias("anchor"), F.xxhash64(F.lit(1), "bytes").alias("content"), "copies", "bytes")
        found = searched(equal).select(F.col("anchor").alias("key"), F.col("content").alias("check"))
        keyed = windows.select("anchor", "content", "at", F.xxhash64("bytes").alias("key"), F.xxhash64(F.lit(1), "bytes").alias("check"))
        at = F.col("at").cast("bigint")
        repeats = searched(pieces(contents.join(crowded, "anchor", "left_anti"))).union(
            keyed.join(found, ["key", "check"]).select("anchor", "content", at.alias("first"), at.alias("last"))
        )
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    return shared.join(repeats, ["anchor", "content"]).groupBy("document").agg(F.collect_set(span).alias("spans"))


def remove_repeats(
    documents: DataFrame, length: int = 200, carry: Sequence[str] = (), as_text: bool = False
) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts elsewhere.

    Strings are compared as UTF-8 bytes over all ``documents`` (``doc_id``, ``text``), within one
    too, and judged on the input, not on what is left. Returns ``doc_id``, ``kept`` (the remaining
    bytes), ``n_bytes``, ``n_removed``, ``n_spans``, the number of removed stretches, and
    ``carried``, a struct of the columns named in ``carry``. A NULL text is empty. Rows that repeat
    another, id and all, are copies like any other.

    With ``as_text``, ``kept`` is a string, without what a cut leaves of a character of several bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                data = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *(x for m in merged for x in m), len(data)]
                pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
                size = sum(map(len, pieces))
                kept = "".join(p.decode(errors="ignore") for p in pieces) if as_text else b"".join(pieces)
                rows.append((kept, len(data), len(data) - size, len(merged)))
            kinds = (pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["carried"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["doc_id", "carried", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    rows = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("document"),
        F.struct(*([F.col(f"`{c}`") for c in carry] or [F.lit(True).alias("nothing")])).alias("carried"),
    )
    spans = repeated_spans(rows.select("document", "text"), length)
    schema = rows.select("doc_id", "carried").schema
    for name, kind in (("kept", "string" if as_text else "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        schema = schema.add(name, kind)
    return rows.join(spans, "document", "left").select("doc_id", "text", "spans", "carried").mapInArrow(cut, schema)
