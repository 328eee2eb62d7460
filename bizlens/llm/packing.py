"""Documents packed into training windows of equal length with next to no padding.

Every document is cut into full windows and one shorter tail. The tails are few distinct lengths,
so their histogram, not their number, sets the size of the packing problem: short combinations of
lengths that fill a window exactly are enumerated, and non-negative least squares finds how often
to repeat each so that together they use up the histogram. What rounding leaves over is packed
greedily, end to end, cut where a window is full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import store
from bizlens.llm.subword import encoder

#: Rank rows (one per task and tail length) up to which they are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 500_000


def fillings(window: int, lengths: set[int]) -> list[tuple[int, ...]]:
    """Combinations of two or three of ``lengths`` that fill the window exactly.

    All pairs, and for each length the triples with a second length equal to it, half of what is
    left, or a quarter of the window: enough to use up any single frequent length.
    """
    found = {(a, window - a) for a in lengths if 2 * a >= window}
    for a in lengths:
        for b in (a, (window - a) // 2, window // 4):
            found.add(tuple(sorted((a, b, window - a - b), reverse=True)))
    return sorted(c for c in found if min(c) > 0 and lengths.issuperset(c))


def repeat_counts(histogram: dict[int, int], combinations: list[tuple[int, ...]], sweeps: int = 200) -> list[float]:
    """Non-negative repeat counts whose total use of each length is closest to the histogram.

    Minimises the squared difference by coordinate descent; each combination touches at most three
    lengths, so a sweep is short.
    """
    left = {n: float(c) for n, c in histogram.items()}
    uses = [Counter(c) for c in combinations]
    counts = [0.0] * len(uses)
    for _ in range(sweeps):
        moved = 0.0
        for i, use in enumerate(uses):
            step = sum(m * left[n] for n, m in use.items()) / sum(m * m for m in use.values())
            step = max(step, -counts[i])
            counts[i] += step
            moved = max(moved, abs(step))
            for n, m in use.items():
                left[n] -= m * step
        if moved < 0.5:
            break
    return counts


def plan_tails(histogram: dict[int, int], window: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where the tails of each length go.

    Returns runs (length, first rank, tails, position, stride) and the number of windows used. The
    tail of a length with rank r in a run starts at ``position + (r - first rank) * stride`` of the
    windows laid end to end, and may cross into the next window only if the stride is its length.
    """
    left, used, runs, windows = dict(histogram), Counter(), [], 0
    combinations = fillings(window, set(left))
    solved = repeat_counts(histogram, combinations)
    order = sorted(range(len(solved)), key=lambda i: -solved[i])
    for counts in (solved, [float("inf")] * len(solved)):  # rounded down, then as often as still possible
        for i in order:
            use = Counter(combinations[i])
            times = min(left[n] // m for n, m in use.items())
            times = times if counts[i] == float("inf") else min(times, int(counts[i]))
            at = windows * window
            for n in combinations[i] if times else ():
                runs.append((n, used[n], times, at, window))
                used[n] += times
                left[n] -= times
                at += n
            windows += times
    at = windows * window
    for n in sorted(left, reverse=True):
        if left[n]:
            runs.append((n, used[n], left[n], at, n))
            at += n * left[n]
    return runs, -(-at // window)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, window: int = 1024) -> DataFrame:
    """Pack the ids of every whole text, each followed by ``end_id``, into windows.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` (place in the document),
    ``length``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``, little-endian
    unsigned 32-bit integers. Each id lies in one piece; the pieces of a sequence follow each other
    from offset 0, and only the very last sequence of tails can be shorter than the window. A NULL
    text is just ``end_id``; rows that repeat a ``doc_id`` are packed as documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        seen, full = Counter(), 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                piece = batch.slice(at, 1000)
                ids = [
                    np.append(np.frombuffer(t, encode.dtype), end_id).astype("<u4") for t in encode.encode(piece["text"])
                ]
                rows = []
                for x in ids:
                    tail = len(x) % window
                    rows.append((len(x), tail, seen[tail], full))
                    seen[tail] += 1
                    full += len(x) // window
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array([x.tobytes() for x in ids], pa.binary()), *columns,
                     pa.array([part] * len(rows), pa.int64())],
                    ["doc_id", "ids", "doc_tokens", "tail", "own_rank", "own_full", "part"],
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    encoded = store(
        rows.mapInArrow(
            run, "doc_id bigint, ids binary, doc_tokens bigint, tail bigint, own_rank bigint, own_full bigint, part bigint"
        ),
        "token-ids",
    )
    full_windows = F.floor(F.col("doc_tokens") / window)
    counts = store(
        encoded.groupBy("part", "tail").agg(F.count("*").alias("tails"), F.sum(full_windows).alias("full")), "tail-counts"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "part", "tail", F.coalesce(F.sum("tails").over(earlier.partitionBy("tail")), F.lit(0)).alias("rank_before")
    )
    parts = counts.groupBy("part").agg(F.sum("full").alias("full")).select(
        "part", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("full_before")
    )
    histogram = {r.tail: r.n for r in counts.where("tail > 0").groupBy("tail").agg(F.sum("tails").alias("n")).collect()}
    runs, tail_windows = plan_tails(histogram, window)  # at most a few rows for each length below the window
    plan = documents.sparkSession.createDataFrame(
        [(n, first, first + times, at, stride) for n, first, times, at, stride in runs],
        "length bigint, first bigint, beyond bigint, position bigint, stride bigint",
    )
    before = ranks.join(parts, "part")
    if counts.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    placed = (
        encoded.join(before, ["part", "tail"])
        .withColumn("rank", F.col("rank_before") + F.col("own_rank"))
        .join(
            F.broadcast(plan),
            (F.col("tail") == F.col("length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("beyond")),
            "left",
        )
        .withColumn("place", F.col("position") + (F.col("rank") - F.col("first")) * F.col("stride"))
    )
    piece = lambda start, length, sequence, offset: F.struct(
        start.cast("bigint").alias("start"), length.cast("bigint").alias("length"),
        sequence.cast("bigint").alias("sequence_id"), offset.cast("bigint").alias("offset"),
    )
    size, body = F.lit(window), full_windows * window
    room = size - F.col("place") % size
    sequence = F.floor(F.col("place") / size)
    whole = F.transform(
        F.sequence(F.lit(0).cast("bigint"), full_windows),  # one too many, dropped below
        lambda i: piece(i * size, size, F.lit(tail_windows) + F.col("full_before") + F.col("own_full") + i, F.lit(0)),
    )
    tail = F.array(
        piece(body, F.least("tail", room), sequence, F.col("place") % size),
        piece(body + room, F.col("tail") - room, sequence + 1, F.lit(0)),
    )
    pieces = F.concat(
        F.slice(whole, F.lit(1), full_windows.cast("int")),
        F.when(F.col("tail") > 0, F.filter(tail, lambda p: p["length"] > 0)).otherwise(F.slice(tail, 1, 0)),
    )
    cut = F.transform(
        pieces,
        lambda p: p.withField(
            "ids", F.substring("ids", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))
        ),
    )
    return placed.select("doc_id", "doc_tokens", F.explode(cut).alias("p")).select("doc_id", "doc_tokens", "p.*")
