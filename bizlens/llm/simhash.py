"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.storage import store

BITS = 64
#: Shingles hashed at a time, so that a very long text needs little memory beyond its words.
HASHED = 100_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text; zero for a text without words.

    Letters A-Z are lowered and words end at ASCII white space. A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: both steps touch ASCII only
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    ones, n = np.zeros(BITS, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in islice(runs, HASHED)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the ``simhash`` (a signed long) of each document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "simhash"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, simhash bigint")


def close_pairs(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct values of column ``simhash`` at most ``max_bits`` apart.

    The fingerprint is cut into just enough segments that one of them differs by at most one bit.
    Each segment is indexed once per bit with that bit left out, so such segments share a variant.
    An equality join on the variants finds the pairs and checks their distance inside the join.
    Two values can share many variants; the pair counts only at its first one, so each comes once.
    Spark takes the index for as small as the values, though it has 64 rows for each. The merge hint
    keeps it from being broadcast, which would gather it in the driver's memory.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    value = F.col("simhash")
    variants = F.array(*(
        F.struct(F.lit(BITS * s + bit).alias("slot"), value.bitwiseAND(F.lit(signed(mask & ~(1 << bit)))).alias("rest"))
        for s, mask in enumerate(masks)
        for bit in range(edges[s], edges[s + 1])
    ))
    index = values.select("simhash").distinct().select("simhash", F.explode(variants).alias("v")).select(
        "simhash", F.col("v.slot").alias("slot"), F.col("v.rest").alias("rest")
    )
    a, b = index.alias("a").hint("merge"), index.alias("b").hint("merge")
    differ = F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))
    first = F.lit(None).cast("int")
    for s in reversed(range(segments)):
        part = differ.bitwiseAND(F.lit(signed(masks[s])))
        lone = F.lit(BITS * s + edges[s])
        for bit in range(edges[s], edges[s + 1]):
            lone = F.when(part == F.lit(signed(1 << bit)), F.lit(BITS * s + bit)).otherwise(lone)
        first = F.when(F.bit_count(part) <= 1, lone).otherwise(first)
    return a.join(
        b,
        (F.col("a.slot") == F.col("b.slot"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.simhash") < F.col("b.simhash"))
        & (F.bit_count(differ) <= max_bits)
        & (F.col("a.slot") == first),
    ).select(F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over fingerprints at most ``max_bits`` apart. NULL and empty texts have
    fingerprint zero and link like any other. Rows without a ``doc_id`` are returned, and their
    component is that of their fingerprint. Exact copies share one fingerprint, so pairs are
    formed between distinct fingerprints only.

    Every join here has about one row per document or fingerprint on both sides. Such rows take far
    less room in a file than in memory, so Spark would broadcast many of them; the merge hints keep
    the driver's memory from growing with the documents.
    """
    marked = store(fingerprints(documents, shingle_words), "fingerprints")
    values = store(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "values")
    linked = connected_components(close_pairs(values, max_bits))
    groups = store(
        values.join(linked.hint("merge"), values["simhash"] == linked["node"], "left").select(
            "simhash", "first_id", F.coalesce("component", "simhash").alias("root")
        ),
        "groups",
    )
    roots = store(groups.groupBy("root").agg(F.min("first_id").alias("component_id")), "roots")
    named = store(groups.join(roots.hint("merge"), "root").select("simhash", "component_id"), "components")
    return marked.join(named.hint("merge"), "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
