"""Exact top-k inner products by a three-phase uniform threshold.

The components are split into slices, each held by tasks of its own. A pair's score is the sum of
its slice scores, and no task sees more than one slice:

1. every slice lists its k best vectors for each query; their full scores give the query's cutoff,
   the k-th best score found so far;
2. a total that reaches the cutoff has a slice score of at least cutoff / slices, so each slice
   sends the vectors at or above that share, and no answer can be missing;
3. the vectors collected are scored in full and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import store

#: Rows of a block pair that one task scores at once (8 bytes for each of their products).
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192


def quantise(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component; NULL if a component is NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of one slice as a matrix; shorter vectors are filled with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point, which is faster, wherever that is exact."""
    width = min(queries.shape[1], vectors.shape[1])
    q, v = queries[:, :width], vectors[:, :width]
    top = float(np.abs(q.astype(float)).max(initial=0)) * float(np.abs(v.astype(float)).max(initial=0)) * width
    if top < 2**53:
        return np.rint(q.astype(float) @ v.astype(float).T).astype(np.int64)
    return q @ v.T


def _grid(
    vectors: DataFrame, queries: DataFrame, score, slices: int, vector_blocks: int, query_blocks: int
) -> DataFrame:
    """``score`` over every pair of a vector block and a query block of the same slice.

    There is a partition for each pair on average, so that small blocks are not scored in one task.
    """
    cell = ["slice", "vector_block", "query_block"]
    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = vectors.withColumn("vector_block", F.pmod(F.xxhash64("row"), F.lit(vector_blocks)).cast("int"))
    right = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    left = left.select("*", spread(query_blocks, "query_block"))
    right = right.select("*", spread(vector_blocks, "vector_block"))

    def run(v: pa.Table, q: pa.Table) -> pa.Table:
        ids, rows = q["query_id"].to_numpy(), v["row"].to_numpy()
        found = (np.empty(0, np.int64),) * 3
        if len(ids) and len(rows):
            products = _products(_matrix(q["part"]), _matrix(v["part"]))
            i, j = score(products, q["cutoff"].to_numpy())
            found = ids[i], rows[j], products[i, j]
        return pa.table(dict(zip(("query_id", "row", "part_score"), found))).append_column(
            "slice", pa.array(np.full(len(found[0]), v["slice"][0].as_py() if len(rows) else 0), pa.int32())
        )

    pairs = slices * vector_blocks * query_blocks
    left, right = (side.repartition(pairs, *cell) for side in (left, right))
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        run, "query_id bigint, row bigint, part_score bigint, slice int"
    )


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, slices: int = 2) -> DataFrame:
    """Each query's ``k`` highest inner products over all ``vectors`` but the one with its own id.

    Both tables have ``id`` (bigint) and ``vector`` (array of bigint); rows with a NULL in either
    take no part. Products must fit a bigint. Missing components of shorter vectors count as zero.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores rank by smaller id.
    A query with fewer than ``k`` other vectors gets them all. Repeated rows count once; an id with
    several vectors is listed with each of them, and asks with each if it is a query.

    Equal vectors are scored once. Of each such group only the ``k`` + 1 smallest ids can be
    answers, which also holds for a group with most of the rows.
    """
    ranked = Window.partitionBy("key", "vector").orderBy("id")
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    members = (
        vectors.where(usable).select("id", "vector", F.xxhash64("vector").alias("key")).distinct()
        .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    )
    distinct = store(
        members.groupBy("key", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .select(F.element_at("ids", 1).alias("row"), "ids", "vector"),
        "vectors",
    )
    asked = store(
        queries.where(usable).select(F.col("id").alias("query_id"), F.col("vector").alias("query")).distinct(),
        "queries",
    )
    n_vectors, n_queries = distinct.count(), asked.count()
    width = max(1, distinct.agg(F.max(F.size("vector"))).first()[0] or 1)
    step = math.ceil(width / slices)
    blocks = (math.ceil(n_vectors / VECTOR_BLOCK) or 1, math.ceil(n_queries / QUERY_BLOCK) or 1)
    cut = lambda c: F.explode(F.array(*(
        F.struct(F.lit(i).alias("slice"), F.slice(c, i * step + 1, step).alias("part")) for i in range(slices)
    ))).alias("s")
    parts = distinct.select("row", cut("vector")).select("row", "s.*")

    def asked_parts(table: DataFrame) -> DataFrame:
        return table.select("query_id", "cutoff", cut("query")).select("query_id", "cutoff", "s.*")

    def best(products: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = min(k + 1, products.shape[1])
        columns = np.argpartition(-products, top - 1, axis=1)[:, :top]
        return np.repeat(np.arange(len(products)), top), columns.ravel()

    def reaching(products: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(products >= cutoff[:, None])

    def full_scores(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(
            F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0).cast("bigint"))),
            F.lit(0).cast("bigint"), lambda total, x: total + x,
        )
        scored = (
            pairs.select("query_id", "row").distinct().join(distinct, "row").join(asked, "query_id")
            .select("query_id", F.explode("ids").alias("id"), product.alias("score"))
            .where(F.col("id") != F.col("query_id"))
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    lists = _grid(parts, asked_parts(asked.withColumn("cutoff", F.lit(0).cast("bigint"))), best, slices, *blocks)
    order = Window.partitionBy("query_id", "slice").orderBy(F.desc("part_score"), "row")
    local = lists.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    found = full_scores(local).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    share = F.ceil(F.col("cutoff") / F.lit(slices)) - 1  # one less covers the rounding of the division
    bounds = asked.join(found, "query_id", "left").withColumn(
        "cutoff", F.coalesce(share.cast("bigint"), F.lit(-(2**63)).cast("bigint"))
    )
    enough = store(_grid(parts, asked_parts(bounds), reaching, slices, *blocks).select("query_id", "row"), "collected")
    return full_scores(enough).select("query_id", "rank", "id", "score")
