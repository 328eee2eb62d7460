"""Whitening of embedding vectors by a Golub-Kahan-Lanczos bidiagonalisation.

With the centred vectors as the rows of X, every step multiplies X by a direction v and the result
u by the transpose of X. The products reduce X to a small bidiagonal matrix, whose singular value
decomposition gives the principal components and deviations of X. The covariance matrix itself is
never formed.

A step is one pass over the stored vectors. The left vectors u have an entry for every row, so they
are not stored: each is X times a combination of the directions, and a task works out its own
entries again. Both families are made orthogonal to all earlier members in every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import store

#: Residual of a component, as a part of the largest deviation, at which it counts as found.
TOLERANCE = 1e-15
#: Deviation, as a part of the largest one, below which a direction counts as constant.
FLAT = 1e-10


def quantise(vector: Column, scale: int, shift: int) -> Column:
    """floor(scale * x) + shift for each component; NULL if one is NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(
        finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint") + shift)
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; missing components of shorter vectors are zero."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), pa.compute.list_value_length(column).to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _totals(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of what ``measure`` returns for a block.

    Every task adds up its own blocks first, and the driver receives one row per figure.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch.column(0), width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    parts = vectors.select("vector").mapInArrow(run, "at bigint, part double")
    return np.array([r[1] for r in sorted(parts.groupBy("at").agg(F.sum("part")).collect())])


def _orthogonal(v: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """``v`` without its share in the orthonormal columns of ``earlier``; twice, against rounding."""
    for _ in range(2):
        v = v - earlier @ (earlier.T @ v)
    return v


def _bidiagonalise(
    vectors: DataFrame, mean: np.ndarray, components: int, known: np.ndarray, floor: float
) -> tuple[np.ndarray, np.ndarray, bool]:
    """The most varied components beside the ``known`` directions, with their singular values.

    Stops when ``components`` of them are found to machine precision, or when the first turns out
    not to exceed ``floor``. The last value tells whether every dimension was searched.
    """
    width = len(mean)
    rng = np.random.default_rng(known.shape[1])
    right = known  # v of every step, after the known directions
    left = np.zeros((width, 0))  # u of every step, as the combination c with u = X c
    back = np.zeros((width, 0))  # X'u of every step
    alphas, betas = [], []
    v = _orthogonal(rng.standard_normal(width), right)
    v /= np.linalg.norm(v)
    beta, scale = 0.0, floor
    while True:
        # u = X v - beta * (the last u), less its share in every earlier u
        combination = v - beta * left[:, -1] if beta else v

        def products(rows: np.ndarray, c=combination, earlier=left) -> np.ndarray:
            x = rows - mean
            u = x @ c
            return np.concatenate([[u @ u], x.T @ u, (x @ earlier).T @ u])

        figures = _totals(vectors, width, products)
        shares = figures[1 + width:]
        alpha = np.sqrt(max(figures[0] - shares @ shares, 0.0))
        scale = max(scale, alpha)
        if alpha > FLAT * scale:
            u = (combination - left @ shares) / alpha
            u_back = (figures[1:1 + width] - back @ shares) / alpha
        else:  # X maps v to nothing new
            alpha, u, u_back = 0.0, np.zeros(width), np.zeros(width)
        right, left, back = (np.column_stack(p) for p in ((right, v), (left, u), (back, u_back)))
        alphas.append(alpha)
        rest = _orthogonal(u_back - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        closed = beta <= FLAT * scale
        p, values, q = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        top = values[:components]
        exact = beta * np.abs(p[-1, :len(top)]) <= TOLERANCE * max(values[0], floor)
        complete = right.shape[1] == width
        if complete or not closed and exact[0] and (len(top) == components and exact.all() or top[0] <= floor):
            return right[:, known.shape[1]:] @ q[:len(top)].T, top, complete
        if closed:  # the directions so far lead to no new one: start afresh beside them
            beta, rest = 0.0, _orthogonal(rng.standard_normal(width), right)
        betas.append(beta)
        v = rest / np.linalg.norm(rest)


def principal_components(
    vectors: DataFrame, mean: np.ndarray, n: int, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """The directions (columns) and deviations of the most varied components, in falling order.

    ``vectors`` has the column ``vector``, with at most ``len(mean)`` components each. Directions
    along which the vectors are constant are left out.

    One bidiagonalisation finds a single direction of several that vary equally. Others follow
    beside what is found, until one brings nothing larger or all dimensions are searched.
    """
    directions, values, complete = np.zeros((len(mean), 0)), np.zeros(0), False
    while not complete:
        floor = values[-1] if len(values) == components else 0.0
        more, sizes, complete = _bidiagonalise(vectors, mean, components, directions, floor)
        complete = complete or sizes[0] <= floor
        order = np.argsort(-np.concatenate([values, sizes]), kind="stable")[:components]
        values = np.concatenate([values, sizes])[order]
        directions = np.column_stack([directions, more])[:, order]
    keep = values > FLAT * values[0]
    return directions[:, keep], values[keep] / np.sqrt(n)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector projected on the most varied components, each scaled to variance one.

    ``vectors`` has ``id`` (bigint) and ``vector`` (array of bigint); other columns are ignored. Rows
    with a NULL vector, or a NULL in one, take no part. Missing components of shorter vectors count
    as zero. Repeated rows and equal vectors all count, and each row gets its own results, also with
    a NULL id.

    Returns per row and component: ``id``, ``component`` from 1, ``n`` (vectors), ``deviation`` (the
    exact squared distance from the mean, times n squared), ``whitened``, ``explained`` (the
    component's part of the total variance) and ``identity_error``, the largest difference between
    the covariance of all whitened vectors and the identity matrix. Components along which the
    vectors do not vary are left out, so a table whose vectors are all equal gives no rows.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    table = store(vectors.where(usable).select("id", "vector"), "vectors")
    schema = (
        "id bigint, component int, n bigint, deviation decimal(38), whitened double, explained double, "
        "identity_error double"
    )
    sums = table.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").cast("decimal(38,0)")).collect()
    n, width = table.count(), len(sums)
    total = np.zeros(width, object)
    for at, value in sums:
        total[at] = int(value)
    mean = np.array([t / n for t in total], float)
    variance = _totals(table, width, lambda rows: np.array([np.square(rows - mean).sum()])).sum() / max(n, 1)
    if not variance:
        return table.sparkSession.createDataFrame([], schema)
    directions, deviations = principal_components(table, mean, n, components)
    explained = deviations**2 / variance
    scaled = directions / deviations
    k = len(deviations)

    def spread(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    figures = _totals(table, width, spread) / n
    covariance = figures[k:].reshape(k, k) - np.outer(figures[:k], figures[:k])
    error = float(np.abs(covariance - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                rows = _matrix(part.column(1), width)
                white = (rows - mean) @ scaled
                reach = float(np.abs(rows - mean).max()) * n + 1
                exact = np.int64 if reach**2 * width < 2**62 and float(np.abs(rows).max()) * n < 2**62 else object
                distance = np.square(rows.astype(exact) * n - total.astype(exact)).sum(axis=1)
                rows_again = pa.array(np.repeat(np.arange(len(rows)), k))
                each = lambda values: pa.array(np.tile(values, len(rows)))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(rows_again),
                    each(np.arange(1, k + 1, dtype=np.int32)),
                    each(np.full(k, n)),
                    pa.array(distance.tolist(), pa.decimal128(38, 0)).take(rows_again),
                    pa.array(white.ravel()),
                    each(explained),
                    each(np.full(k, error)),
                ], [name.split()[0] for name in schema.split(", ")])

    return table.mapInArrow(run, schema)
