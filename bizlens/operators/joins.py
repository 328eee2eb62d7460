"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, by the optimiser's size estimate, that is shipped to every executor.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Stored bytes of a table that one task of a memory-hungry step gets.
TASK_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimiser's size estimate of ``df`` in bytes (the figure Spark itself uses when it
    decides on a broadcast join), or None where the session does not expose it. Reading it runs
    no job."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
    except AttributeError:
        return None
    return int(str(stats.sizeInBytes()))


def is_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is known to take at most ``max_bytes``, by the optimiser's estimate."""
    size = estimated_bytes(df)
    return size is not None and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is at most ``max_bytes``.

    A larger table, or one whose size is unknown, is returned unmarked, and the planner falls
    back to its own size threshold: a shuffled join, or a runtime broadcast if adaptive execution
    measures the table small after all.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def drop_unmatched_if_small(
    df: DataFrame, keys: DataFrame, on: str, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """The rows of ``df`` whose ``on`` appears in ``keys``, if ``keys`` is small enough to broadcast.

    Otherwise ``df`` unchanged. For rows that meet ``keys`` in a later join anyway: dropping the
    others early saves work, but must not cost a shuffle of its own.
    """
    if not is_small(keys, max_bytes):
        return df
    return df.join(F.broadcast(keys.select(on)), on, "left_semi")


def tasks_for(table: DataFrame, task_bytes: int = TASK_BYTES) -> int | None:
    """Into how many partitions to deal ``table``'s rows, so that a task's share does not grow with it.

    At least one per core. None where the size is unknown, as for rows that were not read from files.
    """
    size = estimated_bytes(table)
    if size is None or size >= 1 << 60:  # Spark's figure for unknown sizes
        return None
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))
