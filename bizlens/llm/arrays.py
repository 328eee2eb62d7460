"""Array expressions whose work stays in proportion to long arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Array elements that are added up in one go.
BLOCK = 512


def running_total(values: Column) -> Column:
    """The sums of the first 1, 2, 3, ... elements of an array of whole numbers.

    Adding to an array copies it. Sums are therefore built in blocks, and those of the blocks' totals
    after them, which keeps the work nearly in proportion to the array.
    """
    values = values.cast("array<bigint>")
    nothing = F.lit(0).cast("bigint")
    add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)),
    )
    before = F.aggregate(
        F.transform(blocks, lambda b: F.aggregate(b, nothing, lambda total, x: total + x)), F.array(nothing), add
    )
    sums = F.zip_with(blocks, before, lambda b, start: F.aggregate(b, F.array(start), add))
    return F.when(F.size(values) > 0, F.flatten(
        F.transform(F.filter(sums, lambda s: s.isNotNull()), lambda s: F.slice(s, F.lit(2), F.size(s)))
    )).otherwise(values)
