"""Date periods that a day finds by equality.

A period is cut into blocks of 1, 2, 4, ... up to ``2 ** TOP`` days, each starting at a multiple of
its size, as few of them as can be. A day lies in one block of each size. So a day and a period
that holds it have exactly one block in common, and joining on blocks needs no comparison of
dates: rows grow with days plus periods, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The largest blocks have ``2 ** TOP`` days. Periods without an end need some dozens of them.
TOP = 10


def _block(number: Column, level: int) -> Column:
    return F.shiftleft(number, 4) + level


def day_blocks(day: Column) -> Column:
    """The blocks that a day lies in, one of each size."""
    return F.array(*[_block(F.shiftright(F.unix_date(day), level), level) for level in range(TOP + 1)])


def period_blocks(first: Column, last: Column) -> Column:
    """The blocks that make up the days from ``first`` to ``last``; none if ``last`` is earlier."""
    start, end = F.unix_date(first), F.unix_date(last) + 1

    def bounds(level: int) -> tuple[Column, Column]:
        """First block that begins in the period, and the one after the last that ends in it."""
        return F.shiftright(start + ((1 << level) - 1), level), F.shiftright(end, level)

    edges = []
    for level in range(TOP):
        # Two neighbours make a block of the next size, unless one of them is left alone.
        low, high = bounds(level)
        edges.append(F.when((low < high) & (low.bitwiseAND(1) == 1), _block(low, level)))
        edges.append(F.when((low < high) & (high.bitwiseAND(1) == 1), _block(high - 1, level)))
    low, high = bounds(TOP)
    whole = F.when(low < high, F.transform(F.sequence(low, F.greatest(low, high - 1)), lambda n: _block(n, TOP)))
    return F.concat(F.array_compact(F.array(*edges)), F.coalesce(whole, F.array().cast("array<int>")))
