"""Array expressions that scale near-linearly with array length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive scan (prefix sums by default) of non-negative integers in log2(n) stride-doubling passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = F.expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return let(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda s: s < F.size(arr)), arr, scan_step
        ),
    )


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
