"""Joins with a size-checked broadcast side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_lookup(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting the lookup only when counting it
    proves it small; otherwise both sides are shuffled on the key (AQE splits skewed keys)."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
