"""Slot pivots: one column per recency rank, as conditional aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slot_columns(value: Column, rank: Column, n: int, name: str,
                 start: int = 1, cond: Column | None = None) -> list[Column]:
    """max(value where rank == i) for i = start..start+n-1, named f"{name}_{i}".

    Each (group, rank) pair holds at most one row, so max picks that row's value;
    missing ranks give NULL. The schema is fixed by n, not by the data.
    """
    out = []
    for i in range(start, start + n):
        hit = rank == i
        if cond is not None:
            hit = hit & cond
        out.append(F.max(F.when(hit, value)).alias(f"{name}_{i}"))
    return out
