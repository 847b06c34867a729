"""Evaluating an expensive column once per row.

Catalyst inlines a projected expression into every later use: into filters pushed below the
projection, and into the lambdas of array functions, where subexpression elimination does not
reach. For costly expressions (parsing a body, cleaning text) that means evaluating them several
times per row. Exploding a one-element array (one output row per input row, nulls kept) turns
the value into a plain column that later steps read instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pinned(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` with column ``name`` holding ``expr``, evaluated once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def pinned_struct(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``columns``, all computed in one pinned struct."""
    typed = F.struct(*(c.alias(n) for n, c in columns.items()))
    return pinned(df, "_p", typed).select(
        *keep, *(F.col(f"_p.{n}").alias(n) for n in columns)
    )

