"""Helpers that control how the Spark optimizer evaluates expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that uses it.

    A generator blocks predicate pushdown, and exploding a one-element array preserves the rows.
    """
    return F.explode(F.array(expression))
