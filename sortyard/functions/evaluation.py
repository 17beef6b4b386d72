"""Helpers that control how Spark evaluates expensive or very large expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row, however it is used downstream.

    The optimiser inlines an ordinary column's expression into every filter on it, and into
    lambdas, where it is re-evaluated for each element. Generator output is not inlined.
    """
    return F.explode(F.array(expr))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR in a balanced tree that stays shallow for thousands of terms."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
