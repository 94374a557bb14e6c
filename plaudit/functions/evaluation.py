"""Helpers that prevent repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown without changing its value.

    Spark inlines a projected expression into every filter it pushes below the projection. Filters cannot be pushed
    below a generator they depend on, so an expensive parse runs once per row regardless of downstream filters.
    """
    return explode(array(expr))
