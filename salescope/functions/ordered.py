"""Order-aware aggregates: first and last non-NULL value in export order.

Spark's ``first``/``last`` depend on the order rows reach a task, which a
shuffle does not preserve. These pick the value by an explicit order column
(``row_seq``) instead, and skip NULL values column by column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_null(value: Column | str, order: Column | str = "row_seq") -> Column:
    """The non-NULL ``value`` on the row with the smallest ``order``."""
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), _col(order)))


def last_non_null(value: Column | str, order: Column | str = "row_seq") -> Column:
    """The non-NULL ``value`` on the row with the largest ``order``."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), _col(order)))
