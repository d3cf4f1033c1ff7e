"""General-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row, even if a later filter references it.

    Predicate pushdown inlines a projected expression into every pushed filter, which doubles
    the cost of parsing. The optimizer does not push filters through a generator. Like any
    generator, the result must be a top-level output column.
    """
    return F.explode(F.array(expr))


def deterministic_bucket(df: DataFrame, n_buckets: int) -> Column:
    """Assign each row a zero-based hash bucket that is stable across task retries.

    Floating-point columns are excluded, as a recomputed sum may differ in its last digit.
    """
    hash_columns = (
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    )
    return F.pmod(F.hash(*hash_columns), F.lit(n_buckets))
