"""Add expensive columns without repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are used downstream.

    The optimizer inlines a regular column's expression into every filter on it, and does not
    eliminate common subexpressions inside lambdas. A generator acts as an optimization barrier.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline_outer(array(values)))
