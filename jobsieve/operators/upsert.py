"""Upsert rows into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, when

CHANGE_TYPES = ("inserted", "updated", "kept")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``target``; both must have at most one row per non-null key.

    New keys are inserted as whole rows. For matched keys, ``update_cols`` (by default all non-key
    columns) are overwritten, even with nulls. The result has the target's columns plus a ``change``
    column holding one of `CHANGE_TYPES`. Keys are unique on both sides, so the join is not skewed.
    """
    value_cols = [name for name in target.columns if name not in keys]
    update_cols = value_cols if update_cols is None else update_cols
    old, new = col("old"), col("new")

    def merge_column(name: str) -> Column:
        if name in keys:
            return col(name)
        use_new = new.isNotNull() if name in update_cols else old.isNull()
        return when(use_new, new[name]).otherwise(old[name]).alias(name)

    joined = target.select(*keys, struct(*value_cols).alias("old")).join(
        updates.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    change = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return joined.select(*map(merge_column, target.columns), change.alias("change"))


def change_counts() -> dict[str, Column]:
    """Return aggregate expressions that count each change type in the result of `upsert`."""
    return {change: count_if(col("change") == change) for change in CHANGE_TYPES}
