"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, with nulls sorting lowest.

    `aggregates` are computed over all rows of the key and added to the result, replacing columns of the same name.
    Unlike a ranking window, this reduces each task's rows to one per key before the shuffle (partial aggregation).
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    # Structs compare field by field, so the maximum struct is the top-ranked row.
    max_row = F.max(struct(*order_by, *other_cols)).alias("_winner")
    aggregated_df = df.groupBy(*keys).agg(
        max_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    new_cols = [name for name in aggregates if name not in df.columns]
    return aggregated_df.select(*keys, "_winner.*", *aggregates).select(
        *df.columns, *new_cols
    )
