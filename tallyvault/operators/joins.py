"""Combining tables: null-safe joins, unions and size-checked broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20


def unique_column_name(rows: DataFrame, name: str) -> str:
    """`name`, lengthened until `rows` has no such column."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, on, how)`, except that a null key matches a null key."""
    twins = {name: unique_column_name(left, f"_right_{name}") for name in on}
    matches = [col(name).eqNullSafe(col(twin)) for name, twin in twins.items()]
    joined = left.join(right.withColumnsRenamed(twins), matches, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {name: coalesce(name, twin) for name, twin in twins.items()}
        )
    return joined.drop(*twins.values())


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of all `tables`, with columns matched by name and null where a table lacks one."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), tables
    )


def try_broadcast(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """`lookup` marked for broadcast, or None if it proves to have too many rows or bytes.

    The executors measure it, so it is computed once more when it is used and should be stored or cheap.
    """
    rows, size = lookup.agg(
        count("*"), zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    return (
        broadcast(lookup) if rows <= max_rows and size <= MAX_BROADCAST_BYTES else None
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """`lookup` to be broadcast if `try_broadcast` allows it, and otherwise as it is, to be shuffled."""
    small = try_broadcast(lookup, max_rows)
    return lookup if small is None else small
