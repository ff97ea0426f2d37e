"""Order-dependent operations that avoid processing a skewed group, or the whole table, in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyvault.operators.joins import join_null_safe
from tallyvault.operators.skew import HotKeys
from tallyvault.sources.scratch import ScratchSpace

# Caps the number of split points, and therefore the size of every per-slice table broadcast here.
# Every row is assigned to a slice regardless of the number of split points.
MAX_SPLIT_POINTS = 50_000

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
ROW_INDEX_BITS = 33


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for `columns` with nulls last. Spark's default is nulls first."""
    return [F.asc_nulls_last(name) for name in columns]


def differs_from(neighbour_col: str, columns: Sequence[str]) -> Column:
    """Return whether the struct `neighbour_col` is null or differs from the current row in `columns` (null-safe)."""
    is_equal = col(neighbour_col).isNotNull()
    for name in columns:
        is_equal &= col(name).eqNullSafe(col(neighbour_col)[name])
    return ~is_equal


class OrderedGroups:
    """Skew-aware window operations, partitioned by `key` and ordered by `order_by`, which together must be unique.

    A regular window sorts each group in a single task. This class splits each hot key's rows at sampled split points
    into consecutive slices that are sorted in parallel. Values that cross slice boundaries (adjacent rows, running
    counts) are propagated through a table with one entry per slice. Without hot keys, a regular window is used.

    Set `sorted_later` if the result will be sorted by `key`, so that the window and the sort may share one shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        sorted_later: bool = False,
    ):
        self._key = key
        self._order = list(order_by)
        self._hot = HotKeys(rows, key)
        if self._hot:
            self._slice = [key, "_slice"]
            self._cuts, self._rows = self._cut(rows)
        else:
            self._slice = [key]
            self._rows = (
                rows.repartitionByRange(*asc_nulls_last([key]))
                if sorted_later
                else rows
            )
        self._in_slice = Window.partitionBy(*self._slice).orderBy(
            *asc_nulls_last(order_by)
        )

    def with_previous(self) -> DataFrame:
        """Add a `previous` struct with the preceding row's ordering columns, or null for a group's first row."""
        return self._with_previous(self._rows).drop("_slice")

    def with_neighbours(self) -> DataFrame:
        """Like `with_previous`, but also add the following row as `next`."""
        order_struct = struct(*self._order)
        neighbours_df = self._with_previous(
            self._rows.withColumn("next", lead(order_struct).over(self._in_slice))
        )
        if not self._hot:
            return neighbours_df
        next_slice_starts = (
            self._hot.hot_rows(self._rows)
            .groupBy(self._key, (col("_slice") - 1).alias("_slice"))
            .agg(F.min(self._sort_key()).alias("_after"))
        )
        return (
            join_null_safe(
                neighbours_df,
                _materialize_for_broadcast(next_slice_starts),
                self._slice,
                "left",
            )
            .withColumn("next", coalesce("next", self._row_of(col("_after"))))
            .drop("_slice", "_after")
        )

    def with_runs(self, attributes: Sequence[str]) -> DataFrame:
        """Split each group into runs: maximal sequences of consecutive rows with equal `attributes`.

        Adds `previous`, `is_run_start`, `run_no` (the 1-based run number within the group) and `position`
        (monotonically increasing within the group).
        """
        is_run_start = differs_from("previous", attributes)
        window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        runs = (
            self._with_previous(self._rows)
            .withColumn("is_run_start", is_run_start)
            .withColumns(
                {
                    "run_no": count_if("is_run_start").over(window),
                    "position": count("*").over(window),
                }
            )
        )
        if not self._hot:
            return runs
        cumulative_runs = F.sum("runs").over(
            Window.partitionBy(self._key).orderBy("_slice")
        )
        run_offsets = (
            self._with_previous(self._hot.hot_rows(self._rows))
            .groupBy(*self._slice)
            .agg(count_if(is_run_start).alias("runs"))
            .select(
                *self._slice, (cumulative_runs - col("runs")).alias("_earlier_runs")
            )
        )
        return (
            join_null_safe(
                runs, _materialize_for_broadcast(run_offsets), self._slice, "left"
            )
            .withColumn("run_no", col("run_no") + zeroifnull("_earlier_runs"))
            .withColumn(
                "position",
                col("position") + shiftleft(col("_slice").cast("long"), ROW_INDEX_BITS),
            )
            .drop("_slice", "_earlier_runs")
        )

    def _with_previous(self, rows: DataFrame) -> DataFrame:
        lagged = rows.withColumn(
            "previous", lag(struct(*self._order)).over(self._in_slice)
        )
        if not self._hot:
            return lagged
        # The row preceding a slice's first row is the split point itself.
        boundary_row = self._row_of(get("_cuts", col("_slice") - 1))
        joined = join_null_safe(lagged, self._cuts, [self._key], "left")
        return joined.withColumn("previous", coalesce("previous", boundary_row)).drop(
            "_cuts"
        )

    def _cut(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each hot key's sorted split points (`_cuts`), and `rows` with a `_slice` index.

        A row's slice index is the number of split points that sort before it.
        """
        rows_per_slice = max(
            2, self._hot.piece_rows, 2 * self._hot.estimated_rows // MAX_SPLIT_POINTS
        )
        split_points = _materialize_for_broadcast(
            self._hot.hot_rows(rows.sample(1 / rows_per_slice, seed=0))
            .limit(MAX_SPLIT_POINTS)
            .groupBy(self._key)
            .agg(sort_array(collect_list(self._sort_key())).alias("_cuts"))
        )
        sliced = join_null_safe(rows, split_points, [self._key], "left").withColumns(
            {
                "_slice": lit(0),
                "_sort_key": when(col("_cuts").isNotNull(), self._sort_key()),
            }
        )
        # Binary search over the split points, setting one bit of the slice index at a time.
        expected_splits = self._hot.estimated_rows // rows_per_slice + 1
        for bit in reversed(range((2 * expected_splits).bit_length())):
            candidate_slice = col("_slice") + (1 << bit)
            is_after_split = get("_cuts", candidate_slice - 1) < col("_sort_key")
            sliced = sliced.withColumn(
                "_slice", when(is_after_split, candidate_slice).otherwise(col("_slice"))
            )
        return split_points, sliced.drop("_cuts", "_sort_key")

    def _sort_key(self) -> Column:
        """Return a struct whose comparison order matches the row order, with nulls last."""
        return struct(
            *[
                expr
                for name in self._order
                for expr in (isnull(name).alias(f"no_{name}"), col(name))
            ]
        )

    def _row_of(self, sort_key: Column) -> Column:
        return sort_key.dropFields(*[f"no_{name}" for name in self._order])


def _materialize_for_broadcast(small_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of bounded size once, so that every use broadcasts the same rows."""
    return broadcast(
        small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column], name: str, scratch: ScratchSpace
) -> DataFrame:
    """Add a column `name` with global row numbers 1 to N, ordered by `order_by`.

    An unpartitioned window would sort the table in a single task. Instead, the sort is range-partitioned and each
    partition's row numbers are offset by the row count of the preceding partitions. The sorted rows are
    materialized first, because range boundaries are sampled and could change between evaluations.
    """
    sorted_df = scratch.store(
        rows.orderBy(*order_by).withColumns(
            {
                "_range": spark_partition_id(),
                name: monotonically_increasing_id() % (1 << ROW_INDEX_BITS) + 1,
            }
        )
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # One row per shuffle partition, so this is small enough to broadcast.
    offsets = broadcast(
        sorted_df.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    return (
        sorted_df.join(offsets, "_range")
        .withColumn(name, col(name) + col("_offset"))
        .drop("_range", "_offset")
    )
