"""The trailing-count feature table, partitioned by period so that a change rewrites only the affected partitions."""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType

from tallyvault.functions.calendar import DAYS_PER_WEEK, explode_range
from tallyvault.incremental.transactions import ChangeLog
from tallyvault.operators.joins import union_by_name, try_broadcast
from tallyvault.operators.skew import get_task_count
from tallyvault.operators.trailing import trailing_count
from tallyvault.operators.user_days import (
    FEATURE_KEY,
    LookbackFeatures,
    filter_with_user_and_date,
    apply_per_user,
    trailing_sum,
)
from tallyvault.schemas import build_schema
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

FEATURE_SCHEMA = build_schema(
    transaction_id=StringType(), user_id=StringType(), date=DateType(), total=LongType()
)

# Supported partition granularities and their maximum length in days.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 31}

# If a revision affects at most this many users, all other users' rows are copied without a shuffle.
MAX_SINGLED_OUT_USERS = 1_000_000


def truncate_to_period(date_col: Column, unit: str) -> Column:
    return date_col if unit == "day" else trunc(date_col, unit)


@dataclass(frozen=True)
class FeatureRevision:
    """All old and new `rows` in the `periods` affected by a change, with `is_present`, `old_total` and `total` columns.

    If set, `sizes` gives an upper bound on each period's row count.
    """

    step: int
    periods: list[str]
    rows: DataFrame
    min_tasks: int = 1
    sizes: dict[str, int] | None = None

    def changed_rows(self) -> DataFrame:
        """Return the inserts (null `old_total`), updates and deletes (null `new_total`)."""
        new_total = when(col("is_present"), col("total"))
        changed_df = self.rows.filter(~new_total.eqNullSafe(col("old_total")))
        return changed_df.select(
            *FEATURE_KEY, "old_total", new_total.alias("new_total")
        )


def _recompute_totals(
    rows: DataFrame, look_back: LookbackFeatures, scratch: ScratchSpace
) -> DataFrame:
    """Merge stored rows (with `old_total`) and changes (with `is_present`), then recount the non-deleted rows."""
    is_present = coalesce(F.max("is_present"), lit(True))
    merged_df = rows.groupBy(*FEATURE_KEY).agg(
        F.max("old_total").alias("old_total"), is_present.alias("is_present")
    )
    if look_back.reads_rows_twice:
        merged_df = scratch.store(merged_df)
    weighted_df = merged_df.withColumn(
        "ids", (col("is_present") & col("transaction_id").isNotNull()).cast("int")
    )
    return look_back.add(
        weighted_df, {"total": trailing_sum("ids", DAYS_PER_WEEK)}, sums=["ids"]
    ).drop("ids")


class FeatureTable:
    """Trailing counts for every distinct (transaction ID, user, date), so revisions need no additional state."""

    def __init__(self, location: Location, stored_by: str = "month"):
        if stored_by not in PERIOD_DAYS:
            raise ValueError(
                f"a feature table is stored by one of {', '.join(PERIOD_DAYS)}"
            )
        self._unit = stored_by
        self._period = f"{stored_by}_start"
        schema = build_schema(FEATURE_SCHEMA, **{self._period: DateType()})
        self._table = VersionedTable(
            location, schema, self._period, gather=stored_by == "day"
        )

    @property
    def last_step(self) -> int:
        return self._table.last_step

    def has_period(self, period_start: date) -> bool:
        return str(period_start) in self._table.partitions

    def read(self) -> DataFrame:
        return self._table.read().drop(self._period)

    def build(self, transactions_df: DataFrame, step: int) -> None:
        """Compute the full table from `transactions_df`."""
        self._table.replace(self._placed(trailing_count(transactions_df)), step)

    def rebuild(self, transactions_df: DataFrame, period_start: date) -> None:
        """Recompute the partition for `period_start`, reading only that period and the preceding week."""
        first_day, last_day = (
            date_add(lit(period_start), days)
            for days in (-DAYS_PER_WEEK, PERIOD_DAYS[self._unit] - 1)
        )
        features_df = self._placed(
            trailing_count(
                transactions_df.filter(col("date").between(first_day, last_day))
            )
        )
        self._table.replace_partitions(
            features_df.filter(col(self._period) == period_start), [period_start]
        )

    def add(self, transactions_df: DataFrame, step: int) -> None:
        """Insert transactions and update the totals for the week following each one."""
        with ScratchSpace(transactions_df.sparkSession) as scratch:
            self.commit(
                self._revise(
                    transactions_df.select(*FEATURE_KEY, lit(True).alias("is_present")),
                    step,
                    scratch,
                )
            )

    def revision_from(
        self, change_log: ChangeLog, scratch: ScratchSpace
    ) -> FeatureRevision:
        """Materialize the revision for the unapplied steps of `change_log` without committing it."""
        revision = self._pending(change_log, scratch)
        return replace(revision, rows=scratch.store(revision.rows))

    def follow(self, change_log: ChangeLog, scratch: ScratchSpace) -> None:
        """Apply the pending steps of `change_log` without writing the revised rows twice."""
        self.commit(self._pending(change_log, scratch))

    def _pending(self, change_log: ChangeLog, scratch: ScratchSpace) -> FeatureRevision:
        is_present = (F.max(struct("step", "weight"))["weight"] > 0).alias("is_present")
        net_changes_df = scratch.store(
            change_log.changes_after(self.last_step)
            .groupBy(*FEATURE_KEY)
            .agg(is_present)
        )
        return self._revise(net_changes_df, change_log.last_step, scratch)

    def commit(self, revision: FeatureRevision) -> None:
        if revision.step > self.last_step:
            present_df = revision.rows.filter("is_present")
            self._table.replace_partitions(
                present_df,
                revision.periods,
                revision.step,
                revision.min_tasks,
                revision.sizes,
            )

    def _revise(
        self, changes_df: DataFrame, step: int, scratch: ScratchSpace
    ) -> FeatureRevision:
        changes_df = filter_with_user_and_date(changes_df)
        # Recomputing a period requires its own rows plus those of the preceding week.
        dependencies = (
            changes_df.groupBy("date")
            .count()
            .withColumn("ahead", explode_range(0, DAYS_PER_WEEK))
            .withColumn("reached", self._period_of(date_add("date", "ahead")))
            .withColumn("back", explode_range(0, DAYS_PER_WEEK))
            .groupBy(
                col("reached").cast("string"),
                self._period_of(date_sub("reached", "back")).cast("string"),
            )
            .agg(
                F.sum(
                    when(
                        (col("ahead") == 0) & (col("back") == 0), col("count")
                    ).otherwise(0)
                )
            )
            .collect()
        )
        affected_periods = sorted({period for period, _, _ in dependencies})
        input_periods = {period for _, period, _ in dependencies}
        stored_df = self._table.read(input_periods)
        old_totals_df = stored_df.select(*FEATURE_KEY, col("total").alias("old_total"))
        recompute_fn = partial(_recompute_totals, scratch=scratch)
        broadcast_users_df = None
        if input_periods & self._table.partitions:
            broadcast_users_df = try_broadcast(
                scratch.store(changes_df.select("user_id").distinct()),
                MAX_SINGLED_OUT_USERS,
            )
        if broadcast_users_df is None:
            revised_df = apply_per_user(
                union_by_name([old_totals_df, changes_df]), recompute_fn
            )
        else:
            unaffected_df = old_totals_df.join(
                broadcast_users_df, "user_id", "left_anti"
            )
            passthrough_df = unaffected_df.withColumns(
                {"is_present": lit(True), "total": col("old_total")}
            )
            affected_df = old_totals_df.join(broadcast_users_df, "user_id", "left_semi")
            revised_df = apply_per_user(
                union_by_name([affected_df, changes_df]), recompute_fn
            ).unionByName(passthrough_df)
        output_df = self._placed(revised_df).filter(
            col(self._period).cast("string").isin(affected_periods)
        )
        if not self._table.gather:
            return FeatureRevision(step, affected_periods, output_df)
        stored_counts_df = (
            stored_df.groupBy(self._period)
            .count()
            .select(col(self._period).cast("string"), "count")
        )
        row_counts = Counter(dict(stored_counts_df.collect()))
        for period, _, n_changes in dependencies:
            row_counts[period] += n_changes
        return FeatureRevision(
            step,
            affected_periods,
            output_df,
            get_task_count(row_counts.total()),
            {period: row_counts[period] for period in affected_periods},
        )

    def _placed(self, features_df: DataFrame) -> DataFrame:
        return features_df.withColumn(self._period, self._period_of(col("date")))

    def _period_of(self, date_col: Column) -> Column:
        return truncate_to_period(date_col, self._unit)
