"""Transaction tables maintained from a change feed, where the latest message for an ID supersedes all earlier rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from tallyvault.incremental.keyed import KeyedTable
from tallyvault.operators.bloom import Sieve
from tallyvault.operators.feeds import MESSAGE_ORDER, get_latest_transactions
from tallyvault.operators.skew import HotKeys, salted_join
from tallyvault.schemas import (
    TRANSACTION_COLUMNS,
    TRANSACTION_FEED_SCHEMA,
    build_schema,
)
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

ID_COLUMN = "transaction_id"


def _is_later_than(applied_col: str) -> Column:
    """Check whether a message is newer than the one in the struct `applied_col`. Nulls sort first within a struct."""
    return struct(*MESSAGE_ORDER) > struct(
        *[col(applied_col)[name].alias(name) for name in MESSAGE_ORDER]
    )


class TransactionTable:
    """A date-partitioned table initialized from `initial_df`. A merge rewrites only the affected partitions.

    Each row stores the ordering columns of its source message, so merges are idempotent and
    order-independent.
    """

    def __init__(self, location: Location, initial_df: DataFrame):
        schema = build_schema(TRANSACTION_FEED_SCHEMA, merge_action=StringType())
        self._table = VersionedTable(location, schema, "date", gather=True)
        if not self._table.exists:
            null_metadata = {name: lit(None) for name in MESSAGE_ORDER}
            self._table.replace(
                initial_df.withColumns({**null_metadata, "merge_action": lit("kept")})
            )

    def read(self) -> DataFrame:
        """Return the transactions with their `merge_action`: `kept`, `updated` or `inserted`."""
        return self._table.read().select(*TRANSACTION_COLUMNS, "merge_action")

    def merge(self, feed_df: DataFrame, scratch: ScratchSpace) -> None:
        current_df = self._table.read()
        hot_keys = HotKeys(current_df, ID_COLUMN)
        matched_df = (
            hot_keys.join(
                current_df,
                feed_df.select(ID_COLUMN).distinct(),
                [ID_COLUMN],
                "left_semi",
            )
            .groupBy(ID_COLUMN)
            .agg(
                F.max(struct(*MESSAGE_ORDER)).alias("applied"),
                bool_or(col("merge_action") != "inserted").alias("was_stored"),
                # Wrap the date in a struct so that collect_set keeps nulls.
                collect_set(struct("date")).alias("places"),
            )
        )
        changes_df = scratch.store(
            get_latest_transactions(feed_df)
            .join(matched_df, ID_COLUMN, "left")
            .filter(_is_later_than("applied"))
            .withColumn(
                "merge_action", when(col("was_stored"), "updated").otherwise("inserted")
            )
            .drop("applied", "was_stored")
        )
        affected_dates = self._table.partitions_of(
            changes_df.select("date").union(changes_df.select(inline("places")))
        )
        if affected_dates:
            unchanged_df = hot_keys.join(
                self._table.read(affected_dates),
                changes_df.select(ID_COLUMN),
                [ID_COLUMN],
                "left_anti",
            )
            self._table.replace_partitions(
                unchanged_df.unionByName(changes_df.drop("places")), affected_dates
            )


class ChangeLog:
    """A log of transaction changes, stored as numbered steps of rows with `weight` 1 (insert) or -1 (retraction).

    Changes apply on top of the optional `initial_df` snapshot. Derived tables consume the log by requesting the changes
    after their last applied step, so no step is read twice. This class maintains one such table, `current`, which
    holds the latest message for each ID.
    """

    def __init__(self, location: Location, initial_df: DataFrame | None = None):
        self._stored = initial_df
        self._log = VersionedTable(
            location / "log",
            build_schema(
                TRANSACTION_FEED_SCHEMA, weight=IntegerType(), step=LongType()
            ),
        )
        self._latest = KeyedTable(
            location / "current", TRANSACTION_FEED_SCHEMA, ID_COLUMN
        )

    @property
    def last_step(self) -> int:
        return self._log.last_step

    def changes_after(self, step: int) -> DataFrame:
        return self._log.read_after(step)

    def current(self) -> DataFrame:
        """Return the current transactions with all steps applied."""
        latest_df = self._latest.read().select(*TRANSACTION_COLUMNS)
        if self._stored is None:
            return latest_df
        return latest_df.unionByName(
            salted_join(
                self._stored, latest_df.select(ID_COLUMN), ID_COLUMN, "left_anti"
            )
        )

    def record(self, feed_df: DataFrame, step: int, scratch: ScratchSpace) -> None:
        """Append messages newer than the latest logged message for their ID, and retract the rows they replace.

        No step is added if there are no newer messages.
        """
        self._catch_up()
        applied_df = self._latest.rows_of(feed_df, scratch).select(
            ID_COLUMN, struct(*TRANSACTION_FEED_SCHEMA.names).alias("applied")
        )
        upserts_df = scratch.store(
            get_latest_transactions(feed_df)
            .join(applied_df, ID_COLUMN, "left")
            .filter(_is_later_than("applied"))
        )
        if upserts_df.isEmpty():
            return
        retracted_df = upserts_df.filter(col("applied").isNotNull()).select("applied.*")
        if self._stored is not None:
            new_ids_df = upserts_df.filter(isnull("applied")).select(ID_COLUMN)
            candidates_df, _ = Sieve(new_ids_df, ID_COLUMN, scratch).split_and_store(
                self._stored, ID_COLUMN, scratch
            )
            snapshot_matches_df = salted_join(
                candidates_df, new_ids_df, ID_COLUMN, "left_semi"
            )
            retracted_df = retracted_df.unionByName(
                snapshot_matches_df, allowMissingColumns=True
            )
        inserted_df = upserts_df.drop("applied").withColumn("weight", lit(1))
        changes_df = inserted_df.unionByName(retracted_df.withColumn("weight", lit(-1)))
        self._log.append(changes_df.withColumn("step", lit(step)), step)
        self._catch_up()

    def _catch_up(self) -> None:
        """Apply the newest step to the `current` table if it is missing, for example after an interrupted run."""
        if self._latest.last_step < self.last_step:
            self._latest.put(
                self.changes_after(self._latest.last_step).filter(col("weight") > 0),
                self.last_step,
            )
