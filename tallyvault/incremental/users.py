"""The user table, maintained incrementally from status messages, and stable surrogate keys for users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, when
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from tallyvault.incremental.keyed import KeyedTable
from tallyvault.operators.feeds import STATUS_ORDER, is_usable_status
from tallyvault.operators.ordering import asc_nulls_last, number_rows
from tallyvault.operators.winners import get_max_row_per_key
from tallyvault.schemas import USER_FEED_SCHEMA, build_schema
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

ACTIVE_USERS_SCHEMA = build_schema(user_id=StringType(), changed_on=DateType())


def _get_latest_user_rows(rows: DataFrame) -> DataFrame:
    # Initial rows have no dates, so any message supersedes them. Ties break on `is_active`: true > false > null.
    return get_max_row_per_key(
        rows,
        ["user_id"],
        [*STATUS_ORDER, "is_active"],
        was_stored=bool_or("was_stored"),
    )


class UserTable:
    """A table with one row per user, initialized from `initial_df`.

    Each row stores the ordering columns of its source message, so merges are idempotent and order-independent.
    """

    def __init__(self, location: Location, initial_df: DataFrame):
        self._table = KeyedTable(
            location,
            build_schema(USER_FEED_SCHEMA, was_stored=BooleanType()),
            "user_id",
        )
        if not self._table.exists:
            valid_users_df = initial_df.filter(col("user_id").isNotNull())
            self._table.merge(
                valid_users_df.withColumn("was_stored", lit(True)),
                _get_latest_user_rows,
            )

    def merge(self, feed_df: DataFrame, step: int | None = None) -> None:
        """Merge status messages. Step numbers, if provided, start at 1, and already applied steps are skipped."""
        self._table.merge(
            feed_df.filter(is_usable_status()).withColumn("was_stored", lit(False)),
            _get_latest_user_rows,
            step,
        )

    def publish_active(self, target: KeyedTable) -> None:
        """Sync the active users to `target`, a table with `ACTIVE_USERS_SCHEMA`."""
        target.follow(self._table, col("is_active"))

    def read(self) -> DataFrame:
        """Return each user's `user_id`, `is_active`, `changed_on` (from the latest message) and `merge_action`."""
        merge_action = (
            when(isnull("feed_id"), "kept")
            .when(col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            "user_id", "is_active", "changed_on", merge_action.alias("merge_action")
        )


class UserIdDictionary:
    """A mapping of user IDs to consecutive surrogate keys starting at 1. It is append-only, so keys stay valid."""

    def __init__(self, location: Location):
        self._table = VersionedTable(
            location, build_schema(user_id=StringType(), user_no=LongType())
        )

    def of(self, user_ids_df: DataFrame) -> DataFrame:
        """Return the `user_no` for each of the distinct IDs in `user_ids_df`. New IDs get the next available keys."""
        existing_df = self._table.read()
        with ScratchSpace(user_ids_df.sparkSession) as scratch:
            new_users_df = number_rows(
                user_ids_df.join(existing_df, "user_id", "left_anti"),
                asc_nulls_last(["user_id"]),
                "user_no",
                scratch,
            )
            self._table.append_and_fold(
                new_users_df.withColumn("user_no", col("user_no") + existing_df.count())
            )
        return self._table.read().join(user_ids_df, "user_id", "left_semi")
