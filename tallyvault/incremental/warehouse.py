"""Incremental maintenance of the transactions, users, agreements, report and feature tables from their change feeds.

Each table commits independently. A *snapshot*, written last, pins one version of each, so readers that use
`Warehouse.read` see all five tables change atomically and never see an interrupted refresh.

A refresh records transaction changes in a change log. The transactions, the feature table and the sums per category
and user are updated from that log, rewriting only the affected periods. The sums include inactive users, so a status
change adds a user's entire history to the report, or removes it, without rescanning their transactions.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType

from tallyvault.errors import SchemaError
from tallyvault.incremental.agreements import AgreementHistory
from tallyvault.incremental.features import (
    FEATURE_SCHEMA,
    FeatureTable,
    truncate_to_period,
)
from tallyvault.incremental.report import (
    USER_TOTALS_SCHEMA,
    compute_net_sums,
    compute_weighted_sums,
)
from tallyvault.incremental.transactions import ID_COLUMN, ChangeLog
from tallyvault.incremental.users import UserTable
from tallyvault.operators.bloom import Sieve
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.report import (
    aggregate_category_totals,
    filter_sums_by_active_users,
    with_amount_rank,
)
from tallyvault.operators.skew import salted_join
from tallyvault.schemas import (
    AGREEMENTS_SCHEMA,
    REPORT_SCHEMA,
    TRANSACTIONS_SCHEMA,
    USERS_SCHEMA,
    build_schema,
)
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace, releasing_scratch
from tallyvault.sources.versioned import (
    VersionedTable,
    get_latest_version,
    read_versioned,
    diff_versions,
)

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "users": USERS_SCHEMA,
    "agreements": AGREEMENTS_SCHEMA,
    "category_report": build_schema(REPORT_SCHEMA, amount_rank=LongType()),
    "trailing_count": FEATURE_SCHEMA,
}

# The initial load may have duplicate or null keys, so from the first refresh on these are stored as separate keyed
# tables.
_MERGED_TABLES = {"users": "merged_users", "agreements": "merged_agreements"}

_INITIAL_LOAD_STEP = 0


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the five tables: each one's directory under `location` and its version.

    The initial load has `number` 0.
    """

    location: Location
    number: int
    versions: dict[str, tuple[str, int]]

    def read(self, name: str) -> DataFrame:
        folder, version = self.versions[name]
        return read_versioned(
            self.location.spark, f"{self.location}/{folder}", version
        ).select(*SCHEMAS[name].names)

    def split_from(self, previous: "Snapshot", name: str) -> list[DataFrame]:
        """Return a table's rows in files unchanged since `previous`, its other old rows, and its other current rows."""
        if name in _MERGED_TABLES:
            current_df = self.read(name)
            return [current_df.limit(0), previous.read(name), current_df]
        (folder, version), (_, previous_version) = (
            self.versions[name],
            previous.versions[name],
        )
        diff_dfs = diff_versions(self.location / folder, previous_version, version)
        return [df.select(*SCHEMAS[name].names) for df in diff_dfs]

    def commit(self) -> None:
        (self.location / f"_snapshots/{self.number:012d}.json").create_text(
            json.dumps(self.versions)
        )


class Warehouse:
    """The five tables at `location`. Transactions and features are partitioned by `stored_by`: day, week or month."""

    def __init__(self, location: Location, stored_by: str = "month"):
        self._location, self._unit = location, stored_by
        self._features = FeatureTable(location / "trailing_count", stored_by)
        schema = build_schema(TRANSACTIONS_SCHEMA, period=DateType())
        self._transactions = VersionedTable(
            location / "transactions", schema, "period", gather=stored_by == "day"
        )
        self._sums = VersionedTable(location / "user_sums", USER_TOTALS_SCHEMA)

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        filenames = self._location.glob("_snapshots/*.json")
        if not filenames:
            return None
        versions = json.loads(
            (self._location / f"_snapshots/{filenames[-1]}").read_text()
        )
        return Snapshot(
            self._location, int(filenames[-1].removesuffix(".json")), versions
        )

    def read(self, name: str) -> DataFrame:
        return self._loaded().read(name)

    def load(
        self, transactions: DataFrame, users: DataFrame, agreements: DataFrame
    ) -> None:
        """Write the source tables as is and build the report and features. Rerunning resumes an interrupted load."""
        with releasing_scratch():
            if not self._transactions.exists:
                self._transactions.replace(
                    self._placed(transactions), _INITIAL_LOAD_STEP
                )
            for name, df in (("users", users), ("agreements", agreements)):
                if not self._plain(name).exists:
                    self._plain(name).replace(df)
            stored_df = self._transactions.read()
            if self._features.last_step < _INITIAL_LOAD_STEP:
                self._features.build(stored_df, _INITIAL_LOAD_STEP)
            if not self._sums.exists:
                self._sums.append(
                    compute_weighted_sums(stored_df.withColumn("weight", lit(1))),
                    _INITIAL_LOAD_STEP,
                )
            if not self._plain("category_report").exists:
                self._store_report(self._plain("users").read())
        self._snapshot(0, {}).commit()

    def apply(
        self,
        transaction_feed: DataFrame,
        user_feed: DataFrame,
        agreement_feed: DataFrame,
    ) -> Snapshot:
        """Apply valid feed messages, which may be duplicated or out of order.

        The changes become visible once the returned snapshot is committed.
        """
        snapshot_number = self._loaded().number + 1
        location = self._location
        with releasing_scratch():
            scratch = ScratchSpace(location.spark)
            change_log = ChangeLog(
                location / "transaction_changes",
                self._transactions.read().drop("period"),
            )
            # Finish any step left by an interrupted run first, so that at most one step is ever pending.
            self._follow(change_log, scratch)
            change_log.record(
                transaction_feed,
                max(change_log.last_step, _INITIAL_LOAD_STEP) + 1,
                scratch,
            )
            self._follow(change_log, scratch)

            users = UserTable(
                location / _MERGED_TABLES["users"], self._plain("users").read()
            )
            users.merge(user_feed)
            self._store_report(users.read())

            agreements = AgreementHistory(
                location / _MERGED_TABLES["agreements"], location / "agreement_states"
            )
            agreements.start_from(self._plain("agreements").read())
            agreements.merge_with_keys(agreement_feed, scratch)
        return self._snapshot(snapshot_number, _MERGED_TABLES)

    def _follow(self, change_log: ChangeLog, scratch: ScratchSpace) -> None:
        step = change_log.last_step
        if self._transactions.last_step < step:
            changes_df = self._placed(
                change_log.changes_after(self._transactions.last_step)
            )
            inserts_df = changes_df.filter(col("weight") > 0)
            periods = self._transactions.partitions_of(changes_df)
            # The log retracts every stored row of a replaced ID. Rows with other IDs are not shuffled.
            replaced_ids = scratch.store(
                changes_df.filter(col("weight") < 0).select(ID_COLUMN).distinct()
            )
            bloom = Sieve(replaced_ids, ID_COLUMN, scratch)
            candidates_df, unchanged_df = bloom.split_and_store(
                self._transactions.read(periods), ID_COLUMN, scratch
            )
            unmatched_df = salted_join(
                candidates_df, replaced_ids, ID_COLUMN, "left_anti"
            )
            self._transactions.replace_partitions(
                union_by_name([unchanged_df, unmatched_df, inserts_df]), periods, step
            )
        if self._sums.last_step < step:
            self._sums.append_and_fold(
                compute_weighted_sums(change_log.changes_after(self._sums.last_step)),
                step,
            )
        if self._features.last_step < step:
            self._features.follow(change_log, scratch)

    def _store_report(self, users: DataFrame) -> None:
        totals_df = aggregate_category_totals(
            filter_sums_by_active_users(compute_net_sums(self._sums.read()), users)
        )
        self._plain("category_report").replace(with_amount_rank(totals_df))

    def _loaded(self) -> Snapshot:
        if (snapshot := self.latest()) is None:
            raise SchemaError(f"the warehouse {self._location} has not been loaded")
        return snapshot

    def _snapshot(self, number: int, folder_overrides: dict[str, str]) -> Snapshot:
        folders = {name: folder_overrides.get(name, name) for name in SCHEMAS}
        versions = {
            name: (folder, get_latest_version(self._location / folder))
            for name, folder in folders.items()
        }
        return Snapshot(self._location, number, versions)

    def _plain(self, name: str) -> VersionedTable:
        return VersionedTable(self._location / name, SCHEMAS[name])

    def _placed(self, transactions: DataFrame) -> DataFrame:
        return transactions.withColumn(
            "period", truncate_to_period(col("date"), self._unit)
        )
