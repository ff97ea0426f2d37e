"""Streaming updates to the user and agreement dimensions. Merges are idempotent by batch id, so replays are safe."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.incremental.agreements import AgreementHistory
from tallyvault.incremental.keyed import KeyedTable
from tallyvault.incremental.users import ACTIVE_USERS_SCHEMA, UserTable
from tallyvault.operators.timeline import is_placeable
from tallyvault.schemas import AGREEMENT_FEED_SCHEMA, AGREEMENTS_SCHEMA
from tallyvault.sources.scratch import resolve_output_folder
from tallyvault.sources.tables import read_table
from tallyvault.sources.versioned import VersionedTable
from tallyvault.streaming.runner import FILES_PER_BATCH, LandingZone


def stream_user_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the set of active users from the stream of status changes.

    Publishes the active users to `live_users/table` after each batch. `live_users/statuses` stores every user's status.
    """
    folder = resolve_output_folder(spark, output_dir) / "live_users"
    users_table = UserTable(
        folder / "statuses", read_table(spark, data_dir, "bank_users")
    )
    active_users_table = KeyedTable(folder / "table", ACTIVE_USERS_SCHEMA, "user_id")
    users_table.publish_active(active_users_table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        users_table.merge(batch_df, batch_id + 1)
        users_table.publish_active(active_users_table)

    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    feed_df = landing_zone.watch("user_feed")
    landing_zone.run_batches(feed_df, process_batch, folder / "checkpoint", interval)
    return active_users_table.read()


def stream_agreement_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Build the agreement history from the state feed, keeping it contiguous and compacted after every batch.

    Writes under `live_agreements`: the history to `table`, its source states to `states`, and messages with no
    agreement id or start date to `set_aside`.
    """
    folder = resolve_output_folder(spark, output_dir) / "live_agreements"
    history = AgreementHistory(
        folder / "table", folder / "states", AGREEMENTS_SCHEMA[1:]
    )
    quarantine_table = VersionedTable(folder / "set_aside", AGREEMENT_FEED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append_and_fold(batch_df.filter(~is_placeable()), batch_id)
        history.merge(batch_df, batch_id)

    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    feed_df = landing_zone.watch("agreement_feed")
    landing_zone.run_batches(feed_df, process_batch, folder / "checkpoint", interval)
    return history.versions()
