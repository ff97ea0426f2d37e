"""Jobs on SCD Type 2 histories, mainly the agreement dimension: compaction, repair, audits and point-in-time reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyvault.operators import as_of, components, feeds, history, timeline
from tallyvault.operators.history import END, KEY, START
from tallyvault.plans.acceptance import publish_check_result
from tallyvault.schemas import TRACKED_ATTRIBUTES
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import create_table_if_absent, publish_table, read_table


def _read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_dep_agreement")


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge consecutive versions with the same client, product and rate, and reassign surrogate keys.

    Creates the table `dim_dep_agreement_compacted` if it does not exist.
    """
    target = resolve_output_folder(spark, output_dir) / "dim_dep_agreement_compacted"
    with ScratchSpace(spark) as scratch:
        return create_table_if_absent(
            target, lambda: history.compact(_read_dimension(spark, data_dir), scratch)
        )


def compaction_differences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the periods in which an agreement differs between the original and compacted dimensions.

    Reads the table `dim_dep_agreement_compacted`, creating it first if needed. The result is empty for a history
    with no gaps, overlaps or invalid intervals.
    """
    return history.differences(
        _read_dimension(spark, data_dir), compact_history(spark, data_dir, output_dir)
    )


def surrogate_key_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each old surrogate key to its key after compaction, for updating foreign keys that reference the dimension.

    Writes the table `surrogate_key_map`.
    """
    target = resolve_output_folder(spark, output_dir) / "surrogate_key_map"
    with ScratchSpace(spark) as scratch:
        return publish_table(
            target,
            history.build_surrogate_key_map(_read_dimension(spark, data_dir), scratch),
        )


def smooth_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and compact the dimension so that no agreement has gaps, overlaps or redundant versions.

    Writes the table `dim_dep_agreement_smooth`. Versions with a null agreement or start date go to `unplaced_versions`.
    """
    output = resolve_output_folder(spark, output_dir)
    dimension = _read_dimension(spark, data_dir)
    publish_table(
        output / "unplaced_versions", dimension.filter(~timeline.is_placeable())
    )
    with ScratchSpace(spark) as scratch:
        return publish_table(
            output / "dim_dep_agreement_smooth",
            timeline.repair_and_compact(dimension, scratch),
        )


def verify_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Report what compaction removes per agreement, and check that each resulting history passes `is_smooth`.

    Writes the table `compaction_check` and an overall pass/fail result. With `enforce`, a failed check fails the job.
    """
    compaction_stats = history.compaction_effect(_read_dimension(spark, data_dir))
    return publish_check_result(
        resolve_output_folder(spark, output_dir) / "compaction_check",
        compaction_stats,
        col("is_smooth"),
        enforce,
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps, overlaps, and inverted or incomplete validity intervals of the dimension."""
    return history.find_history_violations(_read_dimension(spark, data_dir))


def redundant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions that are redundant because no tracked attribute changed."""
    return history.find_redundant_versions(_read_dimension(spark, data_dir))


def run_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each version as the only, first, last or an interior version in its run of unchanged attributes."""
    return history.classify_run_positions(_read_dimension(spark, data_dir))


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview compaction by listing each run of two or more versions with its first and last surrogate keys."""
    multi_version_runs = history.runs(_read_dimension(spark, data_dir)).filter(
        col("version_count") > 1
    )
    return multi_version_runs.select(
        "first_sk", "last_sk", KEY, START, END, *TRACKED_ATTRIBUTES, "version_count"
    )


def client_holding_periods(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Compact the history on `attributes` only. The default gives the periods in which each client held an agreement."""
    periods = history.runs(_read_dimension(spark, data_dir), attributes)
    return periods.select("first_sk", KEY, *attributes, START, END, "version_count")


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of the dimension with the agreement, attribute, change date, and old and new values."""
    return history.find_attribute_changes(_read_dimension(spark, data_dir))


def agreements_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2023, 12, 31)
) -> DataFrame:
    """Return the version of each agreement that was effective on `day`."""
    return as_of.get_versions_as_of(_read_dimension(spark, data_dir), day)


def product_month_end_report(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2015, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Report the agreement count, distinct clients and mean interest rate per product at each month end."""
    return as_of.build_month_end_report(
        _read_dimension(spark, data_dir), first_month, last_month
    )


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked, directly or transitively, by having held the same agreement."""
    return components.find_connected_groups(
        _read_dimension(spark, data_dir), "client_id", KEY, ScratchSpace(spark)
    )


def user_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert status messages into contiguous active and inactive periods per user."""
    return timeline.build_status_periods(
        feeds.get_status_changes(read_table(spark, data_dir, "user_feed"))
    )
