"""Build SCD Type 2 histories from dated states, with no gaps, overlaps or redundant versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyvault.operators.history import END, KEY, START
from tallyvault.operators.ordering import asc_nulls_last, differs_from, number_rows
from tallyvault.operators.winners import get_max_row_per_key
from tallyvault.schemas import AGREEMENTS_SCHEMA, OPEN_END_DATE, TRACKED_ATTRIBUTES
from tallyvault.sources.scratch import ScratchSpace


def with_validity_periods(
    states: DataFrame, key: str, attributes: Sequence[str], final_end: Column
) -> DataFrame:
    """Flag the states that change `attributes` with `opens_period`, and set each state's period end date.

    `states` has one row per `key` and start date, so the number of dates bounds the window size. A period ends
    the day before the next one starts; the last period ends on `final_end`, evaluated on the last state.
    """
    key_window = Window.partitionBy(key).orderBy(START)
    state = struct(START, *attributes)
    period_end = when(isnull("next"), final_end).when(
        differs_from("next", attributes), date_sub(col("next")[START], 1)
    )
    return (
        states.withColumns(
            {
                "previous": lag(state).over(key_window),
                "next": lead(state).over(key_window),
            }
        )
        .withColumns(
            {
                "opens_period": differs_from("previous", attributes),
                "closes_on": period_end,
            }
        )
        .drop("previous", "next")
        .withColumn(
            END,
            coalesce(
                "closes_on", expr("lead(closes_on) IGNORE NULLS").over(key_window)
            ),
        )
        .drop("closes_on")
    )


def is_placeable() -> Column:
    """Return whether a version or message has a non-null agreement key and start date."""
    return col(KEY).isNotNull() & col(START).isNotNull()


def end_date_or_open_end(end_col: str) -> Column:
    """Return the end date, or `OPEN_END_DATE` if it is null or earlier than the start date."""
    return when(col(end_col) >= col(START), col(end_col)).otherwise(OPEN_END_DATE)


def repair_and_compact(history: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Repair and compact the dimension. Start dates take precedence over end dates; ties keep the highest `sk`."""
    states = get_max_row_per_key(history.filter(is_placeable()), [KEY, START], ["sk"])
    # Both the window and the row numbering reuse this range partitioning.
    states = states.repartitionByRange(*asc_nulls_last([KEY]))
    versions = with_validity_periods(
        states, KEY, TRACKED_ATTRIBUTES, end_date_or_open_end(END)
    ).filter("opens_period")
    numbered = number_rows(
        versions.drop("sk", "opens_period"), asc_nulls_last([KEY, START]), "sk", scratch
    )
    return numbered.select(*AGREEMENTS_SCHEMA.names)


def build_status_periods(status_changes: DataFrame) -> DataFrame:
    """Build alternating active and inactive periods from one status row per user and `changed_on`."""
    states = status_changes.select(
        "user_id", col("changed_on").alias(START), "is_active"
    )
    periods = with_validity_periods(
        states, "user_id", ["is_active"], lit(OPEN_END_DATE)
    ).filter("opens_period")
    return periods.select("user_id", START, END, "is_active")
