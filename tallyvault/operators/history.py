"""Compaction and auditing of the agreement dimension, an SCD Type 2 table of versions with validity dates.

An agreement's versions are ordered by `VERSION_ORDER`, nulls last. A *run* is a maximal sequence of
consecutive versions with equal tracked attributes, regardless of gaps or overlaps between them.
Attribute comparisons are null-safe, and reverting to an earlier value starts a new run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    date_from_unix_date,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    unix_date,
    when,
    zeroifnull,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.ordering import (
    OrderedGroups,
    asc_nulls_last,
    differs_from,
    number_rows,
)
from tallyvault.operators.skew import salted_join
from tallyvault.schemas import AGREEMENTS_SCHEMA, TRACKED_ATTRIBUTES
from tallyvault.sources.scratch import ScratchSpace

KEY = "agrmnt_id"
START = "actual_from_dt"
END = "actual_to_dt"
VERSION_ORDER = [START, END, *TRACKED_ATTRIBUTES, "sk"]

CHANGE_FLAGS = {
    "client_id": "client_changed",
    "product_id": "product_changed",
    "interest_rate": "rate_changed",
}


def _order_versions(history: DataFrame) -> OrderedGroups:
    return OrderedGroups(history, KEY, VERSION_ORDER)


def _collapse_runs(
    versions: DataFrame, attributes: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per run, from its first version's start to its last version's end (not the maximum end)."""
    return versions.groupBy(KEY, "run_no", *attributes).agg(
        min_by("sk", "position").alias("first_sk"),
        max_by("sk", "position").alias("last_sk"),
        min_by(START, "position").alias(START),
        max_by(END, "position").alias(END),
        count("*").alias("version_count"),
        *extra_aggs,
    )


def _number_runs(
    versions: DataFrame, attributes: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    collapsed = _collapse_runs(versions, attributes).select(
        KEY, START, END, "run_no", *attributes
    )
    return number_rows(
        collapsed, asc_nulls_last([KEY, START, END, "run_no"]), "sk", scratch
    )


def runs(
    history: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per run of equal `attributes`, with its dates, `first_sk`, `last_sk` and `version_count`."""
    return _collapse_runs(_order_versions(history).with_runs(attributes), attributes)


def compact(history: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge each run into one version and reassign surrogate keys 1 to N, ordered by agreement and validity dates."""
    versions = OrderedGroups(history, KEY, VERSION_ORDER, sorted_later=True).with_runs(
        TRACKED_ATTRIBUTES
    )
    return _number_runs(versions, TRACKED_ATTRIBUTES, scratch).select(
        *AGREEMENTS_SCHEMA.names
    )


def build_surrogate_key_map(history: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each version's `old_sk` to the `new_sk` of the row that `compact` merges it into."""
    run_key = concat_ws("/", KEY, "run_no").alias("run")
    versions = _order_versions(history).with_runs(TRACKED_ATTRIBUTES)
    versions = scratch.store(
        versions.select("sk", KEY, START, END, "run_no", "position")
    )
    new_keys = _number_runs(versions, [], scratch)
    old_keys = versions.select(col("sk").alias("old_sk"), KEY, run_key)
    return salted_join(
        old_keys, new_keys.select(run_key, col("sk").alias("new_sk")), "run"
    ).drop("run")


def find_redundant_versions(history: DataFrame) -> DataFrame:
    """Return the versions that change no tracked attribute, with the `previous_sk` of the version they duplicate."""
    return (
        _order_versions(history)
        .with_previous()
        .filter(~differs_from("previous", TRACKED_ATTRIBUTES))
        .select(*AGREEMENTS_SCHEMA.names, col("previous.sk").alias("previous_sk"))
    )


def classify_run_positions(history: DataFrame) -> DataFrame:
    """Flag whether each version starts or ends its run, and classify it as single, first, last or interior."""
    is_start = differs_from("previous", TRACKED_ATTRIBUTES)
    is_end = differs_from("next", TRACKED_ATTRIBUTES)
    position = (
        when(is_start & is_end, "single")
        .when(is_start, "first")
        .when(is_end, "last")
        .otherwise("interior")
    )
    return (
        _order_versions(history)
        .with_neighbours()
        .select(
            "sk",
            KEY,
            is_start.alias("is_run_start"),
            is_end.alias("is_run_end"),
            position.alias("run_position"),
        )
    )


def find_attribute_changes(history: DataFrame) -> DataFrame:
    """Return the versions that change a tracked attribute, with the old values and a change flag per attribute."""
    return (
        _order_versions(history)
        .with_previous()
        .filter(
            col("previous").isNotNull() & differs_from("previous", TRACKED_ATTRIBUTES)
        )
        .select(
            "sk",
            KEY,
            START,
            *TRACKED_ATTRIBUTES,
            *[
                col("previous")[name].alias(f"old_{name}")
                for name in TRACKED_ATTRIBUTES
            ],
            *[
                differs_from("previous", [name]).alias(flag)
                for name, flag in CHANGE_FLAGS.items()
            ],
        )
    )


def find_history_violations(history: DataFrame) -> DataFrame:
    """Return one row per version and integrity violation: `incomplete`, `inverted`, `gap` or `overlap`."""
    is_complete = col(KEY).isNotNull() & col(START).isNotNull() & col(END).isNotNull()
    incomplete = history.filter(~is_complete).select(
        "sk", lit("incomplete").alias("violation"), KEY
    )
    complete = history.filter(is_complete).select("sk", KEY, START, END)
    inverted = complete.filter(col(START) > col(END)).select(
        "sk",
        lit("inverted").alias("violation"),
        KEY,
        datediff(START, END).alias("day_count"),
    )
    gap_days = datediff(START, col("previous")[END]) - 1
    breaks = (
        OrderedGroups(complete, KEY, [START, END, "sk"])
        .with_previous()
        .filter(gap_days != 0)
        .select(
            col("previous.sk").alias("sk"),
            when(gap_days > 0, "gap").otherwise("overlap").alias("violation"),
            KEY,
            col("sk").alias("next_sk"),
            F.abs(gap_days).alias("day_count"),
        )
    )
    return breaks.unionByName(inverted, allowMissingColumns=True).unionByName(
        incomplete, allowMissingColumns=True
    )


def compaction_effect(history: DataFrame) -> DataFrame:
    """Count each agreement's versions and breaks before and after compaction, and flag if the result is contiguous.

    A break occurs when a version does not start the day after the previous one ends. Compaction preserves
    exactly those breaks that fall at the start of a run.
    """
    is_break = col("previous").isNotNull() & ~datediff(
        START, col("previous")[END]
    ).eqNullSafe(1)
    collapsed = _collapse_runs(
        _order_versions(history).with_runs(TRACKED_ATTRIBUTES),
        [],
        count_if(is_break).alias("breaks"),
        count_if(is_break & col("is_run_start")).alias("kept_breaks"),
    )
    is_valid_run = (col("kept_breaks") == 0) & (col(START) <= col(END)).eqNullSafe(True)
    return collapsed.groupBy(KEY).agg(
        F.sum("version_count").alias("versions_before"),
        count("*").alias("versions_after"),
        F.sum("breaks").alias("breaks_before"),
        F.sum("kept_breaks").alias("breaks_after"),
        bool_and(is_valid_run).alias("is_smooth"),
    )


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the maximal date ranges in which an agreement state is present in only one of the two histories.

    `difference` is `gained` if the state is only in `after`, and `lost` if it is only in `before`. A sweep line avoids
    exploding intervals into days: each interval emits +1 on its start date and -1 on the day after its end. These
    deltas are summed per state and day before the running total, so the window size is bounded by the date range.
    """
    state_cols = [KEY, *TRACKED_ATTRIBUTES]

    def to_deltas(history: DataFrame, side: str) -> DataFrame:
        valid_versions = history.filter(col(KEY).isNotNull() & (col(START) <= col(END)))
        # Use epoch days, because the day after the open-ended sentinel date is not a valid date.
        deltas = create_map(unix_date(START), lit(1), unix_date(END) + 1, lit(-1))
        return valid_versions.select(*state_cols, explode(deltas).alias("day", side))

    state_window = Window.partitionBy(*state_cols).orderBy("day")
    in_before, in_after = (
        zeroifnull(F.sum(side).over(state_window)) > 0 for side in ("before", "after")
    )
    difference = when(in_after & ~in_before, "gained").when(
        in_before & ~in_after, "lost"
    )
    return (
        union_by_name([to_deltas(before, "before"), to_deltas(after, "after")])
        .groupBy(*state_cols, "day")
        .agg(*sum_columns("before", "after"))
        .withColumn("difference", difference)
        .withColumn("previous", lag("difference").over(state_window))
        .filter(~col("difference").eqNullSafe(col("previous")))
        .withColumn("next_day", lead("day").over(state_window))
        .filter(col("difference").isNotNull())
        .select(
            *state_cols,
            "difference",
            date_from_unix_date("day").alias("first_date"),
            date_from_unix_date(col("next_day") - 1).alias("last_date"),
            (col("next_day") - col("day")).alias("day_count"),
        )
    )
