"""Test agreement dimension compaction and repair with handwritten cases and a brute-force reference."""

from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyvault.errors import DataQualityError
from tallyvault.operators import history, timeline
from tallyvault.operators.skew import HOT_KEY_ROWS_SETTING
from tallyvault.plans import history as jobs
from tallyvault.schemas import AGREEMENTS_SCHEMA, OPEN_END_DATE
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace, shared_folder
from tallyvault.sources.tables import read_table
from tests.support import assert_same_rows, day, make_df, settings, write_tables


def versions(*rows):
    """Build one client's dimension rows from (agreement, start, end, product, rate), with surrogate keys from 1."""
    return [
        (
            sk,
            agreement,
            day(start),
            day(end) if end else OPEN_END_DATE,
            20,
            product,
            rate and Decimal(rate),
        )
        for sk, (agreement, start, end, product, rate) in enumerate(rows, 1)
    ]


CLEAN_HISTORY = versions(
    (1, "2020-01-01", None, 10, "1"),
    (2, "2020-01-01", None, 10, "1"),
    (3, "2020-01-01", "2020-01-31", 10, "1"),
    (3, "2020-02-01", "2020-02-29", 10, "1"),
    (3, "2020-03-01", "2020-03-31", 11, "1"),
    (3, "2020-04-01", "2020-04-30", 10, "1"),
    (3, "2020-05-01", "2020-05-31", 10, "1"),
    (3, "2020-06-01", None, 10, "1"),
    (4, "2020-01-01", "2020-01-31", 10, None),
    (4, "2020-02-01", None, 10, None),
)


def test_compaction_merges_only_consecutive_identical_versions_per_agreement(
    spark, scratch
):
    expected = versions(
        (1, "2020-01-01", None, 10, "1"),
        (2, "2020-01-01", None, 10, "1"),
        (3, "2020-01-01", "2020-02-29", 10, "1"),
        (3, "2020-03-01", "2020-03-31", 11, "1"),
        (3, "2020-04-01", None, 10, "1"),
        (4, "2020-01-01", None, 10, None),
    )
    compacted_df = history.compact(
        make_df(spark, CLEAN_HISTORY[::-1], AGREEMENTS_SCHEMA), scratch
    )
    assert_same_rows(compacted_df, expected)
    assert_same_rows(history.compact(compacted_df, scratch), expected)
    assert (
        history.find_history_violations(compacted_df).isEmpty()
        and history.find_redundant_versions(compacted_df).isEmpty()
    )


def test_compaction_spans_gaps_and_uses_end_date_of_last_version(spark, scratch):
    rows = versions(
        (5, "2020-01-01", "2020-01-31", 10, "2"),
        (5, "2020-03-01", None, 10, "2"),
        (6, "2020-01-01", "2020-12-31", 10, "2"),
        (6, "2020-02-01", "2020-02-29", 10, "2"),
    )
    invalid_df = make_df(spark, rows, AGREEMENTS_SCHEMA)
    expected = versions(
        (5, "2020-01-01", None, 10, "2"), (6, "2020-01-01", "2020-02-29", 10, "2")
    )
    assert_same_rows(history.compact(invalid_df, scratch), expected)
    assert_same_rows(
        history.find_history_violations(invalid_df),
        [(1, "gap", 5, 2, 29), (3, "overlap", 6, 4, 335)],
    )


nullable_dates = st.none() | st.dates(day("2020-01-01"), day("2020-01-04"))


@given(
    states=st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 2]),
            nullable_dates,
            nullable_dates,
            st.sampled_from([None, 7, 7]),
        ),
        min_size=15,
        max_size=60,
    ),
    hot_key_rows=st.sampled_from([8, 1000]),
)
def test_compaction_matches_brute_force_reference(spark, states, hot_key_rows):
    def nulls_last(values):
        return [(value is None, value) for value in values]

    rows = [(sk, *state, 300, None) for sk, state in enumerate(states)]
    sorted_rows = sorted(rows, key=lambda row: nulls_last(row[1:]))
    runs = [
        list(run) for _, run in groupby(sorted_rows, key=lambda row: (row[1], row[4:]))
    ]
    expected = sorted(
        [(*run[0][1:3], *run[-1][3:]) for run in runs],
        key=lambda row: nulls_last(row[:3]),
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}), ScratchSpace(
        spark
    ) as scratch:
        compacted_df = history.compact(make_df(spark, rows, AGREEMENTS_SCHEMA), scratch)
        assert_same_rows(
            compacted_df, [(sk, *row) for sk, row in enumerate(expected, 1)]
        )


def test_repair_removes_all_violations_and_is_idempotent(spark, odd_dir, scratch):
    repaired_df = timeline.repair_and_compact(
        read_table(spark, odd_dir, "dim_dep_agreement"), scratch
    )
    assert (
        history.find_history_violations(repaired_df).isEmpty()
        and history.find_redundant_versions(repaired_df).isEmpty()
    )
    assert_same_rows(timeline.repair_and_compact(repaired_df, scratch), repaired_df)


def test_compaction_job_runs_once_and_leaves_no_intermediate_table(
    spark, odd_dir, tmp_path
):
    scratch_root = Location(spark, shared_folder(spark))
    paths_before = scratch_root.glob("*")
    data_dir = write_tables(tmp_path / "in", dim_dep_agreement=CLEAN_HISTORY)
    output_dir = tmp_path / "out"
    assert jobs.compact_history(spark, data_dir, str(output_dir)).count() == 6
    assert jobs.compact_history(spark, odd_dir, str(output_dir)).count() == 6
    assert [path.name for path in output_dir.iterdir()] == [
        "dim_dep_agreement_compacted"
    ]
    assert scratch_root.glob("*") == paths_before


def test_verification_passes_only_for_valid_history(spark, odd_dir, tmp_path):
    jobs.verify_compaction(
        spark, write_tables(tmp_path, dim_dep_agreement=CLEAN_HISTORY), enforce=True
    )
    with pytest.raises(DataQualityError, match="compaction_check: FAIL"):
        jobs.verify_compaction(spark, odd_dir, enforce=True)


def test_tracked_attributes_are_configurable(spark, tmp_path):
    data_dir = write_tables(tmp_path, dim_dep_agreement=CLEAN_HISTORY)
    periods_df = jobs.client_holding_periods(
        spark, data_dir, attributes=["client_id", "interest_rate"]
    )
    assert_same_rows(
        periods_df.select("agrmnt_id", "version_count"),
        [(1, 1), (2, 1), (3, 6), (4, 2)],
    )
