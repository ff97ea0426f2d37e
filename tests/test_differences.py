"""Test table diffs against in-memory row counts, and check their scan and shuffle costs."""

from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, StringType

from tallyvault.operators.differences import BUCKETS, count_changes, diff_row_counts
from tallyvault.schemas import build_schema
from tests.support import assert_same_rows, make_df, measured, rows_of

SCHEMA = build_schema(sign=IntegerType(), bucket=IntegerType(), checksum=StringType())
NULLABLE_INTS = st.sampled_from([None, 0, 1])
TABLE_ROWS = st.lists(
    st.tuples(NULLABLE_INTS, NULLABLE_INTS, st.sampled_from([None, "", "a"])),
    max_size=30,
)


@pytest.mark.parametrize("sieved", [False, True])
@given(
    left=TABLE_ROWS,
    right=TABLE_ROWS,
    buckets=st.sampled_from([1, BUCKETS]),
    clustered_by=st.sampled_from([None, "sign"]),
)
@example(left=[(None, 1, "a")], right=[(1, None, "a")], buckets=1, clustered_by=None)
@example(left=[(0, 0, "")] * 2, right=[(1, 1, "")] * 2, buckets=1, clustered_by=None)
def test_diff_finds_all_rows_with_mismatched_counts(
    spark, sieved, left, right, buckets, clustered_by
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "tallyvault.operators.differences._is_worth_sieving", lambda _: sieved
        )
        patch.setattr("tallyvault.operators.differences.BUCKETS", buckets)
        diff_df = diff_row_counts(
            make_df(spark, left, SCHEMA),
            make_df(spark, right, SCHEMA),
            "old",
            "new",
            clustered_by,
        )
    old_counts = Counter(left)
    new_counts = Counter(right)
    assert_same_rows(
        diff_df,
        [
            (*row, old_counts[row], new_counts[row])
            for row in old_counts | new_counts
            if old_counts[row] != new_counts[row]
        ],
    )


def test_count_changes_counts_each_duplicate_row(spark):
    before = [(1, 1, "a")] * 3 + [(None, None, None)]
    after = [(1, 1, "a"), (None, None, None), (0, 0, "")]
    assert rows_of(
        count_changes(make_df(spark, before, SCHEMA), make_df(spark, after, SCHEMA))
    ) == [(4, 3, 1, 2)]


@pytest.mark.parametrize("old, new", [(0, 0), (0, 2), (3, 0), (2, 2)])
def test_count_changes_handles_empty_tables_and_duplicate_null_rows(spark, old, new):
    before_df, after_df = (
        make_df(spark, [(None, None, None)] * num_rows, SCHEMA)
        for num_rows in (old, new)
    )
    assert rows_of(count_changes(before_df, after_df, "sign")) == [
        (old, new, max(new - old, 0), max(old - new, 0))
    ]


def test_count_changes_needs_no_extra_scan_for_row_totals(spark):
    num_rows = 100_000
    with measured(spark) as metrics:
        assert rows_of(
            count_changes(spark.range(num_rows), spark.range(1, num_rows + 2))
        ) == [(num_rows, num_rows + 1, 2, 1)]
    assert metrics["rows_read"] < 4.5 * num_rows


def test_single_changed_row_shuffles_only_checksums_and_two_buckets(spark):
    num_rows, num_partitions = 1_000_000, 2
    left_df = spark.range(0, num_rows, numPartitions=num_partitions).selectExpr(
        "id", "id % 7 AS value"
    )
    right_df = left_df.selectExpr("id", "if(id = 70, -1, value) AS value")
    with measured(spark) as metrics:
        assert_same_rows(
            diff_row_counts(left_df, right_df, "old", "new"),
            [(70, 0, 1, 0), (70, -1, 0, 1)],
        )
    assert (
        metrics["rows_shuffled"] < 2 * num_partitions * BUCKETS + 5 * num_rows / BUCKETS
    )


@pytest.mark.parametrize("size", [100_000, 2_000_000])
def test_buckets_with_one_difference_shuffle_only_the_differing_rows(spark, size):
    left_df = spark.range(size).selectExpr("id", "id % 7 AS value")
    modified_df = left_df.filter("id != 5").selectExpr(
        "id", "if(id = 70, -1, value) AS value"
    )
    diff_df = diff_row_counts(
        left_df, modified_df.union(spark.range(3).selectExpr("7L", "0L")), "old", "new"
    )
    expected = [(5, 5, 1, 0), (7, 0, 1, 4), (70, 0, 1, 0), (70, -1, 0, 1)]
    with measured(spark) as metrics:
        assert_same_rows(diff_df, expected)
    assert metrics["rows_shuffled"] <= sum(old + new for *_, old, new in expected)


def test_sparse_diff_fully_shuffles_only_buckets_with_multiple_differences(spark):
    num_rows, num_deleted = 1_000_000, 500
    left_df = spark.range(num_rows)
    diff_df = diff_row_counts(
        left_df, left_df.filter(f"id % {num_rows // num_deleted} != 0"), "old", "new"
    )
    with measured(spark) as metrics:
        assert_same_rows(
            diff_df,
            [(row_id, 1, 0) for row_id in range(0, num_rows, num_rows // num_deleted)],
        )
    assert metrics["rows_shuffled"] < 2 * num_rows * (num_deleted / BUCKETS) ** 2


def test_diff_shuffles_hashes_instead_of_full_rows_when_all_buckets_differ(
    spark, monkeypatch
):
    def measure_shuffle_bytes(min_rows_spared: int) -> int:
        monkeypatch.setattr(
            "tallyvault.operators.differences.MIN_ROWS_SPARED", min_rows_spared
        )
        with measured(spark) as metrics:
            diff_df = diff_row_counts(
                left_df, left_df.filter("id % 20 != 0"), "old", "new"
            ).drop("text")
            assert_same_rows(
                diff_df, [(row_id, 1, 0) for row_id in range(0, num_rows, 20)]
            )
        return metrics["bytes_shuffled"]

    num_rows = 400_000
    left_df = spark.range(num_rows).selectExpr("id", "sha2(string(id), 256) AS text")
    assert (
        measure_shuffle_bytes(min_rows_spared=0)
        < measure_shuffle_bytes(min_rows_spared=2 * num_rows) / 4
    )


def test_diff_skips_hash_scan_when_tables_differ_widely(spark, monkeypatch):
    monkeypatch.setattr("tallyvault.operators.differences.MIN_ROWS_SPARED", 0)
    monkeypatch.delattr("tallyvault.operators.differences.Sieve")
    assert (
        diff_row_counts(
            spark.range(100_000), spark.range(50_000, 150_000), "old", "new"
        ).count()
        == 100_000
    )


def test_clustered_diff_does_not_shuffle_unchanged_days(spark):
    left_df = spark.range(400_000).selectExpr("id", "id DIV 20000 AS day")
    diff_df = diff_row_counts(
        left_df, left_df.filter("day < 19"), "old", "new", clustered_by="day"
    )
    with measured(spark) as metrics:
        assert diff_df.count() == 20_000
    assert metrics["rows_shuffled"] < 21_000
