"""Tests for the category report, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc

from tallyvault.incremental.users import UserIdDictionary
from tallyvault.operators import report
from tallyvault.operators.partials import (
    merge_partials,
    build_partial_reports,
    report_from_partials,
)
from tallyvault.plans import report as jobs
from tallyvault.schemas import REPORT_SCHEMA, TRANSACTIONS_SCHEMA, USERS_SCHEMA
from tallyvault.sources.tables import read_report_inputs
from tests.support import assert_same_rows, day, make_df, rows_of, write_tables

LARGE_AMOUNT = 2_000_000_000
USER_ROWS = [
    ("twice", True),
    ("twice", True),
    ("both", False),
    ("both", True),
    ("inactive", False),
    (None, True),
]


def make_transaction_row(user, amount, category, is_blocked=False, date="2023-03-01"):
    return "t", day(date), user, is_blocked, amount, category


TRANSACTION_ROWS = [
    *[
        make_transaction_row(user, LARGE_AMOUNT, 300)
        for user in ("twice", "twice", "both")
    ],
    make_transaction_row("twice", 50, 2),
    make_transaction_row("both", 70, 1),
    make_transaction_row("both", -20, 1),
    make_transaction_row("both", None, None),
    *[make_transaction_row(user, 999, 1) for user in ("inactive", "unknown", None)],
    *[make_transaction_row("twice", 999, 4, is_blocked) for is_blocked in (True, None)],
]


@pytest.fixture
def inputs(spark):
    return make_df(spark, TRANSACTION_ROWS, TRANSACTIONS_SCHEMA), make_df(
        spark, USER_ROWS, USERS_SCHEMA
    )


def test_duplicate_users_do_not_inflate_totals_and_ties_share_a_rank(inputs):
    ranked_df = report.with_amount_rank(report.category_report(*inputs))
    assert_same_rows(
        ranked_df,
        [
            (None, None, 1, 1),
            (300, 3 * LARGE_AMOUNT, 2, 2),
            (1, 50, 1, 3),
            (2, 50, 1, 3),
        ],
    )


def test_inner_join_fanout_inflates_amounts_but_not_user_counts(inputs):
    assert_same_rows(
        report.inner_join_report(*inputs),
        [(None, None, 1), (300, 5 * LARGE_AMOUNT, 2), (1, 50, 1), (2, 100, 1)],
    )


@pytest.mark.parametrize(
    "smallest_first, lines",
    [
        (False, [",,1", "300,6000000000,2", "1,50,1", "2,50,1"]),
        (True, ["1,50,1", "2,50,1", "300,6000000000,2", ",,1"]),
    ],
)
def test_published_report_sort_order(spark, tmp_path, smallest_first, lines):
    data_dir = write_tables(
        tmp_path / "in", bank_transactions=TRANSACTION_ROWS, bank_users=USER_ROWS
    )
    jobs.category_report(spark, data_dir, str(tmp_path), smallest_first)
    (part_file,) = (tmp_path / "category_report").glob("part-*")
    assert part_file.read_text().splitlines() == [
        "transaction_category_id,sum_amount,num_users",
        *lines,
    ]


def test_top_users_include_all_ties_at_the_cutoff(spark, scratch):
    amounts = {"a": 9, "b": 5, "c": 5, "d": 5, "e": 1}
    transactions_df = make_df(
        spark,
        [make_transaction_row(user, amount, 1) for user, amount in amounts.items()],
        TRANSACTIONS_SCHEMA,
    )
    top_users_df = report.rank_top_users(
        transactions_df,
        make_df(spark, [(user, True) for user in amounts], USERS_SCHEMA),
        2,
        scratch,
    )
    expected = [("a", 1, 25), ("b", 2, 25), ("c", 2, 25), ("d", 2, 25)]
    assert_same_rows(
        top_users_df.select("user_id", "user_rank", "category_amount"), expected
    )


def test_compare_reports_returns_each_verdict(spark):
    actual_df = make_df(
        spark, [(None, 90, 1), (1, 80, 1), (2, 70, 1), (3, 60, 2)], REPORT_SCHEMA
    )
    expected_df = make_df(
        spark, [(None, 90, 1), (2, 70, 1), (3, 60, 1), (4, 50, 1)], REPORT_SCHEMA
    )
    verdicts = dict(
        rows_of(
            report.compare_reports(actual_df, expected_df).select(
                "transaction_category_id", "verdict"
            )
        )
    )
    assert verdicts == {
        None: "equal",
        1: "unexpected",
        2: "order",
        3: "values",
        4: "missing",
    }


def test_merge_partials_is_associative_and_commutative(spark, odd_dir, scratch):
    transactions_df, users_df = read_report_inputs(spark, odd_dir)
    encoded_users_df = UserIdDictionary(scratch / "numbers").of(
        report.get_active_user_ids(users_df)
    )
    # Scale the surrogate keys so they span several bitmap buckets and hit bucket boundaries.
    encoded_users_df = encoded_users_df.withColumn("user_no", col("user_no") * 16_384)
    partials_df = build_partial_reports(
        transactions_df, encoded_users_df, batch=pmod(F.hash("transaction_id"), lit(3))
    )
    partials_df = scratch.store(partials_df)
    first_df, second_df, third_df = (
        partials_df.filter(col("batch") == batch_id) for batch_id in "012"
    )
    merged_df = report_from_partials(
        merge_partials(merge_partials(third_df.union(first_df)).unionByName(second_df))
    )
    assert_same_rows(merged_df, report_from_partials(partials_df))
    assert_same_rows(
        merged_df.drop("batch_count"), report.category_report(transactions_df, users_df)
    )


def test_user_surrogate_keys_are_stable_across_runs(spark, scratch):
    def encode_user_ids(*user_ids):
        ids_df = spark.createDataFrame(
            [(user_id,) for user_id in user_ids], "user_id string"
        )
        return dict(rows_of(UserIdDictionary(scratch / "numbers").of(ids_df)))

    assert encode_user_ids("d", "b") == {"b": 1, "d": 2}
    assert encode_user_ids("a", "d", "c") == {"a": 3, "c": 4, "d": 2}
    assert encode_user_ids("b") == {"b": 1}


def test_bitmaps_and_dictionary_are_much_smaller_than_id_lists(
    spark, medium_dir, scratch
):
    jobs.merge_partial_reports(spark, medium_dir, f"{scratch}/bitmaps")
    transactions_df, users_df = read_report_inputs(spark, medium_dir)
    sums_df = report.filter_sums_by_active_users(
        report.aggregate_user_sums(
            transactions_df, trunc("date", "month").alias("batch")
        ),
        users_df,
    )
    sums_df.drop("row_count").repartition("batch").write.partitionBy("batch").parquet(
        f"{scratch}/ids"
    )
    assert (scratch / "bitmaps").size() < (scratch / "ids").size() / 2


def test_incremental_run_reuses_stored_partials_for_earlier_months(spark, tmp_path):
    def run_job(dir_name, rows, since=None):
        data_dir = write_tables(
            tmp_path / dir_name, bank_transactions=rows, bank_users=USER_ROWS
        )
        return rows_of(
            jobs.merge_partial_reports(spark, data_dir, str(tmp_path / "out"), since)
        )

    initial_rows = [
        make_transaction_row("both", 1, 1, date="2024-01-31"),
        make_transaction_row("both", 10, 1, date="2024-02-01"),
    ]
    assert run_job("first", initial_rows) == [(1, 11, 1, 2)]
    recent_rows = [
        make_transaction_row("both", 100, 1, date="2024-02-01"),
        make_transaction_row("twice", 1000, 1, date="2024-03-01"),
    ]
    assert run_job("recent", recent_rows, since=day("2024-02-15")) == [(1, 1101, 2, 3)]
