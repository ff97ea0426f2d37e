"""Tests that streaming results match batch despite out-of-order rows, duplicates and a crash before each commit."""

from functools import partial

import pytest
from pyspark.sql.functions import xxhash64

from tallyvault.formats import TRANSACTIONS_CSV
from tallyvault.incremental.agreements import AgreementHistory
from tallyvault.operators import feeds, history, report, trailing, user_days
from tallyvault.plans import merges
from tallyvault.schemas import TRANSACTION_COLUMNS
from tallyvault.sources.tables import read_report_inputs, read_table
from tallyvault.sources.versioned import read_versioned
from tallyvault.streaming import alerts, dimensions, ingest, reports, transactions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    run_with_crashes,
    settings,
    uid,
    write_tables,
)

STREAMED_TABLES = (
    "bank_transactions",
    "transaction_feed",
    "user_feed",
    "agreement_feed",
)
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    tables = generate_edge_case_tables(seed=1)
    for batch in range(NUM_BATCHES):
        write_tables(
            landing_dir,
            **{name: tables[name][batch::NUM_BATCHES] for name in STREAMED_TABLES},
        )
    return write_tables(
        landing_dir, bank_users=tables["bank_users"], dim_dep_agreement=[]
    )


@pytest.fixture
def drain(spark, landing, tmp_path, monkeypatch):
    def run(job, **options):
        start_job = partial(
            job, spark, landing, str(tmp_path), files_per_batch=1, **options
        )
        result_df, restarts = run_with_crashes(monkeypatch, start_job)
        assert restarts >= NUM_BATCHES and not result_df.isEmpty()
        return result_df

    return run


@pytest.fixture
def feed(spark, landing):
    return read_table(spark, landing, "transaction_feed")


def test_streaming_category_report_matches_batch(spark, landing, drain):
    assert_same_rows(
        drain(reports.stream_category_report),
        report.category_report(*read_report_inputs(spark, landing)),
    )


def test_corrected_report_matches_batch_with_compaction(
    spark, landing, feed, drain, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyvault.incremental.report.STEPS_PER_FOLD", 1)
    expected_df = report.category_report(
        feeds.get_latest_transactions(feed), read_table(spark, landing, "bank_users")
    )
    assert_same_rows(drain(reports.stream_corrected_report), expected_df)
    current_df = read_versioned(
        spark, f"{tmp_path}/corrected_report/transactions/current"
    )
    assert_same_rows(current_df, feeds.get_latest_transactions(feed))
    assert_same_rows(
        reports.stream_corrected_report(spark, landing, files_per_batch=1), expected_df
    )


def test_deduplication_appends_each_row_exactly_once(feed, drain):
    assert_same_rows(
        drain(transactions.stream_dedup_transactions),
        feed.select(*TRANSACTION_COLUMNS).distinct(),
    )


def test_daily_counts_match_batch_and_rejected_messages_are_quarantined(
    spark, feed, drain, tmp_path
):
    accepted_df = feed.dropna(subset=user_days.FEATURE_KEY).filter(
        "datediff(received_at, date) BETWEEN 0 AND 3"
    )
    assert_same_rows(
        drain(transactions.stream_daily_counts), user_days.daily_counts(accepted_df)
    )
    assert_same_rows(
        read_versioned(spark, f"{tmp_path}/daily_counts/set_aside"),
        feed.subtract(accepted_df),
    )


@pytest.mark.parametrize(
    "stored_by, singled_out_users", [("day", 1_000), ("month", 1_000), ("week", 0)]
)
def test_late_arriving_rows_update_features(
    spark, landing, drain, monkeypatch, stored_by, singled_out_users
):
    monkeypatch.setattr(
        "tallyvault.incremental.features.MAX_SINGLED_OUT_USERS", singled_out_users
    )
    expected_df = trailing.trailing_count(
        read_table(spark, landing, "bank_transactions")
    )
    assert_same_rows(
        drain(transactions.stream_trailing_count, stored_by=stored_by), expected_df
    )


def test_user_status_stream_publishes_active_users(spark, landing, drain, tmp_path):
    active = drain(dimensions.stream_user_status)
    assert_same_rows(
        active.select("user_id"),
        merges.upsert_users(spark, landing).filter("is_active").select("user_id"),
    )
    assert_same_rows(read_versioned(spark, f"{tmp_path}/live_users/table"), active)


def test_agreement_history_has_no_violations_after_each_batch(
    spark, landing, drain, tmp_path, monkeypatch
):
    original_merge = AgreementHistory.merge
    snapshots = []

    def merge_and_audit(*args):
        original_merge(*args)
        stored_df = read_versioned(spark, f"{tmp_path}/live_agreements/table")
        assert history.find_history_violations(
            stored_df.withColumn("sk", xxhash64("agrmnt_id", "actual_from_dt"))
        ).isEmpty()
        snapshots.append(stored_df)

    monkeypatch.setattr(AgreementHistory, "merge", merge_and_audit)
    versions_df = drain(dimensions.stream_agreement_history)
    monkeypatch.undo()
    assert len(snapshots) == NUM_BATCHES
    assert_same_rows(versions_df, snapshots[-1])
    assert_same_rows(
        versions_df, merges.merge_agreement_feed(spark, landing).drop("sk")
    )
    null_key_df = read_table(spark, landing, "agreement_feed").filter(
        "agrmnt_id IS NULL OR actual_from_dt IS NULL"
    )
    assert_same_rows(
        read_versioned(spark, f"{tmp_path}/live_agreements/set_aside"), null_key_df
    )


def test_alerts_are_emitted_exactly_once_regardless_of_arrival_order(
    spark, landing, feed, drain
):
    statuses = read_table(spark, landing, "user_feed").dropna().collect()
    expected = {
        (txn.feed_id, status.feed_id)
        for txn in feed.dropna(subset=["date"]).filter("NOT is_blocked").collect()
        for status in statuses
        if txn.user_id == status.user_id
        and not status.is_active
        and 1 <= (txn.date - status.changed_on).days <= 7
    }
    alerts_df = drain(alerts.stream_spend_after_deactivation)
    assert_same_rows(alerts_df.select("transaction_feed_id", "user_feed_id"), expected)


def add_input_file(input_dir, file_number: int) -> str:
    """Write a synthetic CSV with a duplicated valid line, valid and malformed blocked lines, and a malformed line."""
    valid_line, blocked_line = (
        f"{uid('t')},2024-01-0{file_number},{uid('ann')},{flag},{file_number},1"
        for flag in "01"
    )
    input_dir.mkdir(exist_ok=True)
    lines = [
        TRANSACTIONS_CSV.header,
        valid_line,
        valid_line,
        blocked_line,
        f"x{blocked_line}",
        "",
        "x",
    ]
    (input_dir / f"transactions_{file_number}.csv").write_text("\r\n".join(lines))
    return str(input_dir)


@pytest.mark.parametrize(
    "job, row_of_file",
    [
        (ingest.stream_csv_ingest, lambda n: (f"transactions_{n}.csv", 2, 2, 1, 2 * n)),
        (
            ingest.load_transaction_table,
            lambda n: (day(f"2024-01-0{n}"), 3, 1, 3 * n, 1),
        ),
    ],
)
def test_each_file_is_ingested_exactly_once(
    spark, tmp_path, monkeypatch, job, row_of_file
):
    def run_ingest():
        return job(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )

    for file_number in (1, 2):
        add_input_file(tmp_path / "in", file_number)
    assert_same_rows(
        run_with_crashes(monkeypatch, run_ingest)[0], map(row_of_file, (1, 2))
    )
    add_input_file(tmp_path / "in", 3)
    for _ in range(2):
        assert_same_rows(run_ingest(), map(row_of_file, (1, 2, 3)))


def test_bulk_load_quarantines_malformed_lines_even_if_blocked(spark, tmp_path):
    ingest.load_transaction_table(
        spark, add_input_file(tmp_path / "in", 1), str(tmp_path / "out")
    )
    quarantine = read_versioned(
        spark, f"{tmp_path}/out/transaction_load/quarantine"
    ).drop("source_name", "line_text")
    expected = [
        ("transactions_1.csv", 4, "transaction_id"),
        ("transactions_1.csv", 6, "field_count"),
    ]
    assert_same_rows(quarantine, expected)


def test_single_file_table_can_be_streamed(spark, small_dir):
    expected_df = report.category_report(*read_report_inputs(spark, small_dir))
    assert_same_rows(reports.stream_category_report(spark, small_dir), expected_df)


def test_csv_ingest_preserves_line_numbers_across_splits_and_files(spark, tmp_path):
    for file_number in (1, 2, 3):
        add_input_file(tmp_path / "in", file_number)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        ingest.stream_csv_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for table, line_numbers in (("table", (1, 2)), ("quarantine", (6,))):
        stored_df = read_versioned(spark, f"{tmp_path}/out/csv_ingest/{table}").select(
            "file_name", "line_no"
        )
        assert_same_rows(
            stored_df,
            [
                (f"transactions_{n}.csv", line_no)
                for n in (1, 2, 3)
                for line_no in line_numbers
            ],
        )
