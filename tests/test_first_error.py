"""Test that the report fails fast on the first invalid line. All IDs, malformed lines and corrupt files are synthetic."""

import pytest

from tallyvault.errors import RejectedLineError
from tallyvault.formats import TRANSACTIONS_CSV
from tallyvault.plans.csv_jobs import stop_at_first_error
from tallyvault.plans.quality_sql import REJECT_REASONS
from tests.support import measured, rows_of, settings, fetch_sql_rows
from tests.test_csv_jobs import (
    ANN,
    write_input_csvs,
    make_transaction_line,
    read_output_text,
    write_csv,
)

HEADER = "transaction_category_id,sum_amount,num_users\n"


def get_first_error(spark, data_dir, **options) -> tuple:
    with pytest.raises(RejectedLineError) as exc_info:
        stop_at_first_error(spark, str(data_dir), **options)
    return (
        exc_info.value.source_name,
        exc_info.value.file_name,
        exc_info.value.line_no,
        exc_info.value.reason,
    )


def test_publishes_report_for_valid_input(spark, tmp_path):
    result_df = stop_at_first_error(
        spark, write_input_csvs(tmp_path / "in"), str(tmp_path / "out")
    )
    assert rows_of(result_df) == [(1, 400, 2, 1), (2, 20, 1, 2)]
    assert (
        read_output_text(tmp_path / "out" / "checked_report")
        == f"{HEADER}1,400,2\n2,20,1\n"
    )


def test_skips_transaction_files_on_invalid_user_or_no_active_users(spark, tmp_path):
    write_input_csvs(tmp_path / "bad", users=[f"{ANN},1", "7,0", "7,1", "7"])
    write_input_csvs(tmp_path / "idle", users=[f"{ANN},0"])
    for dir_name in ("bad", "idle"):
        (tmp_path / dir_name / "transactions-0.csv.gz").write_text("no gzip")
    error = get_first_error(spark, tmp_path / "bad", output_dir=str(tmp_path / "out"))
    assert (
        error == ("users", "users.csv", 3, "user_id")
        and not (tmp_path / "out").exists()
    )
    assert stop_at_first_error(
        spark, str(tmp_path / "idle"), str(tmp_path / "out")
    ).isEmpty()
    assert read_output_text(tmp_path / "out" / "checked_report") == HEADER


def test_scans_files_in_name_order_regardless_of_size_and_stops_early(spark, tmp_path):
    write_input_csvs(tmp_path, transactions=[make_transaction_line()] * 200)
    lines_by_suffix = {
        "B": [make_transaction_line(), make_transaction_line(date="x"), "x"],
        "a": ["x", *[make_transaction_line()] * 50],
        "é": ["x"],
        "ü": ["x"] * 500_000,
    }
    for suffix, lines in lines_by_suffix.items():
        write_csv(
            tmp_path / f"transactions_{suffix}.csv", lines, TRANSACTIONS_CSV.header
        )
    with measured(spark) as metrics:
        assert get_first_error(spark, tmp_path) == (
            "transactions",
            "transactions_B.csv",
            2,
            "date",
        )
    assert metrics["rows_read"] < 400


@pytest.mark.parametrize("bad_line", [1, 2_345, 30_000])
def test_large_file_scan_stops_soon_after_first_invalid_line(spark, tmp_path, bad_line):
    lines = (
        [make_transaction_line(blocked="1")] * (bad_line - 1)
        + [make_transaction_line(amount="x")]
        + [make_transaction_line(date="x")] * (30_000 - bad_line)
    )
    write_input_csvs(tmp_path, transactions=lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}), measured(
        spark
    ) as metrics:
        assert get_first_error(spark, tmp_path) == (
            "transactions",
            "transactions.csv",
            bad_line,
            "transaction_amount",
        )
    assert metrics["rows_read"] < 2 * bad_line + 500


def test_skips_most_valid_lines_after_first_error(spark, tmp_path):
    write_input_csvs(
        tmp_path,
        transactions=[make_transaction_line()] * 100
        + ["x"]
        + [make_transaction_line()] * 30_000,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}), measured(
        spark
    ) as metrics:
        assert get_first_error(spark, tmp_path) == (
            "transactions",
            "transactions.csv",
            101,
            "field_count",
        )
    assert metrics["rows_read"] < 2_000


def test_first_error_in_archived_lines_matches_first_rejected_line(spark, odd_dir):
    first_reject_sql = f"SELECT * EXCLUDE line_text FROM ({REJECT_REASONS}) ORDER BY source_name DESC, file_name, line_no LIMIT 1"
    assert [get_first_error(spark, odd_dir)] == fetch_sql_rows(
        first_reject_sql, odd_dir
    )
