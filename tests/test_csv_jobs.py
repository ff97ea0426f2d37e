"""Test the CSV jobs against files on disk. All IDs and malformed lines are synthetic."""

import gzip
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyvault.errors import DataQualityError, SchemaError
from tallyvault.formats import CSV_FORMATS, TRANSACTIONS_CSV, USERS_CSV
from tallyvault.plans import csv_jobs, quality, quality_sql
from tallyvault.sources.csv_input import find_files, read_decoded, read_numbered_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    measured,
    rows_of,
    settings,
    uid,
    write_tables,
)

ANN, BO, CY, DEE = map(uid, ["ann", "bo", "cy", "dee"])
USER_LINES = [f"{ANN},1", f"{BO},0", f"{CY},false", f"{DEE},True"]


def make_transaction_line(
    label="t", date="2022-01-01", user=ANN, blocked="0", amount="10", category="1"
) -> str:
    return ",".join([uid(label), date, user, blocked, amount, category])


TRANSACTION_LINES = [
    make_transaction_line("t1", blocked="1", amount="100"),
    make_transaction_line("t2", amount="200"),
    make_transaction_line("t3", "2022-02-01", DEE, "true", "100"),
    make_transaction_line("t4", "2022-02-02", DEE, "false", "200"),
    make_transaction_line("t5", "2022-02-02", DEE.upper(), "False", "20", "2"),
    make_transaction_line("t6", user=BO, amount="999"),
]


def write_csv(path: Path, lines: list[str], header: str | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in ([] if header is None else [header]) + lines)
    )


def write_input_csvs(
    data_dir: Path, users=USER_LINES, transactions=TRANSACTION_LINES, headers=True
) -> str:
    write_csv(data_dir / "users.csv", users, USERS_CSV.header if headers else None)
    write_csv(
        data_dir / "transactions.csv",
        transactions,
        TRANSACTIONS_CSV.header if headers else None,
    )
    return str(data_dir)


def read_output_text(output_dir: Path) -> str:
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text()


def test_report_is_written_printed_and_timed(spark, tmp_path, capsys, caplog):
    with caplog.at_level(logging.INFO, "tallyvault"):
        report_df = csv_jobs.category_report_from_csv(
            spark, write_input_csvs(tmp_path / "in"), str(tmp_path / "out")
        )
    expected = "transaction_category_id,sum_amount,num_users\n1,400,2\n2,20,1\n"
    assert (
        capsys.readouterr().out
        == read_output_text(tmp_path / "out" / "category_report_from_csv")
        == expected
    )
    assert rows_of(report_df) == [(1, 400, 2, 1), (2, 20, 1, 2)]
    assert "elapsed time" in caplog.text


def test_report_without_active_users_contains_only_header(spark, tmp_path, capsys):
    csv_jobs.category_report_from_csv(
        spark,
        write_input_csvs(tmp_path / "in", users=[f"{ANN},0"]),
        str(tmp_path / "out"),
    )
    header = "transaction_category_id,sum_amount,num_users\n"
    assert (
        capsys.readouterr().out
        == read_output_text(tmp_path / "out" / "category_report_from_csv")
        == header
    )


@pytest.mark.parametrize("skip_header, expected", [(True, [DEE]), (False, [ANN, DEE])])
def test_loads_first_line_only_when_skip_header_is_false(
    spark, tmp_path, skip_header, expected
):
    loaded_df = csv_jobs.load_active_users(
        spark, write_input_csvs(tmp_path, headers=False), skip_header=skip_header
    )
    assert_same_rows(loaded_df, [(user_id,) for user_id in expected])


def test_empty_file_returns_no_rows(spark, tmp_path):
    assert (
        csv_jobs.load_active_users(
            spark, write_input_csvs(tmp_path, users=[], headers=False)
        ).count()
        == 0
    )


def test_missing_files_raise_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="users"):
        csv_jobs.load_active_users(spark, str(tmp_path))


def test_quarantines_each_invalid_line_with_first_failed_check(spark, tmp_path):
    cases = [
        (make_transaction_line().rsplit(",", 1)[0], "field_count"),
        (make_transaction_line(blocked="1").rsplit(",", 1)[0], "field_count"),
        ("", None),
        (make_transaction_line(blocked="1", user="x"), None),
        ("x" + make_transaction_line(user="x"), "transaction_id"),
        (make_transaction_line(user=f" {ANN}", amount="x"), "user_id"),
        (
            make_transaction_line(user=BO, amount="1.0", date="soon"),
            "transaction_amount",
        ),
        (
            make_transaction_line(category="", date="soon") + ",extra \r",
            "transaction_category_id",
        ),
        (make_transaction_line(date="2022-02-30"), "date"),
        (
            make_transaction_line(
                date="2022-1-5", user=f"{{{ANN}}}", blocked="yes", amount="+7"
            )
            + ",extra",
            None,
        ),
    ]
    data_dir = write_input_csvs(
        tmp_path / "in", transactions=[line for line, _ in cases]
    )
    loaded_df = csv_jobs.load_transactions(spark, data_dir, str(tmp_path / "out"))
    assert rows_of(loaded_df) == [
        ("transactions.csv", 10, uid("t"), day("2022-01-05"), ANN, 7, 1)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine" / "load_transactions")),
        [
            ("transactions", "transactions.csv", n, reason, line)
            for n, (line, reason) in enumerate(cases, 1)
            if reason
        ],
    )


def test_line_numbers_are_correct_with_splits_compression_and_special_file_names(
    spark, tmp_path, scratch
):
    lines = [f"line {n}" + "x" * (n % 50) if n % 7 else "" for n in range(900)]
    base_dir = tmp_path / "base folder"
    write_csv(base_dir / "users" / "a+b %20.csv", lines, None)
    write_csv(base_dir / "users" / "more" / "a+b %20.csv", lines[:3], None)
    (base_dir / "users_2.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        lines_df = read_numbered_lines(
            find_files(spark, str(base_dir), USERS_CSV), scratch
        )
    lines_by_file = {
        "users/a+b %20.csv": lines,
        "users/more/a+b %20.csv": lines[:3],
        "users_2.csv.gz": lines,
    }
    assert_same_rows(
        lines_df,
        [
            (name, n, line)
            for name, file_lines in lines_by_file.items()
            for n, line in enumerate(file_lines)
        ],
    )


def test_filtered_lines_are_counted_but_not_stored_and_line_numbers_are_preserved(
    spark, tmp_path, scratch
):
    line_overrides = {
        1: make_transaction_line(),
        2500: "x",
        2501: "",
        4000: make_transaction_line(),
        5000: make_transaction_line(amount="x"),
    }
    data_dir = write_input_csvs(
        tmp_path,
        transactions=[
            line_overrides.get(n, make_transaction_line(blocked="1"))
            for n in range(1, 5001)
        ],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        decoded_df = read_decoded(
            data_dir, TRANSACTIONS_CSV, ["line_no"], scratch
        ).where("NOT is_header")
        validation_df = quality.validation_gate(spark, data_dir).where(
            "source_name = 'transactions'"
        )
    assert spark.read.parquet(f"{scratch}/*").count() < 20
    outcomes_df = decoded_df.where("outcome IN ('loaded', 'rejected')").select(
        "line_no", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [(1, "loaded"), (2500, "rejected"), (4000, "loaded"), (5000, "rejected")],
    )
    assert rows_of(validation_df) == [
        ("transactions", "transactions.csv", 4999, 2, 2500, "field_count", False)
    ]


def test_report_avoids_python_udfs_and_rescans_only_files_with_rejects_in_later_splits(
    spark, tmp_path
):
    blocked_lines = [make_transaction_line(blocked="1")] * 2_000
    data_dir = write_input_csvs(
        tmp_path / "in", transactions=[*blocked_lines, make_transaction_line()]
    )
    write_csv(
        tmp_path / "in" / "transactions_near.csv",
        ["x", *blocked_lines],
        TRANSACTIONS_CSV.header,
    )
    write_csv(
        tmp_path / "in" / "transactions_far.csv",
        [*blocked_lines, "x"],
        TRANSACTIONS_CSV.header,
    )
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "50000",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with settings(spark, small_splits_conf), measured(spark) as metrics:
        report_df = csv_jobs.category_report_from_csv(
            spark, data_dir, str(tmp_path / "out")
        )
    assert rows_of(report_df) == [(1, 10, 1, 1)]
    assert (
        metrics["python_plans"] == 0
        and 4 * len(blocked_lines) < metrics["rows_read"] < 4 * len(blocked_lines) + 200
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/category_report_from_csv"
    ).select("file_name", "line_no")
    assert_same_rows(
        rejected_df, [("transactions_near.csv", 1), ("transactions_far.csv", 2_001)]
    )


@pytest.mark.parametrize(
    "job", [csv_jobs.category_report_from_csv, csv_jobs.trailing_count_from_csv]
)
def test_binary_uuids_reduce_shuffle_size_without_changing_results(
    spark, tmp_path, monkeypatch, job
):
    user_ids = [uid(f"user {n}") for n in range(5_000)]
    data_dir = write_input_csvs(
        tmp_path,
        [f"{user_id},1" for user_id in user_ids],
        [make_transaction_line(user_id, user=user_id.upper()) for user_id in user_ids],
    )
    with measured(spark) as binary_metrics:
        binary_df = job(spark, data_dir)
    for name in ("pack_uuid", "unpack_uuid"):
        monkeypatch.setattr(
            f"tallyvault.operators.validation.{name}", lambda column: column
        )
    with measured(spark) as string_metrics:
        string_df = job(spark, data_dir)
    assert_same_rows(binary_df, string_df)
    assert binary_metrics["bytes_shuffled"] < 0.7 * string_metrics["bytes_shuffled"]


def test_skips_unmatched_files_and_explicit_paths_override_discovery(
    spark, tmp_path, caplog
):
    data_dir = write_input_csvs(tmp_path / "in")
    write_csv(
        tmp_path / "in" / "transactions.csv.bak",
        [make_transaction_line(amount="7")],
        TRANSACTIONS_CSV.header,
    )
    write_csv(tmp_path / "elsewhere" / "people [1].txt", [f"{ANN},1"], USERS_CSV.header)
    assert rows_of(csv_jobs.category_report_from_csv(spark, data_dir)) == [
        (1, 400, 2, 1),
        (2, 20, 1, 2),
    ]
    assert "transactions.csv.bak" in caplog.text
    explicit_paths = {
        "users_file": f"{tmp_path}/elsewhere/people [1].txt",
        "transactions_file": "transactions.csv.bak",
    }
    assert rows_of(
        csv_jobs.category_report_from_csv(spark, data_dir, **explicit_paths)
    ) == [(1, 7, 1, 1)]
    with pytest.raises(SchemaError, match="absent.csv"):
        csv_jobs.load_active_users(spark, data_dir, users_file="absent.csv")


def test_validation_gate_lists_empty_files_and_can_validate_first_line(spark, tmp_path):
    data_dir = write_input_csvs(tmp_path, users=[], transactions=["x"], headers=False)
    assert_same_rows(
        quality.validation_gate(spark, data_dir, skip_header=False).drop("source_name"),
        [
            ("users.csv", 0, 0, None, None, True),
            ("transactions.csv", 1, 1, 0, "field_count", False),
        ],
    )


def test_reports_cause_of_each_invalid_field(spark, tmp_path):
    lines = [
        make_transaction_line(blocked="1", user="x" * 32, amount=""),
        make_transaction_line(date="2022-02-30", user="7", category="9" * 11),
        "x",
    ]
    data_dir = write_input_csvs(tmp_path, transactions=lines)
    assert_same_rows(
        quality.explain_invalid_fields(spark, data_dir).select(
            "line_no", "field_value", "cause", "rejects_line"
        ),
        [
            (1, "x" * 32, "syntax", False),
            (1, "", "empty", False),
            (2, "7", "length", True),
        ]
        + [(2, "9" * 11, "range", False), (2, "2022-02-30", "range", False)],
    )
    with pytest.raises(
        DataQualityError, match=r"transactions.csv, line 2: bad user_id '7' \(length\)"
    ):
        quality.explain_invalid_fields(spark, data_dir, enforce=True)


def test_result_file_check_passes_only_if_all_lines_match(spark, tmp_path):
    data_dir = write_input_csvs(tmp_path / "in")
    header = "transaction_category_id,sum_amount,num_users"
    write_csv(
        tmp_path / "in" / "transactions_2.csv",
        [make_transaction_line()],
        TRANSACTIONS_CSV.header,
    )
    write_csv(tmp_path / "in" / "result.csv", ["1,400,2\r", "2,20,1"], header)
    write_csv(tmp_path / "in" / "wrong.csv", ["1,401,2", "2,20,1", "3,1,1"], header)
    assert csv_jobs.check_result_file(spark, data_dir, enforce=True).count() == 3
    with pytest.raises(DataQualityError, match="FAIL on 2 rows"):
        csv_jobs.check_result_file(
            spark,
            data_dir,
            str(tmp_path / "out"),
            enforce=True,
            result_file="wrong.csv",
        )
    mismatches_df = (
        spark.read.parquet(str(tmp_path / "out" / "result_check"))
        .where("NOT is_equal")
        .drop("is_equal")
    )
    assert_same_rows(mismatches_df, [(1, "1,400,2", "1,401,2"), (3, None, "3,1,1")])


def test_chunked_file_has_single_header_and_continuous_line_numbers(spark, tmp_path):
    chunks_dir = tmp_path / "users" / "file=large.csv"
    write_csv(chunks_dir / "first_line=0" / "part", [f"{ANN},1"], USERS_CSV.header)
    write_csv(chunks_dir / "first_line=2" / "part", [f"{BO},1", "7,1"], None)
    loaded_df = csv_jobs.load_active_users(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(loaded_df, [(ANN,), (BO,)])
    rejected_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "load_active_users")
    )
    assert rows_of(rejected_df) == [("users", "large.csv", 3, "user_id", "7,1")]


def test_strict_report_rejects_entire_file_even_if_invalid_line_is_for_inactive_user(
    spark, tmp_path
):
    data_dir = write_input_csvs(tmp_path / "in")
    write_csv(
        tmp_path / "in" / "transactions_2.csv",
        [make_transaction_line(), make_transaction_line(user=BO, amount="x"), "x"],
        TRANSACTIONS_CSV.header,
    )
    assert rows_of(csv_jobs.category_report_strict(spark, data_dir)) == [
        (1, 400, 2, 1),
        (2, 20, 1, 2),
    ]
    with pytest.raises(
        DataQualityError, match="transactions_2.csv, line 2: bad transaction_amount"
    ):
        csv_jobs.category_report_strict(
            spark, data_dir, str(tmp_path / "out"), enforce=True
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["refused_files"]


def test_validation_gate_reports_first_invalid_user_line(spark, tmp_path):
    assert all(
        row.passed
        for row in quality.validation_gate(
            spark, write_input_csvs(tmp_path / "a"), enforce=True
        ).collect()
    )
    with pytest.raises(DataQualityError, match="users.csv, line 3: bad user_id '7'"):
        quality.validation_gate(
            spark,
            write_input_csvs(tmp_path / "b", users=[f"{ANN},1", "7,0", "7,1", "7"]),
            enforce=True,
        )


def test_trailing_count_includes_blocked_transactions_and_reuses_existing_output(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    first_run_rows = rows_of(
        csv_jobs.trailing_count_from_csv(
            spark, write_input_csvs(tmp_path / "in"), output_dir
        )
    )
    assert {row[0]: row[3] for row in first_run_rows} == {
        uid(f"t{n}"): int(n in (4, 5)) for n in range(1, 7)
    }
    other_data_dir = write_input_csvs(tmp_path / "other", transactions=[])
    assert_same_rows(
        csv_jobs.trailing_count_from_csv(spark, other_data_dir, output_dir),
        first_run_rows,
    )


def test_export_round_trips_and_rerun_overwrites_output(spark, tmp_path):
    valid_rows = [
        (uid(f"t{n}"), day("2024-01-31"), ANN, False, -n, n) for n in range(5)
    ]
    unexportable_row = ("a,b", None, None, None, None, None)
    output_dir = tmp_path / "out"
    for name, rows in {
        "old": valid_rows[:1] * 9,
        "new": [*valid_rows, unexportable_row],
    }.items():
        csv_jobs.export_transactions_csv(
            spark,
            write_tables(tmp_path / name, bank_transactions=rows),
            str(output_dir),
        )
    assert read_output_text(output_dir / "transactions").startswith(
        TRANSACTIONS_CSV.header + "\n"
    )
    loaded_df = csv_jobs.load_transactions(spark, str(output_dir)).drop(
        "file_name", "line_no"
    )
    assert_same_rows(loaded_df, [row[:3] + row[4:] for row in valid_rows])
    assert rows_of(
        spark.read.parquet(str(output_dir / "unexportable_transactions"))
    ) == [unexportable_row]


def test_reconciliation_passes_only_if_files_and_tables_match(spark, tmp_path):
    def write_inputs(data_dir: Path, table_amount: int) -> str:
        table_rows = [(uid("t"), day("2022-01-01"), ANN, False, table_amount, 1)]
        write_tables(data_dir, bank_transactions=table_rows, bank_users=[(ANN, True)])
        return write_input_csvs(
            data_dir, transactions=[make_transaction_line(amount="10")]
        )

    quality.reconcile_reports(
        spark, write_inputs(tmp_path / "equal", 10), str(tmp_path / "out"), enforce=True
    )
    assert (
        '"passed": true'
        in (tmp_path / "out" / "report_check" / "_verdict.json").read_text()
    )
    with pytest.raises(DataQualityError, match="FAIL"):
        quality.reconcile_reports(
            spark,
            write_inputs(tmp_path / "altered", 11),
            str(tmp_path / "out"),
            enforce=True,
        )
    assert (
        '"passed": false'
        in (tmp_path / "out" / "report_check" / "_verdict.json").read_text()
    )


@pytest.mark.parametrize(
    "name",
    [
        "reject_reasons",
        "validation_gate",
        "csv_layout_audit",
        "field_error_counts",
        "explain_invalid_fields",
    ],
)
def test_audits_on_csv_files_match_sql_on_archived_lines(
    spark, small_dir, tmp_path, name
):
    for csv_format in CSV_FORMATS:
        lines_pdf = (
            pq.read_table(f"{small_dir}/{csv_format.archive}.parquet")
            .to_pandas()
            .sort_values("line_no")
        )
        for file_name, file_pdf in lines_pdf.groupby("file_name"):
            write_csv(tmp_path / file_name, list(file_pdf.line_text), None)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert_matches_sql(
            getattr(quality, name)(spark, str(tmp_path)),
            getattr(quality_sql, name.upper()),
            small_dir,
        )
