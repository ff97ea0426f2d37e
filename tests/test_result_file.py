"""Tests for publishing the report as a single CSV file."""

import pytest

from tallyvault.errors import JobError
from tallyvault.plans.report import publish_result_file
from tallyvault.sources.files import Location
from tests.support import SimulatedCrash, rows_of, settings, write_tables

HEADER = b"transaction_category_id,sum_amount,num_users\n"


def write_input_tables(data_dir, *amounts_and_categories) -> str:
    rows = [("t", None, "ann", False, *pair) for pair in amounts_and_categories]
    return write_tables(data_dir, bank_transactions=rows, bank_users=[("ann", True)])


def test_writes_exact_report_contents_and_no_extra_files(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", (5, None), (5, 2), (-7, -1), (None, 9), (5, 1), (None, None)
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        lines = rows_of(
            publish_result_file(spark, data_dir, str(tmp_path / "out")).orderBy(
                "line_no"
            )
        )
    (file,) = (tmp_path / "out").iterdir()
    assert (file.name, file.read_bytes()) == (
        "result.csv",
        HEADER + b"9,,1\n1,5,1\n2,5,1\n,5,1\n-1,-7,1\n",
    )
    assert len(lines) == 6 and all(
        file.read_text()[offset:].startswith(f"{text}\n") for _, text, offset in lines
    )


@pytest.mark.parametrize("can_rename_over", [True, False])
def test_rerun_overwrites_result_and_preserves_sibling_files(
    spark, tmp_path, monkeypatch, can_rename_over
):
    target = tmp_path / "shared" / "report 1.csv"
    sibling = tmp_path / "shared" / "users.csv"
    publish_result_file(
        spark, write_input_tables(tmp_path / "first", (5, 1)), result_file=str(target)
    )
    sibling.write_text("untouched")
    if not can_rename_over:
        monkeypatch.setattr(Location, "rename_over", lambda *_: False)
    lines_df = publish_result_file(
        spark, write_input_tables(tmp_path / "empty"), result_file=str(target)
    )
    assert (target.read_bytes(), sibling.read_text(), lines_df.count()) == (
        HEADER,
        "untouched",
        1,
    )
    assert {
        backup.read_bytes() for backup in target.parent.glob("replaced/report*")
    } == {HEADER + b"1,5,1\n"}


def test_failed_or_interrupted_run_preserves_previous_file(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    publish_result_file(
        spark, write_input_tables(tmp_path / "first", (5, 1)), str(tmp_path / "out")
    )
    with pytest.raises(JobError):
        publish_result_file(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    monkeypatch.setattr(Location, "rename_over", simulate_crash)
    with pytest.raises(SimulatedCrash):
        publish_result_file(
            spark,
            write_input_tables(tmp_path / "second", (6, 1)),
            str(tmp_path / "out"),
        )
    assert (tmp_path / "out" / "result.csv").read_bytes() == HEADER + b"1,5,1\n"
    assert not list(tmp_path.glob("out/pending-*"))


def test_refuses_to_overwrite_a_directory(spark, tmp_path):
    (tmp_path / "result.csv").mkdir()
    with pytest.raises(JobError, match="is a folder"):
        publish_result_file(spark, write_input_tables(tmp_path / "in"), str(tmp_path))
    assert not list((tmp_path / "result.csv").iterdir())
