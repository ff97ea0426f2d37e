"""Exactly-once ingestion of transaction CSV files. The streaming checkpoint tracks which files have been loaded."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import LongType, StringType

from tallyvault.formats import TRANSACTIONS_CSV
from tallyvault.functions.aggregates import sum_columns
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.validation import (
    DROPPED,
    decode_lines,
    has_outcome,
    with_source_and_header_flag,
    filter_loaded_lines,
    rejected_lines,
)
from tallyvault.schemas import AMOUNT_COL, TRANSACTIONS_SCHEMA, build_schema
from tallyvault.sources.csv_input import get_default_files, store_all
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.text_lines import with_line_positions
from tallyvault.sources.versioned import VersionedTable
from tallyvault.streaming.runner import FILES_PER_BATCH, file_reader, run_batches

ORIGIN = build_schema(file_name=StringType(), line_no=LongType())
QUARANTINE = build_schema(
    build_schema(source_name=StringType()),
    ORIGIN,
    reason=StringType(),
    line_text=StringType(),
)
BLOCKED_COUNTS = build_schema(file_name=StringType(), blocked_lines=LongType())


def _ingest(
    input_folder: Location,
    output_folder: Location,
    write_batch: Callable[[DataFrame, int], None],
    skip_header: bool,
    files_per_batch: int,
    interval: str | None = None,
    load_all: bool = False,
) -> DataFrame:
    """Decode each batch of new files and pass it to `write_batch`. Return the rows quarantined under `output_folder`."""
    quarantine_table = VersionedTable(output_folder / "quarantine", QUARANTINE)
    input_files = get_default_files(input_folder, TRANSACTIONS_CSV)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(input_folder.spark) as scratch:
            numbered_df = store_all(
                decode_lines(with_line_positions(batch_df), TRANSACTIONS_CSV, load_all),
                input_files,
                scratch,
            )
            decoded_df = with_source_and_header_flag(
                numbered_df, TRANSACTIONS_CSV, skip_header
            )
            quarantine_table.append_and_fold(rejected_lines(decoded_df), batch_id)
            write_batch(decoded_df, batch_id)

    lines_df = input_files.watch(partial(file_reader, files_per_batch=files_per_batch))
    run_batches(lines_df, process_batch, output_folder / "checkpoint", interval)
    return quarantine_table.read()


def load_transaction_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    files_per_batch: int = 100 * FILES_PER_BATCH,
) -> DataFrame:
    """Bulk-load the transaction files, including blocked lines, and return a per-date summary of the table.

    Writes `transaction_load/table`, partitioned by date, and `transaction_load/quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir) / "transaction_load"
    table = VersionedTable(folder / "table", TRANSACTIONS_SCHEMA, "date", gather=True)

    def write_batch(decoded_df: DataFrame, batch_id: int) -> None:
        table.append_and_fold(filter_loaded_lines(decoded_df), batch_id)

    _ingest(
        Location(spark, data_dir),
        folder,
        write_batch,
        skip_header,
        files_per_batch,
        load_all=True,
    )
    return (
        table.read()
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_if("is_blocked").alias("blocked_count"),
            F.sum(AMOUNT_COL).alias("sum_amount"),
            count_distinct("user_id").alias("num_users"),
        )
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Watch a folder for transaction files, load their valid, unblocked lines, and return per-file load metrics.

    Writes `table`, `quarantine` and `blocked_counts` under `csv_ingest`.
    """
    folder = resolve_output_folder(spark, output_dir) / "csv_ingest"
    table = VersionedTable(folder / "table", build_schema(ORIGIN, TRANSACTIONS_SCHEMA))
    blocked_counts_table = VersionedTable(folder / "blocked_counts", BLOCKED_COUNTS)

    def write_batch(decoded_df: DataFrame, batch_id: int) -> None:
        table.append_and_fold(filter_loaded_lines(decoded_df), batch_id)
        blocked_counts_df = (
            decoded_df.filter(has_outcome(DROPPED))
            .groupBy("file_name")
            .agg(F.sum("lines").alias("blocked_lines"))
        )
        blocked_counts_table.append_and_fold(blocked_counts_df, batch_id)

    input_folder = Location(spark, data_dir)
    quarantine_df = _ingest(
        input_folder, folder, write_batch, skip_header, files_per_batch, interval
    )
    loaded_df = table.read().select(
        "file_name", lit(1).alias("loaded_lines"), col(AMOUNT_COL).alias("sum_amount")
    )
    rejected_df = quarantine_df.select("file_name", lit(1).alias("rejected_lines"))
    metric_cols = ["loaded_lines", "blocked_lines", "rejected_lines", "sum_amount"]
    return (
        union_by_name([loaded_df, blocked_counts_table.read(), rejected_df])
        .groupBy("file_name")
        .agg(*sum_columns(*metric_cols))
        .fillna(0)
    )
