"""Run the core jobs against tables in the Spark catalog."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from tallyvault.errors import JobError
from tallyvault.formats import TRANSACTIONS_CSV, USERS_CSV, CsvFormat
from tallyvault.operators import colocated, history, report
from tallyvault.operators.colocated import HEAVY_USER_COLUMN
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.user_days import FEATURE_KEY, USER_KEY, USER_DAY_KEY
from tallyvault.operators.validation import filter_loaded_lines
from tallyvault.plans.csv_jobs import quarantine
from tallyvault.schemas import (
    AGREEMENTS_SCHEMA,
    OPEN_END_DATE,
    TRANSACTIONS_SCHEMA,
    USERS_SCHEMA,
)
from tallyvault.session import get_shuffle_partitions
from tallyvault.sources.catalog import BucketSpec, CatalogTable, create_database
from tallyvault.sources.csv_input import read_decoded
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import read_table

log = logging.getLogger(__name__)

_CURRENT_VERSIONS = f"count_if(actual_to_dt = DATE '{OPEN_END_DATE}')"


@dataclass(frozen=True)
class TableJob:
    """A job that runs on catalog tables.

    `inputs` maps each input name to its required schema, and `compute` takes one DataFrame per input.
    `control_total` is a SQL aggregate over the output, used to reconcile two runs.
    """

    inputs: dict[str, StructType]
    compute: Callable[..., DataFrame]
    control_total: str

    def on(self, tables: Sequence[CatalogTable]) -> Callable[[], DataFrame]:
        """Validate the input tables eagerly and return a callable that computes the job's output."""
        if len(tables) != len(self.inputs):
            raise JobError(f"name one table for each of: {', '.join(self.inputs)}")
        input_dfs = [
            table.read_columns(schema, HEAVY_USER_COLUMN)
            for table, schema in zip(tables, self.inputs.values())
        ]
        return partial(self.compute, *input_dfs)


def _select_transaction_fields(column_names: Sequence[str]) -> StructType:
    return StructType(
        [field for field in TRANSACTIONS_SCHEMA if field.name in column_names]
    )


def _make_report_job(
    report_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableJob:
    def compute(transactions: DataFrame, users: DataFrame) -> DataFrame:
        return report.with_amount_rank(
            colocated.build_skew_aware_report(report_fn, transactions, users)
        )

    input_schemas = {
        "transactions": _select_transaction_fields(report.REPORT_INPUT_COLUMNS),
        "users": USERS_SCHEMA,
    }
    return TableJob(input_schemas, compute, "sum(sum_amount)")


def _compact(dimension: DataFrame) -> DataFrame:
    return history.compact(dimension, ScratchSpace(dimension.sparkSession))


TABLE_JOBS = {
    "category_report": _make_report_job(report.category_report),
    "category_report_inner_join": _make_report_job(report.inner_join_report),
    "trailing_count": TableJob(
        {"transactions": _select_transaction_fields(FEATURE_KEY)},
        colocated.trailing_count,
        "sum(total)",
    ),
    "compact_history": TableJob(
        {"agreements": AGREEMENTS_SCHEMA}, _compact, _CURRENT_VERSIONS
    ),
}

# Maps each warehouse output table to its job name and input tables.
OUTPUTS = {
    "result": ("category_report_inner_join", ["transactions", "users"]),
    "trailing_count": ("trailing_count", ["transactions"]),
    "dim_dep_agreement_compacted": ("compact_history", ["dim_dep_agreement"]),
}
CONTROL_TOTALS = {
    "users": "count_if(is_active)",
    "transactions": "sum(transaction_amount)",
    "dim_dep_agreement": _CURRENT_VERSIONS,
    **{
        name: TABLE_JOBS[job_name].control_total
        for name, (job_name, _) in OUTPUTS.items()
    },
}


def _is_missing(table: CatalogTable) -> bool:
    if table.exists:
        log.info("the table %s exists already and is left as it is", table.name)
    return not table.exists


def _summarize_table(
    table: CatalogTable, control_total: str, **labels: str
) -> DataFrame:
    metrics = [
        count("*").alias("row_count"),
        zeroifnull(expr(control_total)).alias("control_total"),
    ]
    return table.read().agg(
        *[lit(label).alias(name) for name, label in labels.items()], *metrics
    )


def run_job_on_named_tables(
    spark: SparkSession, job_name: str, input_tables: Sequence[str], output_table: str
) -> DataFrame:
    """Run one job on catalog tables and save the result as `output_table`.

    The report jobs take a transactions table and a users table, `trailing_count` takes a transactions table, and
    `compact_history` takes an agreements table. Table names may be qualified as `database.table`. Columns are resolved
    by name. A missing table or column fails the run before anything is written, even if only one Parquet file lacks
    the column. An existing `output_table` is left unchanged. Returns the saved table's row count and control total.
    """
    if job_name not in TABLE_JOBS:
        raise JobError(f"choose a job from {', '.join(TABLE_JOBS)}")
    job = TABLE_JOBS[job_name]
    target_table = CatalogTable(spark, output_table)
    build_fn = job.on([CatalogTable(spark, name) for name in input_tables])
    if _is_missing(target_table):
        target_table.create(build_fn)
    return _summarize_table(
        target_table, job.control_total, output_table=output_table, job_name=job_name
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "bank",
    skip_header: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Load the CSV files and the agreement dimension into the catalog, then build each core job's output table.

    The inputs are `users`, `transactions` and `dim_dep_agreement`. The outputs are `result` (the inner-join report),
    `trailing_count` and `dim_dep_agreement_compacted`. Each table is created only if it is missing from `database`, so
    the jobs also run on existing tables. A new database is created in the output folder, and rejected lines are
    written to `quarantine` in that folder. Returns each saved table's row count and control total.

    Users and transactions are bucketed by user into the same number of `buckets` (default: one per shuffle partition),
    so downstream jobs avoid a shuffle by user. Heavily skewed users are isolated in the `is_heavy_user` partition.
    """
    output_folder, buckets = resolve_output_folder(
        spark, output_dir
    ), buckets or get_shuffle_partitions(spark)
    create_database(database, output_folder / f"{database}.db")
    tables = {
        name: CatalogTable(spark, f"{database}.{name}") for name in CONTROL_TOTALS
    }

    def load_csv(
        csv: CsvFormat, repartition_fn: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        lines = read_decoded(
            data_dir,
            csv,
            csv.schema.names,
            ScratchSpace(spark),
            skip_header,
            load_all=True,
        )
        quarantine(output_folder, f"{database}.{csv.name}", lines)
        return repartition_fn(
            filter_loaded_lines(lines).select(*csv.schema.names), buckets
        )

    if _is_missing(tables["users"]):
        tables["users"].create_from_folder(
            partial(load_csv, USERS_CSV, colocated.by_bucket),
            BucketSpec(buckets, USER_KEY),
        )
    if _is_missing(tables["transactions"]):
        load_transactions = partial(
            load_csv, TRANSACTIONS_CSV, colocated.with_heavy_users_apart
        )
        tables["transactions"].create_from_folder(
            load_transactions, BucketSpec(buckets, USER_DAY_KEY, [HEAVY_USER_COLUMN])
        )
    if _is_missing(tables["dim_dep_agreement"]):
        tables["dim_dep_agreement"].create_from_folder(
            partial(read_table, spark, data_dir, "dim_dep_agreement")
        )
    for name, (job_name, input_names) in OUTPUTS.items():
        if _is_missing(tables[name]):
            tables[name].create_from_folder(
                TABLE_JOBS[job_name].on(
                    [tables[input_name] for input_name in input_names]
                )
            )
    return union_by_name(
        _summarize_table(tables[name], total_expr, table_name=name)
        for name, total_expr in CONTROL_TOTALS.items()
    )
