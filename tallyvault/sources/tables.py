"""Read Parquet tables with declared schemas and publish outputs atomically."""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvault.errors import JobError, SchemaError
from tallyvault.schemas import TABLE_SCHEMAS
from tallyvault.sources.files import Location, TemporaryFolder
from tallyvault.sources.footers import DeclaredTable
from tallyvault.sources.scratch import releasing_scratch

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_declared_table(spark: SparkSession, data_dir: str, name: str) -> DeclaredTable:
    return DeclaredTable(
        Location(spark, table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table (a Parquet file or a folder of them) with its declared schema.

    Raises `SchemaError` if any file is missing a declared column, has it with a different type, or is in a location
    that Spark would skip. An empty folder is valid.
    """
    return get_declared_table(spark, data_dir, name).read()


def read_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the transactions and users tables."""
    return read_table(spark, data_dir, "bank_transactions"), read_table(
        spark, data_dir, "bank_users"
    )


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate the tables, raising one `SchemaError` that lists all missing tables and missing or mistyped columns."""
    error_messages = []
    for name in table_names:
        try:
            read_table(spark, data_dir, name)
        except SchemaError as error:
            error_messages.append(str(error))
    if error_messages:
        raise SchemaError("; ".join(error_messages))


@contextmanager
def publishing(target: Location) -> Iterator[str]:
    """Yield a staging path to write to, and move it to `target` if the block succeeds.

    Readers never see partial output, and a failed run leaves the previous output in place. A replaced
    output is archived in the `replaced` folder next to the target.
    """
    with TemporaryFolder(target.spark, str(target.parent), "pending") as staging_dir:
        staged_output = staging_dir / target.name
        yield str(staged_output)
        _replace_output(staged_output, target)


def publish_file(staged_file: Location, target: Location) -> None:
    """Move the finished `staged_file` to the file `target`, archiving a copy of any previous version in `replaced`.

    The swap is atomic on file systems that can rename over an existing file.
    """
    if target.is_folder():
        raise JobError(f"{target} is a folder")
    if is_published(target):
        target.copy(_archive_location(target))
    if not staged_file.rename_over(target):
        _replace_output(staged_file, target)


def is_published(target: Location) -> bool:
    """Return whether `target` exists, first restoring its backup if a run was killed while replacing it."""
    backup = _backup_location(target)
    if backup.exists():
        backup.rename(_archive_location(target) if target.exists() else target)
    return target.exists()


def _replace_output(staged_output: Location, target: Location) -> None:
    """Replace `target` in two renames, keeping the previous output at a fixed backup path so any run can recover it."""
    if not is_published(target):
        staged_output.rename(target)
        return
    backup = _backup_location(target)
    backup.parent.make_folder()
    target.rename(backup)
    try:
        staged_output.rename(target)
    finally:
        is_published(target)


def _backup_location(target: Location) -> Location:
    return target.parent / f"replaced/{target.name}-outgoing"


def _archive_location(target: Location) -> Location:
    return target.parent / f"replaced/{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def publish_table(target: Location, df: DataFrame) -> DataFrame:
    """Write `df` as the Parquet table `target`, replacing any previous version, and read it back."""
    with publishing(target) as path:
        df.write.parquet(path)
    return target.spark.read.schema(df.schema).parquet(str(target))


def create_table_if_absent(
    target: Location, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table `target`, first creating it from `build_df()` if it does not exist."""
    if is_published(target):
        log.info("%s exists already and is left as it is", target)
        return target.spark.read.parquet(str(target))
    with releasing_scratch():
        return publish_table(target, build_df())
