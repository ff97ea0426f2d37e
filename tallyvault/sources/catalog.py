"""Spark catalog tables. Each is created under a staging name and then renamed, so readers never see a partial table."""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, StructType

from tallyvault.errors import SchemaError
from tallyvault.sources.files import Location
from tallyvault.sources.footers import DeclaredTable
from tallyvault.sources.scratch import releasing_scratch
from tallyvault.sources.tables import is_published, publishing

# Sidecar file with a bucketed table's schema and bucket spec, so any catalog can re-register the table.
LAYOUT_FILE = "_layout.json"

# Column metadata key for the default value Spark uses when a file lacks the column.
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: `count` buckets in each `partition_by` partition, hashed on the first `sort_by` column."""

    count: int
    sort_by: Sequence[str]
    partition_by: Sequence[str] = ()

    def clauses(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quoted, self.partition_by))})"
            if self.partition_by
            else ""
        )
        sort_cols = [_quoted(name) for name in self.sort_by]
        return f"{partition_clause} CLUSTERED BY ({sort_cols[0]}) SORTED BY ({', '.join(sort_cols)}) INTO {self.count:d} BUCKETS"


def _quoted(name: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise SchemaError(
            f"{name!r} is not a name of letters, digits and underscores, with or without a database"
        )
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(name: str, location: Location) -> None:
    """Create the database at `location` if it does not already exist."""
    sql_args = {"place": location.qualified}
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quoted(name)} LOCATION :place", args=sql_args
    )


def _fits(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        isinstance(actual, IntegralType) and isinstance(expected, IntegralType)
    )


class CatalogTable:
    """A catalog table whose `name` may be qualified as `database.table`. The database must exist; the table need not."""

    def __init__(self, spark: SparkSession, name: str):
        self.name = name
        self._spark = spark
        self._quoted = _quoted(name)
        database, _, self._own_name = name.rpartition(".")
        self._database = _quoted(database or spark.catalog.currentDatabase())
        if not spark.catalog.databaseExists(self._database):
            raise SchemaError(f"there is no database for the table {name}")

    @property
    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._quoted)

    def read(self) -> DataFrame:
        if not self.exists:
            raise SchemaError(f"there is no table {self.name}")
        return self._spark.table(self._quoted)

    def read_columns(
        self, schema: StructType, partition_col: str | None = None
    ) -> DataFrame:
        """Read only the columns in `schema`, plus `partition_col` if the table is partitioned by it.

        Columns are resolved by name, case-insensitively. Raises `SchemaError` for missing columns or type mismatches;
        integers of any width are accepted. For Parquet tables, also raises if any file lacks a column that has no
        default. Views and tables in other formats are validated against the catalog schema only.
        """
        df = self.read()
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = []
        for field in schema:
            if field.name not in actual_types:
                errors.append(f"{self.name} has no column {field.name}")
            elif not _fits(actual_types[field.name], field.dataType):
                expected = field.dataType.simpleString()
                actual = actual_types[field.name].simpleString()
                errors.append(
                    f"{self.name}.{field.name} should be {expected} but is {actual}"
                )
        if errors:
            raise SchemaError("; ".join(errors))
        partition_cols = [
            column.name.lower()
            for column in self._spark.catalog.listColumns(self._quoted)
            if column.isPartition
        ]
        self._check_files(df, set(schema.names).difference(partition_cols))
        return df.select(
            *schema.names, *[name for name in partition_cols if name == partition_col]
        )

    def create(self, build_fn: Callable[[], DataFrame]) -> None:
        """Create a managed table from `build_fn()`. Dropping the table also deletes its files."""
        with releasing_scratch(), self._draft() as staging_table:
            build_fn().write.format("parquet").saveAsTable(staging_table)
            self._take_over(staging_table)

    def create_from_folder(
        self, build_fn: Callable[[], DataFrame], bucket_spec: BucketSpec | None = None
    ) -> None:
        """Create an external table over `<database location>/<table name>`, writing the data first if not yet published.

        This lets a session with an empty catalog restore the table, including its bucketing, without recomputing it.
        """
        folder = (
            Location(
                self._spark, self._spark.catalog.getDatabase(self._database).locationUri
            )
            / self._own_name
        )
        if not is_published(folder):
            with releasing_scratch(), publishing(folder) as path:
                self._write(build_fn(), Location(self._spark, path), bucket_spec)
        with self._draft() as staging_table:
            self._register(staging_table, folder)
            self._take_over(staging_table)

    def _check_files(self, df: DataFrame, column_names: set[str]) -> None:
        table_info = {
            row[0]: row[1]
            for row in self._spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._quoted}"
            ).collect()
        }
        if table_info.get("Provider", "").lower() == "parquet":
            required_fields = [
                field
                for field in df.schema
                if field.name.lower() in column_names
                and _EXISTS_DEFAULT_KEY not in field.metadata
            ]
            DeclaredTable(
                Location(self._spark, table_info["Location"]),
                StructType(required_fields),
                self.name,
                df,
            ).check()

    def _write(
        self, df: DataFrame, folder: Location, bucket_spec: BucketSpec | None
    ) -> None:
        if bucket_spec is None:
            df.write.parquet(str(folder))
            return
        writer = df.write.bucketBy(bucket_spec.count, bucket_spec.sort_by[0]).sortBy(
            *bucket_spec.sort_by
        )
        # Spark only supports bucketed writes to a table. The staging table is external, so dropping it keeps the files.
        with self._draft() as staging_table:
            writer.saveAsTable(
                staging_table,
                "parquet",
                partitionBy=list(bucket_spec.partition_by),
                path=folder.qualified,
            )
        layout = {"schema": df.schema.jsonValue(), "buckets": asdict(bucket_spec)}
        (folder / LAYOUT_FILE).create_bytes(json.dumps(layout).encode())

    def _register(self, staging_table: str, folder: Location) -> None:
        if not (folder / LAYOUT_FILE).exists():
            self._spark.catalog.createTable(staging_table, folder.qualified, "parquet")
            return
        layout = json.loads((folder / LAYOUT_FILE).read_text())
        schema_ddl = StructType.fromJson(layout["schema"]).toNullable().toDDL()
        bucket_spec = BucketSpec(**layout["buckets"])
        statement = f"CREATE TABLE {staging_table} ({schema_ddl}) USING parquet {bucket_spec.clauses()} LOCATION :place"
        self._spark.sql(statement, args={"place": folder.qualified})
        if bucket_spec.partition_by:
            self._spark.catalog.recoverPartitions(staging_table)

    @contextmanager
    def _draft(self) -> Iterator[str]:
        staging_table = f"{self._database}.pending_{uuid4().hex}"
        try:
            yield staging_table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _take_over(self, staging_table: str) -> None:
        self._spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {self._database}.{_quoted(self._own_name)}"
        )
