"""Validate every file of a Parquet table against a declared schema, reading only the footers.

Spark fills a column that is missing from a file with nulls, so a single such file can silently change a result. Each
file is therefore validated against its own footer. It passes if it has every declared column with the declared type,
regardless of case and order. Extra columns are ignored, an all-null column counts as present, and a `column=value`
partition folder above the file supplies that column.

Spark also silently skips files in a non-partition subfolder of a table and files next to its partition folders. Any
such file that contains rows is rejected as misplaced. Folders whose names start with `_` or `.` are not part of the
table.

With only a few files, the footers are read on the driver. Otherwise the executors read them, a few kilobytes per file,
falling back to the driver only for files on a file system that PyArrow cannot open on the executors.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException, PySparkTypeError, SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tallyvault.errors import SchemaError
from tallyvault.operators.joins import union_by_name
from tallyvault.schemas import build_schema
from tallyvault.sources.files import Location
from tallyvault.sources.listing import (
    few_files,
    file_path,
    list_scan_files,
    relative_file_path,
)
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.shipping import ship_package

PASSED, MISSING_COLUMN, WRONG_TYPE = "passed", "missing_column", "wrong_type"
UNREADABLE, MISPLACED = "unreadable", "misplaced"

# `column_name` is the first of the `unusable_columns`, and `problem` describes all of them.
FILE_VERDICTS_SCHEMA = build_schema(
    file_path=StringType(),
    verdict=StringType(),
    column_name=StringType(),
    unusable_columns=ArrayType(StringType()),
    problem=StringType(),
    row_count=LongType(),
)

# Reading up to this many footers on the driver is faster than launching a Spark job.
FEW_FILES = 32
FILES_AT_A_TIME = 10_000
PARALLEL_READS = 16

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"


class DeclaredTable:
    """A Parquet file or folder at `location` that is expected to match `schema`. `name` is used in error messages.

    For a catalog table, pass `catalog_scan`. The catalog then determines which files belong to the table, and column
    types are not checked, only presence, because Spark widens compatible types and fails on the rest.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        name: str,
        catalog_scan: DataFrame | None = None,
    ):
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        self._location = location
        self._rule = _SchemaRule(
            name, column_types, location.depth, exact_types=catalog_scan is None
        )
        self._scan, self._deep_scan = catalog_scan, None
        if catalog_scan is None:
            load = partial(_read_parquet, location, schema, name)
            # List recursively first, so a file that arrives between the two listings is not reported as misplaced.
            self._deep_scan = (
                load(recursiveFileLookup=True) if location.is_folder() else None
            )
            self._scan = load()

    def read(self) -> DataFrame:
        """Validate the files and return the rows of exactly those files. Raise `SchemaError` if any is rejected."""
        self.check()
        return self._scan.select(*self._rule.declared)

    def check(self, validated_table: "DeclaredTable | None" = None) -> None:
        """Raise `SchemaError` if any file is rejected. Files already listed in `validated_table` may be skipped."""
        file_entries = self._few_files()
        if file_entries is None:
            with ScratchSpace(self._location.spark) as scratch:
                files_df = self._files()
                new_files_df = (
                    files_df
                    if validated_table is None
                    else files_df.join(
                        validated_table._files(), files_df.columns, "left_anti"
                    )
                )
                raise_on_rejected_files(self._judge_on_executors(new_files_df, scratch))
        elif rejected := [
            result
            for result in map(self._judge_here, file_entries)
            if result["verdict"] != PASSED
        ]:
            raise _build_schema_error(rejected[0], len(rejected))

    def verdicts(self, scratch: ScratchSpace) -> DataFrame:
        """Return one validation result per file, with schema `FILE_VERDICTS_SCHEMA`."""
        if (file_entries := self._few_files()) is not None:
            return self._table_of(map(self._judge_here, file_entries))
        return self._judge_on_executors(self._files(), scratch)

    def read_unchecked(self) -> DataFrame:
        """Return all rows, unvalidated, with `file_path`. Filter with `is_from_files` to avoid opening invalid files."""
        return self._scan.select(file_path(), *self._rule.declared)

    def _files(self) -> DataFrame:
        """Return each file's `file_path` and `is_scanned`. Files next to partition folders are listed but not scanned."""
        scanned_df = list_scan_files(self._scan).withColumn("is_scanned", lit(True))
        if self._deep_scan is None:
            return scanned_df
        skipped_df = list_scan_files(self._deep_scan).join(
            scanned_df, "file_path", "left_anti"
        )
        in_partition = relative_file_path(self._location).rlike("=.*/")
        if not scanned_df.where(in_partition).isEmpty():
            scanned_df = scanned_df.withColumn("is_scanned", in_partition)
        return scanned_df.union(skipped_df.withColumn("is_scanned", lit(False)))

    def _few_files(self) -> list[dict] | None:
        """Return the same entries as `_files` in a list sorted by path, or None if there are more than `FEW_FILES`."""
        listed_paths = few_files(self._scan, FEW_FILES)
        recursive_paths = (
            [] if self._deep_scan is None else few_files(self._deep_scan, FEW_FILES)
        )
        if listed_paths is None or recursive_paths is None:
            return None
        partitioned_paths = [
            path
            for path in listed_paths
            if recursive_paths and self._rule.columns_of_folders(path)
        ]
        scanned_paths = partitioned_paths or listed_paths
        return [
            {"file_path": path, "is_scanned": path in scanned_paths}
            for path in sorted({*listed_paths, *recursive_paths})
        ]

    def _judge_on_executors(
        self, files_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        ship_package(self._location.spark)
        validate_footers = partial(
            _validate_footers_in_task,
            rule=self._rule,
            root=quote(self._location.qualified, safe="/:@"),
        )
        verdicts_df = scratch.store(
            files_df.mapInArrow(validate_footers, FILE_VERDICTS_SCHEMA)
        )
        verdict_dfs = [verdicts_df.dropna(subset="verdict")]
        unreachable_df = verdicts_df.where(isnull("verdict"))
        if not unreachable_df.isEmpty():
            pending_files = files_df.join(
                unreachable_df, "file_path", "left_semi"
            ).toLocalIterator()
            with ThreadPoolExecutor(PARALLEL_READS) as pool:
                while batch := list(islice(pending_files, FILES_AT_A_TIME)):
                    verdict_dfs.append(
                        scratch.store(self._table_of(pool.map(self._judge_here, batch)))
                    )
        return union_by_name(verdict_dfs)

    def _judge_here(self, file_entry: Mapping) -> dict:
        return self._rule.judge(
            file_entry,
            Location(self._location.spark, unquote(file_entry["file_path"])).read_tail,
        )

    def _table_of(self, results: Iterable[dict]) -> DataFrame:
        arrow_table = pa.Table.from_pylist(
            list(results), to_arrow_schema(FILE_VERDICTS_SCHEMA)
        )
        return self._location.spark.createDataFrame(arrow_table, FILE_VERDICTS_SCHEMA)


def refused_files(verdicts_df: DataFrame) -> DataFrame:
    return verdicts_df.where(col("verdict") != PASSED)


def raise_on_rejected_files(verdicts_df: DataFrame) -> None:
    """If any file is rejected, raise a `SchemaError` naming the first one in path order and its invalid columns."""
    first_rejected, num_rejected = (
        refused_files(verdicts_df)
        .agg(F.min(struct("file_path", "problem")), count("*"))
        .first()
    )
    if num_rejected:
        raise _build_schema_error(first_rejected, num_rejected)


def _read_parquet(
    location: Location, schema: StructType, name: str, **options: bool
) -> DataFrame:
    try:
        return (
            location.spark.read.schema(schema).options(**options).parquet(str(location))
        )
    except AnalysisException as error:
        raise SchemaError(f"{name} cannot be read ({error.getCondition()})") from error
    except SparkRuntimeException as error:
        if not (error.getCondition() or "").startswith("CONFLICTING_"):
            raise
        raise SchemaError(f"the folders of {name} do not agree: {error}") from error


def _build_schema_error(first_rejected: Mapping, num_rejected: int) -> SchemaError:
    suffix = f" ({num_rejected} files are refused in all)" if num_rejected > 1 else ""
    return SchemaError(
        f"{first_rejected['problem']} in {unquote(first_rejected['file_path'])}{suffix}"
    )


@dataclass(frozen=True)
class _SchemaRule:
    """Validates files against the `declared` column types of `table`, whose root path has `depth` components."""

    table: str
    declared: dict[str, str]
    depth: int
    exact_types: bool

    def names_below(self, uri: str) -> list[str]:
        return unquote(urlsplit(uri).path).split("/")[self.depth + 1 :]

    def columns_of_folders(self, uri: str) -> set[str]:
        return {
            name.partition("=")[0].lower()
            for name in self.names_below(uri)[:-1]
            if "=" in name
        }

    def judge(self, file_entry: Mapping, read_tail: Callable[[int], bytes]) -> dict:
        """Validate one file and return its `FILE_VERDICTS_SCHEMA` row. `read_tail(n)` reads the file's last n bytes."""
        uri = file_entry["file_path"]
        result = {
            "file_path": uri,
            "verdict": PASSED,
            "unusable_columns": [],
            "row_count": 0,
        }
        # Spark reads no rows from summary files or zero-byte files.
        if uri.rpartition("/")[2].startswith("_") or not (trailer := read_tail(8)):
            return result
        footer = _parse_footer(
            read_tail(int.from_bytes(trailer[:4], "little") + 8)
            if trailer[4:] == _PARQUET_MAGIC
            else b""
        )
        unusable_result = result | {"unusable_columns": list(self.declared)}
        if not file_entry["is_scanned"]:
            rejection = {
                "verdict": MISPLACED,
                "problem": f"{self.table} has rows where no scan of it looks",
            }
            return (
                unusable_result | rejection | {"row_count": footer.num_rows}
                if footer and footer.num_rows
                else result
            )
        if footer is None:
            return unusable_result | {
                "verdict": UNREADABLE,
                "problem": f"{self.table} has no Parquet footer",
                "row_count": None,
            }
        result["row_count"], footer_types = footer.num_rows, _get_column_types(footer)
        partition_columns = self.columns_of_folders(uri)
        actual_types = {
            name: footer_types.get(name.lower())
            for name in self.declared
            if name.lower() not in partition_columns
        }
        if unusable_columns := [
            name for name, dtype in actual_types.items() if not self._fits(name, dtype)
        ]:
            problem = ", ".join(
                self._problem(name, actual_types[name]) for name in unusable_columns
            )
            result |= {
                "unusable_columns": unusable_columns,
                "column_name": unusable_columns[0],
                "problem": problem,
            }
            result["verdict"] = (
                WRONG_TYPE if actual_types[unusable_columns[0]] else MISSING_COLUMN
            )
        return result

    def _fits(self, column: str, actual_type: str | None) -> bool:
        return (
            actual_type == self.declared[column]
            if self.exact_types
            else actual_type is not None
        )

    def _problem(self, column: str, actual_type: str | None) -> str:
        return f"{self.table}.{column} should be {self.declared[column]} but is {actual_type or 'missing'}"


def _parse_footer(footer_bytes: bytes) -> pq.FileMetaData | None:
    try:
        return pq.read_metadata(pa.BufferReader(footer_bytes))
    except (pa.ArrowException, OSError):
        return None


def _get_column_types(footer: pq.FileMetaData) -> dict[str, str]:
    """Map each lowercase column name to its Spark type."""
    column_types = {}
    for field in footer.schema.to_arrow_schema():
        try:
            column_types[field.name.lower()] = from_arrow_type(
                field.type, prefer_timestamp_ntz=True
            ).simpleString()
        except PySparkTypeError:
            column_types[field.name.lower()] = str(field.type)
    return column_types | {
        column.path.lower(): "timestamp"
        for column in footer.schema
        if column.physical_type == "INT96"
    }


def _validate_footers_in_task(
    batches: Iterator[pa.RecordBatch], rule: _SchemaRule, root: str
) -> Iterator[pa.RecordBatch]:
    """Validate footers on an executor.

    Files that are outside `root` or cannot be opened get a null verdict. After one fails to open, no more are tried.
    """
    try:
        file_system, root_path = FileSystem.from_uri(root)
    except (pa.ArrowException, OSError):
        file_system = None
    is_reachable = file_system is not None

    def validate_file(file_entry: dict) -> dict:
        nonlocal is_reachable
        uri = file_entry["file_path"]
        if is_reachable and unquote(f"{uri}/").startswith(unquote(f"{root}/")):
            try:
                with file_system.open_input_file(
                    "/".join([root_path, *rule.names_below(uri)])
                ) as file:
                    size = file.size()
                    return rule.judge(
                        file_entry,
                        lambda num_bytes: file.read_at(
                            min(num_bytes, size), max(size - num_bytes, 0)
                        ),
                    )
            except OSError:
                is_reachable = False
        return {"file_path": uri}

    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        for batch in batches:
            results = list(pool.map(validate_file, batch.to_pylist()))
            yield pa.RecordBatch.from_pylist(
                results, to_arrow_schema(FILE_VERDICTS_SCHEMA)
            )
