"""Versioned Parquet tables with atomic, crash-safe updates.

Spark cannot overwrite a folder that it is reading, and its partition overwrite is not atomic. Instead,
each write goes to a new subfolder and is then committed by creating a small manifest, which lists the
folders that make up the new table version:

    table/write=<id>/[<column>=<value>/]part-*.parquet
    table/_versions/<number>.json

A write that fails before its manifest is created has no effect. Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyvault.errors import SchemaError
from tallyvault.session import default_settings, get_shuffle_partitions
from tallyvault.sources.files import Location, ManagedFolder
from tallyvault.sources.layers import get_current_rows, get_key_column

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# When set to n, a job deletes folders it wrote once neither the latest version nor the previous n reference them.
KEEP_VERSIONS_SETTING = "spark.tallyvault.keepVersions"

# Parquet page row limit for sorted tables. A single-key lookup reads this many rows.
PAGE_ROWS = 1_024

# `append_and_fold` compacts any partition with more folders than this.
MAX_FOLDERS = 16


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value


def _manifest_location(location: Location, version: int) -> Location:
    return location / f"_versions/{version:012d}.json"


def _repartition_by_date_range(
    rows: DataFrame, column: str, row_counts: Mapping[str, int], num_partitions: int
) -> DataFrame:
    """Range-partition `rows` evenly by the date `column`, using estimated row counts per date.

    Each date gets a contiguous range of positions, and a row's hash determines its offset within that range. The number
    of dates is bounded, so the ranges are inlined as a map literal; a broadcast join would cost each task a memory page.
    """
    map_entries, total_rows = [], 0
    for day, row_count in sorted(row_counts.items()):
        length = max(row_count, 1)
        map_entries.append(
            f"DATE '{day}', named_struct('start', {total_rows}L, 'length', {length}L)"
        )
        total_rows += length
    position_range = try_element_at(expr(f"map({', '.join(map_entries)})"), col(column))
    position = zeroifnull(
        position_range["start"]
        + pmod(xxhash64(*rows.columns), position_range["length"])
    )
    return rows.repartitionById(
        num_partitions, floor(position / total_rows * num_partitions).cast("int")
    )


def get_latest_version(location: Location) -> int:
    """Return the latest version of the table at `location`, or 0 if it has no commits."""
    manifest_names = location.glob("_versions/*.json")
    return int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0


def _read_manifest(location: Location, version: int | None = None) -> dict | None:
    version = get_latest_version(location) if version is None else version
    return (
        json.loads(_manifest_location(location, version).read_text())
        if version
        else None
    )


def read_versioned(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read the versioned table at `path` as of `version`, which defaults to the latest."""
    location = Location(spark, path)
    manifest = _read_manifest(location, version)
    if manifest is None:
        raise SchemaError(f"{path} is not a versioned table")
    table = VersionedTable(
        location, StructType.fromJson(manifest["schema"]), manifest["partition_by"]
    )
    table._manifest = manifest
    key_column = get_key_column(table.schema)
    return (
        table.read()
        if key_column is None
        else get_current_rows(*table.first_and_later_writes(), key_column)
    )


def diff_versions(
    location: Location, old_version: int, new_version: int
) -> list[DataFrame]:
    """Return the rows of the unchanged, removed and added folders between two versions, in that order.

    Not valid for keyed tables, where rows in later folders supersede rows in earlier ones.
    """
    old_manifest = _read_manifest(location, old_version)
    new_manifest = _read_manifest(location, new_version)
    table = VersionedTable(
        location,
        StructType.fromJson(new_manifest["schema"]),
        new_manifest["partition_by"],
    )
    old_folders = set(old_manifest["folders"])
    new_folders = set(new_manifest["folders"])
    return [
        table._read(sorted(folders))
        for folders in (
            old_folders & new_folders,
            old_folders - new_folders,
            new_folders - old_folders,
        )
    ]


class VersionedTable:
    """A versioned table at `location`, optionally partitioned by one date, numeric or simple string column.

    Each task writes one file per partition it has rows for. Set `gather` when writes span many partitions:
    rows are then shuffled so that a small partition lands in one file and a large one is split across many.
    For an unpartitioned table, `sort_by` sorts each write by that column to support key lookups.

    A write may specify a `step`, a monotonically increasing number such as a streaming batch id.
    A write for an already committed step is still executed, as Spark expects of a streaming sink, but is
    not committed. This makes batch replays idempotent.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_by: str | None = None,
        gather: bool = False,
        sort_by: str | None = None,
    ):
        self.location = location
        self.schema = schema
        self.partition_by = partition_by
        self.gather = gather
        self.sort_by = sort_by
        empty_manifest = {
            "version": 0,
            "step": -1,
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": {},
        }
        self._manifest = _read_manifest(location) or empty_manifest
        # Maps each folder written by this instance to the last version that references it.
        self._own_writes: dict[ManagedFolder, int] = {}
        if self._manifest["partition_by"] != partition_by:
            raise SchemaError(
                f"{location} is stored by {self._manifest['partition_by']}, not by {partition_by}"
            )
        if (
            stored_columns := StructType.fromJson(self._manifest["schema"]).names
        ) != schema.names:
            raise SchemaError(
                f"{location} has the columns {', '.join(stored_columns)}, not {', '.join(schema.names)}"
            )

    @property
    def exists(self) -> bool:
        return self._manifest["version"] > 0

    @property
    def last_step(self) -> int:
        """The highest committed step, or -1 if there is none."""
        return self._manifest["step"]

    @property
    def folders(self) -> list[str]:
        """The subfolders referenced by the current version. All others belong to earlier versions."""
        return list(self._manifest["folders"])

    @property
    def partitions(self) -> set[str | None]:
        """The table's partition values, as strings."""
        return {_parse_partition_value(folder) for folder in self.folders}

    def folder_sizes(self) -> list[int]:
        return [(self.location / folder).size() for folder in self.folders]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        return self._read(
            self.folders if partitions is None else self._folders_of(partitions)
        )

    def read_after(self, step: int) -> DataFrame:
        """Read the current rows that were written after `step`."""
        return self._read(
            [
                folder
                for folder, write_step in self._manifest["folders"].items()
                if write_step > step
            ]
        )

    def read_previous(self) -> DataFrame:
        """Read the previous version of the table. Requires at least two commits."""
        return read_versioned(
            self.location.spark, str(self.location), self._manifest["version"] - 1
        )

    def first_and_later_writes(self) -> tuple[DataFrame, DataFrame]:
        """Split the current rows of an unpartitioned table into its oldest write and all later writes."""
        return self._read(self.folders[:1]), self._read(self.folders[1:])

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Collect the distinct partition values in `rows`. These are days, months or buckets, so cardinality is low."""
        return [
            value
            for (value,) in rows.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        self._commit(self.folders, self._write(rows), step)

    def append_and_fold(self, rows: DataFrame, step: int | None = None) -> None:
        """Append `rows`, then compact the newest folders of any partition that exceeds `MAX_FOLDERS`.

        Compaction merges steps, so use this only for tables that are never read by step. To limit write
        amplification, older folders are rewritten only once the newer ones exceed them in total size.
        """
        self.append(rows, step)
        folders_by_partition = defaultdict(list)
        folders_to_compact = set()
        for folder in self.folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        for folders in (
            folders
            for folders in folders_by_partition.values()
            if len(folders) > MAX_FOLDERS
        ):
            sizes = [(self.location / folder).size() for folder in folders]
            folders_to_compact.update(
                folders[
                    next(
                        (
                            i
                            for i, size in enumerate(sizes)
                            if size < sum(sizes[i + 1 :])
                        ),
                        -2,
                    ) :
                ]
            )
        if folders_to_compact:
            retained_folders = [
                folder for folder in self.folders if folder not in folders_to_compact
            ]
            self._commit(
                retained_folders,
                self._write(self._read(sorted(folders_to_compact))),
                None,
            )

    def replace(self, rows: DataFrame, step: int | None = None) -> None:
        self._commit([], self._write(rows), step)

    def replace_later_writes(self, rows: DataFrame) -> None:
        self._commit(self.folders[:1], self._write(rows), None)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        step: int | None = None,
        min_tasks: int = 1,
        row_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite `partitions` with `rows`, clearing any that receive no rows. Other partitions keep their files.

        With `gather` enabled, the shuffle uses at least `min_tasks` tasks. Range partitioning evaluates `rows` twice,
        first for sampling, unless `row_counts` provides the approximate number of distinct rows per date.
        """
        replaced_folders = set(self._folders_of(partitions))
        retained_folders = [
            folder for folder in self.folders if folder not in replaced_folders
        ]
        self._commit(retained_folders, self._write(rows, min_tasks, row_counts), step)

    def _folders_of(self, partitions: Iterable[object]) -> list[str]:
        partition_values = {
            None if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self.location.spark
        if not folders:
            columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return spark.range(1).select(*columns).limit(0)
        reader = spark.read.schema(self.schema).option("basePath", str(self.location))
        # Cap file listing parallelism; by default Spark would launch one task per folder.
        listing_parallelism = str(spark.sparkContext.defaultParallelism)
        with default_settings(
            spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
            },
        ):
            return reader.parquet(
                *[f"{self.location}/{folder}" for folder in folders]
            ).select(*self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        min_tasks: int = 1,
        row_counts: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Write `rows` to new, uncommitted folders and return their relative paths."""
        managed_folder = ManagedFolder(
            self.location.spark,
            str(self.location),
            f"write=v{self._manifest['version'] + 1}",
        )
        folder, self._own_writes[managed_folder] = managed_folder.name, 0
        rows = rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.partition_by is None:
            writer = rows.write
            if self.sort_by is not None:
                writer = rows.orderBy(self.sort_by).write.option(
                    "parquet.page.row.count.limit", PAGE_ROWS
                )
            writer.parquet(f"{self.location}/{folder}")
            return [folder]
        if self.gather:
            num_partitions = max(get_shuffle_partitions(rows.sparkSession), min_tasks)
            if row_counts:
                rows = _repartition_by_date_range(
                    rows, self.partition_by, row_counts, num_partitions
                )
            else:
                # The second key allows splitting a large partition, even if all its rows are duplicates. Duplicates
                # compress so well that AQE would coalesce the splits again without an explicit partition count.
                rows = rows.repartitionByRange(
                    num_partitions, self.partition_by, spark_partition_id()
                )
        rows.write.partitionBy(self.partition_by).parquet(f"{self.location}/{folder}")
        return [
            f"{folder}/{name}"
            for name in (self.location / folder).glob(f"{self.partition_by}=*")
        ]

    def _commit(
        self, retained_folders: list[str], new_folders: list[str], step: int | None
    ) -> None:
        if step is None:
            step = self.last_step
        elif step <= self.last_step:
            return
        version = self._manifest["version"] + 1
        step_by_folder = {
            folder: self._manifest["folders"][folder] for folder in retained_folders
        } | dict.fromkeys(new_folders, step)
        manifest = {
            **self._manifest,
            "version": version,
            "step": step,
            "folders": step_by_folder,
        }
        _manifest_location(self.location, version).create_text(json.dumps(manifest))
        self._manifest = manifest
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        versions_to_keep = int(self.location.spark.conf.get(KEEP_VERSIONS_SETTING, "0"))
        version = self._manifest["version"]
        referenced_folders = {folder.partition("/")[0] for folder in self.folders}
        for managed_folder, last_used_version in list(self._own_writes.items()):
            if versions_to_keep < 1:
                del self._own_writes[managed_folder]
            elif managed_folder.name in referenced_folders:
                self._own_writes[managed_folder] = version
            elif last_used_version < version - versions_to_keep:
                managed_folder.remove()
                del self._own_writes[managed_folder]
