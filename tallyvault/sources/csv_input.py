"""Read CSV files as numbered lines.

Files are read as text and then split into fields, because Spark's CSV reader discards information that validation
needs: it drops blank lines, pads short ones, and does not expose line numbers.

Unless a job is given an explicit path, a format's inputs are the files in the base folder named like
`transactions.csv` or `transactions_07.csv.gz`, plus everything in the `transactions/` folder. Other files, such as
`transactions.csv.bak`, are skipped with a warning. If no files match, the format's archive table is read instead.

Files are parsed once, and the data a job needs is materialized by `store_loaded`, `store_rejected` or `store_all`.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyvault.errors import SchemaError
from tallyvault.formats import CsvFormat
from tallyvault.operators.joins import broadcast_if_small
from tallyvault.operators.validation import (
    LOADED,
    REJECTED,
    decode_lines,
    with_source_and_header_flag,
    with_packed_ids,
)
from tallyvault.schemas import LINES_SCHEMA
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.tables import read_table, table_path
from tallyvault.sources.text_lines import (
    LINE_POSITION_KEY,
    SPLIT_KEY,
    TextFiles,
    compute_split_offsets,
)

log = logging.getLogger(__name__)

# Extensions of CSV files, either uncompressed or compressed with a codec that Hadoop supports.
CSV_EXTENSIONS = (
    ".csv",
    ".csv.bz2",
    ".csv.deflate",
    ".csv.gz",
    ".csv.lz4",
    ".csv.snappy",
    ".csv.zst",
)


def get_default_files(base_dir: Location, csv: CsvFormat) -> TextFiles:
    files = TextFiles(
        base_dir,
        "{"
        + ",".join(
            [csv.name, *[f"{csv.name}*{extension}" for extension in CSV_EXTENSIONS]]
        )
        + "}",
    )
    if base_dir.count(f"{csv.name}*") > base_dir.count(files.pattern):
        skipped_files = set(base_dir.glob(f"{csv.name}*")) - set(
            base_dir.glob(files.pattern)
        )
        log.warning("not read as CSV files: %s", ", ".join(sorted(skipped_files)))
    return files


def get_files_at_path(spark: SparkSession, data_dir: str, path: str) -> TextFiles:
    """Return the files at `path`, a file or folder that is absolute or relative to `data_dir`."""
    location = Location(spark, data_dir).resolve(path)
    if not location.exists():
        raise SchemaError(f"{location} does not exist")
    return TextFiles.at(location)


def find_files(
    spark: SparkSession, data_dir: str, csv: CsvFormat, path: str | None = None
) -> TextFiles | None:
    """Return the files at `path`, else the format's default files in `data_dir`, or None to use its archive table."""
    if path is not None:
        return get_files_at_path(spark, data_dir, path)
    files = get_default_files(Location(spark, data_dir), csv)
    if files.base.count(files.pattern):
        return files
    if Location(spark, table_path(data_dir, csv.archive)).exists():
        return None
    raise SchemaError(
        f"{data_dir} holds neither {csv.name} files nor the table {csv.archive}"
    )


def read_archived_lines(
    spark: SparkSession, data_dir: str, csv: CsvFormat
) -> DataFrame:
    return read_table(spark, data_dir, csv.archive).withColumn(
        "is_first_line", col("line_no").eqNullSafe(0)
    )


def store_loaded(
    judged: DataFrame, files: TextFiles, scratch: ScratchSpace, number_all: bool = False
) -> DataFrame:
    """Materialize loaded and rejected lines. Loaded lines get a file name and line number only with `number_all`.

    An `Observation` on the write detects whether any line that needs a number is beyond its file's first split. Only
    files containing such a line are rescanned to compute split offsets.
    """
    needs_line_no = lit(number_all) | (col("outcome") == REJECTED)
    filtered_df = judged.filter(col("outcome").isin(LOADED, REJECTED)).withColumn(
        "lines", lit(1)
    )
    filtered_df = filtered_df.withColumns(
        {name: when(needs_line_no, col(name)) for name in LINE_POSITION_KEY}
    )
    observation = Observation()
    is_after_first_split = col("split_start") > 0
    stored_df = scratch.store(
        filtered_df.observe(observation, count_if(is_after_first_split).alias("count"))
    )
    if not observation.get["count"]:
        return files.numbered(stored_df)
    rescanned_df = files.lines(
        only=stored_df.filter(is_after_first_split).select("file_path").distinct()
    ).withColumn("lines", lit(1))
    offsets = broadcast_if_small(scratch.store(compute_split_offsets(rescanned_df)))
    return files.numbered(stored_df.filter(needs_line_no), offsets).unionByName(
        files.numbered(stored_df.filter(~needs_line_no))
    )


def store_rejected(
    judged: DataFrame, files: TextFiles, scratch: ScratchSpace
) -> DataFrame:
    """Materialize rejected lines. All other lines are aggregated map-side into counts per split and outcome."""
    group_cols = [*SPLIT_KEY, "is_first_line", "outcome"]
    is_rejected = col("outcome") == REJECTED
    detail_cols = [
        when(is_rejected, col(name)).alias(name)
        for name in judged.columns
        if name not in group_cols
    ]
    stored_df = scratch.store(
        judged.groupBy(*group_cols, *detail_cols).agg(count("*").alias("lines"))
    )
    rejected_df = files.numbered(
        stored_df.filter(is_rejected), compute_split_offsets(stored_df)
    )
    return rejected_df.unionByName(files.numbered(stored_df.filter(~is_rejected)))


def store_all(lines: DataFrame, files: TextFiles, scratch: ScratchSpace) -> DataFrame:
    """Materialize every line, so file names and line numbers can be assigned from a single scan."""
    stored_df = scratch.store(lines).withColumn("lines", lit(1))
    return files.numbered(
        stored_df, broadcast_if_small(scratch.store(compute_split_offsets(stored_df)))
    )


def read_classified_lines(
    data_dir: str,
    csv: CsvFormat,
    classify_fn: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
    skip_header: bool = True,
    path: str | None = None,
    store_fn: Callable[
        [DataFrame, TextFiles, ScratchSpace], DataFrame
    ] = store_rejected,
) -> DataFrame:
    """Read the format's lines with the `outcome` assigned by `classify_fn`. Column `lines` is each row's line count."""
    files = find_files(scratch.spark, data_dir, csv, path)
    if files is None:
        lines = classify_fn(
            read_archived_lines(scratch.spark, data_dir, csv)
        ).withColumn("lines", lit(1))
    else:
        lines = store_fn(classify_fn(files.lines()), files, scratch)
    return with_source_and_header_flag(lines, csv, skip_header)


def read_decoded(
    data_dir: str,
    csv: CsvFormat,
    columns: Sequence[str],
    scratch: ScratchSpace,
    skip_header: bool = True,
    path: str | None = None,
    load_all: bool = False,
    keep_all: bool = False,
    pack_ids: bool = False,
) -> DataFrame:
    """Read the format's loaded and rejected lines as classified by `decode_lines`, or all lines with `keep_all`.

    Every field is validated, but only the typed `columns` are kept. `pack_ids` encodes IDs as binary. Include
    `line_no` in `columns` if loaded lines need a file name and line number. If `columns` is empty, non-rejected lines
    are only counted.
    """
    unused_cols = [name for name in csv.schema.names if name not in columns]

    def classify_lines(lines: DataFrame) -> DataFrame:
        decoded_df = decode_lines(lines, csv, load_all).drop(*unused_cols)
        return with_packed_ids(decoded_df) if pack_ids else decoded_df

    store_fn = (
        partial(store_loaded, number_all="line_no" in columns)
        if columns
        else store_rejected
    )
    return read_classified_lines(
        data_dir,
        csv,
        classify_lines,
        scratch,
        skip_header,
        path,
        store_all if keep_all else store_fn,
    )


def scan_lines(spark: SparkSession, data_dir: str, csv: CsvFormat) -> DataFrame:
    """Read the format's raw lines without materializing them. `line_no` is 0 for first lines and may be null otherwise."""
    files = find_files(spark, data_dir, csv)
    if files is None:
        return read_table(spark, data_dir, csv.archive)
    lineage_cols = {
        "file_name": files.file_name(),
        "line_no": when(col("is_first_line"), 0),
    }
    return files.lines().withColumns(lineage_cols).select(*LINES_SCHEMA.names)


def read_numbered_lines(files: TextFiles, scratch: ScratchSpace) -> DataFrame:
    """Read all raw lines of `files` with their line numbers."""
    return store_all(files.lines(), files, scratch).select(*LINES_SCHEMA.names)
