"""Read text files with file names and line numbers, using only built-in functions and without shuffling the lines.

Files are read with exactly one split per task, so a row's index within its task is its line number within the split.
For a file's first split, that is also its line number in the file. For later splits, an offsets table with one row per
split supplies the number of preceding lines. A file too large for a single writer may be delivered in chunks, each in
its own `file=<name>/first_line=<number>/` folder.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from tallyvault.functions.aggregates import sum_columns
from tallyvault.operators.ordering import ROW_INDEX_BITS
from tallyvault.sources.files import Location
from tallyvault.sources.listing import (
    file_path,
    is_from_files,
    list_scan_files,
    relative_file_path,
)

SPLIT_KEY = ["file_path", "split_start"]
LINE_POSITION_KEY = [*SPLIT_KEY, "line_in_split"]

_CHUNK_PATH_PATTERN = r"/file=([^/]+)/first_line=([0-9]+)/[^/]+\z"


@dataclass(frozen=True)
class TextFiles:
    """The entries in the folder `base` that match the glob `pattern`, plus all files under them, listed only once."""

    base: Location
    pattern: str

    @classmethod
    def at(cls, path: Location) -> "TextFiles":
        """Create an instance that matches exactly the file or folder `path`."""
        return cls(path.parent, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path.name))

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Return each line's `line_text` and `LINE_POSITION_KEY`, from all files or those whose `file_path` is in `only`."""
        return with_line_positions(
            self._scan if only is None else self._scan.filter(is_from_files(only))
        )

    def watch(
        self, reader_factory: Callable[[SparkSession], DataStreamReader]
    ) -> DataFrame:
        """Stream the lines of existing and new files. Pass each micro-batch to `with_line_positions`."""
        session = _clone_session(self.base.spark)
        _configure_one_split_per_task(session)
        return self._read(reader_factory(session))

    def paths(self) -> DataFrame:
        """Return the `file_path` and `file_name` of every file, including empty files."""
        return list_scan_files(self._scan).withColumn("file_name", self.file_name())

    def sizes(self) -> DataFrame:
        """Return the `file_path`, `file_name` and `length` in bytes of every non-empty file, without opening any."""
        files_df = self.base.spark.read.load(
            f"{self.base}/{self.pattern}", "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(file_path(), "length").withColumn(
            "file_name", self.file_name()
        )

    def file_name(self) -> Column:
        """Return `file_path` relative to the base folder or, for a chunk, the name of the file it belongs to."""
        chunked_file_name = _url_decode(
            _url_decode(nullif(_extract_chunk_path_field(1), lit("")))
        )
        return coalesce(chunked_file_name, _url_decode(relative_file_path(self.base)))

    def numbered(
        self, lines_df: DataFrame, offsets_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace the `LINE_POSITION_KEY` columns with `file_name` and `line_no`.

        Lines after a file's first split require `offsets_df` from `compute_split_offsets`.
        """
        lines_before = when(col("split_start") == 0, 0)
        if offsets_df is not None:
            lines_df = lines_df.join(offsets_df, SPLIT_KEY, "left")
            lines_before = coalesce(lines_before, "lines_before")
        line_no = first_line() + lines_before + col("line_in_split")
        return lines_df.withColumns(
            {"file_name": self.file_name(), "line_no": line_no}
        ).drop(*LINE_POSITION_KEY, "lines_before")

    def count_lines_before(self, path: str, split_start: int) -> int:
        """Count the lines of a file that precede the given split, reading only as far as that split."""
        if split_start == 0:
            return 0
        observation = Observation()
        is_before_split = col("split_start") < split_start
        lines_df = self._scan.filter(col("file_path") == path)
        lines_df.observe(observation, count_if(is_before_split).alias("lines")).filter(
            ~is_before_split
        ).select("split_start").first()
        return observation.get["lines"]

    @cached_property
    def _scan(self) -> DataFrame:
        session = _clone_session(self.base.spark)
        lines_df = self._read(session.read)
        _configure_one_split_per_task(
            session,
            lines_df._jdf.queryExecution().analyzed().collectLeaves().head().stats(),
        )
        return lines_df

    def _read(self, reader) -> DataFrame:
        lines_df = reader.option("recursiveFileLookup", True).text(
            f"{self.base}/{self.pattern}", lineSep="\n"
        )
        split_start = col("_metadata.file_block_start").alias("split_start")
        return lines_df.select(
            file_path(), split_start, col("value").alias("line_text")
        )


def with_line_positions(scan_df: DataFrame) -> DataFrame:
    """Add `line_in_split` and a per-file `is_first_line` flag. Apply this before filtering out any lines of a split."""
    positioned_df = scan_df.withColumn(
        "line_in_split", monotonically_increasing_id() % (1 << ROW_INDEX_BITS)
    )
    is_chunk_start = (col("line_in_split") == 0) & (col("split_start") == 0)
    return positioned_df.withColumn(
        "is_first_line", is_chunk_start & (first_line() == 0)
    )


def first_line() -> Column:
    """Return the starting line number of the file or chunk at `file_path`."""
    return zeroifnull(nullif(_extract_chunk_path_field(2), lit("")).cast("long"))


def compute_split_offsets(line_counts_df: DataFrame) -> DataFrame:
    """Compute `lines_before` for every split except a file's first, from the line counts in the `lines` column."""
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("lines")
    offsets_df = (
        line_counts_df.groupBy(*SPLIT_KEY)
        .agg(*sum_columns("lines"))
        .select(*SPLIT_KEY, lines_before.alias("lines_before"))
    )
    return offsets_df.filter(col("split_start") > 0)


def _extract_chunk_path_field(group: int) -> Column:
    path = col("file_path")
    return when(
        path.contains("/first_line="),
        regexp_extract(substring_index(path, "/", -4), _CHUNK_PATH_PATTERN, group),
    )


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that split settings, which a scan takes from its own session, do not affect other scans."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def _configure_one_split_per_task(session: SparkSession, statistics=None) -> None:
    """Keep the split size Spark would choose, and set the file open cost to match so no two splits share a task."""
    sql_conf = session._jsparkSession.sessionState().conf()
    num_cores = session.sparkContext.defaultParallelism
    split_bytes = sql_conf.filesMaxPartitionBytes()
    if statistics is not None:
        split_bytes = min(
            split_bytes,
            max(
                sql_conf.filesOpenCostInBytes(),
                statistics.sizeInBytes() // num_cores + 1,
            ),
        )
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    # Queries for the first matching line start by scanning one split per core.
    session.conf.set("spark.sql.limit.initialNumPartitions", num_cores)
