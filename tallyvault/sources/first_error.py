"""Fail-fast validation: find the first rejected input line without validating everything after it.

Files are validated in name order, in batches that each grow the cumulative byte count about fourfold. The files in a
batch are validated in parallel, and validation stops at the first batch with a rejected line. A file much larger than
all earlier files combined gets its own batch, and Spark scans its splits in order, in rounds of increasing size. The
work is therefore proportional to the data before the rejected line, the number of rounds is logarithmic, and no lines
are materialized.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, length

from tallyvault.formats import CsvFormat
from tallyvault.operators import validation
from tallyvault.operators.validation import (
    REJECTED,
    decode_lines,
    has_outcome,
    with_source_and_header_flag,
    filter_loaded_lines,
)
from tallyvault.sources.csv_input import read_archived_lines, find_files
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.text_lines import TextFiles, first_line

BATCH_GROWTH_FACTOR = 4


def read_or_stop(
    data_dir: str,
    csv: CsvFormat,
    columns: Sequence[str],
    scratch: ScratchSpace,
    skip_header: bool = True,
    path: str | None = None,
) -> DataFrame:
    """Return the typed `columns` of the lines the format loads. Raise `RejectedLineError` on the first rejected line."""
    files = find_files(scratch.spark, data_dir, csv, path)
    lines_df = (
        read_archived_lines(scratch.spark, data_dir, csv)
        if files is None
        else files.lines()
    )
    if files is None:
        validation.raise_on_rejected_lines(
            with_source_and_header_flag(decode_lines(lines_df, csv), csv, skip_header)
        )
    else:
        _validate_in_batches(files, csv, skip_header, scratch)
    # All fields have passed validation, so skip decoding the ones that were not requested.
    pruned_format = replace(
        csv, checked=tuple(name for name in csv.checked if name in columns)
    )
    loaded_df = filter_loaded_lines(
        with_source_and_header_flag(
            decode_lines(lines_df, pruned_format), csv, skip_header
        )
    )
    return loaded_df.select(*[name for name in csv.schema.names if name in columns])


def _validate_in_batches(
    files: TextFiles, csv: CsvFormat, skip_header: bool, scratch: ScratchSpace
) -> None:
    for batch_df, is_single_file in _iter_file_batches(files, scratch):
        rejected_df = with_source_and_header_flag(
            decode_lines(files.lines(batch_df), csv), csv, skip_header
        ).filter(has_outcome(REJECTED))
        rejected_df = rejected_df.withColumns(
            {"file_name": files.file_name(), "first_line": first_line()}
        )
        if not is_single_file:
            rejected_df = rejected_df.orderBy(
                "file_name", "first_line", "split_start", "line_in_split"
            )
        if (rejected_row := rejected_df.first()) is not None:
            lines_before = rejected_row.first_line + files.count_lines_before(
                rejected_row.file_path, rejected_row.split_start
            )
            raise validation.build_rejection_error(
                rejected_row, lines_before + rejected_row.line_in_split
            )


def _iter_file_batches(
    files: TextFiles, scratch: ScratchSpace
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield `(batch_df, is_single_file)` in order. The unpartitioned window processes only one small row per file."""
    cumulative_bytes = F.sum("length").over(
        Window.orderBy("file_name", first_line(), "file_path")
    )
    # A file that grows the total by more than the growth factor is the first in its order of magnitude, and gets its
    # own batch ahead of the others.
    is_within_growth_limit = cumulative_bytes <= BATCH_GROWTH_FACTOR * (
        cumulative_bytes - col("length")
    )
    magnitude = length(conv(cumulative_bytes.cast("string"), 10, BATCH_GROWTH_FACTOR))
    batches_df = scratch.store(
        files.sizes().select(
            "file_path",
            (2 * magnitude + is_within_growth_limit.cast("int")).alias("wave"),
        )
    )
    for batch_id, num_files in sorted(batches_df.groupBy("wave").count().collect()):
        yield batches_df.filter(col("wave") == batch_id), num_files == 1
