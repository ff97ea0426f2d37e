"""Writers for the unquoted CSV format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import concat_ws, lit, row_number, struct, to_csv

from tallyvault.sources.files import Location, TemporaryFolder
from tallyvault.sources.tables import publish_file, publishing

# Spark's CSV writer cannot disable quoting, so use a special character that never occurs in the written values.
UNQUOTED_CSV_OPTIONS = {
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_safe_unquoted(df: DataFrame) -> Column:
    """Return a condition that is true when no string column in the row contains a comma or line break."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return ~concat_ws("", *string_columns).rlike("[,\r\n]")


def publish_csv(target: Location, df: DataFrame) -> None:
    """Publish `df` to `target` as a folder of CSV files, each with a header. Nulls are written as empty fields."""
    with publishing(target) as path:
        _write_csv(df, path)


def publish_csv_file(
    target: Location, df: DataFrame, order_by: Sequence[Column]
) -> None:
    """Publish a small DataFrame, such as a report, as one uncompressed CSV file with a header, sorted by `order_by`."""
    with TemporaryFolder(target.spark, str(target.parent), "pending") as staging_dir:
        parts_dir = staging_dir / "parts"
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
        _write_csv(sorted_df, str(parts_dir), maxRecordsPerFile=0, compression="none")
        (part_name,) = parts_dir.glob("part-*")
        publish_file(parts_dir / part_name, target)


def _write_csv(df: DataFrame, path: str, **options: object) -> None:
    df.write.options(header=True, lineSep="\n", **UNQUOTED_CSV_OPTIONS, **options).csv(
        path
    )


def to_numbered_lines(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Render a small DataFrame, such as a report, as CSV lines (`line_no`, `line_text`). The header is line 0."""
    header_df = df.sparkSession.range(1, numPartitions=1).withColumn(
        "text", lit(",".join(df.columns))
    )
    body_df = df.select(
        row_number().over(Window.orderBy(*order_by)),
        to_csv(struct(*df.columns), UNQUOTED_CSV_OPTIONS),
    )
    return header_df.union(body_df).toDF("line_no", "line_text")


def print_csv(df: DataFrame) -> None:
    """Print `df` to stdout as CSV with a header, preserving row order and fetching one partition at a time."""
    print(",".join(df.columns))
    for (line,) in df.select(
        to_csv(struct(*df.columns), UNQUOTED_CSV_OPTIONS)
    ).toLocalIterator():
        print(line)
