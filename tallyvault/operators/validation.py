"""Validation of CSV lines.

Validation results are returned as columns rather than raised as exceptions inside the plan: Spark never raises
such an exception if it prunes the column or filters the row out first, so invalid lines would go undetected.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from tallyvault.errors import RejectedLineError
from tallyvault.formats import CSV_FORMATS, CsvFormat
from tallyvault.functions.fields import (
    DECODERS,
    WHITESPACE,
    decode_flag,
    extract_field,
    has_min_fields,
    pack_uuid,
    strip_line,
    unpack_uuid,
    invalid_reason,
)

# Possible values of the `outcome` column.
BLANK = "blank"
DROPPED = "dropped"
REJECTED = "rejected"
LOADED = "loaded"

FILE_KEY = ["source_name", "file_name"]
ID_COLUMNS = ("transaction_id", "user_id")


def _prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a generator so the optimizer cannot inline it at every reference in downstream filters."""
    return explode(array(expr))


def _stripped_line() -> Column:
    return _prevent_inlining(strip_line(col("line_text")))


def with_stripped_line(lines: DataFrame) -> DataFrame:
    """Add `stripped`, the line without trailing whitespace."""
    return lines.withColumn("stripped", _stripped_line())


def field(csv: CsvFormat, name: str) -> Column:
    """Extract the raw text of field `name` from a line that has all required fields."""
    return extract_field(col("stripped"), csv.schema.names.index(name))


def is_blank() -> Column:
    return col("stripped") == ""


def has_required_fields(csv: CsvFormat) -> Column:
    return has_min_fields(col("stripped"), csv.field_count)


def decode_lines(lines: DataFrame, csv: CsvFormat, load_all: bool = False) -> DataFrame:
    """Add each line's `outcome`, its rejection `reason` if any, and the typed columns of `csv`.

    Lines with too few fields are always rejected. Other lines excluded by the format's flag (blocked, inactive)
    are dropped without being decoded, unless `load_all` is set. `line_text` is kept on rejected lines only.
    """
    steps = _build_decoding_steps(csv, load_all)
    return reduce(lambda df, step: df.withColumns(step), steps, lines).drop(
        "stripped", "is_complete"
    )


@cache
def _build_decoding_steps(
    csv: CsvFormat, load_all: bool
) -> tuple[dict[str, Column], ...]:
    """Build the decoding expressions. Cached, as this takes thousands of JVM calls and every micro-batch needs them."""
    is_complete = col("is_complete")
    should_load = (
        is_complete if load_all else is_complete & (col(csv.flag) == csv.wanted)
    )
    reason = (
        when(is_blank(), None)
        .when(~is_complete, "field_count")
        .when(~should_load, None)
    )
    for name in csv.checked:
        reason = reason.when(isnull(name), name)
    is_rejected = col("reason").isNotNull()
    outcome = (
        when(is_rejected, REJECTED)
        .when(should_load, LOADED)
        .when(is_complete, DROPPED)
        .otherwise(BLANK)
    )
    return (
        {"stripped": _stripped_line()},
        {
            "is_complete": has_required_fields(csv),
            csv.flag: decode_flag(field(csv, csv.flag)),
        },
        {name: when(should_load, field(csv, name)) for name in csv.checked},
        {name: DECODERS[csv.schema[name].dataType](col(name)) for name in csv.checked},
        {"reason": _prevent_inlining(reason)},
        {"outcome": outcome, "line_text": when(is_rejected, col("line_text"))},
    )


def with_source_and_header_flag(
    lines: DataFrame, csv: CsvFormat, skip_header: bool
) -> DataFrame:
    """Add `source_name` and `is_header`. With `skip_header`, line 0 is flagged as a header regardless of content."""
    is_header = col("is_first_line") & lit(skip_header)
    return lines.withColumns(
        {"source_name": lit(csv.name), "is_header": is_header}
    ).drop("is_first_line")


def with_packed_ids(df: DataFrame) -> DataFrame:
    """Pack decoded UUIDs into a compact form that is cheaper to store, shuffle and compare."""
    return df.withColumns(
        {name: pack_uuid(col(name)) for name in ID_COLUMNS if name in df.columns}
    )


def with_unpacked_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: unpack_uuid(col(name)) for name in ID_COLUMNS if name in df.columns}
    )


def has_outcome(*outcomes: str) -> Column:
    """Return whether a line has one of the given `outcomes` and is not a header."""
    return col("outcome").isin(*outcomes) & ~col("is_header")


def filter_loaded_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(has_outcome(LOADED)).drop(
        "outcome", "is_header", "reason", "line_text", "lines"
    )


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine table schema."""
    return decoded.filter(has_outcome(REJECTED)).select(
        *FILE_KEY, "line_no", "reason", "line_text"
    )


def summarize_file_verdicts(decoded: DataFrame) -> DataFrame:
    """Summarize each file: data and rejected line counts, first rejected line and reason, and whether it `passed`."""
    rejected_line_no = when(has_outcome(REJECTED), col("line_no"))
    stats_by_reason = decoded.groupBy(*FILE_KEY, "reason").agg(
        F.sum(
            when(has_outcome(DROPPED, REJECTED, LOADED), col("lines")).otherwise(0)
        ).alias("data_lines"),
        count(rejected_line_no).alias("rejected_lines"),
        F.min(rejected_line_no).alias("first_bad_line"),
    )
    return (
        stats_by_reason.groupBy(*FILE_KEY)
        .agg(
            F.sum("data_lines").alias("data_lines"),
            F.sum("rejected_lines").alias("rejected_lines"),
            F.min("first_bad_line").alias("first_bad_line"),
            min_by("reason", "first_bad_line").alias("first_reason"),
        )
        .withColumn("passed", col("rejected_lines") == 0)
    )


def raise_on_rejected_lines(decoded: DataFrame) -> None:
    """Raise `RejectedLineError` for the first rejected line, ordered by source, file name and line number."""
    first_rejected = rejected_lines(decoded).orderBy(*FILE_KEY, "line_no").first()
    if first_rejected is not None:
        raise build_rejection_error(first_rejected, first_rejected.line_no)


def build_rejection_error(line: Row, line_no: int) -> RejectedLineError:
    """Build the error for a rejected line, including the invalid value or the line's field count."""
    (csv,) = [csv for csv in CSV_FORMATS if csv.name == line.source_name]
    values = dict(zip(csv.schema.names, line.line_text.rstrip(WHITESPACE).split(",")))
    return RejectedLineError(
        csv.name,
        line.file_name,
        line_no,
        line.reason,
        values.get(line.reason, len(values)),
    )


def with_faults(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Validate every field of each complete line, regardless of its flag. Lines with `faults` are marked rejected."""
    checks = [
        struct(
            lit(name).alias("field_name"),
            col(name).alias("field_value"),
            invalid_reason(col(name), csv.schema[name].dataType).alias("cause"),
        )
        for name in csv.checked
    ]
    failed_checks = F.filter(col("checks"), lambda check: check["cause"].isNotNull())
    return (
        with_stripped_line(lines)
        .withColumns({name: field(csv, name) for name in csv.checked})
        .withColumn(
            "checks", _prevent_inlining(when(has_required_fields(csv), array(*checks)))
        )
        .withColumns(
            {
                "faults": failed_checks,
                "is_wanted": decode_flag(field(csv, csv.flag)) == csv.wanted,
            }
        )
        .withColumn("outcome", when(size("faults") > 0, REJECTED).otherwise(DROPPED))
        .drop("line_text", "stripped", "checks", *csv.checked)
    )


def find_invalid_fields(validated_df: DataFrame) -> DataFrame:
    """Return one row per invalid field. `rejects_line` marks the first one on each line that passes the flag filter."""
    invalid_fields = validated_df.filter(has_outcome(REJECTED)).select(
        "*", posexplode("faults").alias("place", "fault")
    )
    rejects_line = col("is_wanted") & (col("place") == 0)
    return invalid_fields.select(
        *FILE_KEY, "line_no", "fault.*", rejects_line.alias("rejects_line")
    )
