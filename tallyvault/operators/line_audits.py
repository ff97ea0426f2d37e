"""Data profiling for raw CSV lines, including lines that a load drops without validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyvault.formats import CsvFormat
from tallyvault.functions.fields import DECODERS, count_fields, decode_flag
from tallyvault.operators.validation import (
    field,
    is_blank,
    has_required_fields,
    with_stripped_line,
)


def layout(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return each file's header state and counts of lines that are blank or have too few, exact or too many fields."""
    is_header = col("line_no").eqNullSafe(0)
    # Java's (?i) is case-insensitive for ASCII only. The header may start with a byte order mark.
    header_matches = bool_and(
        when(is_header, col("stripped").rlike(rf"\A\uFEFF?(?i){csv.header}\z"))
    )
    num_fields = col("width")
    return (
        with_stripped_line(lines)
        .withColumn(
            "width", when(~is_header & ~is_blank(), count_fields(col("stripped")))
        )
        .groupBy("file_name")
        .agg(
            when(header_matches, "expected")
            .when(~header_matches, "other")
            .otherwise("absent")
            .alias("header_state"),
            count_if(~is_header & is_blank()).alias("blank_lines"),
            count_if(num_fields < csv.field_count).alias("short_lines"),
            count_if(num_fields == csv.field_count).alias("exact_lines"),
            count_if(num_fields > csv.field_count).alias("long_lines"),
            F.max(num_fields).alias("max_fields"),
        )
    )


def flag_spellings(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return each distinct raw flag value with its count, as parsed by a load and by a first-character rule."""
    return (
        _filter_complete_lines(lines, csv)
        .groupBy(field(csv, csv.flag).alias("flag_text"))
        .agg(count("*").alias("line_count"))
        .withColumns(
            {
                "read_as": decode_flag(col("flag_text")),
                "read_by_prefix": col("flag_text").rlike("^[tT1]"),
            }
        )
    )


def field_quality(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Count the empty, invalid, canonical and valid but non-canonical values of each validated field."""

    def build_counts(name: str) -> Column:
        raw, canonical = field(csv, name), col(name)
        return struct(
            lit(name).alias("field_name"),
            count_if(raw == "").alias("empty_count"),
            count_if((raw != "") & canonical.isNull()).alias("invalid_count"),
            count_if(raw == canonical).alias("canonical_count"),
            count_if(raw != canonical).alias("respelled_count"),
        )

    canonical = {
        name: DECODERS[csv.schema[name].dataType](field(csv, name)).cast("string")
        for name in csv.checked
    }
    return (
        _filter_complete_lines(lines, csv)
        .withColumns(canonical)
        .agg(array(*map(build_counts, csv.checked)).alias("counts"))
        .select(inline("counts"))
    )


def _filter_complete_lines(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    return with_stripped_line(lines.filter(~col("line_no").eqNullSafe(0))).filter(
        has_required_fields(csv)
    )
