"""Field decoders for the unquoted CSV format. Decoders return null for invalid input and never raise.

Spark's casts are more lenient than the format (they accept `yes` as a boolean and `2022` as a date), so fields
are validated by regex and cast only for conversion. Patterns end in `\\z` because `$` allows a trailing newline.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, IntegerType, StringType

WHITESPACE = " \t\r\n\f\v"

CANONICAL_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
UUID_GROUPS_PATTERN = (
    r"\A(\p{XDigit}{8})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{12})\z"
)
INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
DATE_DIGITS_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
DATE_PATTERN = rf"\A(?!0000){DATE_DIGITS_PATTERN}\z"


def strip_line(line: Column) -> Column:
    """Strip trailing whitespace. Leading whitespace is preserved as part of the first field."""
    # Trimming a character set decodes the whole line, so only trim lines that end in whitespace.
    ends_in_whitespace = reduce(
        or_, [line.endswith(character) for character in WHITESPACE]
    )
    return when(ends_in_whitespace, rtrim(line, lit(WHITESPACE))).otherwise(line)


def extract_field(line: Column, index: int) -> Column:
    """Extract the field at zero-based `index`, which must exist. Unlike `split`, this does not materialize every field."""
    return substring_index(substring_index(line, ",", index + 1), ",", -1)


def has_min_fields(line: Column, min_fields: int) -> Column:
    """Check whether the line has at least `min_fields` fields. Requires `min_fields >= 2`."""
    return octet_length(substring_index(line, ",", min_fields - 1)) < octet_length(line)


def count_fields(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def decode_flag(text: Column) -> Column:
    """Parse `true` (case-insensitive) and `1` as true, and anything else as false."""
    return coalesce(lower(text).isin("true", "1"), lit(False))


def _extract_uuid_digits(text: Column) -> Column:
    stripped = btrim(regexp_replace(text, r"\Aurn:uuid:", ""), lit("{}"))
    return replace(stripped, lit("-"), lit(""))


def decode_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 form, ignoring case, hyphens, braces and a `urn:uuid:` prefix."""
    digits = _extract_uuid_digits(text)
    normalized = lower(regexp_replace(digits, UUID_GROUPS_PATTERN, "$1-$2-$3-$4-$5"))
    return when(text.rlike(CANONICAL_UUID_PATTERN), text).when(
        digits.rlike(UUID_GROUPS_PATTERN), normalized
    )


def pack_uuid(canonical_uuid: Column) -> Column:
    """Pack a canonical UUID string into 16 bytes instead of 36, preserving equality and sort order."""
    return unhex(replace(canonical_uuid, lit("-")))


def unpack_uuid(packed_uuid: Column) -> Column:
    groups = [
        F.hex(substring(packed_uuid, start, length))
        for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
    ]
    return when(packed_uuid.isNotNull(), lower(concat_ws("-", *groups)))


def decode_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer, allowing a sign, leading zeros and surrounding spaces or tabs."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def decode_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format. Zero-padding of month and day is optional."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


# All string columns in the format are UUIDs.
DECODERS: dict[DataType, Callable[[Column], Column]] = {
    BooleanType(): decode_flag,
    DateType(): decode_date,
    IntegerType(): decode_integer,
    StringType(): decode_uuid,
}


def invalid_reason(text: Column, data_type: DataType) -> Column:
    """Return why a field is not a valid `data_type` (`empty`, `length`, `range` or `syntax`), or null if it is valid."""
    checks_by_type = {
        StringType(): (F.length(_extract_uuid_digits(text)) != 32, "length"),
        IntegerType(): (text.rlike(INTEGER_PATTERN), "range"),
        DateType(): (text.rlike(rf"\A{DATE_DIGITS_PATTERN}\z"), "range"),
    }
    is_valid = DECODERS[data_type](text).isNotNull()
    return (
        when(is_valid, None)
        .when(text == "", "empty")
        .when(*checks_by_type[data_type])
        .otherwise("syntax")
    )
