"""Strict parsers for string columns. Each returns null for invalid input.

Spark's built-in casts are too lenient for financial data: they parse `17d` as 17 and `2024` as a date. Every
value is therefore validated against a pattern before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    right,
    split,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
    year,
)

from riskloom.functions.times import to_utc_ntz
from riskloom.functions.values import ColumnOrName, column, finite_or_default

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MISSING_MARKERS_SQL = f"array({', '.join(map(repr, MISSING_MARKERS))})"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++(?:\.0)? *+\z"
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = rf"[ T]{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
_UTC_TIMESTAMP_PATTERN = rf"^ *+{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)? *+\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"^ *+{_DATE_PATTERN}{_TIME_PATTERN}[+-]{_HOURS_MINUTES_PATTERN} *+\z"
)
_OFFSET_LENGTH = len("+05:30")

# Matches a field and its leading comma. Possessive quantifiers avoid backtracking on long fields.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace exact matches of `MISSING_MARKERS` with null, leaving other text unchanged."""
    text = column(text)
    return when(~array_contains(expr(_MISSING_MARKERS_SQL), text), text)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent."""
    text = column(text)
    return finite_or_default(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer. Accepts a trailing `.0`, which ids gain when stored in a floating-point column."""
    text = column(text)
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_label(text: ColumnOrName) -> Column:
    """Parse a fraud label, which must be the integer 0 or 1."""
    number = parse_integer(text)
    return when(number.isin(0, 1), number).cast("int")


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date, with an optional time and an optional `Z` or offset, into a UTC timestamp."""
    text = column(text)
    trimmed = trim(text)
    local_time = left(trimmed, length(trimmed) - _OFFSET_LENGTH).try_cast(
        "timestamp_ntz"
    )
    offset = right(trimmed, lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    utc_time = when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )
    return utc_time.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), local_time - offset)


def parse_time_as(text: ColumnOrName, pattern: str) -> Column:
    """Parse a UTC timestamp using a Spark datetime pattern. Text without a time zone is treated as UTC."""
    text = trim(column(text))
    parsed_as_utc = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    time = to_utc_ntz(coalesce(parsed_as_utc, try_to_timestamp(text, lit(pattern))))
    return when(year(time).between(1, 9999), time)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields. Fields may be quoted, with inner quotes escaped by doubling.

    Unlike `from_csv`, this needs no schema and preserves the actual field count, including empty fields.
    """
    line = column(line)
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
