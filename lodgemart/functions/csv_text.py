"""Strict parsing of CSV lines.

Spark's CSV reader tolerates stray quotes, and its casts accept padding, exponents and partial dates.
To report exactly which lines are malformed, a load must validate the text format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

# Quantifiers are possessive, so a field of any length matches without backtracking or deep recursion.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# The only formats accepted for each type. Year zero is invalid.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    DateType: DATE_PATTERN,
    TimestampNTZType: DATE_PATTERN
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
}


def has_valid_quoting(line: Column) -> Column:
    """Check that every field is either fully quoted, with inner quotes doubled, or contains no quotes."""
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into unquoted fields. Lines without quotes skip the field regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`. Return null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"\A{TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
