"""Strict CSV field parsing. Spark's casts and CSV reader are far more permissive than the input format allows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Accepted format for each data type: IDs, counts, dates and amounts.
_TYPE_PATTERNS = {
    LongType: r"[0-9]{1,18}",
    IntegerType: r"-?[0-9]{1,DIGITS}",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
}


def split_record(line: Column, num_fields: int) -> Column:
    """Split an RFC 4180 record into fields, preserving quotes; null if the quoting or field count is invalid."""
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),){{{num_fields}}}\z"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_record`. Empty fields become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_strictly(
    text: Column, data_type: DataType, max_int_digits: int = 9
) -> Column:
    """Cast ``text`` to ``data_type``; null unless it matches that type's format exactly and is in range."""
    if isinstance(data_type, StringType):
        return text
    pattern = _TYPE_PATTERNS[type(data_type)].replace("DIGITS", str(max_int_digits))
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
