"""Strict parsing of CSV lines and values.

Spark's CSV reader and casts are permissive: they accept misplaced quotes, ``' 12'`` as a number and ``'2026'`` as a
date, and silently drop whitespace-only lines. A load must report all of these, so the rules are defined explicitly.

The functions take and return SQL expression strings. They are applied to every column of every feed, and a string
reaches the JVM in one Py4J call, whereas ``Column`` objects need hundreds.
"""

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

# The only accepted format for each type. Range and calendar checks are left to the cast.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    IntegerType: "[+-]?[0-9]+",
    LongType: "[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+(?:\.[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_fields(line: str, delimiter: str) -> str:
    """Return SQL that splits a line into fields, keeping their quotes, or yields null if the quoting is malformed.

    Most lines contain no quotes and use a plain split. The regex for the remaining lines never backtracks.
    """
    separator = re.escape(delimiter)
    field_regex = f'"(?:[^"]++|"")*+"|[^"{separator}]*+'
    line_regex = rf"\A(?:{field_regex})(?:{separator}(?:{field_regex}))*+\z"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, {sql_string(separator)})
        WHEN {line} RLIKE {sql_string(line_regex)}
            THEN regexp_extract_all({line} || {sql_string(delimiter)}, {sql_string(f"({field_regex}){separator}")}, 1)
    END"""


def unquote_field(field: str, null_values: Sequence[str]) -> str:
    """Return SQL that unquotes a field, or yields null if it is empty and unquoted or is one of ``null_values``."""
    quoted_nulls = ['"' + token.replace('"', '""') + '"' for token in null_values]
    null_literals = ", ".join(
        map(sql_string, dict.fromkeys(["", *null_values, *quoted_nulls]))
    )
    return f"""CASE
        WHEN {field} IN ({null_literals}) THEN NULL
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def is_parsable_type(data_type: DataType) -> bool:
    """Return whether :func:`parse_value` supports ``data_type``."""
    return (
        isinstance(data_type, VarcharType | StringType)
        or type(data_type) in _TYPE_PATTERNS
    )


def parse_value(text: str, data_type: DataType) -> str:
    """Return SQL that parses ``text`` as ``data_type``, or yields null if the value is invalid."""
    if isinstance(data_type, VarcharType):
        return f"CASE WHEN length({text}) <= {data_type.length} THEN {text} END"
    if isinstance(data_type, StringType):
        return text
    if type(data_type) not in _TYPE_PATTERNS:
        raise TypeError(
            f"A feed cannot have a column of type {data_type.simpleString()}"
        )
    pattern = sql_string(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z")
    return f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({text} AS {data_type.simpleString()}) END"
