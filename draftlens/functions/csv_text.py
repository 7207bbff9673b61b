"""Strict parsing of CSV lines and their numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_csv_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced.

    A field with text after its closing quote, such as ``"A" Team``, is kept verbatim.
    """
    separator = rf"\x{{{ord(delimiter):x}}}"
    field_pattern = rf'{_QUOTED_FIELD}[^{separator}]*+|[^"{separator}][^{separator}]*+|'
    terminated_line = F.concat(line, F.lit(delimiter))
    has_balanced_quotes = terminated_line.rlike(
        rf"\A(?:(?:{field_pattern}){separator})*+\z"
    ) & (F.regexp_count(line, F.lit('"')) % 2 == 0)
    raw_fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({field_pattern}){separator}"), 1
    )
    split_fields = F.split(
        line, delimiter if delimiter.isalnum() else f"\\{delimiter}", -1
    )
    return F.when(~line.contains('"'), split_fields).when(
        has_balanced_quotes, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_decimals(values: Column) -> Column:
    """Parse an array of decimal strings as doubles, or return null if any non-null value is invalid.

    A plain cast would also accept padding, ``Infinity``, hexadecimal and suffixes such as ``3d``.
    """
    are_decimal = F.concat_ws("\n", values).rlike(
        rf"\A(?:{_DECIMAL}(?:\n{_DECIMAL})*+)?+\z"
    )
    return F.when(are_decimal, values.try_cast("array<double>"))
