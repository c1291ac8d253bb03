"""Expressions over VARIANT values parsed from submitted JSON records.

Parsing a record as VARIANT keeps what a fixed string schema loses: an absent key is SQL null,
a JSON null is a variant null, and the variant's own type tells a string "30" from a number 30
and an integer literal from a fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.schema import INT32_MAX, INT32_MIN

# Variant type names of JSON integer literals that fit a 64-bit integer.
INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# An integer written as text: an optional minus sign and digits, nothing else.
DIGITS_PATTERN = r"^-?[0-9]+\z"


# The tokens of a JSON text that matter here: strings, which may hold digits, and numbers.
STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*)'


def quoted_numbers(doc: Column) -> Column:
    """A JSON text with each number turned into a string of the same characters.

    Parsers hand numbers on by value, so 40.0, 1e3 and 1.50 come back as 40, 1000.0 and 1.5. Read from this
    text, they come back as they were written.
    """
    # Raw control characters never occur in JSON, so they can mark the numbers.
    marked = F.regexp_replace(doc, F.lit(STRING_OR_NUMBER), F.lit("$1\x01$2\x02"))
    marked = F.replace(marked, F.lit("\x01\x02"), F.lit(""))
    return F.translate(marked, "\x01\x02", '""')


def field(record: Column, key: str) -> Column:
    """The value under `key` of a parsed record; SQL null when the key is absent."""
    return F.variant_get(record, f"$['{key}']")


def variant_type(value: Column) -> Column:
    """The variant's type name ('STRING', 'BIGINT', 'DECIMAL(3,1)', 'OBJECT<...>', 'VOID', ...)."""
    return F.schema_of_variant(value)


def json_type(value: Column, type_name: Column | None = None) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'; null when absent.

    type_name may pass variant_type(value) computed once beforehand.
    """
    kind = variant_type(value) if type_name is None else type_name
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_integral(value: Column, type_name: Column | None = None) -> Column:
    """True for a JSON integer literal (no fraction or exponent) that fits 64 bits."""
    kind = variant_type(value) if type_name is None else type_name
    return kind.isin(*INTEGRAL_TYPES)


def string_value(value: Column, type_name: Column | None = None) -> Column:
    """The decoded text of a JSON string; null for any other type."""
    kind = variant_type(value) if type_name is None else type_name
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def int32_value(
    value: Column, type_name: Column | None = None, text: Column | None = None
) -> Column:
    """The integer of a JSON integer literal or digit string within the 32-bit range, else null.

    type_name and text may pass variant_type(value) and string_value(value) computed beforehand.
    """
    text = string_value(value, type_name) if text is None else text
    from_number = F.when(
        is_integral(value, type_name), F.try_variant_get(value, "$", "decimal(38,0)")
    )
    from_text = F.when(text.rlike(DIGITS_PATTERN), text.try_cast("decimal(38,0)"))
    number = F.coalesce(from_number, from_text)
    return F.when(number.between(INT32_MIN, INT32_MAX), number.cast("bigint"))
