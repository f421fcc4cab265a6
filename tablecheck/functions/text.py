"""Column expressions used by the checks. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The special characters the suite forbids in any cell, in their usual order.
SPECIAL_CHARACTERS = "!@$^&-_;:?.#*<>,"

# Characters allowed back per column: commas are normal in street addresses.
SPECIAL_CHARACTER_EXCEPTIONS = {"ADDRESS": ","}

# Whitespace and repeated-at-sign pattern that makes a mail address invalid.
EMAIL_FORBIDDEN_PATTERN = r"(?s)\s|@.*@"

# Text of an integer as a typed reader accepts it: optional sign and digits,
# optionally surrounded by spaces.
INTEGER_TEXT_PATTERN = r"^ *[+-]?[0-9]+ *\z"

TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def char_class(chars: str) -> str:
    """A regular-expression character class matching any of ``chars``.

    Every character is backslash-escaped, which is valid for punctuation in
    both Java and RE2 syntax. An empty set gives a class that never matches.
    """
    if not chars:
        return "[^\\s\\S]"
    return "[" + "".join("\\" + c for c in chars) + "]"


def forbidden_characters(column_name: str, exceptions: dict[str, str] | None = None) -> str:
    """The forbidden characters for one column: the special set minus its exceptions."""
    allowed = (SPECIAL_CHARACTER_EXCEPTIONS if exceptions is None else exceptions).get(column_name, "")
    return "".join(c for c in SPECIAL_CHARACTERS if c not in allowed)


def is_text_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, TEXT_TYPES)


def has_text_form(dtype: T.DataType) -> bool:
    """Whether values of this type have a scalar text form the text rules can inspect."""
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))


def as_text(column: Column | str, dtype: T.DataType) -> Column:
    """The value's text: strings unchanged, other scalars cast to their text."""
    col = F.col(column) if isinstance(column, str) else column
    return col if is_text_type(dtype) else col.cast("string")


def strip_spaces(column: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(column)


def is_null_or_blank(column: Column, dtype: T.DataType) -> Column:
    """Null, or text that is empty after stripping U+0020 spaces."""
    if is_text_type(dtype):
        return column.isNull() | (strip_spaces(column) == F.lit(""))
    return column.isNull()


def is_null_or_empty(column: Column, dtype: T.DataType) -> Column:
    """Null, or the empty string (no trimming)."""
    if is_text_type(dtype):
        return column.isNull() | (column == F.lit(""))
    return column.isNull()


def integer_or_null(text: Column) -> Column:
    """Parse integer text (sign, digits, surrounding spaces) to BIGINT; null otherwise.

    Leading zeros are accepted; values beyond the 64-bit range become null.
    """
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), F.trim(text).try_cast("bigint"))


def is_invalid_integer_text(text: Column) -> Column:
    """Present text that a typed read would silently turn to null."""
    return text.isNotNull() & integer_or_null(text).isNull()
