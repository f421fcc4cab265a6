"""Scalar column expressions shared by the rules and the parsers."""

from tablecheck.functions.text import (
    EMAIL_FORBIDDEN_PATTERN,
    SPECIAL_CHARACTER_EXCEPTIONS,
    SPECIAL_CHARACTERS,
    as_text,
    char_class,
    forbidden_characters,
    has_text_form,
    integer_or_null,
    is_invalid_integer_text,
    is_null_or_blank,
    is_null_or_empty,
    is_text_type,
    strip_spaces,
)

__all__ = [
    "EMAIL_FORBIDDEN_PATTERN",
    "SPECIAL_CHARACTER_EXCEPTIONS",
    "SPECIAL_CHARACTERS",
    "as_text",
    "char_class",
    "forbidden_characters",
    "has_text_form",
    "integer_or_null",
    "is_invalid_integer_text",
    "is_null_or_blank",
    "is_null_or_empty",
    "is_text_type",
    "strip_spaces",
]
