"""Rules: a named boolean Column that is true where a cell fails.

A rule never reads another row, so any number of rules over one table are
evaluated together in a single projection (see ``operators.alerts``). A rule
whose predicate evaluates to null raises no alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import (
    as_text,
    char_class,
    forbidden_characters,
    has_text_form,
    is_null_or_blank,
    is_null_or_empty,
    is_text_type,
)

# The rule kinds a catalog may name, with the meaning of a failure:
RULE_KINDS = (
    "not_match_regex",  # non-null text contains a match of the pattern
    "in_set",  # non-null value outside the allowed list; nulls pass
    "not_null",  # null
    "length_between",  # non-null text shorter or longer than the bounds
    "required_value",  # null or not the required value
    "allowed_values",  # null or outside the allowed list
    "null_or_blank",  # null or empty after stripping spaces
    "null_or_empty",  # null or the empty string
)
SET_KINDS = ("in_set", "required_value", "allowed_values")


@dataclass(frozen=True)
class Rule:
    """One check on one column.

    ``fails`` is true where the cell fails; null counts as passing.
    ``value`` is the text reported for a failing cell (null for a null cell).
    """

    check_name: str
    column_name: str
    fails: Column = field(compare=False)
    value: Column = field(compare=False)
    rule_id: int | None = None
    kind: str | None = None

    def failing(self) -> Column:
        return F.coalesce(self.fails, F.lit(False))


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _dtype(schema: T.StructType, name: str) -> T.DataType:
    return schema[name].dataType


def _text(schema: T.StructType, name: str) -> Column:
    return as_text(_col(name), _dtype(schema, name))


def _clean_values(values: Iterable[str | None] | None) -> list[str]:
    """Allowed lists ignore null elements: ``x NOT IN ('a', NULL)`` is null and would hide failures."""
    return [v for v in (values or []) if v is not None]


def not_match_regex(schema, column: str, pattern: str, check_name: str, **kw) -> Rule:
    text = _text(schema, column)
    return Rule(check_name, column, text.isNotNull() & text.rlike(pattern), text, kind="not_match_regex", **kw)


def in_set(schema, column: str, values, check_name: str, **kw) -> Rule:
    text = _text(schema, column)
    allowed = _clean_values(values)
    return Rule(check_name, column, text.isNotNull() & ~text.isin(allowed), text, kind="in_set", **kw)


def not_null(schema, column: str, check_name: str, **kw) -> Rule:
    return Rule(check_name, column, _col(column).isNull(), _text(schema, column), kind="not_null", **kw)


def length_between(schema, column: str, check_name: str, min_value: int | None = None,
                   max_value: int | None = None, **kw) -> Rule:
    """Length in characters (code points), untrimmed; a missing bound is open."""
    text = _text(schema, column)
    length = F.length(text)
    fails = F.lit(False)
    if min_value is not None:
        fails = fails | (length < F.lit(int(min_value)))
    if max_value is not None:
        fails = fails | (length > F.lit(int(max_value)))
    return Rule(check_name, column, text.isNotNull() & fails, text, kind="length_between", **kw)


def required_value(schema, column: str, value: str, check_name: str, **kw) -> Rule:
    text = _text(schema, column)
    return Rule(check_name, column, ~text.eqNullSafe(F.lit(value)), text, kind="required_value", **kw)


def allowed_values(schema, column: str, values, check_name: str, **kw) -> Rule:
    text = _text(schema, column)
    allowed = _clean_values(values)
    return Rule(check_name, column, text.isNull() | ~text.isin(allowed), text, kind="allowed_values", **kw)


def null_or_blank(schema, column: str, check_name: str, **kw) -> Rule:
    dtype = _dtype(schema, column)
    return Rule(check_name, column, is_null_or_blank(_col(column), dtype), _text(schema, column),
                kind="null_or_blank", **kw)


def null_or_empty(schema, column: str, check_name: str, **kw) -> Rule:
    dtype = _dtype(schema, column)
    return Rule(check_name, column, is_null_or_empty(_col(column), dtype), _text(schema, column),
                kind="null_or_empty", **kw)


def no_special_chars(schema, column: str, check_name: str,
                     exceptions: dict[str, str] | None = None, **kw) -> Rule:
    """The value's text contains a forbidden special character (per-column exceptions apply)."""
    dtype = _dtype(schema, column)
    if not has_text_form(dtype):
        raise TypeError(f"column {column!r} of type {dtype.simpleString()} has no text form")
    pattern = char_class(forbidden_characters(column, exceptions))
    return not_match_regex(schema, column, pattern, check_name, **kw)


def special_chars_rules(schema: T.StructType, check_name: str, columns: Sequence[str] | None = None,
                        exceptions: dict[str, str] | None = None) -> list[Rule]:
    """One special-character rule per column, numbers and dates included (their text is checked)."""
    names = list(columns) if columns is not None else [f.name for f in schema.fields if has_text_form(f.dataType)]
    return [no_special_chars(schema, c, check_name, exceptions) for c in names]


def null_or_blank_rules(schema: T.StructType, check_name: str, columns: Sequence[str] | None = None,
                        trim: bool = True) -> list[Rule]:
    """Null-or-blank per column; ``trim=False`` only fails null or empty strings."""
    names = list(columns) if columns is not None else schema.fieldNames()
    build = null_or_blank if trim else null_or_empty
    return [build(schema, c, check_name) for c in names]


def not_null_rules(schema: T.StructType, check_name: str, columns: Sequence[str] | None = None) -> list[Rule]:
    names = list(columns) if columns is not None else schema.fieldNames()
    return [not_null(schema, c, check_name) for c in names]


def length_rules(schema: T.StructType, check_name: str, columns: Sequence[str] | None = None,
                 min_value: int | None = 1, max_value: int | None = None,
                 max_by_column: dict[str, int] | None = None) -> list[Rule]:
    """Length bounds on text columns; ``max_by_column`` sets per-column upper bounds."""
    names = list(columns) if columns is not None else [f.name for f in schema.fields if is_text_type(f.dataType)]
    per = max_by_column or {}
    return [length_between(schema, c, check_name, min_value, per.get(c, max_value)) for c in names]


def rule_from_spec(schema: T.StructType, *, kind: str, column_name: str, check_name: str,
                   pattern: str | None = None, allowed: Sequence[str | None] | None = None,
                   min_length: int | None = None, max_length: int | None = None,
                   rule_id: int | None = None) -> Rule:
    """Build a rule from a catalog entry (see ``RULE_KINDS``)."""
    kw = {"rule_id": rule_id}
    if kind == "not_match_regex":
        return not_match_regex(schema, column_name, pattern, check_name, **kw)
    if kind == "in_set":
        return in_set(schema, column_name, allowed, check_name, **kw)
    if kind == "not_null":
        return not_null(schema, column_name, check_name, **kw)
    if kind == "length_between":
        return length_between(schema, column_name, check_name, min_length, max_length, **kw)
    if kind == "required_value":
        values = _clean_values(allowed)
        if len(values) == 1:
            return required_value(schema, column_name, values[0], check_name, **kw)
        return Rule(check_name, column_name, allowed_values(schema, column_name, values, check_name).fails,
                    _text(schema, column_name), rule_id=rule_id, kind="required_value")
    if kind == "allowed_values":
        return allowed_values(schema, column_name, allowed, check_name, **kw)
    if kind == "null_or_blank":
        return null_or_blank(schema, column_name, check_name, **kw)
    if kind == "null_or_empty":
        return null_or_empty(schema, column_name, check_name, **kw)
    raise ValueError(f"unknown rule kind {kind!r}")
