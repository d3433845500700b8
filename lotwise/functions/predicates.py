"""Structured column filters, as a data grid offers them.

A filter is a list of ``(column, op, value)`` triples combined with AND.  Each
triple becomes a Spark column predicate.  A null cell fails every operator except
``blank``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.timeparse import utc_date

_COMPARISONS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}

OPERATORS = tuple(_COMPARISONS) + ("contains", "date_prefix", "blank", "not_blank")


def predicate(column: str, op: str, value: object = None) -> Column:
    """One filter triple as a boolean column (false, never null, on null cells)."""
    c = F.col(column)
    if op in _COMPARISONS:
        expr = _COMPARISONS[op](c, F.lit(value))
    elif op == "contains":
        expr = c.contains(F.lit(str(value)))
    elif op == "date_prefix":
        # The UTC date written as YYYY-MM-DD starts with the given text.
        expr = F.date_format(utc_date(c), "yyyy-MM-dd").startswith(F.lit(str(value)))
    elif op == "blank":
        return c.isNull() | (c.cast("string") == F.lit(""))
    elif op == "not_blank":
        return c.isNotNull() & (c.cast("string") != F.lit(""))
    else:
        raise ValueError(f"unknown filter operator {op!r}; expected one of {OPERATORS}")
    return F.coalesce(expr, F.lit(False))


def before_cleaning(filters: Iterable[Sequence[object]], columns: Sequence[str]) -> Column:
    """What ``filters`` ask of stored ``columns``, in a form that Parquet can use to skip data.

    Cleaning turns some values of these columns into nulls, which fail the same
    filters, so this keeps every row that passes them afterwards.
    """
    result = F.lit(True)
    for column, op, *rest in filters:
        if column in columns and op in _COMPARISONS:
            result = result & _COMPARISONS[op](F.col(column), F.lit(rest[0]))
        elif column in columns and op == "contains":
            result = result & F.col(column).contains(F.lit(str(rest[0])))
    return result


def all_of(filters: Iterable[Sequence[object]]) -> Column:
    """AND of filter triples; true when there are none."""
    result = F.lit(True)
    for spec in filters:
        column, op, *rest = spec
        result = result & predicate(str(column), str(op), rest[0] if rest else None)
    return result
