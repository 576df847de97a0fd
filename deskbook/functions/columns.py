"""Column expressions shared by the operators.

All of these are built-in Spark SQL functions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def given(value) -> bool:
    """A filter argument counts as given unless it is None or ''."""
    return value is not None and value != ""


def blank(c: ColumnOrName) -> Column:
    """NULL, or empty after trimming spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def any_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def all_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def contains_ci(cols: Iterable[ColumnOrName], term: str) -> Column:
    """Case-insensitive plain substring match on any of ``cols``.

    ``%`` and ``_`` in ``term`` are literal (ORM-style ``icontains``).
    NULL columns never match.
    """
    t = F.lower(F.lit(term))
    return any_of(F.coalesce(F.instr(F.lower(col(c)), t) > 0, F.lit(False)) for c in cols)


def like_ci(cols: Iterable[ColumnOrName], term: str) -> Column:
    """Case-insensitive ``LIKE '%term%'`` on any of ``cols``; ``%``/``_`` in
    ``term`` act as wildcards (SQL-string search style)."""
    pat = "%" + term.lower() + "%"
    return any_of(F.coalesce(F.lower(col(c)).like(pat), F.lit(False)) for c in cols)


def full_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName) -> Column:
    """First, middle and last name joined by single spaces, skipping NULL or ''
    parts, each part exactly as stored."""
    return F.concat_ws(" ", *[F.nullif(col(c), F.lit("")) for c in (first, middle, last)])


def display_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName,
                 employee_id: ColumnOrName, username: ColumnOrName) -> Column:
    """``Full Name (EMP)``; the full name alone without an employee id; the
    username when the full name is empty."""
    fn = full_name(first, middle, last)
    emp = col(employee_id)
    with_emp = F.when(emp.isNotNull() & (emp != ""),
                      F.concat(fn, F.lit(" ("), emp, F.lit(")"))).otherwise(fn)
    return F.when(fn == "", col(username)).otherwise(with_emp)


def value_text(number: ColumnOrName = "value_number", date: ColumnOrName = "value_date",
               datetime: ColumnOrName = "value_datetime", boolean: ColumnOrName = "value_boolean",
               json: ColumnOrName = "value_json", text: ColumnOrName = "value_text") -> Column:
    """One text for a stored custom-field value, whatever typed column holds it.

    First non-NULL of: the number with its six decimals, the date as
    yyyy-MM-dd, the datetime in UTC as yyyy-MM-dd HH:mm:ss, the boolean as
    True/False, non-empty JSON text, plain text.
    """
    b = col(boolean)
    return F.coalesce(
        col(number).cast("string"),
        F.date_format(col(date), "yyyy-MM-dd"),
        F.date_format(col(datetime), "yyyy-MM-dd HH:mm:ss"),
        F.when(b, F.lit("True")).when(~b, F.lit("False")),
        F.nullif(col(json), F.lit("")),
        col(text),
    )


def first_typed_value(number: ColumnOrName = "value_number", date: ColumnOrName = "value_date",
                      datetime: ColumnOrName = "value_datetime",
                      boolean: ColumnOrName = "value_boolean",
                      json: ColumnOrName = "value_json", text: ColumnOrName = "value_text") -> Column:
    """First non-NULL of the typed columns, rendered as text (JSON '' kept)."""
    b = col(boolean)
    return F.coalesce(
        col(number).cast("string"),
        F.date_format(col(date), "yyyy-MM-dd"),
        F.date_format(col(datetime), "yyyy-MM-dd HH:mm:ss"),
        F.when(b, F.lit("True")).when(~b, F.lit("False")),
        col(json),
        col(text),
    )
