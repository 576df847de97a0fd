"""Map-valued column helpers: field diffs and readable change text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskbook.functions.columns import ColumnOrName, col

ARROW = " → "  # the arrow between old and new values in change text


def _both_filled(old: Column, new: Column) -> Column:
    return old.isNotNull() & new.isNotNull() & (F.size(old) > 0) & (F.size(new) > 0)


def diff_maps(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Keys of either map whose values differ, as ``key -> struct(old, new)``.

    A missing key equals a NULL value and two NULLs are equal. NULL unless
    both maps are non-NULL and non-empty.
    """
    old, new = col(old), col(new)
    zipped = F.map_zip_with(old, new, lambda k, a, b: F.struct(a.alias("old"), b.alias("new")))
    changed = F.map_filter(zipped, lambda k, v: ~v["old"].eqNullSafe(v["new"]))
    return F.when(_both_filled(old, new), changed)


def changed_keys(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Sorted changed keys; NULL when either map is NULL or empty."""
    return F.array_sort(F.map_keys(diff_maps(old, new)))


def change_lines(old: ColumnOrName, new: ColumnOrName) -> Column:
    """``key: old → new`` per changed key, ascending by key, NULL shown as None."""
    entries = F.array_sort(F.map_entries(diff_maps(old, new)))
    return F.transform(entries, lambda e: F.concat(
        e["key"], F.lit(": "), F.coalesce(e["value"]["old"], F.lit("None")), F.lit(ARROW),
        F.coalesce(e["value"]["new"], F.lit("None"))))


def change_text(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Change lines joined by newlines; '' when nothing is comparable."""
    return F.coalesce(F.array_join(change_lines(old, new), "\n"), F.lit(""))


def drop_null_values(m: ColumnOrName) -> Column:
    """The map without NULL values; NULL when that leaves it NULL or empty."""
    kept = F.map_filter(col(m), lambda k, v: v.isNotNull())
    return F.when(F.size(kept) > 0, kept)
