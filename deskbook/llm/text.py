"""Column helpers that the text jobs share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.sources.tables import table_path

# A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    A lambda that refers to another column would otherwise compute it again for each element
    whenever the optimizer merges the two steps.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def word_windows(hashes: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, from the words' hashes; none for shorter texts."""
    return bind(hashes, lambda hs: F.slice(
        F.transform(hs, lambda h, i: F.xxhash64(h, *[F.get(hs, i + k) for k in range(1, length)])),
        F.lit(1), F.greatest(F.size(hs) - (length - 1), F.lit(0))))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside remove their shuffle files when they end.

    For jobs of several passes over a corpus: otherwise the files of all passes stay on the
    executors' disks until the driver happens to collect its garbage. Don't run a query twice.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
