"""An index that tells which files of a table can hold a text.

It lists every run of three characters with the files where it stands. A file that lacks one of
the runs of a search text can't match and is not opened; what is in the others, the search itself
has to check. Files are taken as they were delivered: one that is indexed is not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.sources.store import CommittedStore

# Folders of the index. A search opens those of its own runs.
BUCKETS = 64


def character_runs(text: Column) -> Column:
    """The different runs of three characters of a text in lower case; none for shorter texts."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    # a match of no length at every place, which looks ahead
    return F.array_distinct(F.regexp_extract_all(lower, F.lit("(?s)(?=(...))"), F.lit(1)))


def _bucket() -> Column:
    return F.pmod(F.hash("run"), F.lit(BUCKETS)).alias("bucket")


def index_files(store: CommittedStore, table: DataFrame, text: Column, key: str) -> None:
    """Add the files of ``table`` that the index lacks. ``text`` is what searches look at."""
    if store.is_committed(key):
        return
    lines = table.select(F.col("_metadata.file_path").alias("file"), text.alias("text"))
    known = store.read()
    if known is not None:
        # the empty run stands in every file, so this reads one folder
        done = known.where((F.col("run") == "") & (F.col("bucket") == F.pmod(F.hash(F.lit("")), F.lit(BUCKETS))))
        lines = lines.join(F.broadcast(done.select("file")), "file", "left_anti")
    runs = F.explode(F.array_append(character_runs(F.col("text")), "")).alias("run")
    store.commit(lines.select("file", runs).distinct().select("run", "file", _bucket()), key, ["bucket"])


def files_with(spark: SparkSession, store: CommittedStore, search: str) -> list[str]:
    """The indexed files that can hold ``search``, whatever its case; all for very short texts."""
    runs = spark.range(1).select(F.explode(F.array_append(character_runs(F.lit(search)), "")).alias("run")) \
        .select("run", _bucket()).collect()
    found = store.read().where(F.col("bucket").isin([r.bucket for r in runs]) & F.col("run").isin([r.run for r in runs]))
    return sorted(r.file for r in found.groupBy("file").agg(F.count_distinct("run").alias("n"))
                  .where(F.col("n") == len(runs)).collect())
