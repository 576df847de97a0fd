"""Exactly-once batch outputs on a shared file system.

A ``CommittedStore`` is a folder of batches. Each batch is written by Spark to
a fresh attempt folder; only after that write has fully succeeded is a
write-once marker ``_commits/<key>`` created naming the folder. Readers see
committed batches only, so a job stopped half-way leaves nothing visible and
its rerun writes the batch again; a rerun of a committed batch is skipped.
Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskbook.session import new_run_id, work_dir
from deskbook.sources.sinks import hadoop_fs, read_text_file, write_text_file


def _safe(key: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", key)


def input_fingerprint(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A short key naming the exact input files: path, size and modification
    time of everything under ``paths``, plus ``extra`` (parameters)."""
    h = hashlib.sha1(extra.encode())
    for path in paths:
        fs, p = hadoop_fs(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def data_namespace(data_dir: str) -> str:
    """A folder-safe name for an input folder, so outputs of different
    inputs never mix."""
    tail = _safe(data_dir.rstrip("/").split("/")[-1])
    return f"{tail}-{hashlib.sha1(data_dir.encode()).hexdigest()[:8]}"


class CommittedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def named(cls, spark: SparkSession, *parts: str) -> "CommittedStore":
        return cls(spark, work_dir(spark, *parts))

    def _marker(self, key: str) -> str:
        return f"{self.root}/_commits/{_safe(key)}"

    def committed_path(self, key: str) -> str | None:
        text = read_text_file(self.spark, self._marker(key))
        return text.strip() if text else None

    def is_committed(self, key: str) -> bool:
        return self.committed_path(key) is not None

    def commit(self, df: DataFrame, key: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as batch ``key`` unless already committed; return its folder."""
        done = self.committed_path(key)
        if done:
            return done
        path = f"{self.root}/data/batch={_safe(key)}-{new_run_id()}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        write_text_file(self.spark, self._marker(key), path)
        return self.committed_path(key) or path

    def commit_many(self, frames: dict[str, DataFrame], key: str,
                    partition_by: dict[str, list[str]] | None = None) -> str:
        """Write several outputs as one batch: all become visible together
        (one marker) or none does."""
        done = self.committed_path(key)
        if done:
            return done
        path = f"{self.root}/data/batch={_safe(key)}-{new_run_id()}"
        for name, df in frames.items():
            w = df.write.mode("errorifexists")
            parts = (partition_by or {}).get(name)
            if parts:
                w = w.partitionBy(*parts)
            w.parquet(f"{path}/{name}")
        write_text_file(self.spark, self._marker(key), path)
        return self.committed_path(key) or path

    def read_part(self, key: str, name: str) -> DataFrame | None:
        path = self.committed_path(key)
        return self.spark.read.parquet(f"{path}/{name}") if path else None

    def keys(self) -> list[str]:
        fs, p = hadoop_fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                      if not str(s.getPath().getName()).endswith(".tmp"))

    def paths(self) -> list[str]:
        out = []
        for k in self.keys():
            path = self.committed_path(k)
            if path:
                out.append(path)
        return out

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """All committed batches in one scan, however many there are (None when nothing is committed).

        Batches are folders of one partitioned table and may be partitioned further. With
        ``schema``, batches may be empty."""
        paths = self.paths()
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        r = self.spark.read.option("basePath", f"{self.root}/data")
        if schema is None:
            return r.parquet(*paths).drop("batch")
        return r.schema(schema).parquet(*paths).select(*schema.names)

    def read_flat(self, schema: StructType | str) -> DataFrame:
        """All committed batches in one scan, for stores whose batches aren't partitioned."""
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_batch(self, key: str) -> DataFrame | None:
        path = self.committed_path(key)
        return self.spark.read.parquet(path) if path else None
