"""Writers: partition replacement and CSV or JSON exports.

Parquet on a shared file system has no row update, so every state change is
written as a new snapshot folder and never over the folder being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.session import new_run_id


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small write-once marker file: written under a unique name, then
    renamed into place. An existing marker is never replaced; the rename
    fails and the first marker stands."""
    fs, p = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + new_run_id() + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(p):
        fs.rename(tmp, p)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def csv_field(c: Column) -> Column:
    """One CSV field with minimal quoting: quoted only when it holds a comma,
    a quote, CR or LF; quotes inside are doubled; NULL is written empty. The
    value's own bytes are kept (a line break inside stays as it is)."""
    v = F.coalesce(c.cast("string"), F.lit(""))
    needs = v.contains(",") | v.contains('"') | v.contains("\r") | v.contains("\n")
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))) \
        .otherwise(v)


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as one encoded CSV line (column ``value``)."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in df.columns])
                     .alias("value"))


def export_csv(spark: SparkSession, df: DataFrame, folder: str, headers: list[str],
               file_name: str = "export.csv") -> str:
    """Write ``df`` (already ordered) as one CSV file with a header row:
    minimal quoting, doubled quotes, CRLF line ends.

    Rows are encoded to lines with Spark functions and written in parallel
    as ordered text part files; the header is written once; the parts are
    then concatenated into ``folder/file_name``. Returns the file path.
    """
    header = spark.createDataFrame([tuple(headers)], [f"c{i}" for i in range(len(headers))])
    csv_lines(header).coalesce(1).write.mode("errorifexists").option("lineSep", "\r\n") \
        .text(f"{folder}/header")
    parts = f"{folder}/parts"
    csv_lines(df).write.mode("errorifexists").option("lineSep", "\r\n").text(parts)
    target = f"{folder}/{file_name}"
    _merge_header_and_parts(spark, f"{folder}/header", parts, target)
    return target


def _merge_header_and_parts(spark: SparkSession, header_dir: str, parts_dir: str,
                            target: str) -> None:
    jvm = spark.sparkContext._jvm
    fs, dst = hadoop_fs(spark, target)
    out = fs.create(dst, True)
    try:
        for d in (header_dir, parts_dir):
            _, src = hadoop_fs(spark, d)
            names = sorted(str(s.getPath().getName()) for s in fs.listStatus(src)
                           if str(s.getPath().getName()).startswith("part-"))
            for n in names:
                stream = fs.open(jvm.org.apache.hadoop.fs.Path(src, n))
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 16, False)
                finally:
                    stream.close()
    finally:
        out.close()


def write_report(df: DataFrame, path: str, fmt: str) -> str:
    """Write a report as one CSV file with header (the export encoding),
    returning that file, or as a folder of JSON lines, returning the folder."""
    fmt = (fmt or "CSV").upper()
    if fmt == "JSON":
        df.write.mode("errorifexists").json(path)
        return path
    return export_csv(df.sparkSession, df, path, df.columns, "report.csv")


def folder_size(spark: SparkSession, path: str) -> int:
    fs, p = hadoop_fs(spark, path)
    return int(fs.getContentSummary(p).getLength())
