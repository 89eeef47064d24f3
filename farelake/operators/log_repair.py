"""Find event log files that were sent twice, or delivered again with corrected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators import conform as C
from farelake.session import written

SOURCE = "_source_file"


def files_alike(log: DataFrame) -> DataFrame:
    """Files whose rows have the same least and greatest hash as another file's rows.

    Files with the same set of rows are always among them, however often a row
    repeats. Only two numbers per file are shuffled, and no row.
    """
    row = F.xxhash64(*[c for c in log.columns if c != SOURCE])
    ends = log.groupBy(SOURCE).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    same = F.count("*").over(Window.partitionBy("least", "greatest"))
    return written(ends.select(SOURCE, same.alias("files")).where("files > 1").select(SOURCE), "files-alike")


def resent_files(log: DataFrame) -> DataFrame:
    """Files whose set of distinct rows another file holds too, with the file that stays.

    Returns ``file_path`` and ``copy_of``, the smallest path of the same
    content. Rows are compared on every column but the path, NULL equal to
    NULL. Only files that may have a copy are compared. Their distinct rows
    are spread by content, so a huge file is no single task; each file then
    comes to one fingerprint of its set.
    """
    # Absent values are left out of a JSON text, and the names of the others kept.
    row = F.to_json(F.struct(*[c for c in log.columns if c != SOURCE])).cast("binary")
    digest = F.sha2(row, 256)
    part = lambda k: F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("long").alias(f"p{k}")
    parts = [f"p{k}" for k in range(3)]
    files = (log.join(files_alike(log), SOURCE, "left_semi").select(SOURCE, *map(part, range(3))).distinct().groupBy(SOURCE)
             .agg(F.count("*").alias("rows"), *(F.bit_xor(p).alias(p) for p in parts)))
    first = files.groupBy("rows", *parts).agg(F.min(SOURCE).alias("copy_of"), F.count("*").alias("files")).where("files > 1")
    return (files.join(first, ["rows", *parts]).where(F.col(SOURCE) != F.col("copy_of"))
            .select(F.col(SOURCE).alias("file_path"), "copy_of"))


def redelivered_files(log: DataFrame, landing: DataFrame) -> DataFrame:
    """Landing files whose path the log holds already, and whether they are ``rejected``.

    The two lists of paths are matched first. Few files come twice, so Spark
    can broadcast the result and leave the landing rows where they are.
    """
    known = log.select(F.col(SOURCE).alias("file_path")).distinct()
    again = written(landing.select("file_path").distinct().join(known, "file_path", "left_semi"), "files-sent-again")
    return C.file_checks(landing.join(again, "file_path", "left_semi")).select("file_path", (F.col("bad") == 1).alias("rejected"))
