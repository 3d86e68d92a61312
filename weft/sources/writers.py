"""Writers: delimited text, formatted report lines and Parquet snapshots.

Writers never remove anything: they write into a path that must not exist
yet (Spark's default ``errorifexists`` mode), except ``append_table`` which
adds files to an existing table through Spark's commit protocol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import csv_line
from weft.session import fresh_dir
from weft.sources.snapshots import commit_snapshot, current_version, read_current


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as text files, one line per row."""
    lines.write.text(path)


def delimited_lines(df: DataFrame, sep: str = ",", cols: list[str] | None = None) -> DataFrame:
    """Rows as CSV lines (RFC 4180 quoting, nothing trimmed, NULL as empty)."""
    names = cols or df.columns
    return df.select(csv_line(*[F.col(c) for c in names], sep=sep).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write comma- or tab-separated text.

    Headerless output goes through ``delimited_lines`` so that leading and
    trailing blanks are quoted and kept.  With ``header`` Spark's CSV writer
    writes the header in every part file, quoting with doubled quotes and
    trimming nothing.
    """
    if not header:
        write_lines(delimited_lines(df, sep), path)
        return
    (df.write.option("header", True).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_report(df: DataFrame, path: str, template: str, cols: list[str | Column]) -> None:
    """One formatted line per row, e.g. ``template="<%s,(%d,%d)>"``."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    write_lines(df.select(F.format_string(template, *exprs).alias("line")), path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet snapshot and return a DataFrame reading it back.

    Reading the written table back cuts the lineage, so later steps (and a
    retried stage after a lost executor) start from durable files instead of
    recomputing the plan.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a snapshot of the table at ``path`` unless a complete one is already there.

    Running a job twice thus leaves its outputs unchanged.  What an
    interrupted write left behind is passed over, and the next attempt goes
    to a folder of its own (see ``weft.sources.snapshots``).
    """
    if current_version(df.sparkSession, path) is None:
        return commit_snapshot(df, path)
    return read_current(df.sparkSession, path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; files become visible only on job commit."""
    df.write.mode("append").parquet(path)
