"""Records of large delimited files whose quoted fields hold line breaks.

Whether a line starts inside a quoted field depends on all lines before it.  So every split
of a file is read once to learn how it ends if it starts outside of quotes, and how if it
starts inside.  One row per split is then enough to tell how each really starts, and all splits
are cut into records in parallel.  Only a record that crosses splits is put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, BEGINS, GOES_ON = 0, 1, 2


def quote_state(sep: str, trim: bool) -> Callable[[str, bool], bool]:
    """The function that tells whether a line, started inside of quotes or not, ends inside.

    Quotes open only at the start of a field; within, a doubled quote stands for one.
    """
    s, blank = re.escape(sep), "[ \t]*+" if trim else ""
    inside = r'"[^"]*+(?:""[^"]*+)*+'
    open_end = re.compile(rf'(?:(?:{blank}{inside}"[^{s}]*+|(?!{blank}")[^{s}]*+){s})*+{blank}{inside}')

    def ends_inside(line: str, started: bool) -> bool:
        if '"' not in line:
            return started
        return open_end.fullmatch('"' + line if started else line) is not None

    return ends_inside


def _split_ends(ends_inside: Callable[[str, bool], bool]) -> Callable:
    """One row per file of a split: does it end inside of quotes, from either start?"""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[tuple[str, int], list[bool]] = {}
        for batch in batches:
            for file in pc.unique(batch.column("file")).to_pylist():
                ends.setdefault((file, batch.column("split")[0].as_py()), [False, True])
            quoted = batch.filter(pc.match_substring(batch.column("text"), '"'))
            for key in zip(*(quoted.column(c).to_pylist() for c in ("file", "split", "text"))):
                state = ends[key[:2]]
                state[:] = [ends_inside(key[2], started) for started in state]
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "split": split, "from_outside": a, "from_inside": b}
             for (file, split), (a, b) in ends.items()],
            pa.schema([("file", pa.string()), ("split", pa.int32()), ("from_outside", pa.bool_()),
                       ("from_inside", pa.bool_())]))

    return run


def _split_starts(ends: pa.Table) -> pa.Table:
    """Whether each split of one file starts inside of quotes."""
    ends, started, inside = ends.sort_by("split"), [], False
    for row in ends.to_pylist():
        started.append(inside)
        inside = row["from_inside"] if inside else row["from_outside"]
    return ends.select(["file", "split"]).append_column("inside", pa.array(started, pa.bool_()))


def _cut_records(ends_inside: Callable[[str, bool], bool]) -> Callable:
    """The records of each split, and the pieces of those that cross its ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, lines, inside, piece, first = None, [], False, WHOLE, 0
        schema = pa.schema([("file", pa.string()), ("id", pa.int64()), ("piece", pa.int32()), ("text", pa.string())])
        for batch in batches:
            out = []
            for file, id_, started, text in zip(*(batch.column(c).to_pylist() for c in ("file", "id", "inside", "text"))):
                if file != current:
                    if lines:
                        out.append((current, first, piece or BEGINS, "\n".join(lines)))
                    current, lines, inside, piece = file, [], started, GOES_ON if started else WHOLE
                if not lines:
                    first = id_
                lines.append(text)
                inside = ends_inside(text, inside)
                if not inside:
                    out.append((file, first, piece, "\n".join(lines)))
                    lines, piece = [], WHOLE
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(list(zip(*out)) or [[]] * 4, schema)],
                schema=schema)
        if lines:
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for value, field in
                 zip((current, first, piece or BEGINS, "\n".join(lines)), schema)], schema=schema)

    return run


def read_records(spark: SparkSession, path: str, sep: str = ",", trim: bool = False) -> DataFrame:
    """``file, text``: the records of delimited files, line breaks within quotes kept.

    Records end with a line feed, or a carriage return and a line feed.  Empty ones are left out.
    """
    ends_inside = quote_state(sep, trim)

    def scan() -> DataFrame:
        return spark.read.text(path, lineSep="\n").select(
            F.input_file_name().alias("file"), F.spark_partition_id().alias("split"),
            F.monotonically_increasing_id().alias("id"), F.col("value").alias("text"))

    ends = scan().mapInArrow(_split_ends(ends_inside),
                             "file string, split int, from_outside boolean, from_inside boolean")
    starts = ends.groupBy("file").applyInArrow(_split_starts, "file string, split int, inside boolean")
    # One row for each split of a file, so for every hundred megabytes or so of text.
    records = scan().join(F.broadcast(starts), ["file", "split"]).select("file", "id", "inside", "text").mapInArrow(
        _cut_records(ends_inside), "file string, id long, piece int, text string")
    number = F.sum((F.col("piece") == BEGINS).cast("int")).over(Window.partitionBy("file").orderBy("id"))
    crossing = records.where(F.col("piece") != WHOLE).withColumn("record", number).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("id", "text"))).alias("pieces")).select(
        "file", F.array_join(F.transform("pieces", lambda p: p["text"]), "\n").alias("text"))
    return records.where(F.col("piece") == WHOLE).select("file", "text").union(crossing).select(
        "file", F.regexp_replace("text", r"\r\z", "").alias("text")).where("text <> ''")
