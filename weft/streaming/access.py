"""Structured Streaming jobs over an access log that arrives as Parquet files.

The source is a folder that keeps receiving access-log files.  Every job runs from a checkpoint folder, so it can be
stopped and started again (or lose executors) without losing or repeating
rows: Spark's checkpoint records which files each micro-batch read, and every
output is idempotent per micro-batch id.

Re-delivered copies of a visit share its ``access_id``.  Each micro-batch saves the
visits that no earlier one brought, so files may arrive in any order and a copy
counts once however late it comes.  Earlier visits are read back only within the
micro-batch's range of ids: little, as ids mostly arrive in order.  No watermark is
used, so late visits always count.  Everything remembered lies in files, so memory
doesn't grow with the length of the log.

Aggregating jobs log what each micro-batch adds to a *changelog*: one folder per
micro-batch, overwritten if that batch runs again.  ``read_*`` functions
add the changelog up to the result, and ``compact_changelog`` folds it into a
snapshot that later reads start from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weft import schemas
from weft.functions.text import normalise_access_type
from weft.operators.sessions import floor_to, sessions_from_cells
from weft.session import list_dir, path_exists, path_join


def access_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the access-log Parquet files of ``source`` in arrival order."""
    reader = spark.readStream.schema(schemas.ACCESS_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _new_visits(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The visits of a micro-batch that no earlier one brought, saved under ``path/visits``."""
    spark, folder = batch.sparkSession, path_join(path, "visits")
    visits = batch.dropDuplicates(["access_id"])
    if batch_id:
        lowest, highest = batch.agg(F.min("access_id"), F.max("access_id")).first()
        known = spark.read.schema(schemas.ACCESS_LOG).parquet(folder).where(
            (F.col("batch_id") < batch_id) & F.col("access_id").between(lowest, highest))
        visits = visits.join(known.select("access_id"), "access_id", "left_anti")
    target = path_join(folder, f"batch_id={batch_id}")
    visits.select(schemas.ACCESS_LOG.names).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.ACCESS_LOG).parquet(target)


def _start(spark: SparkSession, writer: DataStreamWriter,
           state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; a new query's shuffles get ``state_partitions`` partitions.

    Spark fixes that number from ``spark.sql.shuffle.partitions``
    when a query first starts (a restart keeps the checkpoint's number), and
    each query runs on its own copy of the session, so the setting is only
    changed around ``start`` and then restored.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_stream(writer: DataStreamWriter, checkpoint: str, once: bool = True,
               spark: SparkSession | None = None,
               state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` from ``checkpoint``.

    With ``once`` the query reads everything available, stops, and this call
    returns after it finished (a scheduled incremental run); otherwise it keeps
    running and the caller owns the returned query.  ``state_partitions``
    (with ``spark``) sizes the shuffles of a query started for the first time;
    by default the session's shuffle partition count is used.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = _start(spark, writer, state_partitions) if spark is not None else writer.start()
    if once:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


def _log_changes(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                 changes: Callable[[DataFrame, int], DataFrame], files_per_batch: int | None, once: bool,
                 state_partitions: int | None) -> StreamingQuery:
    """Write ``changes(new visits, batch id)`` of each micro-batch to ``changelog/batches/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = changes(_new_visits(batch, batch_id, changelog), batch_id)
        out.write.mode("overwrite").parquet(_batch_path(changelog, batch_id))

    writer = access_log_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
    return run_stream(writer, checkpoint, once, spark, state_partitions)


def _batch_path(path: str, batch_id: int) -> str:
    return path_join(path, "batches", f"batch_id={batch_id}")


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in list_dir(spark, path_join(path, "batches"))
                  if name.startswith("batch_id="))


# How each changelog folds: key columns and the merge of logged values.  Folded rows
# merge with later ones in the same way.
FOLDS = {
    "page_window_counts": (["window_start", "what_page"], lambda: [F.sum("n").alias("n")]),
    "page_counts": (["what_page"], lambda: [F.sum("n").alias("n")]),
    "access_type_counts": (["access_type"], lambda: [F.sum("n").alias("n")]),
    "session_cells": (["by_who", "cell"], lambda: [F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                                   F.sum("n").alias("n")]),
}


def _latest_compaction(spark: SparkSession, path: str) -> int | None:
    done = [int(name.split("=", 1)[1]) for name in list_dir(spark, path_join(path, "compacted"))
            if name.startswith("upto=")
            and path_exists(spark, path_join(path, "compacted", name, "_SUCCESS"))]
    return max(done) if done else None


def _fold(spark: SparkSession, path: str, kind: str, upto: int | None = None) -> DataFrame:
    """The current values of a changelog (batches up to ``upto`` when given)."""
    keys, aggs = FOLDS[kind]
    logged = spark.read.parquet(path_join(path, "batches"))
    base = _latest_compaction(spark, path)
    if base is not None:
        logged = logged.where(F.col("batch_id") > F.lit(base))
    if upto is not None:
        logged = logged.where(F.col("batch_id") <= F.lit(upto))
    rows = logged.drop("batch_id")
    if base is not None:
        rows = spark.read.parquet(path_join(path, "compacted", f"upto={base}")).unionByName(rows)
    return rows.groupBy(*keys).agg(*aggs())


def compact_changelog(spark: SparkSession, path: str, kind: str) -> int | None:
    """Fold every logged micro-batch into one snapshot ``compacted/upto=<last id>``.

    Later reads start from the newest snapshot and only the batches after it
    (pruned by ``batch_id``), so a long-running stream's reads stay bounded by
    the result size plus recent changes.  Nothing is removed; running it again
    at the same point finds the snapshot already there.
    """
    ids = _batch_ids(spark, path)
    if not ids:
        return None
    upto = ids[-1]
    target = path_join(path, "compacted", f"upto={upto}")
    if not path_exists(spark, path_join(target, "_SUCCESS")):
        _fold(spark, path, kind, upto).write.parquet(target)
    return upto


# -- deduplicated visit table ---------------------------------------------------

def dedup_access(spark: SparkSession, source: str, table: str, checkpoint: str,
                 files_per_batch: int | None = None, once: bool = True,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append every visit once to the Parquet table ``table``, one folder per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _new_visits(batch, batch_id, table)

    writer = access_log_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
    return run_stream(writer, checkpoint, once, spark, state_partitions)


def read_dedup_access(spark: SparkSession, table: str) -> DataFrame:
    """The visit table written by ``dedup_access``, without a micro-batch that is still being written."""
    folder = path_join(table, "visits")
    done = [int(name.split("=", 1)[1]) for name in list_dir(spark, folder)
            if name.startswith("batch_id=") and path_exists(spark, path_join(folder, name, "_SUCCESS"))]
    return (spark.read.schema(schemas.ACCESS_LOG).parquet(folder).where(F.col("batch_id").isin(done))
            .select(schemas.ACCESS_LOG.names))


# -- counts per tumbling window of access time ------------------------------------

def page_window_counts(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                       width: int = 10000,
                       files_per_batch: int | None = None, once: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Visits per ``(window_start, what_page)``, ``window_start`` a multiple of ``width``.

    No watermark on access time: a window stays open for late visits.
    """
    def changes(visits: DataFrame, _: int) -> DataFrame:
        return (visits.groupBy(floor_to(F.col("access_time"), width).alias("window_start"), "what_page")
                .agg(F.count(F.lit(1)).alias("n")))

    return _log_changes(spark, source, changelog, checkpoint, changes, files_per_batch, once, state_partitions)


def read_page_window_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """``window_start, what_page, n`` as of the last finished micro-batch."""
    return _fold(spark, changelog, "page_window_counts")


# -- counts per access type -------------------------------------------------------

def access_type_counts(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                       files_per_batch: int | None = None, once: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Running visits per trimmed, lower-cased access type (NULL its own group)."""
    def changes(visits: DataFrame, _: int) -> DataFrame:
        return (visits.groupBy(normalise_access_type(F.col("access_type")).alias("access_type"))
                .agg(F.count(F.lit(1)).alias("n")))

    return _log_changes(spark, source, changelog, checkpoint, changes, files_per_batch, once, state_partitions)


def read_access_type_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """``access_type, n`` as of the last finished micro-batch."""
    return _fold(spark, changelog, "access_type_counts")


# -- sessions ---------------------------------------------------------------------

def session_cells(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                  gap: int = 1000,
                  files_per_batch: int | None = None, once: bool = True,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Keep each visitor's visits folded into ``gap``-wide time cells.

    A late visit only widens or adds one cell, however visits arrive;
    ``read_user_sessions`` chains the cells into sessions.
    """
    def changes(visits: DataFrame, _: int) -> DataFrame:
        return (visits.groupBy("by_who", floor_to(F.col("access_time"), gap).alias("cell"))
                .agg(F.min("access_time").alias("lo"), F.max("access_time").alias("hi"),
                     F.count(F.lit(1)).alias("n")))

    return _log_changes(spark, source, changelog, checkpoint, changes, files_per_batch, once, state_partitions)


def read_user_sessions(spark: SparkSession, changelog: str, gap: int = 1000) -> DataFrame:
    """``by_who, session_start, session_end, n_visits`` as of the last micro-batch."""
    return sessions_from_cells(_fold(spark, changelog, "session_cells"), gap)


# -- running top pages ------------------------------------------------------------

def top_pages(spark: SparkSession, source: str, profiles: DataFrame, changelog: str,
              checkpoint: str, k: int = 10,
              files_per_batch: int | None = None, once: bool = True,
              state_partitions: int | None = None) -> StreamingQuery:
    """Keep the ``k`` most visited profile pages current as visits stream in.

    Each micro-batch logs the visits it adds per page under ``changelog/pages`` (see
    ``compact_changelog``, kind ``page_counts``) and the new top under its batch id.
    Pages without a profile drop out; profiles without visits count 0.
    """
    people, pages = profiles.select("id", "name"), path_join(changelog, "pages")
    unvisited = people.orderBy("id").limit(k).select("id", "name", F.lit(0).cast("bigint").alias("n"))

    def changes(visits: DataFrame, batch_id: int) -> DataFrame:
        added = visits.groupBy("what_page").agg(F.count(F.lit(1)).alias("n"))
        added.write.mode("overwrite").parquet(_batch_path(pages, batch_id))
        counts = _fold(spark, pages, "page_counts", batch_id)
        visited = people.join(counts, F.col("id") == F.col("what_page")).select("id", "name", "n")
        return (visited.union(unvisited).groupBy("id", "name").agg(F.max("n").alias("n_accesses"))
                .orderBy(F.desc("n_accesses"), F.asc("id")).limit(k))

    return _log_changes(spark, source, changelog, checkpoint, changes, files_per_batch, once, state_partitions)


def _latest_top(spark: SparkSession, changelog: str) -> DataFrame | None:
    ids = _batch_ids(spark, changelog)
    if not ids:
        return None
    return spark.read.parquet(_batch_path(changelog, max(ids)))


def read_top_pages(spark: SparkSession, changelog: str, profiles: DataFrame,
                   k: int = 10) -> DataFrame:
    """The current top ``k`` (the ``k`` smallest profile ids when nothing streamed yet)."""
    latest = _latest_top(spark, changelog)
    if latest is None:
        return (profiles.select("id", "name").orderBy("id").limit(k)
                .select("id", "name", F.lit(0).cast("bigint").alias("n_accesses")))
    return latest.select("id", "name", "n_accesses")
