"""Datasets written once, restartable without deleting anything.

A dataset lives in a folder. Each write goes to a fresh ``attempt-<id>`` subfolder; when the data
is complete a small commit marker ``_commit-<id>`` names the attempt. Readers use the committed
attempt (the newest, or the first by name if a race committed two identical ones). A crashed attempt has no
marker and is ignored, so a restarted job simply writes a new attempt. The marker also names the
input the data came from: running a job again on the same input leaves its outputs unchanged, and
running it on a log that has grown commits a new attempt, which readers then use.

Keyed logs are written like a partitioned message log: each record goes to output partition
``pmod(hash(key), n)`` so that a key stays in one partition, and the files of each partition,
read in file-name order, hold its records in the given order. Many writer tasks share the work
(range partitioning), so a hot partition is not written by one task. Versioned tables and
batch-folder readers for streaming outputs live here too.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "attempt string, source string, step int"


def _newest(markers: list[Row]) -> Row | None:
    return min((m for m in markers if m.attempt), key=lambda m: (-(m.step or 0), m.attempt), default=None)


def _committed(spark: SparkSession, dataset_dir: str) -> Row | None:
    try:
        return _newest(spark.read.schema(COMMIT_SCHEMA).json(f"{dataset_dir}/_commit-*").collect())
    except AnalysisException:
        return None


def committed_attempt(spark: SparkSession, dataset_dir: str) -> str | None:
    """Name of the committed attempt of ``dataset_dir``, or None when nothing is committed."""
    done = _committed(spark, dataset_dir)
    return done.attempt if done else None


def write_once(spark: SparkSession, df: DataFrame, dataset_dir: str,
               partition_by: Sequence[str] = (), source: str | None = None) -> str:
    """Write ``df`` as Parquet unless ``dataset_dir`` already holds it.

    ``source`` describes the input ``df`` is made from; committed data from another input is
    replaced by a new attempt. Without it, any committed attempt counts. Returns the folder
    holding the committed data.
    """
    done = _committed(spark, dataset_dir)
    if done and source in (None, done.source):
        return f"{dataset_dir}/{done.attempt}"
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{dataset_dir}/{attempt}")
    step = (done.step or 0) + 1 if done else 0
    (spark.createDataFrame([(attempt, source, step)], COMMIT_SCHEMA).coalesce(1).write
     .mode("errorifexists").json(f"{dataset_dir}/_commit-{attempt}"))
    return f"{dataset_dir}/{attempt}"


def read_committed(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The committed data of ``dataset_dir``."""
    done = committed_attempt(spark, dataset_dir)
    if not done:
        raise FileNotFoundError(f"no committed dataset in {dataset_dir}")
    return spark.read.parquet(f"{dataset_dir}/{done}")


def key_partition(key: Column, partitions: int) -> Column:
    """Output partition of a record key: ``pmod(hash(key), partitions)`` (NULL keys included)."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def keyed_log(df: DataFrame, key: Column, value: Column, order: Sequence[str],
              partitions: int, carry: Sequence[str] = (), split_by: Sequence[str] = (),
              tasks: int | None = None) -> DataFrame:
    """Records ``out_partition, key, value`` plus ``carry`` columns, arranged for writing.

    Rows are range-partitioned on ``split_by, out_partition`` and then ``order`` over ``tasks``
    writer tasks (default: the session's shuffle partitions) and sorted inside each task. Each
    task therefore writes one contiguous, sorted stretch of one or a few output partitions, so
    the files of an output partition, read in file-name order, hold its records in ``order``,
    and the number of writers does not depend on the number of output partitions: a hot output
    partition (a hot key) is written by many tasks. ``split_by`` columns separate several logs
    written in one pass (for example one per branch).
    """
    split_by = list(split_by)
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = [*split_by, "out_partition", *order]
    rows = (df.withColumn("out_partition", key_partition(key, partitions))
            .repartitionByRange(n, *ranged).sortWithinPartitions(*ranged))
    # the value repeats other columns as text, so it is made by the writers and not shuffled
    return rows.select(*split_by, "out_partition", key.alias("key"), value.alias("value"),
                       *[c for c in dict.fromkeys(list(carry) + list(order)) if c not in split_by])


def write_keyed_log(spark: SparkSession, df: DataFrame, dataset_dir: str, key: Column,
                    value: Column, order: Sequence[str], partitions: int = 6,
                    carry: Sequence[str] = (), split_by: Sequence[str] = (),
                    source: str | None = None) -> str:
    """Write a keyed log: one folder per output partition, records in ``order`` inside it when
    its files are read in file-name order."""
    rows = keyed_log(df, key, value, order, partitions, carry, split_by)
    return write_once(spark, rows, dataset_dir, partition_by=[*split_by, "out_partition"], source=source)


# ---------------------------------------------------------------------------------------------
# Versioned tables: each change writes a new version; a version marker names its data and the
# batches merged into it, so re-applying a batch is detected and changes nothing.

VERSION_SCHEMA = "version long, batches array<string>, data string"


def latest_version(spark: SparkSession, table_dir: str):
    """The newest version marker of ``table_dir`` as a Row, or None for an empty table."""
    try:
        markers = spark.read.schema(VERSION_SCHEMA).json(f"{table_dir}/_version-*").collect()
    except AnalysisException:
        return None
    markers = [m for m in markers if m.version is not None]
    return max(markers, key=lambda m: m.version) if markers else None


def commit_version(spark: SparkSession, table_dir: str, df: DataFrame, batches: list[str]) -> DataFrame:
    """Write ``df`` as the next version of ``table_dir`` with the given merged batch ids."""
    head = latest_version(spark, table_dir)
    version = 0 if head is None else head.version + 1
    # the folder names its batches too, so a half-finished commit of other batches is not reused
    digest = hashlib.sha1("\n".join(batches).encode()).hexdigest()[:12]
    data = write_once(spark, df, f"{table_dir}/v{version:06d}-{digest}")
    marker = spark.createDataFrame([(version, batches, data)], VERSION_SCHEMA)
    # errorifexists makes two writers racing for one version fail instead of both winning
    marker.coalesce(1).write.mode("errorifexists").json(f"{table_dir}/_version-{version:06d}")
    return spark.read.parquet(data)


def read_version(spark: SparkSession, table_dir: str) -> DataFrame:
    head = latest_version(spark, table_dir)
    if head is None:
        raise FileNotFoundError(f"no version committed in {table_dir}")
    return spark.read.parquet(head.data)


def committed_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Committed data folders of every dataset matching the glob ``pattern``.

    Only the small commit markers are read; the result lists one folder per dataset.
    """
    try:
        markers = (spark.read.schema(COMMIT_SCHEMA).json(f"{pattern}/_commit-*")
                   .select("attempt", "step", F.col("_metadata.file_path").alias("path")).collect())
    except AnalysisException:
        return []
    datasets: dict[str, list[Row]] = {}
    for m in markers:
        datasets.setdefault(m.path.split("/_commit-")[0], []).append(m)
    newest = {d: _newest(rows) for d, rows in sorted(datasets.items())}
    return [f"{d}/{m.attempt}" for d, m in newest.items() if m]


def read_committed_many(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Union of the committed data of every dataset matching ``pattern`` (empty when none)."""
    paths = committed_paths(spark, pattern)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
