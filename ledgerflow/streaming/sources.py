"""Landed logs read as streams.

A log folder receives Parquet files with the envelope columns as records land. The stream reads
new files in arrival order; a micro-batch is bounded by its bytes, or by ``maxFilesPerTrigger``.

Landing copies are recognised by record id alone, however late they arrive: log partitions can land
days apart, so time says nothing about what is still to come. The state holds one id, without a
value, for each record; keep it in the RocksDB state store on clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ENVELOPE

# A backlog is read in micro-batches of about this size, so that no key's rows pile up in one task.
BATCH_BYTES = 4 << 30


def read_log_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed log folder (sub-folders included)."""
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source_dir)


def distinct_records_stream(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Drop repeated record ids. No record is dropped for being late."""
    return df.dropDuplicates(list(id_cols))
