"""Intermediate tables in the shared folder, so that work done once survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The written table cuts the lineage: later steps read files that every executor sees.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
