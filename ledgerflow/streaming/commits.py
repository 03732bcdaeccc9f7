"""Several outputs of one micro-batch under a single commit, and state that such batches share.

Each micro-batch writes its datasets into a fresh folder. A small marker then names that folder,
and with it all outputs of the batch appear at once. A batch that is run again after a stop finds
its marker and changes nothing; a folder without a marker is never read.

State, such as sums for each key, is kept as the changes of each batch. What a batch may build on is
written in the marker before it, so neither a longer run nor a restart makes a batch read more
markers. After ``FOLD_EVERY`` batches the changes are merged into one table, in the same commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FOLD_EVERY = 20
MARKER = "number long, data string, folded string, changes array<string>"


class State(NamedTuple):
    """A table with one row for each key, merged from the rows that batches add to it."""

    schema: str
    key: list[str]
    merge: dict[str, str]  # the aggregate function of each other column

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*[F.expr(f"{function}({column})").alias(column) for column, function in self.merge.items()])


class Batch(NamedTuple):
    """One micro-batch being written: its folder, and where the state before it is."""

    spark: SparkSession
    number: int
    data: str
    before: Row | None

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write one output and return it read back."""
        df.write.parquet(f"{self.data}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.data}/{name}")

    def state(self, name: str, state: State) -> DataFrame:
        """All changes of the state before this batch; a key may have several rows."""
        return _changes(self.spark, self.before, name, state)


def _changes(spark: SparkSession, marker: Row | None, name: str, state: State) -> DataFrame:
    folders = [f for f in [marker.folded, *marker.changes] if f] if marker else []
    if not folders:
        return spark.createDataFrame([], state.schema)
    return spark.read.schema(state.schema).parquet(*[f"{f}/{name}" for f in folders])


def _markers(spark: SparkSession, pattern: str) -> list[Row]:
    try:
        found = spark.read.schema(MARKER).json(pattern).collect()
    except AnalysisException:
        return []
    # should two writers have raced for a batch, their data is the same and the first by name counts
    return list({m.number: m for m in sorted(found, key=lambda m: (m.number, m.data), reverse=True)}.values())


def marker_path(root: str, number: int) -> str:
    return f"{root}/commits/{number:012d}"


def start_flow(stream: DataFrame, root: str, checkpoint_dir: str, write: Callable[[DataFrame, Batch], None],
               states: dict[str, State], trigger: dict | None = None) -> StreamingQuery:
    """Start a query that calls ``write(rows, batch)`` for each micro-batch and commits all it wrote.

    ``write`` must write the changes of every state in ``states`` under its name.
    """

    def commit(rows: DataFrame, number: int) -> None:
        spark = rows.sparkSession
        if _markers(spark, marker_path(root, number)):
            return
        before = next(iter(_markers(spark, marker_path(root, number - 1))), None)
        batch = Batch(spark, number, f"{root}/data/{number:012d}-{uuid.uuid4().hex[:12]}", before)
        write(rows, batch)
        marker = Row(number=number, data=batch.data, folded=before.folded if before else None,
                     changes=[*(before.changes if before else []), batch.data])
        if len(marker.changes) > FOLD_EVERY:
            for name, state in states.items():
                state.merged(_changes(spark, marker, name, state)).write.parquet(f"{batch.data}/folded/{name}")
            marker = Row(number=number, data=batch.data, folded=f"{batch.data}/folded", changes=[])
        spark.createDataFrame([marker], MARKER).coalesce(1).write.mode("append").json(marker_path(root, number))

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Everything that committed batches wrote under ``name``."""
    folders = [f"{m.data}/{name}" for m in _markers(spark, f"{root}/commits/*")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_state(spark: SparkSession, root: str, name: str, state: State) -> DataFrame:
    """The state after the last committed batch, one row for each key."""
    last = max(_markers(spark, f"{root}/commits/*"), key=lambda m: m.number, default=None)
    return state.merged(_changes(spark, last, name, state))


def start_subscription(spark: SparkSession, root: str, name: str, schema: str, deliver: Callable[[DataFrame, int], None],
                       checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Call ``deliver(rows, number)`` with the new rows of output ``name``, as batches are committed.

    The stream reads the commit markers, so rows of unfinished batches are never delivered. After a
    stop the last delivery may be repeated, with the same rows and number.
    """

    def pass_on(markers: DataFrame, number: int) -> None:
        folders = sorted(f"{m.data}/{name}" for m in markers.collect())
        if folders:
            deliver(markers.sparkSession.read.schema(schema).parquet(*folders), number)

    markers = spark.readStream.schema(MARKER).json(f"{root}/commits/*")
    return (markers.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())
