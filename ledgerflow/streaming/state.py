"""Running totals per key kept in durable streaming state.

``applyInPandasWithState`` hands the rows of a micro-batch to a Python function together with the
stored totals. Each call costs milliseconds, so keys are dealt by hash into a fixed number of groups
and one call serves all keys of a group. The function sorts the rows by the stream's order, adds each
key's running sum to its stored total, emits one row per input row and stores the new totals. A
group's rows are bounded by the micro-batch size (``maxFilesPerTrigger``).
Use the RocksDB state store provider on clusters so state lives on local disk, checkpointed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Part of the state's layout: a checkpoint is only valid for the number it was started with.
KEY_GROUPS = 128


def _running(key_col: str, order: list[str], change_col: str, out_col: str, columns: list[str]):
    def step(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if rows.empty:
            return
        totals = dict(state.get[0]) if state.exists else {}
        codes, keys = pd.factorize(rows[key_col])
        # rows by key, each key's in stream order; one sum runs over all of them and is shifted for each key
        places = np.lexsort([*(rows[c].to_numpy() for c in reversed(order)), codes])
        sums = rows[change_col].to_numpy(np.int64)[places].cumsum()
        last = np.flatnonzero(np.diff(codes[places], append=-1))
        start = np.array([totals.get(key, 0) for key in keys], np.int64)
        sums += np.repeat(start - np.append(0, sums[last[:-1]]), np.diff(last, prepend=-1))
        totals.update(zip(keys, sums[last].tolist()))
        state.update((totals,))
        yield rows.take(places).assign(**{out_col: sums})[columns]
    return step


def running_total_stream(df: DataFrame, key: str, order: Sequence[str], change: str, out: str,
                         columns: Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Emit ``columns`` (including ``out``, the key's running total of ``change``) for every row of
    a streaming DataFrame, with the total kept in state across micro-batches. ``key`` is a string
    that is never NULL; a NULL change counts as 0."""
    fn = _running(key, list(order), change, out, list(columns))
    rows = df.withColumns({change: F.coalesce(F.col(change).cast("bigint"), F.lit(0).cast("bigint")),
                           "_group": F.pmod(F.hash(key), F.lit(KEY_GROUPS))})
    return rows.groupBy("_group").applyInPandasWithState(
        fn, schema, "totals map<string, bigint>", "append", GroupStateTimeout.NoTimeout)
