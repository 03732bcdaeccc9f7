"""Joins against small dimension tables with a checked size.

A dimension such as the ATM master table does not grow with the number of events, so it is
normally broadcast. Its size is still checked: above ``max_rows`` the join falls back to a
shuffled join (and adaptive execution may still pick a broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task (rows). About 100 bytes a row keeps it near 20 MB.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The count runs a job over the dimension only; the fact side is not touched.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
