"""Size-checked broadcasting.

A side is broadcast only after its row count is known to be under a bound;
beyond it the join falls back to a shuffle join.  Small intermediate results
are written out first, so counting them does not recompute their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.session import new_run_dir
from tickboard.sources.tables import stage

# Rows a broadcast side may hold; a few tens of bytes each keeps it far
# below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result into the shared work folder and go on from that copy.

    It is computed once, in one pass, and a lost executor does not bring that work
    back. Later steps read only the columns they need, and know how large it is."""
    return stage(df, new_run_dir(df.sparkSession, "step"))
