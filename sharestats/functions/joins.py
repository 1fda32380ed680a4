"""Size-checked broadcast of small lookup tables, and materialized aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.session import work_dir

# Largest lookup broadcast to every task; lookups rows are ~100 bytes.
BROADCAST_ROW_LIMIT = 500_000


def checked_lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize an aggregate lookup and broadcast it only when it is small enough.

    The lookup is written as a reliable checkpoint to the session's shared
    folder (so a lost executor does not recompute it and its lineage is
    cut); the count that checks its size is the job that materializes it.
    It is hinted for broadcast only if it has at most ``max_rows`` rows; a
    larger lookup is joined with a shuffle.
    """
    work_dir(df.sparkSession)
    frozen = df.checkpoint(eager=False)
    if frozen.count() <= max_rows:
        return F.broadcast(frozen)
    return frozen


def materialized(df: DataFrame) -> DataFrame:
    """Write an aggregate once to the session's shared folder and read it from there.

    For an aggregate that a plan reads twice (a self-join): without it,
    both branches would re-run the scan and shuffles below the aggregate.
    The checkpoint is reliable, so a lost executor does not recompute it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
