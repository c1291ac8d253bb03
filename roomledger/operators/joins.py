"""Join helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. The lookup tables joined this
# way hold a few narrow columns (ids, run numbers, flags), so this bounds the broadcast to tens
# of megabytes per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(lookup: DataFrame) -> DataFrame:
    """`lookup` marked for broadcast when it has at most BROADCAST_ROW_LIMIT rows, else unchanged.

    The row count is measured, not estimated, so the broadcast size has a proven bound. Beyond
    the bound the join falls back to a shuffle join, where adaptive execution splits the
    partitions of hot keys (spark.sql.adaptive.skewJoin.enabled).
    """
    rows = lookup.limit(BROADCAST_ROW_LIMIT + 1).count()
    return F.broadcast(lookup) if rows <= BROADCAST_ROW_LIMIT else lookup
