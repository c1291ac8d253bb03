"""1-based row numbers in a total order without funnelling the rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above this many low bits.
_LOCAL_BITS = 33


def pinned_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """`df` range partitioned and sorted by `order`, written to the checkpoint folder.

    Recomputation cannot move a row any more, so number_pinned can number it, or any filter of it.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)


def number_rows(df: DataFrame, order: list[Column], name: str, bounded: bool = False) -> DataFrame:
    """Add column `name` holding each row's 1-based position in `order`.

    `order` must be a total order (its last key unique). With bounded=True the frame is known to
    be small (a top-k result) and a single ordered window numbers it. Otherwise the order is pinned
    and numbered without a single-task step.
    """
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return number_pinned(pinned_order(df, order), name)


def number_pinned(pinned: DataFrame, name: str) -> DataFrame:
    """Add column `name` with the 1-based position of each row of pinned_order's result.

    Each row takes its partition index and offset inside the partition from
    monotonically_increasing_id, and the per-partition sizes (one row per partition, a bounded
    table) give each partition its starting number through a broadcast join.
    """
    tagged = (
        pinned.withColumn("_rl_mid", F.monotonically_increasing_id())
        .withColumn("_rl_part", F.shiftright(F.col("_rl_mid"), _LOCAL_BITS))
        .withColumn("_rl_local", F.col("_rl_mid") - F.shiftleft(F.col("_rl_part"), _LOCAL_BITS))
    )
    sizes = tagged.groupBy("_rl_part").agg(F.count(F.lit(1)).alias("_rl_size"))
    offsets = sizes.select(
        "_rl_part",
        F.coalesce(
            F.sum("_rl_size").over(
                Window.orderBy("_rl_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rl_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_rl_part", "inner")
        .withColumn(name, F.col("_rl_offset") + F.col("_rl_local") + 1)
        .drop("_rl_mid", "_rl_part", "_rl_local", "_rl_offset")
    )
