"""Estimates for very large stores: median ages, distinct submitted ids, the largest rooms.

All three are partial aggregates: every task reduces its rows to one small sketch or count per
group before the shuffle, so a room or run holding a large share of the rows costs one sketch
per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import age_years
from roomledger.plans.checks import typed_student_docs

# Rank accuracy of the median sketch: the returned age's rank lies within n / MEDIAN_ACCURACY of
# the middle rank, ten times tighter than the 1% the report promises.
MEDIAN_ACCURACY = 1000

# Relative standard deviation of the distinct-id sketch; 0.5% keeps 95% of estimates within 1%.
DISTINCT_RSD = 0.005

# Default number of rooms in the largest-rooms report.
DEFAULT_LARGEST_K = 10


def approx_room_median_age(students: DataFrame, as_of=None) -> DataFrame:
    """(room_id, students, median_age) per non-null room_id, the median from a quantile sketch."""
    return (
        students.where(F.col("room_id").isNotNull())
        .select("room_id", age_years(F.col("birthday"), as_of).alias("age"))
        .groupBy("room_id")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.percentile_approx("age", 0.5, MEDIAN_ACCURACY).cast("int").alias("median_age"),
        )
    )


def approx_distinct_submitted_students(student_docs: DataFrame) -> DataFrame:
    """(run_id, records, distinct_ids) per run and, with run_id null, over all runs."""
    typed = typed_student_docs(student_docs)
    return typed.rollup("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("distinct_ids"),
    )


def approx_largest_rooms(
    rooms: DataFrame, students: DataFrame, k: int = DEFAULT_LARGEST_K
) -> DataFrame:
    """The k occupied stored rooms with the most students: (id, name, student_count), ties by id.

    Per-room counts are combined on the map side, so they cost one row per room per task and are
    exact, which is within any error bound; the top k is taken without a global sort.
    """
    counts = (
        students.where(F.col("room_id").isNotNull())
        .groupBy(F.col("room_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("student_count"))
    )
    return (
        rooms.select("id", "name")
        .join(counts, "id", "inner")
        .orderBy(F.col("student_count").desc(), F.col("id").asc())
        .limit(k)
    )
