"""The room reports and the per-room summaries they are built from.

Every report starts from one per-room aggregate of the students table. Students are grouped by
room_id first, with partial aggregation on the map side, so a room holding a large share of all
students costs one small row per task before the shuffle; the rooms table is joined afterwards,
one row against one row, so no join key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import age_years, exact_mean_2dp, whole_to_2dp
from roomledger.operators.numbering import number_pinned, number_rows, pinned_order
from roomledger.schema import DEFAULT_K

# Section names of the four room reports, in the order they appear in an exported report.
SECTIONS = (
    "rooms_with_students",
    "rooms_smallest_avg_age",
    "rooms_max_age_diff",
    "rooms_mixed_gender",
)

# Columns of each report section, in output order.
SECTION_COLUMNS = {
    "rooms_with_students": ("id", "name", "student_count"),
    "rooms_smallest_avg_age": ("id", "name", "avg_age"),
    "rooms_max_age_diff": ("id", "name", "age_diff"),
    "rooms_mixed_gender": ("id", "name"),
}


def student_ages(students: DataFrame, as_of=None) -> DataFrame:
    """Whole-year age of every student on as_of: (id, age)."""
    return students.select("id", age_years(F.col("birthday"), as_of).alias("age"))


def room_stats(students: DataFrame, as_of=None) -> DataFrame:
    """One row per non-null room_id of students with counts and age statistics.

    Columns: room_id, student_count, age_sum, min_age, max_age, m_count, f_count, unknown_count.
    """
    age = age_years(F.col("birthday"), as_of)
    return (
        students.where(F.col("room_id").isNotNull())
        .select("room_id", age.alias("age"), "sex")
        .groupBy("room_id")
        .agg(
            F.count(F.lit(1)).alias("student_count"),
            F.sum("age").alias("age_sum"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.count(F.when(F.col("sex") == "M", 1)).alias("m_count"),
            F.count(F.when(F.col("sex") == "F", 1)).alias("f_count"),
            F.count(F.when(F.col("sex").isNull(), 1)).alias("unknown_count"),
        )
    )


def _occupied(rooms: DataFrame, stats: DataFrame) -> DataFrame:
    return rooms.select("id", "name").join(
        stats.withColumnRenamed("room_id", "id"), "id", "inner"
    )


def room_profile(rooms: DataFrame, students: DataFrame, as_of=None) -> DataFrame:
    """One summary row per stored room, empty rooms included.

    Columns: id, name, student_count, min_age, max_age, avg_age, age_diff, mixed.
    """
    stats = room_stats(students, as_of).withColumnRenamed("room_id", "id")
    joined = rooms.select("id", "name").join(stats, "id", "left")
    return joined.select(
        "id",
        "name",
        F.coalesce(F.col("student_count"), F.lit(0)).cast("bigint").alias("student_count"),
        "min_age",
        "max_age",
        exact_mean_2dp(F.col("age_sum"), F.col("student_count")).alias("avg_age"),
        whole_to_2dp(F.col("max_age") - F.col("min_age")).alias("age_diff"),
        (
            (F.coalesce(F.col("m_count"), F.lit(0)) > 0)
            & (F.coalesce(F.col("f_count"), F.lit(0)) > 0)
        ).alias("mixed"),
    )


def rooms_with_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Head count of every stored room, empty rooms included, ordered by id."""
    counts = (
        students.where(F.col("room_id").isNotNull())
        .groupBy(F.col("room_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("student_count"))
    )
    return (
        rooms.select("id", "name")
        .join(counts, "id", "left")
        .select("id", "name", F.coalesce("student_count", F.lit(0)).cast("bigint").alias("student_count"))
        .orderBy("id")
    )


def rooms_smallest_avg_age(
    rooms: DataFrame, students: DataFrame, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """The k occupied rooms with the lowest exactly rounded mean age, ties by lower id."""
    stats = room_stats(students, as_of)
    return (
        _occupied(rooms, stats)
        .select("id", "name", exact_mean_2dp(F.col("age_sum"), F.col("student_count")).alias("avg_age"))
        .orderBy(F.col("avg_age").asc(), F.col("id").asc())
        .limit(k)
    )


def rooms_max_age_diff(
    rooms: DataFrame, students: DataFrame, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """The k rooms of two or more students with the widest whole-age spread, ties by lower id."""
    stats = room_stats(students, as_of).where(F.col("student_count") >= 2)
    return (
        _occupied(rooms, stats)
        .select("id", "name", whole_to_2dp(F.col("max_age") - F.col("min_age")).alias("age_diff"))
        .orderBy(F.col("age_diff").desc(), F.col("id").asc())
        .limit(k)
    )


def rooms_mixed_gender(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms with at least one 'M' and at least one 'F' student, ordered by id."""
    flags = (
        students.where(F.col("room_id").isNotNull() & F.col("sex").isin("M", "F"))
        .groupBy(F.col("room_id").alias("id"))
        .agg(
            F.bool_or(F.col("sex") == "M").alias("has_m"),
            F.bool_or(F.col("sex") == "F").alias("has_f"),
        )
        .where(F.col("has_m") & F.col("has_f"))
        .select("id")
    )
    return rooms.select("id", "name").join(flags, "id", "inner").orderBy("id")


def report_bundle(
    rooms: DataFrame, students: DataFrame, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """The four reports as one frame: (section, row_no, id, name, student_count, avg_age, age_diff).

    Students are aggregated once, into one row per room, which is kept in order of id. Each section is
    a selection of those rows. row_no is the 1-based position in the section's own order; the long
    sections are numbered in place, so no section passes through a single task.
    """
    profile = pinned_order(room_profile(rooms, students, as_of), [F.col("id")])
    occupied = profile.where(F.col("student_count") > 0)
    nearest = occupied.orderBy("avg_age", "id").limit(k)
    widest = occupied.where(F.col("student_count") > 1).orderBy(F.desc("age_diff"), "id").limit(k)
    sections = (
        number_pinned(profile, "row_no"),
        number_rows(nearest, [F.col("avg_age"), F.col("id")], "row_no", bounded=True),
        number_rows(widest, [F.desc("age_diff"), F.col("id")], "row_no", bounded=True),
        number_pinned(profile.where("mixed"), "row_no"),
    )
    values = {"student_count": "bigint", "avg_age": "decimal(10,2)", "age_diff": "decimal(10,2)"}
    bundle = None
    for section, rows in zip(SECTIONS, sections):
        own = SECTION_COLUMNS[section]
        part = rows.select(
            F.lit(section).alias("section"),
            F.col("row_no").cast("int").alias("row_no"),
            "id",
            "name",
            *[(F.col(c) if c in own else F.lit(None)).cast(kind).alias(c) for c, kind in values.items()],
        )
        bundle = part if bundle is None else bundle.unionByName(part)
    return bundle


def compare_entries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(section, id, change, old_value, new_value) for entries that only one report has or that differ.

    Both frames have section, id, name and value, such as the entries read back from saved documents.
    change is 'added', 'removed' or 'changed'. Positions within a section don't matter.
    """
    side = lambda frame, prefix: frame.select(
        "section", "id", F.struct("name", F.col("value").cast("decimal(20,2)").alias("value")).alias(prefix)
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        side(earlier, "old")
        .join(side(later, "new"), ["section", "id"], "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "section",
            "id",
            change.alias("change"),
            F.col("old.value").alias("old_value"),
            F.col("new.value").alias("new_value"),
        )
    )


# DuckDB SQL stating what the reports return, over views named after the tables. Age is the
# year field of the calendar interval from birthday to the report day; means are rounded once
# from the exact quotient, halves away from zero.
STUDENT_AGES_SQL = """
SELECT id, CAST(date_part('year', age(DATE '2023-02-28', birthday)) AS INTEGER) AS age
FROM students
"""

ROOMS_SMALLEST_AVG_AGE_SQL = """
WITH a AS (
  SELECT r.id, r.name,
         SUM(date_part('year', age(DATE '2023-02-28', s.birthday)))::BIGINT AS total,
         COUNT(*)::BIGINT AS n
  FROM rooms r JOIN students s ON s.room_id = r.id
  GROUP BY r.id, r.name
)
SELECT id, name,
       CAST(CAST(sign(total) * ((abs(total) * 200 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(10,2)) AS avg_age
FROM a
ORDER BY avg_age, id
LIMIT 5
"""
