"""Room removal requests: checking them, previewing them and applying them with cascade.

Removal requests are few next to the stored tables, but their size is still measured before they
are broadcast (bounded_broadcast); the students table is only ever joined against the distinct
requested room ids, so the room holding many students never becomes a skewed join key on both
sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.joins import bounded_broadcast
from roomledger.plans.reports import rooms_with_students


def _requested_rooms(removals: DataFrame) -> DataFrame:
    """Distinct room ids named by any request, as a single column `id`."""
    return removals.select(F.col("room_id").alias("id")).distinct()


def unmatched_removals(rooms: DataFrame, removals: DataFrame) -> DataFrame:
    """Requests that delete nothing: (removal_id, room_id, problem 'unknown_room' or 'repeat').

    Requests are ordered by (requested_at, removal_id); a repeat is any request after the first
    one for its room.
    """
    first = removals.groupBy("room_id").agg(
        F.min(F.struct("requested_at", "removal_id")).alias("first")
    )
    stored = rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("stored"))
    flagged = removals.join(first, "room_id", "inner").join(stored, "room_id", "left")
    problem = F.when(F.col("stored").isNull(), "unknown_room").when(
        F.col("first.removal_id") != F.col("removal_id"), "repeat"
    )
    return flagged.select("removal_id", "room_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def removal_preview(rooms: DataFrame, students: DataFrame, removals: DataFrame) -> DataFrame:
    """Per request: (removal_id, room_id, room_stored, students, requested_at)."""
    wanted = bounded_broadcast(_requested_rooms(removals))
    counts = (
        students.where(F.col("room_id").isNotNull())
        .join(wanted.select(F.col("id").alias("room_id")), "room_id", "left_semi")
        .groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("students"))
    )
    stored = rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("room_stored"))
    joined = removals.join(stored, "room_id", "left").join(counts, "room_id", "left")
    room_stored = F.coalesce(F.col("room_stored"), F.lit(False))
    return joined.select(
        "removal_id",
        "room_id",
        room_stored.alias("room_stored"),
        F.when(room_stored, F.coalesce(F.col("students"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint")
        .alias("students"),
        "requested_at",
    )


def apply_removals(
    rooms: DataFrame, students: DataFrame, removals: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cascade the requests: (rooms left, students left, deleted rows as (kind, id)).

    A room is deleted when some request names it; every student living in a deleted room goes
    with it. Requests naming rooms that are not stored delete nothing; repeats act once.
    """
    removed = rooms.select("id").join(bounded_broadcast(_requested_rooms(removals)), "id", "left_semi")
    removed_ids = bounded_broadcast(removed.select(F.col("id").alias("room_id")))
    rooms_left = rooms.join(removed.select("id"), "id", "left_anti")
    students_left = students.join(removed_ids, "room_id", "left_anti").select(students.columns)
    gone_students = students.join(removed_ids, "room_id", "left_semi").select(
        F.lit("student").alias("kind"), "id"
    )
    deleted = removed.select(F.lit("room").alias("kind"), "id").unionByName(gone_students)
    return rooms_left, students_left, deleted


def write_after_removals(
    rooms: DataFrame, students: DataFrame, removals: DataFrame, rooms_path: str, students_path: str
) -> DataFrame:
    """Write both tables without the removed rooms and their students to new Parquet folders.

    The inputs are left as they are; the new folders replace them once both writes succeed, so
    a stop between the writes never leaves a student pointing at a removed room. Returns the
    deleted rows.
    """
    rooms_left, students_left, deleted = apply_removals(rooms, students, removals)
    rooms_left.write.mode("errorifexists").parquet(rooms_path)
    students_left.write.mode("errorifexists").parquet(students_path)
    return deleted


def reports_after_removals(rooms: DataFrame, students: DataFrame, removals: DataFrame) -> DataFrame:
    """Head counts of the rooms left once the removals are applied: (id, name, student_count)."""
    rooms_left, students_left, _ = apply_removals(rooms, students, removals)
    return rooms_with_students(rooms_left, students_left)


# DuckDB SQL stating what the removal jobs return, over views named after the tables.
UNMATCHED_REMOVALS_SQL = """
WITH ordered AS (
  SELECT removal_id, room_id,
         row_number() OVER (PARTITION BY room_id ORDER BY requested_at, removal_id) AS nth
  FROM room_removals
)
SELECT removal_id, room_id,
       CASE WHEN room_id NOT IN (SELECT id FROM rooms) THEN 'unknown_room' ELSE 'repeat' END AS problem
FROM ordered
WHERE room_id NOT IN (SELECT id FROM rooms) OR nth > 1
"""

REMOVAL_PREVIEW_SQL = """
SELECT q.removal_id, q.room_id, q.room_id IN (SELECT id FROM rooms) AS room_stored,
       CASE WHEN q.room_id IN (SELECT id FROM rooms)
            THEN (SELECT COUNT(*) FROM students s WHERE s.room_id = q.room_id) ELSE 0 END AS students,
       q.requested_at
FROM room_removals q
"""

CASCADE_REMOVE_ROOMS_SQL = """
SELECT 'room' AS kind, id FROM rooms WHERE id IN (SELECT room_id FROM room_removals)
UNION ALL
SELECT 'student' AS kind, s.id FROM students s
WHERE s.room_id IN (SELECT id FROM rooms WHERE id IN (SELECT room_id FROM room_removals))
"""
