"""Audits and distributions over the stored rooms and students tables.

Every per-room figure starts from a group-by of students on room_id with partial aggregation on
the map side, so the room holding a large share of all students adds one row per task to the
shuffle, never its whole membership. Rooms are joined to the small per-room result afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import age_years
from roomledger.functions.names import name_keys
from roomledger.plans.reports import rooms_with_students


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Stored rooms no student names as room_id: (id, name)."""
    # Distinct first: a crowded room then sends one row per task to the join, not one per student.
    occupied = students.where(F.col("room_id").isNotNull()).select(F.col("room_id").alias("id")).distinct()
    return rooms.select("id", "name").join(occupied, "id", "left_anti")


def students_without_room(students: DataFrame) -> DataFrame:
    """Students whose room_id is null: (id, name, birthday, sex)."""
    return students.where(F.col("room_id").isNull()).select("id", "name", "birthday", "sex")


def rooms_sharing_name(rooms: DataFrame) -> DataFrame:
    """Names held by two or more rooms: (name, room_count, ids ascending). Names compare exactly."""
    return (
        rooms.groupBy("name")
        .agg(F.count(F.lit(1)).alias("room_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("room_count") >= 2)
    )


def room_sex_mix(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per occupied stored room: (id, m_count, f_count, unknown_count)."""
    counts = (
        students.where(F.col("room_id").isNotNull())
        .groupBy(F.col("room_id").alias("id"))
        .agg(
            F.count(F.when(F.col("sex") == "M", 1)).alias("m_count"),
            F.count(F.when(F.col("sex") == "F", 1)).alias("f_count"),
            F.count(F.when(F.col("sex").isNull(), 1)).alias("unknown_count"),
        )
    )
    return counts.join(rooms.select("id"), "id", "left_semi")


def head_count_distribution(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """(student_count, rooms): how many stored rooms hold each number of students."""
    return (
        rooms_with_students(rooms, students)
        .groupBy("student_count")
        .agg(F.count(F.lit(1)).alias("rooms"))
    )


def room_age_histogram(students: DataFrame, as_of=None) -> DataFrame:
    """(room_id, age, students) for every non-null room_id and age held in it."""
    return (
        students.where(F.col("room_id").isNotNull())
        .select("room_id", age_years(F.col("birthday"), as_of).alias("age"))
        .groupBy("room_id", "age")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def room_rosters(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per stored room: (id, name, residents) with residents (id, name) ordered by student id.

    Each roster is one array value, so the largest room's roster must fit one task's memory; for
    rooms beyond that, read the long form (students grouped by room_id) instead.
    """
    rosters = (
        students.where(F.col("room_id").isNotNull())
        .groupBy(F.col("room_id").alias("id"))
        .agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("residents"))
    )
    return (
        rooms.select("id", "name")
        .join(rosters, "id", "left")
        .select(
            "id",
            "name",
            F.coalesce(
                F.col("residents"), F.array().cast("array<struct<id:bigint,name:string>>")
            ).alias("residents"),
        )
    )


def orphan_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students whose non-null room_id names no stored room: (id, room_id)."""
    return (
        students.where(F.col("room_id").isNotNull())
        .select("id", "room_id")
        .join(rooms.select(F.col("id").alias("room_id")), "room_id", "left_anti")
        .select("id", "room_id")
    )


def duplicate_stored_ids(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """(kind, id, copies) for ids held by two or more rows of rooms or of students."""
    both = rooms.select(F.lit("room").alias("kind"), "id").unionByName(
        students.select(F.lit("student").alias("kind"), "id")
    )
    return (
        both.groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def future_birthdays(students: DataFrame, as_of=None) -> DataFrame:
    """Students born after as_of: (id, birthday, room_id, age)."""
    from roomledger.functions.dates import as_date_literal

    return students.where(F.col("birthday") > as_date_literal(as_of)).select(
        "id", "birthday", "room_id", age_years(F.col("birthday"), as_of).alias("age")
    )


def same_person_students(students: DataFrame) -> DataFrame:
    """(id, same_as) for students stored again under a higher id; same_as is the person's lowest id.

    One person is one birthday and one name, whatever its case, Unicode form and white space. Persons are
    counted before the shuffle, and only those stored more than once are joined back.
    """
    keyed = students.select("id", "birthday", name_keys(F.col("name")).alias("key"))
    persons = (
        keyed.groupBy("birthday", "key")
        .agg(F.min("id").alias("same_as"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .drop("rows")
    )
    return keyed.join(persons, ["birthday", "key"]).where(F.col("id") > F.col("same_as")).select("id", "same_as")


def room_occupancy_by_birth_year(students: DataFrame) -> DataFrame:
    """(room_id, birth_year, students): how many residents of each room were born in each year."""
    return (
        students.where(F.col("room_id").isNotNull())
        .groupBy("room_id", F.year("birthday").alias("birth_year"))
        .agg(F.count(F.lit(1)).alias("students"))
    )


def student_age_distribution(students: DataFrame, as_of=None) -> DataFrame:
    """(age, housed, unhoused): students of each age with and without a room."""
    return (
        students.select(age_years(F.col("birthday"), as_of).alias("age"), "room_id")
        .groupBy("age")
        .agg(
            F.count("room_id").alias("housed"),
            F.count(F.when(F.col("room_id").isNull(), 1)).alias("unhoused"),
        )
    )


# DuckDB SQL stating what the audits return, over views named after the tables.
EMPTY_ROOMS_SQL = """
SELECT r.id, r.name FROM rooms r
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.room_id = r.id)
"""

STUDENTS_WITHOUT_ROOM_SQL = """
SELECT id, name, birthday, sex FROM students WHERE room_id IS NULL
"""

ROOMS_SHARING_NAME_SQL = """
SELECT name, COUNT(*) AS room_count, list_sort(list(id)) AS ids
FROM rooms GROUP BY name HAVING COUNT(*) >= 2
"""

ROOM_SEX_MIX_SQL = """
SELECT r.id,
       COUNT(*) FILTER (WHERE s.sex = 'M') AS m_count,
       COUNT(*) FILTER (WHERE s.sex = 'F') AS f_count,
       COUNT(*) FILTER (WHERE s.sex IS NULL) AS unknown_count
FROM rooms r JOIN students s ON s.room_id = r.id
GROUP BY r.id
"""

ROOM_AGE_HISTOGRAM_SQL = """
SELECT room_id, CAST(date_part('year', age(DATE '2023-02-28', birthday)) AS INTEGER) AS age,
       COUNT(*) AS students
FROM students WHERE room_id IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_STUDENTS_SQL = """
SELECT s.id, s.room_id FROM students s
WHERE s.room_id IS NOT NULL AND s.room_id NOT IN (SELECT id FROM rooms)
"""

DUPLICATE_STORED_IDS_SQL = """
SELECT kind, id, COUNT(*) AS copies FROM (
  SELECT 'room' AS kind, id FROM rooms UNION ALL SELECT 'student' AS kind, id FROM students
) GROUP BY kind, id HAVING COUNT(*) >= 2
"""

FUTURE_BIRTHDAYS_SQL = """
SELECT id, birthday, room_id,
       CAST(date_part('year', age(DATE '2023-02-28', birthday)) AS INTEGER) AS age
FROM students WHERE birthday > DATE '2023-02-28'
"""

STUDENT_AGE_DISTRIBUTION_SQL = """
SELECT CAST(date_part('year', age(DATE '2023-02-28', birthday)) AS INTEGER) AS age,
       COUNT(room_id) AS housed, COUNT(*) FILTER (WHERE room_id IS NULL) AS unhoused
FROM students GROUP BY 1
"""
