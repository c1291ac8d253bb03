"""Bring tables back under the store's rules after rows were appended without checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_of_each_id(rows: DataFrame) -> DataFrame:
    """(id, position) of the first row of each id; combined before the shuffle, so a hot id is cheap."""
    return rows.groupBy("id").agg(F.min("position").alias("position"))


def repaired_tables(rooms: DataFrame, students: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rooms left, students left, removed rows) of tables with repeated ids or rooms that aren't stored.

    Both frames have a column `position`, unique and growing in the order in which rows were appended. Of
    the rooms sharing an id the first stays. Then students go whose room isn't stored, and of the others
    sharing an id the first stays, so a student without a valid room never displaces one that has it. The
    removed rows have kind, the stored columns, position, and reason: 'repeated_id' or 'missing_room'.
    """
    key = ["id", "position"]
    rooms_first = _first_of_each_id(rooms)
    rooms_left = rooms.join(rooms_first, key, "left_semi")
    housed = students.join(rooms_first.select(F.col("id").alias("room_id"), F.lit(True).alias("stored")), "room_id", "left")
    housed = housed.withColumn("lodged", F.col("room_id").isNull() | F.col("stored").isNotNull()).drop("stored")
    kept = housed.where("lodged").drop("lodged")
    students_first = _first_of_each_id(kept)
    reasons = (
        ("room", rooms.join(rooms_first, key, "left_anti"), "repeated_id"),
        ("student", housed.where("NOT lodged").drop("lodged"), "missing_room"),
        ("student", kept.join(students_first, key, "left_anti"), "repeated_id"),
    )
    removed = None
    for kind, rows, reason in reasons:
        part = rows.withColumns({"kind": F.lit(kind), "reason": F.lit(reason)})
        removed = part if removed is None else removed.unionByName(part, allowMissingColumns=True)
    return rooms_left, kept.join(students_first, key, "left_semi"), removed
