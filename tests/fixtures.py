"""Small record sets built by the tests, written as the Parquet tables the jobs read.

The rooms, students and their values are made up for the tests.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

ROOMS_SCHEMA = "id bigint, name string"
STUDENTS_SCHEMA = "id bigint, name string, birthday date, sex string, room_id bigint"
DOCS_SCHEMA = "file string, pos bigint, run_id int, doc string"
REMOVALS_SCHEMA = "removal_id bigint, room_id bigint, requested_at timestamp_ntz, reason string"

# One run: rooms with an empty room, a single-student room, a null sex, XML special and non-ASCII
# characters, two rooms sharing a name and a repeated id.
GOLDEN_ROOMS = [
    {"id": 1, "name": "Leap"},
    {"id": 2, "name": "Empty"},
    {"id": 3, "name": "Single"},
    {"id": 4, "name": "Null sex"},
    {"id": 5, "name": "Café <A&B>"},
    {"id": 6, "name": "Twin"},
    {"id": 7, "name": "Twin"},
    {"id": 8, "name": "Wide", "floor": 3},
    {"id": 1, "name": "Duplicate, skipped"},
]

# Students with leap-day birthdays, a birthday with a time and zone offset, a student without a
# room and a repeated id naming a room that does not exist.
GOLDEN_STUDENTS = [
    {"id": 1, "name": "S01", "birthday": "2000-02-28T00:00:00.000000", "sex": "M", "room": 1},
    {"id": 2, "name": "S02", "birthday": "2000-02-29T00:00:00.000000", "sex": "F", "room": 1},
    {"id": 3, "name": "S03", "birthday": "2000-03-01", "sex": "M", "room": 1},
    {"id": 4, "name": "S04", "birthday": "2010-06-15", "sex": "F", "room": 3},
    {"id": 5, "name": "S05", "birthday": "1990-01-01", "sex": "M", "room": 4},
    {"id": 6, "name": "S06", "birthday": "2005-12-31", "sex": None, "room": 4},
    {"id": 7, "name": "S07", "birthday": "2004-02-28T23:30:00-08:00", "sex": "F", "room": 5},
    {"id": 8, "name": "S08", "birthday": "2003-07-01", "sex": "M", "room": 5},
    {"id": 9, "name": "S09", "birthday": "1995-05-05", "sex": "F", "room": 6},
    {"id": 10, "name": "S10", "birthday": "2000-01-01", "sex": "F", "room": 6},
    {"id": 11, "name": "S11", "birthday": "2001-01-01", "sex": "M", "room": 7},
    {"id": 12, "name": "S12", "birthday": "2001-02-01", "sex": "M", "room": 7},
    {"id": 13, "name": "S13", "birthday": "1980-01-01", "sex": "M", "room": 8},
    {"id": 14, "name": "S14", "birthday": "1999-01-01", "sex": "F", "room": 8},
    {"id": 15, "name": "S15", "birthday": "2015-01-01", "sex": "M", "room": None},
    {"id": 4, "name": "Duplicate, skipped", "birthday": "1970-01-01", "sex": "M", "room": 999},
]

GOLDEN_REPORT = {
    "rooms_with_students": [
        {"id": 1, "name": "Leap", "student_count": 3},
        {"id": 2, "name": "Empty", "student_count": 0},
        {"id": 3, "name": "Single", "student_count": 1},
        {"id": 4, "name": "Null sex", "student_count": 2},
        {"id": 5, "name": "Café <A&B>", "student_count": 2},
        {"id": 6, "name": "Twin", "student_count": 2},
        {"id": 7, "name": "Twin", "student_count": 2},
        {"id": 8, "name": "Wide", "student_count": 2},
    ],
    "rooms_smallest_avg_age": [
        {"id": 3, "name": "Single", "avg_age": "12.00"},
        {"id": 5, "name": "Café <A&B>", "avg_age": "19.00"},
        {"id": 7, "name": "Twin", "avg_age": "22.00"},
        {"id": 1, "name": "Leap", "avg_age": "22.33"},
        {"id": 4, "name": "Null sex", "avg_age": "25.00"},
    ],
    "rooms_max_age_diff": [
        {"id": 8, "name": "Wide", "age_diff": "19.00"},
        {"id": 4, "name": "Null sex", "age_diff": "16.00"},
        {"id": 6, "name": "Twin", "age_diff": "4.00"},
        {"id": 1, "name": "Leap", "age_diff": "1.00"},
        {"id": 5, "name": "Café <A&B>", "age_diff": "0.00"},
    ],
    "rooms_mixed_gender": [
        {"id": 1, "name": "Leap"},
        {"id": 5, "name": "Café <A&B>"},
        {"id": 8, "name": "Wide"},
    ],
}


def doc_rows(records: list[dict], file: str, run_id: int) -> list[tuple]:
    """(file, pos, run_id, doc) rows, one JSON object text per record, in list order."""
    return [(file, pos, run_id, json.dumps(r, ensure_ascii=False)) for pos, r in enumerate(records)]


def write_tables(
    spark: SparkSession,
    folder: str,
    rooms: list[tuple] = (),
    students: list[tuple] = (),
    room_docs: list[tuple] = (),
    student_docs: list[tuple] = (),
    room_removals: list[tuple] = (),
) -> str:
    """Write the five tables as `<folder>/<name>.parquet` and return the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, rows, schema in (
        ("rooms", rooms, ROOMS_SCHEMA),
        ("students", students, STUDENTS_SCHEMA),
        ("room_docs", room_docs, DOCS_SCHEMA),
        ("student_docs", student_docs, DOCS_SCHEMA),
        ("room_removals", room_removals, REMOVALS_SCHEMA),
    ):
        spark.createDataFrame(list(rows), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_folder(spark: SparkSession, folder: str) -> str:
    """Empty stored tables and the golden records as run 1."""
    return write_tables(
        spark,
        folder,
        room_docs=doc_rows(GOLDEN_ROOMS, "incoming/run01/rooms.json", 1),
        student_docs=doc_rows(GOLDEN_STUDENTS, "incoming/run01/students.json", 1),
    )
