"""Repairing damaged tables, importing a text dump and erasing students, on made-up and test tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from roomledger import jobs
from roomledger.sinks import store
from tests.fixtures import write_tables
from tests.helpers import folder, table_rows
from tests.sequential_load import as_int32

DAY = dt.date(2000, 2, 29)


def test_repair_keeps_the_first_valid_rows(spark, tmp_path):
    rooms = [(1, "A", 0), (2, "B", 1), (1, "again", 2), (3, "late", 9)]
    students = [
        (1, "no such room", DAY, "M", 7, 0), (1, "first", DAY, "M", 1, 1), (1, "second", DAY, None, None, 2),
        (2, "waits for room 3", DAY, "F", 3, 3), (3, "nowhere", DAY, "F", 8, 4), (4, "free", DAY, None, None, 5),
    ]
    damaged, out = str(tmp_path / "damaged"), str(tmp_path / "out")
    columns = "id long, name string, birthday date, sex string, room_id long, position long"
    spark.createDataFrame(rooms, "id long, name string, position long").write.parquet(f"{damaged}/rooms.parquet")
    spark.createDataFrame(students, columns).write.parquet(f"{damaged}/students.parquet")
    left = {r["id"]: r["name"] for r in jobs.repair_store(spark, damaged, out).collect()}
    assert left == {1: "first", 2: "waits for room 3", 4: "free"}
    assert {r["name"] for r in spark.read.parquet(f"{out}/rooms.parquet").collect()} == {"A", "B", "late"}
    removed = {(r["kind"], r["name"], r["reason"]) for r in spark.read.parquet(f"{out}/removed.parquet").collect()}
    assert removed == {
        ("room", "again", "repeated_id"), ("student", "no such room", "missing_room"),
        ("student", "second", "repeated_id"), ("student", "nowhere", "missing_room"),
    }
    # A repaired store has nothing left to repair.
    jobs.repair_store(spark, out, f"{out}/again")
    assert spark.read.parquet(f"{out}/again/removed.parquet").count() == 0


def test_dump_import_keeps_every_character(spark, tmp_path):
    (tmp_path / "rooms").write_text("1\t\\\\N\n2\t\n3\ta\\tb\\\\tc\\n\\r\\v\\\\\n\\.\n", newline="")
    (tmp_path / "students").write_text("5\té\\\\\\\\n\t2004-02-29\t\\N\t\\N\n6\t\\b\t2004-03-01\tM\t1\n\\.\n", newline="")
    rows = jobs.import_store_dump(spark, f"{tmp_path}/rooms", f"{tmp_path}/students", f"{tmp_path}/kept").collect()
    assert {tuple(r) for r in rows} == {
        ("room", 1, "\\N", None, None, None), ("room", 2, "", None, None, None),
        ("room", 3, "a\tb\\tc\n\r\v\\", None, None, None),
        ("student", 5, "é\\\\n", dt.date(2004, 2, 29), None, None), ("student", 6, "\b", dt.date(2004, 3, 1), "M", 1),
    }


WRONG_LINES = [
    "6\tA\t2004-03-01\tM", "6\tA\t2004-03-01\tM\t1\t2", "x\tA\t2004-03-01\tM\t1", "6\tA\t2004-02-30\tM\t1",
    "6\t\\N\t2004-03-01\tM\t1", "",
]


@pytest.mark.parametrize("line", WRONG_LINES)
def test_dump_with_a_wrong_line_stores_nothing(spark, tmp_path, line):
    (tmp_path / "rooms").write_text("1\tA\n\\.\n")
    (tmp_path / "students").write_text(f"5\tB\t2004-02-29\tF\t1\n{line}\n\\.\n")
    with pytest.raises(ValueError, match="does not fit"):
        jobs.import_store_dump(spark, f"{tmp_path}/rooms", f"{tmp_path}/students", f"{tmp_path}/kept")
    assert not (tmp_path / "kept").exists()


def test_erased_students_do_not_come_back(spark, data_dir, tmp_path):
    path, out, kept = folder(data_dir, "sf0.001"), str(tmp_path / "out"), str(tmp_path / "kept")
    requested = {r["room_id"] for r in table_rows(data_dir, "sf0.001", "room_removals")}
    rooms = {r["id"] for r in table_rows(data_dir, "sf0.001", "rooms")}
    students = table_rows(data_dir, "sf0.001", "students")
    gone = {s["id"] for s in students if s["room_id"] in requested & rooms}
    docs = table_rows(data_dir, "sf0.001", "student_docs")
    theirs = {(d["file"], d["pos"]) for d in docs if as_int32(json.loads(d["doc"]).get("id")) in gone}
    jobs.load_into_store(spark, path, kept)
    erased = jobs.erase_students(spark, path, out, kept).collect()
    assert {(r["file"], r["pos"]) for r in erased} == theirs and theirs
    left = {tuple(r) for r in spark.read.parquet(f"{out}/student_docs.parquet").select("file", "pos", "doc").collect()}
    assert left == {(d["file"], d["pos"], d["doc"]) for d in docs if (d["file"], d["pos"]) not in theirs}
    assert not gone & {r["id"] for r in store.read_stored(spark, kept, "students").collect()}
    quarantine = store.read_stored(spark, kept, "quarantine").where("kind = 'student'").collect()
    assert quarantine and not theirs & {(r["file"], r["pos"]) for r in quarantine}
