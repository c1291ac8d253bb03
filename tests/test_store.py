"""The run-by-run store: table creation, commits, stops inside a run and resuming."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from roomledger import jobs
from roomledger.sinks import store
from tests.fixtures import ROOMS_SCHEMA, write_tables
from tests.helpers import as_dicts, folder, planned_students


def _sorted(df) -> list:
    return sorted(map(repr, as_dicts(df)))


def test_create_tables_keeps_rows_and_adds_missing(spark, tmp_path):
    path = str(tmp_path / "store")
    first = {r["table_name"]: r["rows"] for r in as_dicts(jobs.create_tables(spark, path))}
    assert first == {"rooms": 0, "students": 0}
    # A store holding only a rooms table.
    given = str(tmp_path / "given")
    spark.createDataFrame([(1, "A"), (2, "B")], ROOMS_SCHEMA).write.parquet(f"{given}/rooms.parquet")
    assert not os.path.exists(os.path.join(given, "students.parquet"))
    counts = {r["table_name"]: r["rows"] for r in as_dicts(jobs.create_tables(spark, given))}
    assert counts == {"rooms": 2, "students": 0}
    again = {r["table_name"]: r["rows"] for r in as_dicts(jobs.create_tables(spark, given))}
    assert again == counts
    created = spark.read.parquet(os.path.join(given, "students.parquet"))
    assert created.select("id", "name", "birthday", "sex", "room_id").schema.simpleString() == (
        "struct<id:bigint,name:string,birthday:date,sex:string,room_id:bigint>"
    )
    assert spark.read.parquet(os.path.join(given, "rooms.parquet")).count() == 2
    part = next((tmp_path / "given" / "students.parquet").rglob("part-*.parquet"))
    written = pq.read_schema(part)
    assert [name for name in written.names if not written.field(name).nullable] == ["id", "name", "birthday"]


@pytest.mark.parametrize("stopped_after", [0, 1, 3, 5, 6])
def test_resume_equals_uninterrupted_load(spark, data_dir, stopped_after):
    base = folder(data_dir, "sf0.001")
    assert _sorted(jobs.resume_after_stop(spark, base, stopped_after)) == _sorted(
        planned_students(spark, base)
    )


def test_uncommitted_run_is_invisible_and_reapplying_changes_nothing(spark, data_dir, tmp_path):
    base = folder(data_dir, "sf0.001")
    rooms, students, room_docs, student_docs = (
        spark.read.parquet(f"{base}/{n}.parquet") for n in ("rooms", "students", "room_docs", "student_docs")
    )
    path = str(tmp_path / "store")
    store.seed_store(spark, path, rooms, students)
    store.seed_store(spark, path, rooms, students)
    assert store.read_stored(spark, path, "students").count() == students.count()
    store.apply_runs(spark, path, room_docs, student_docs, upto=2, commit=False)
    assert store.read_stored(spark, path, "students").count() == students.count()
    assert store.apply_runs(spark, path, room_docs, student_docs) == [1, 2, 3, 4, 5, 6]
    final = _sorted(store.read_stored(spark, path, "students"))
    assert store.apply_runs(spark, path, room_docs, student_docs) == []
    assert _sorted(store.read_stored(spark, path, "students")) == final == _sorted(
        planned_students(spark, base)
    )


def test_applied_runs_and_texts_of_valid_records_are_not_staged(spark, data_dir, tmp_path, monkeypatch):
    base = folder(data_dir, "sf0.001")
    rooms, students, *feeds = (
        spark.read.parquet(f"{base}/{n}.parquet") for n in ("rooms", "students", "room_docs", "student_docs")
    )
    staged, stage = [], store._stage

    def watched(*args):
        found = stage(*args)
        staged.append([frame.count() for frame in found])
        assert all(frame.where("valid AND doc IS NOT NULL").isEmpty() for frame in found)
        return found

    monkeypatch.setattr(store, "_stage", watched)
    path = str(tmp_path / "store")
    store.seed_store(spark, path, rooms, students)
    store.apply_runs(spark, path, *feeds, upto=2)
    store.apply_runs(spark, path, *feeds)
    assert staged == [[docs.where(runs).count() for docs in feeds] for runs in ("run_id <= 2", "run_id > 2")]


def test_late_records_of_an_applied_run_get_one_outcome_each(spark, data_dir, tmp_path):
    base = folder(data_dir, "sf0.001")
    rooms, students, room_docs, student_docs = (
        spark.read.parquet(f"{base}/{n}.parquet") for n in ("rooms", "students", "room_docs", "student_docs")
    )
    path = str(tmp_path / "store")
    store.seed_store(spark, path, rooms, students)
    store.apply_runs(spark, path, room_docs, student_docs.where("pos % 2 = 0"))
    store.apply_runs(spark, path, room_docs, student_docs)
    judged = store.read_stored(spark, path, "outcomes").select("kind", "file", "pos")
    submitted = room_docs.select("file", "pos").distinct().count() + student_docs.select("file", "pos").distinct().count()
    assert judged.count() == judged.distinct().count() == submitted
    ids = store.read_stored(spark, path, "students").select("id")
    assert ids.count() == ids.distinct().count()


def test_judged_records_are_left_out_once_for_all_steps(spark, tmp_path, monkeypatch):
    # Made-up records: the second student arrives late.
    docs = lambda rows: spark.createDataFrame(rows, "file string, pos long, run_id int, doc string")
    room_docs = docs([("rooms.json", 0, 1, '{"id": 3, "name": "C"}')])
    student = '{"id": %d, "name": "N", "birthday": "2001-02-03", "sex": "M", "room": %d}'
    early, late = ("students.json", 0, 1, student % (1, 3)), ("students.json", 1, 1, student % (2, 9))
    path, plans, judge = str(tmp_path / "store"), [], store.load.student_candidates

    def seen(students, student_docs, available):
        plans.append(student_docs._jdf.queryExecution().optimizedPlan().toString())
        return judge(students, student_docs, available)

    monkeypatch.setattr(store.load, "student_candidates", seen)
    store.apply_runs(spark, path, room_docs, docs([early]))
    store.apply_runs(spark, path, room_docs, docs([early, late]))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    outcomes = store.read_stored(spark, path, "outcomes").where("kind = 'student'").select("pos", "outcome", "rule")
    assert sorted(map(tuple, outcomes.collect())) == [(0, "stored", None), (1, "rejected", "missing_room")]
    refused = store.read_stored(spark, path, "quarantine").select("pos", "doc").collect()
    assert list(map(tuple, refused)) == [(1, late[3])]


def test_runs_are_not_applied_to_plain_tables(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.createDataFrame([(1, "A"), (2, "B")], ROOMS_SCHEMA).write.parquet(f"{given}/rooms.parquet")
    docs = spark.createDataFrame(
        [("rooms.json", 0, 1, '{"id": 3, "name": "C"}')], "file string, pos long, run_id int, doc string"
    )
    with pytest.raises(ValueError, match="plain table"):
        store.apply_runs(spark, given, docs, docs.limit(0))
    assert store.read_stored(spark, given, "rooms").count() == 2


def test_malformed_record_writes_nothing(spark, tmp_path):
    # A made-up record that is not a JSON object, as from a truncated file.
    folder_path = write_tables(
        spark,
        str(tmp_path / "t"),
        room_docs=[("rooms.json", 0, 1, '{"id": 1, "name": "A"}'), ("rooms.json", 1, 1, '{"id": 2, "na')],
    )
    with pytest.raises(Exception):
        jobs.report_run(spark, folder_path, "json", out=str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "results")
    assert store.read_stored(spark, str(tmp_path / "out" / "store"), "rooms").count() == 0


def test_stored_rows_are_packed_tightly(spark, tmp_path):
    rooms = spark.createDataFrame([(1, "a")], "id long, name string")
    students = spark.createDataFrame([], "id long, name string, birthday date, sex string, room_id long")
    store.seed_store(spark, f"{tmp_path}/kept", rooms, students)
    files = [f.name for f in (tmp_path / "kept" / "rooms.parquet").rglob("*.parquet") if f.is_file()]
    assert files and all(f".{store.CODEC}." in name for name in files)
