"""The program flow on JSON array files: load as the next run, report, write one document."""

from __future__ import annotations

import json
import os

import pytest

from roomledger import jobs
from roomledger.sinks import store
from roomledger.sources import read_json_array_records
from tests.fixtures import GOLDEN_REPORT, GOLDEN_ROOMS, GOLDEN_STUDENTS


def _write(path, records) -> str:
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(records, handle, ensure_ascii=False, indent=1)
    return str(path)


def _report(out) -> dict:
    with open(os.path.join(out, "results", "results.json"), encoding="utf-8") as handle:
        return json.load(handle)


def test_array_file_keeps_missing_keys_nulls_and_types(spark, tmp_path):
    # Made-up records: a missing key, a null, a digit string, a fraction and non-ASCII text.
    records = [{"id": 1, "name": "Café", "sex": None}, {"name": "x", "id": "30", "v": 4.5}]
    path = _write(tmp_path / "rooms.json", records)
    rows = read_json_array_records(spark, path, 3).orderBy("pos").collect()
    assert [(r["pos"], r["run_id"]) for r in rows] == [(0, 3), (1, 3)]
    assert [json.loads(r["doc"]) for r in rows] == records
    assert rows[0]["file"].endswith("rooms.json")


def test_load_files_then_reload(spark, tmp_path):
    rooms = _write(tmp_path / "rooms.json", GOLDEN_ROOMS)
    students = _write(tmp_path / "students.json", GOLDEN_STUDENTS)
    out = str(tmp_path / "out")
    jobs.load_files_and_report(spark, rooms, students, out, "json", as_of="2023-02-28")
    first = _report(out)
    assert {k: v for k, v in first.items() if k != "indexes_sql"} == GOLDEN_REPORT
    assert store.read_stored(spark, f"{out}/store", "quarantine").count() == 0
    # Loading the same files again stores nothing new: every record is a known id.
    jobs.load_files_and_report(spark, rooms, students, out, "json", as_of="2023-02-28")
    assert {k: v for k, v in _report(out).items() if k != "indexes_sql"} == GOLDEN_REPORT
    outcomes = store.read_stored(spark, f"{out}/store", "outcomes")
    assert {r["outcome"] for r in outcomes.where("run_id = 2").collect()} == {"skipped"}
    assert sorted(r["run_id"] for r in store.ledger(spark, f"{out}/store").collect()) == [1, 2]


def test_malformed_file_stops_before_writing(spark, tmp_path):
    rooms = _write(tmp_path / "rooms.json", GOLDEN_ROOMS)
    broken = tmp_path / "students.json"
    # A made-up truncated file.
    broken.write_text('[{"id": 1, "name": "S01", "birthday": "2000-01-01", "sex": "M", "room": 1}, {"id"')
    out = str(tmp_path / "out")
    with pytest.raises(Exception):
        jobs.load_files_and_report(spark, rooms, str(broken), out, "xml", as_of="2023-02-28")
    assert not os.path.exists(os.path.join(out, "results"))
    assert store.read_stored(spark, f"{out}/store", "rooms").count() == 0
