"""Saved reports read back and compared, record files, people stored twice, and keys of the feeds."""

from __future__ import annotations

import collections
import datetime as dt
import json
import xml.etree.ElementTree as ET

import pytest

from roomledger import jobs
from roomledger.operators import joins
from roomledger.sinks import store
from tests.fixtures import write_tables
from tests.helpers import as_dicts, folder, table_rows

AS_OF = "2023-02-28"

# Made-up names with markup, line ends, spaces, control characters and look-alikes of the file formats.
NAMES = ["A <&> \"B\"", " two\r\nlines\r", "row</row><row>", "\n    }", "x\n    {", "é é ", "", "&amp;#13;", "\\u0041"]


@pytest.fixture(scope="module")
def named(spark, tmp_path_factory):
    """Rooms and students with unusual names, two students to a room."""
    rooms = [(i, name) for i, name in enumerate(NAMES)]
    students = [(i, NAMES[i % 9], dt.date(1990 + i, 2, 28), ["M", "F", None][i % 3], i // 2) for i in range(16)]
    students.append((99, "no room", dt.date(2000, 2, 29), None, None))
    return write_tables(spark, str(tmp_path_factory.mktemp("named")), rooms=rooms, students=students), rooms, students


def test_saved_reports_read_back(spark, named, tmp_path):
    path, rooms, _ = named
    out = str(tmp_path)
    rows = collections.defaultdict(list)
    for r in as_dicts(jobs.save_report(spark, path, AS_OF, out=out)):
        rows[r.pop("format")].append(tuple(r.values()))
    value = lambda r: next((str(r[c]) for c in ("student_count", "avg_age", "age_diff") if r[c] is not None), None)
    bundle = as_dicts(jobs.report_bundle(spark, path, AS_OF))
    want = sorted(((r["section"], r["row_no"], r["id"], r["name"], value(r)) for r in bundle), key=repr)
    assert sorted(rows["json"], key=repr) == sorted(rows["xml"], key=repr) == want
    # Other parsers agree with what is read back.
    with open(f"{out}/results/results.json", encoding="utf-8", newline="") as handle:
        assert [r["name"] for r in json.load(handle)["rooms_with_students"]] == NAMES
    with open(f"{out}/results/results.xml", encoding="utf-8", newline="") as handle:
        tree = ET.fromstring(handle.read().encode())
    assert [r.findtext("name") for r in tree.find("rooms_with_students")] == NAMES


def test_compared_reports(spark, named, tmp_path):
    path, rooms, students = named
    moved = [(i, name, day, sex, 0 if i == 15 else room) for i, name, day, sex, room in students]
    other = write_tables(spark, str(tmp_path / "t"), rooms=rooms[:-1] + [(50, "new")], students=moved)
    earlier = jobs.export_report(spark, path, "json", AS_OF, out=str(tmp_path / "a"))
    later = jobs.export_report(spark, other, "xml", AS_OF, out=str(tmp_path / "b"))
    rows = lambda a, b: {tuple(r) for r in jobs.compare_saved_reports(spark, a, b).collect()}
    found = rows(earlier, later)
    counts = {row[1:3]: tuple(map(str, row[3:])) for row in found if row[0] == "rooms_with_students"}
    assert counts == {
        (0, "changed"): ("2.00", "3.00"), (7, "changed"): ("2.00", "1.00"),
        (8, "removed"): ("0.00", "None"), (50, "added"): ("None", "0.00"),
    }
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(later, earlier) == {(s, i, swap[c], new, old) for s, i, c, old, new in found}
    assert rows(earlier, earlier) == set()


def test_record_files_fill_an_empty_store(spark, named, tmp_path):
    path, rooms, students = named
    back = [tuple(r) for r in jobs.write_feed_files(spark, path, str(tmp_path / "feed")).collect()]
    want = [("room", *r, None, None, None) for r in rooms] + [("student", *s) for s in students]
    assert sorted(back, key=repr) == sorted(want, key=repr)
    globs = [f"{tmp_path}/feed/{name}/*/part-*" for name in ("rooms", "students")]
    jobs.load_files_and_report(spark, *globs, str(tmp_path / "out"))
    for name, rows in (("rooms", rooms), ("students", students)):
        assert sorted(map(tuple, store.read_stored(spark, f"{tmp_path}/out/store", name).collect())) == sorted(rows)


def test_people_stored_twice(spark, tmp_path):
    day, other = dt.date(2000, 2, 29), dt.date(2000, 3, 1)
    names = ["José  Straße", "　JOSÉ STRASSE ", "josé\tstrasse", "jose strasse", "Strasse José", "o'neil", "O'NEIL", "oneil"]
    students = [(i, name, day, None, None) for i, name in enumerate(names)] + [(20, names[0], other, None, None)]
    path = write_tables(spark, str(tmp_path), students=students)
    assert sorted(map(tuple, jobs.same_person_students(spark, path).collect())) == [(1, 0), (2, 0), (6, 5)]


def test_keys_of_the_feeds(spark, data_dir):
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    want = collections.Counter()
    for kind in ("room", "student"):
        for d in table_rows(data_dir, "odd", f"{kind}_docs"):
            want.update((kind, d["run_id"], key, names[type(value)]) for key, value in json.loads(d["doc"]).items())
    first = {}
    for kind, run, *key in want:
        first[kind, *key] = min(run, first.get((kind, *key), run))
    got = {tuple(r) for r in jobs.feed_key_drift(spark, folder(data_dir, "odd")).collect()}
    assert got == {(*key, n, key[1] == first[key[0], *key[2:]]) for key, n in want.items()}


def test_a_repeated_key_counts_once(spark, tmp_path):
    # A made-up record that gives its id twice.
    path = write_tables(spark, str(tmp_path), room_docs=[("rooms.json", 0, 1, '{"id": 1, "name": "A", "id": "2"}')])
    got = {tuple(r)[2:5] for r in jobs.feed_key_drift(spark, path).collect()}
    assert got == {("id", "string", 1), ("name", "string", 1)}


def test_large_lookups_are_joined_without_broadcast(spark, data_dir, monkeypatch):
    path = folder(data_dir, "sf0.001")
    rows = lambda: sorted(map(repr, jobs.check_foreign_key(spark, path).collect()))
    want = rows()
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 5)
    assert rows() == want and want


def test_rooms_by_head_count_and_mix(spark, data_dir):
    path = folder(data_dir, "odd")
    students, rooms = table_rows(data_dir, "odd", "students"), table_rows(data_dir, "odd", "rooms")
    homes, sexes = collections.Counter(s["room_id"] for s in students), collections.defaultdict(set)
    for s in students:
        sexes[s["room_id"]].add(s["sex"])
    got = {tuple(r) for r in jobs.head_count_distribution(spark, path).collect()}
    assert got == set(collections.Counter(homes[r["id"]] for r in rooms).items())
    mixed = sorted((r["id"], r["name"]) for r in rooms if {"M", "F"} <= sexes[r["id"]])
    assert [tuple(r) for r in jobs.rooms_mixed_gender(spark, path).collect()] == mixed
    years = collections.Counter((s["room_id"], s["birthday"].year) for s in students if s["room_id"] is not None)
    assert {tuple(r) for r in jobs.room_occupancy_by_birth_year(spark, path).collect()} == {
        (*key, n) for key, n in years.items()
    }
