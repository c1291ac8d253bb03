"""Rule checks, feed history and estimates against direct Python versions on the test tables."""

from __future__ import annotations

import collections
import json
import math

import pytest

from roomledger import jobs
from tests.fixtures import write_tables
from tests.helpers import as_dicts, folder, table_rows
from tests.sequential_load import (
    ROOM_KEYS,
    STUDENT_KEYS,
    as_date,
    sequential_load,
    typed,
    violations,
)

CONTENT = ("name", "birthday", "sex", "room_id")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    scale = request.param
    tables = {
        n: table_rows(data_dir, scale, n) for n in ("rooms", "students", "room_docs", "student_docs")
    }
    for name in ("room_docs", "student_docs"):
        for d in tables[name]:
            d["record"] = json.loads(d["doc"])
    return folder(data_dir, scale), tables


def _valid(tables, name, keys, kind):
    return [
        dict(typed(d["record"], kind), file=d["file"], pos=d["pos"], run_id=d["run_id"])
        for d in tables[name]
        if not violations(d["record"], keys)
    ]


def _load(tables, upto=None):
    keep = lambda docs: [d for d in docs if upto is None or d["run_id"] <= upto]
    return sequential_load(
        tables["rooms"], tables["students"], keep(tables["room_docs"]), keep(tables["student_docs"])
    )


def test_typed_docs(spark, case):
    path, tables = case
    for job, name, keys, kind, fields in (
        (jobs.typed_room_docs, "room_docs", ROOM_KEYS, "room", ("id", "name")),
        (jobs.typed_student_docs, "student_docs", STUDENT_KEYS, "student", ("id", *CONTENT)),
    ):
        want = sorted(
            (v["file"], v["pos"], v["run_id"], *[v[f] for f in fields])
            for v in _valid(tables, name, keys, kind)
        )
        got = sorted(
            (r["file"], r["pos"], r["run_id"], *[r[f] for f in fields]) for r in as_dicts(job(spark, path))
        )
        assert got == want


def test_single_rule_checks(spark, case):
    path, tables = case
    want = collections.defaultdict(set)
    for kind, name, keys in (("room", "room_docs", ROOM_KEYS), ("student", "student_docs", STUDENT_KEYS)):
        for d in tables[name]:
            for column, rule in violations(d["record"], keys):
                want[rule].add((kind, d["file"], d["pos"], column))
    for rule, job in (
        ("missing_key", jobs.check_required_keys),
        ("bad_type", jobs.check_types),
        ("null_value", jobs.check_not_null),
    ):
        got = {(r["kind"], r["file"], r["pos"], r["column"]) for r in as_dicts(job(spark, path))}
        assert got == want[rule], rule
    lengths = {(r["kind"], r["file"], r["pos"]): r["length"] for r in as_dicts(jobs.check_length(spark, path))}
    assert set(lengths) == {k[:3] for k in want["too_long"]}
    for (kind, file, pos), length in lengths.items():
        docs = tables["room_docs" if kind == "room" else "student_docs"]
        name = next(d["record"]["name"] for d in docs if (d["file"], d["pos"]) == (file, pos))
        assert length == len(name.rstrip(" ")) > 100
    domain = {(r["file"], r["pos"], r["value"]) for r in as_dicts(jobs.check_domain(spark, path))}
    assert domain == {
        (d["file"], d["pos"], d["record"]["sex"])
        for d in tables["student_docs"]
        if isinstance(d["record"].get("sex"), str) and d["record"]["sex"].rstrip(" ") not in ("M", "F")
    }


def test_birthday_dates(spark, case):
    path, tables = case
    got = {(r["file"], r["pos"]): (r["birthday_text"], r["birthday"]) for r in as_dicts(jobs.birthday_dates(spark, path))}
    want = {}
    for d in tables["student_docs"]:
        if "birthday" in d["record"]:
            value = d["record"]["birthday"]
            text = value if isinstance(value, str) else None
            want[(d["file"], d["pos"])] = (text, as_date(text))
    assert got == want


def test_scan_submitted_docs_types(spark, case):
    path, tables = case
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    want = set()
    for kind, name, keys in (("room", "room_docs", ROOM_KEYS), ("student", "student_docs", STUDENT_KEYS)):
        for d in tables[name]:
            written = json.loads(d["doc"], parse_int=str, parse_float=str)  # numbers as they stand
            for key in keys:
                if key in d["record"]:
                    value = d["record"][key]
                    text = json.dumps(value) if isinstance(value, bool) else written[key]
                    want.add((kind, d["file"], d["pos"], key, names[type(value)], text))
    got = {
        (r["kind"], r["file"], r["pos"], r["field"], r["json_type"], r["value"])
        for r in as_dicts(jobs.scan_submitted_docs(spark, path))
    }
    assert got == want


def test_numbers_are_scanned_as_written(spark, tmp_path):
    # Made-up records with unusual numbers, also inside a text.
    numbers = ["40.0", "1e3", "1.50", "-0", "-1.5E+2", "123456789012345678901234567890"]
    docs = [("rooms.json", i, 1, f'{{"name": "7, \\"8\\" 9.0", "id": {n}}}') for i, n in enumerate(numbers)]
    path = write_tables(spark, str(tmp_path), room_docs=docs)
    rows = as_dicts(jobs.scan_submitted_docs(spark, path).where("kind = 'room'"))
    assert {r["pos"]: r["value"] for r in rows if r["field"] == "id"} == dict(enumerate(numbers))
    assert {r["value"] for r in rows if r["field"] == "name"} == {'7, "8" 9.0'}


@pytest.mark.parametrize("doc", ["", " ", "null", "5", "[]", '{"id": 1} x', '{"id": 1}{}', '{"id": 1}, {}', '{"id": 1}] [{}'])
def test_text_that_is_no_object_is_refused(spark, tmp_path, doc):
    path = write_tables(spark, str(tmp_path), room_docs=[("rooms.json", 0, 1, doc)])
    with pytest.raises(Exception):
        jobs.scan_submitted_docs(spark, path).collect()


def test_foreign_key_dedup_and_known_ids(spark, case):
    path, tables = case
    students = _valid(tables, "student_docs", STUDENT_KEYS, "student")
    rooms = _valid(tables, "room_docs", ROOM_KEYS, "room")
    given_rooms = {r["id"] for r in tables["rooms"]}
    first_run = {}
    for r in rooms:
        first_run[r["id"]] = min(first_run.get(r["id"], r["run_id"]), r["run_id"])
    want_fk = {
        (s["file"], s["pos"], s["id"], s["room_id"])
        for s in students
        if s["room_id"] is not None
        and s["room_id"] not in given_rooms
        and not (s["room_id"] in first_run and first_run[s["room_id"]] <= s["run_id"])
    }
    got_fk = {(r["file"], r["pos"], r["id"], r["room_id"]) for r in as_dicts(jobs.check_foreign_key(spark, path))}
    assert got_fk == want_fk

    by_id = collections.defaultdict(list)
    for s in students:
        by_id[s["id"]].append((s["run_id"], s["file"], s["pos"]))
    want_dedup = {(i, min(v)[1], min(v)[2], len(v) - 1) for i, v in by_id.items()}
    got_dedup = {(r["id"], r["file"], r["pos"], r["copies"]) for r in as_dicts(jobs.dedup_first_wins(spark, path))}
    assert got_dedup == want_dedup

    stored = {s["id"]: s for s in tables["students"]}
    want_known = {
        (s["file"], s["pos"], s["id"], all(s[c] == stored[s["id"]][c] for c in CONTENT))
        for s in students
        if s["id"] in stored
    }
    got_known = {(r["file"], r["pos"], r["id"], r["same"]) for r in as_dicts(jobs.skip_existing_keys(spark, path))}
    assert got_known == want_known


def test_duplicate_submissions(spark, case):
    path, tables = case
    versions = collections.defaultdict(collections.Counter)
    for s in _valid(tables, "student_docs", STUDENT_KEYS, "student"):
        versions[s["id"]][tuple(s[c] for c in CONTENT)] += 1
    want = {(i, sum(c.values()), len(c)) for i, c in versions.items() if sum(c.values()) >= 2}
    got = {(r["id"], r["submissions"], r["versions"]) for r in as_dicts(jobs.duplicate_submissions(spark, path))}
    assert got == want


def test_run_by_run_growth(spark, case):
    path, tables = case
    runs = sorted({d["run_id"] for d in tables["room_docs"] + tables["student_docs"]})
    want_counts = set()
    for run in runs:
        rooms, students, _ = _load(tables, run)
        counts = collections.Counter(s["room_id"] for s in students.values() if s["room_id"] is not None)
        want_counts |= {(run, i, counts.get(i, 0)) for i in rooms}
    got_counts = {(r["run_id"], r["id"], r["student_count"]) for r in as_dicts(jobs.head_counts_by_run(spark, path))}
    assert got_counts == want_counts

    _, students, outcomes = _load(tables)
    stored = collections.Counter()
    for (kind, file, pos), o in outcomes.items():
        if kind == "student" and o["outcome"] == "stored":
            stored[(o["run_id"], students[o["id"]]["room_id"])] += 1
    got_new = {(r["run_id"], r["room_id"]): r["stored"] for r in as_dicts(jobs.new_residents_by_run(spark, path))}
    assert got_new == dict(stored)


def test_late_rooms_and_conflicts(spark, case):
    path, tables = case
    rooms, students, outcomes = _load(tables)
    given = {r["id"] for r in tables["rooms"]}
    room_run = {}
    for d in sorted(tables["room_docs"], key=lambda d: (d["run_id"], d["file"], d["pos"])):
        if not violations(d["record"], ROOM_KEYS):
            i = typed(d["record"], "room")["id"]
            if i not in given:
                room_run.setdefault(i, d["run_id"])
    records = {(d["file"], d["pos"]): d for d in tables["student_docs"]}
    want_late = set()
    want_conflicts = set()
    for (kind, file, pos), o in outcomes.items():
        if kind != "student":
            continue
        d = records[(file, pos)]
        if o["rule"] == "missing_room":
            row = typed(d["record"], "student")
            arrived = room_run.get(row["room_id"])
            if arrived is not None and arrived > d["run_id"]:
                final = students.get(row["id"])
                later = final is not None and final["room_id"] == row["room_id"]
                want_late.add((file, pos, row["id"], row["room_id"], arrived, later))
        if o["outcome"] == "skipped":
            row = typed(d["record"], "student")
            final = students[row["id"]]
            changed = tuple(c for c in CONTENT if row[c] != final[c])
            if changed:
                want_conflicts.add((file, pos, row["id"], changed))
    got_late = {
        (r["file"], r["pos"], r["id"], r["room_id"], r["room_run"], r["stored_later"])
        for r in as_dicts(jobs.late_room_students(spark, path))
    }
    assert got_late == want_late
    got_conflicts = {
        (r["file"], r["pos"], r["id"], tuple(r["changed"])) for r in as_dicts(jobs.conflicting_resubmissions(spark, path))
    }
    assert got_conflicts == want_conflicts


def test_resent_files(spark, case):
    path, tables = case
    want = set()
    for kind, name in (("room", "room_docs"), ("student", "student_docs")):
        content = collections.defaultdict(set)
        run_of = {}
        for d in tables[name]:
            content[d["file"]].add((d["pos"], d["doc"]))
            run_of[d["file"]] = min(run_of.get(d["file"], d["run_id"]), d["run_id"])
        files = sorted(content, key=lambda f: (run_of[f], f))
        for i, f in enumerate(files):
            earlier = [g for g in files[:i] if content[g] == content[f]]
            if earlier:
                want.add((kind, f, earlier[0]))
    got = {(r["kind"], r["file"], r["same_as"]) for r in as_dicts(jobs.resent_files(spark, path))}
    assert got == want


def test_estimates_within_their_bounds(spark, case):
    path, tables = case
    ages = collections.defaultdict(list)
    for s in tables["students"]:
        if s["room_id"] is not None:
            b = s["birthday"]
            age = 2023 - b.year - ((2, 28) < (b.month, b.day))
            ages[s["room_id"]].append(age)
    medians = {r["room_id"]: r for r in as_dicts(jobs.approx_room_median_age(spark, path, "2023-02-28"))}
    assert set(medians) == set(ages)
    for room, values in ages.items():
        values.sort()
        n = len(values)
        tolerance = max(1, math.ceil(0.01 * n))
        middle = math.ceil(n / 2)
        allowed = {values[r - 1] for r in range(max(1, middle - tolerance), min(n, middle + tolerance) + 1)}
        assert medians[room]["students"] == n
        assert medians[room]["median_age"] in allowed

    valid = _valid(tables, "student_docs", STUDENT_KEYS, "student")
    estimates = {r["run_id"]: r for r in as_dicts(jobs.approx_distinct_submitted_students(spark, path))}
    groups = {None: valid, **{run: [v for v in valid if v["run_id"] == run] for run in {v["run_id"] for v in valid}}}
    assert set(estimates) == set(groups)
    for run, rows in groups.items():
        assert estimates[run]["records"] == len(rows)
        exact = len({v["id"] for v in rows})
        assert abs(estimates[run]["distinct_ids"] - exact) <= 0.02 * exact + 1

    counts = collections.Counter(s["room_id"] for s in tables["students"] if s["room_id"] is not None)
    names = {r["id"]: r["name"] for r in tables["rooms"]}
    top = sorted(((-c, i) for i, c in counts.items() if i in names))[:10]
    got = [(r["id"], r["student_count"]) for r in as_dicts(jobs.approx_largest_rooms(spark, path))]
    assert sorted(got, key=lambda t: (-t[1], t[0])) == [(i, -c) for c, i in top]
