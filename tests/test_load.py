"""The set-based load against a record-at-a-time load of the same test tables."""

from __future__ import annotations

import collections

import pytest

from roomledger import jobs
from roomledger.sinks import store
from tests.helpers import as_dicts, folder, table_rows
from tests.sequential_load import sequential_load

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def kept(spark, case, tmp_path_factory) -> str:
    """A store that all runs were loaded into."""
    return jobs.load_into_store(spark, case[0], str(tmp_path_factory.mktemp("load") / "kept"))


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    scale = request.param
    tables = {n: table_rows(data_dir, scale, n) for n in ("rooms", "students", "room_docs", "student_docs")}
    expected = sequential_load(tables["rooms"], tables["students"], tables["room_docs"], tables["student_docs"])
    return folder(data_dir, scale), tables, expected


def test_load_rooms(spark, case):
    path, _, (rooms, _, _) = case
    got = {r["id"]: r["name"] for r in as_dicts(jobs.load_rooms(spark, path))}
    assert got == {i: r["name"] for i, r in rooms.items()}


def test_load_students(spark, case, kept):
    path, _, (_, students, _) = case
    got = {r["id"]: r for r in as_dicts(jobs.load_students(spark, path, kept))}
    assert set(got) == set(students)
    for key, row in students.items():
        assert got[key] == {k: row[k] for k in ("id", "name", "birthday", "sex", "room_id")}


def test_load_outcomes(spark, case, kept):
    path, _, (_, _, outcomes) = case
    got = {(r["kind"], r["file"], r["pos"]): r for r in as_dicts(store.read_stored(spark, kept, "outcomes"))}
    assert set(got) == set(outcomes)
    for key, want in outcomes.items():
        row = got[key]
        assert (row["run_id"], row["id"], row["outcome"], row["rule"]) == (
            want["run_id"], want["id"], want["outcome"], want["rule"]
        ), key


def test_quarantine_records(spark, case, kept):
    path, _, (_, _, outcomes) = case
    got = {(r["kind"], r["file"], r["pos"]): r for r in as_dicts(store.read_stored(spark, kept, "quarantine"))}
    want = {k: v for k, v in outcomes.items() if v["outcome"] == "rejected"}
    assert set(got) == set(want)
    for key, row in got.items():
        assert row["doc"] == want[key]["doc"]
        assert row["rules"] == want[key]["rules"], key


def test_load_counts(spark, case):
    path, _, (_, _, outcomes) = case
    want = collections.defaultdict(collections.Counter)
    for (kind, file, _), v in outcomes.items():
        want[(kind, file)]["submitted"] += 1
        want[(kind, file)][v["outcome"]] += 1
    got = as_dicts(jobs.load_counts(spark, path))
    assert len(got) == len(want)
    for row in got:
        counts = want[(row["kind"], row["file"])]
        assert row["submitted"] == counts["submitted"]
        assert (row["stored"], row["skipped"], row["rejected"]) == (
            counts["stored"], counts["skipped"], counts["rejected"]
        )
        assert row["stored"] + row["skipped"] + row["rejected"] == row["submitted"]


def test_rejects_by_rule(spark, case):
    path, _, (_, _, outcomes) = case
    want = collections.Counter(
        (kind, v["run_id"], v["rule"]) for (kind, _, _), v in outcomes.items() if v["outcome"] == "rejected"
    )
    got = {(r["kind"], r["run_id"], r["rule"]): r["rejected"] for r in as_dicts(jobs.rejects_by_rule(spark, path))}
    assert got == dict(want)


def test_validation_rules(spark, case):
    path, tables, _ = case
    import json

    from tests.sequential_load import ROOM_KEYS, STUDENT_KEYS, violations

    for kind, name, keys, job in (
        ("room", "room_docs", ROOM_KEYS, jobs.validate_room_docs),
        ("student", "student_docs", STUDENT_KEYS, jobs.validate_student_docs),
    ):
        want = sorted(
            (d["file"], d["pos"], col, rule)
            for d in tables[name]
            for col, rule in violations(json.loads(d["doc"]), keys)
        )
        got = sorted((r["file"], r["pos"], r["column"], r["rule"]) for r in as_dicts(job(spark, path)))
        assert got == want, kind
