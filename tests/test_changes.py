"""Changes to a loaded store, its history, and a replay of its quarantine, against plain Python."""

from __future__ import annotations

import collections
import json

import pytest

from roomledger import jobs
from roomledger.operators import validation
from roomledger.plans import changes
from roomledger.sinks import store
from tests.helpers import as_dicts, folder, table_rows
from tests.sequential_load import sequential_load, typed

FIELDS = ("id", "name", "birthday", "sex", "room_id")


@pytest.fixture(scope="module", params=["odd"])
def loaded(spark, request, data_dir, tmp_path_factory):
    """A store with all runs loaded, the test tables, and what a record-at-a-time load makes of them."""
    tables = {n: table_rows(data_dir, request.param, n) for n in ("rooms", "students", "room_docs", "student_docs")}
    path, kept = folder(data_dir, request.param), str(tmp_path_factory.mktemp("store") / "kept")
    jobs.load_into_store(spark, path, kept)
    return path, kept, tables, sequential_load(*tables.values())


def _order(record: dict) -> tuple:
    return record["run_id"], record["file"], record["pos"]


def _changes(tables: dict, rooms: dict, outcomes: dict) -> dict[int, list]:
    """Per student, the skipped records that may change them, in submission order."""
    content = collections.defaultdict(set)
    for d in tables["student_docs"]:
        content[d["file"]].add((d["pos"], d["doc"]))
    runs = {d["file"]: d["run_id"] for d in tables["student_docs"]}
    files = sorted(content, key=lambda f: (runs[f], f))
    resent = {f for i, f in enumerate(files) if any(content[g] == content[f] for g in files[:i])}
    found = collections.defaultdict(list)
    for d in sorted(tables["student_docs"], key=_order):
        if outcomes["student", d["file"], d["pos"]]["outcome"] == "skipped" and d["file"] not in resent:
            row = typed(json.loads(d["doc"]), "student")
            if row["room_id"] is None or row["room_id"] in rooms:
                found[row["id"]].append((d["run_id"], row))
    return found


def test_history_counts_each_run_once(spark, loaded):
    path, kept, _, (_, _, outcomes) = loaded
    want = collections.Counter((o["run_id"], kind, o["outcome"]) for (kind, _, _), o in outcomes.items())
    rows = as_dicts(jobs.store_history(spark, path, kept))
    runs = {run for run, _, _ in want}
    assert {(r["run_id"], r["kind"]) for r in rows} == {(run, k) for run in runs for k in ("room", "student")}
    for r in rows:
        assert (r["stored"], r["skipped"], r["quarantined"]) == tuple(
            want[r["run_id"], r["kind"], outcome] for outcome in ("stored", "skipped", "rejected")
        )
        assert r["committed_at"] is not None
    assert sorted(map(repr, as_dicts(jobs.store_history(spark, path, kept)))) == sorted(map(repr, rows))


def test_residence_history(spark, loaded):
    path, kept, tables, (rooms, students, outcomes) = loaded
    changes = _changes(tables, rooms, outcomes)
    stored_by = {o["id"]: o["run_id"] for (k, _, _), o in outcomes.items() if k == "student" and o["outcome"] == "stored"}
    want = set()
    for i, student in students.items():
        stays = [(student["room_id"], stored_by.get(i, 0))]
        for run, row in changes[i]:
            if row["room_id"] != stays[-1][0]:
                stays.append((row["room_id"], run))
        for n, (room, run) in enumerate(stays):
            want.add((i, n + 1, room, run, stays[n + 1][1] if n + 1 < len(stays) else None))
    got = {tuple(r) for r in jobs.residence_history(spark, path, kept).collect()}
    assert got == want and any(stay > 1 for _, stay, *_ in want)


def test_replay_of_the_quarantine_then_changes(spark, loaded):
    path, kept, tables, (rooms, students, outcomes) = loaded
    present, want = set(students), {}
    for d in sorted(tables["student_docs"], key=_order):
        if outcomes["student", d["file"], d["pos"]]["rule"] == "missing_room":
            row = typed(json.loads(d["doc"]), "student")
            outcome = "skipped" if row["id"] in present else "stored" if row["room_id"] in rooms else "rejected"
            if outcome == "stored":
                present.add(row["id"])
            want[d["file"], d["pos"]] = (d["run_id"], row["id"], row["room_id"], outcome)
    judged = lambda **more: {(r[0], r[1]): tuple(r)[2:] for r in jobs.quarantine_replay(spark, path, kept, **more).collect()}
    assert judged() == want
    assert collections.Counter(v[-1] for v in want.values())["stored"] > 0

    # Changes: the last one wins, replaced rows are kept, and a second call finds nothing to do.
    expected = {i: tuple(s[f] for f in FIELDS) for i, s in students.items()}
    replaced = set()
    for i, found in _changes(tables, rooms, outcomes).items():
        new = tuple(found[-1][1][f] for f in FIELDS)
        if new != expected[i]:
            replaced.add(expected[i])
            expected[i] = new
    for _ in range(2):
        assert sorted(map(tuple, jobs.apply_student_changes(spark, path, kept).collect())) == sorted(expected.values())
        history = store.read_stored(spark, kept, "history").select(*FIELDS).collect()
        assert len(history) == len(replaced) > 0 and set(map(tuple, history)) == replaced

    # On request the students that load by now are added, once.
    assert judged(append=True) == want
    assert {v[-1] for v in judged(append=True).values()} <= {"skipped", "rejected"}
    ids = [r["id"] for r in store.read_stored(spark, kept, "students").select("id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == present


@pytest.mark.parametrize("run", [2])
def test_undone_run_never_happened(spark, loaded, tmp_path, run):
    path, _, tables, _ = loaded
    others = {n: [d for d in tables[n] if d["run_id"] != run] for n in ("room_docs", "student_docs")}
    rooms, students, outcomes = sequential_load(tables["rooms"], tables["students"], *others.values())
    kept = str(tmp_path / "kept")
    got = sorted(map(tuple, jobs.undo_run(spark, path, run, kept).collect()))
    assert got == sorted(tuple(s[f] for f in FIELDS) for s in students.values())
    assert {r["id"] for r in store.read_stored(spark, kept, "rooms").collect()} == set(rooms)
    quarantine = {(r["kind"], r["file"], r["pos"]) for r in store.read_stored(spark, kept, "quarantine").collect()}
    assert quarantine == {key for key, o in outcomes.items() if o["outcome"] == "rejected"}
    before = store.ledger(spark, kept).count()
    store.undo_run(spark, kept, 99, *[spark.read.parquet(f"{path}/{n}.parquet") for n in others])
    assert store.ledger(spark, kept).count() == before


def test_changes_parse_and_compare_the_submitted_texts_once(spark, loaded, monkeypatch):
    """The load and the search for changes share typed records, and files are compared before the final plan."""
    path, _, _, _ = loaded
    parsed, parse = [], validation.parse_records
    monkeypatch.setattr(validation, "parse_records", lambda docs, kind: parsed.append(kind) or parse(docs, kind))
    plans, find = [], changes.ignored_changes

    def found(*args):
        plans.append(find(*args))
        return plans[-1]

    monkeypatch.setattr(changes, "ignored_changes", found)
    jobs.apply_student_changes(spark, path)
    assert sorted(parsed) == ["room", "student"]
    scanned = plans[0]._jdf.queryExecution().optimizedPlan().toString()
    assert scanned.count("Relation [") == 3  # typed records, outcomes and rooms
