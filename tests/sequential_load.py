"""A record-at-a-time load written directly from the load rules, to check the set-based jobs.

It applies runs in ascending order, rooms before students within a run, records in (file, pos)
order, exactly as one would by hand. It is meant for the small test tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import re

RULE_ORDER = ["missing_key", "null_value", "bad_type", "too_long", "bad_sex", "missing_room"]
ROOM_KEYS = ["id", "name"]
STUDENT_KEYS = ["id", "name", "birthday", "sex", "room"]
NOT_NULL = {"id", "name", "birthday"}
DIGITS = re.compile(r"-?[0-9]+")
DATE_TEXT = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def as_int32(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        number = value
    elif isinstance(value, str) and DIGITS.fullmatch(value):
        number = int(value)
    else:
        return None
    return number if -(2**31) <= number <= 2**31 - 1 else None


def as_date(value):
    if not isinstance(value, str):
        return None
    match = DATE_TEXT.fullmatch(value.split("T", 1)[0])
    if not match:
        return None
    try:
        return dt.date(*(int(part) for part in match.groups()))
    except ValueError:
        return None


def violations(record: dict, keys: list[str]) -> list[tuple[str, str]]:
    """Every (column, rule) the record breaks, ordered by rule and then by key."""
    found = {rule: [] for rule in RULE_ORDER}
    for key in keys:
        if key not in record:
            found["missing_key"].append(key)
            continue
        value = record[key]
        if value is None:
            if key in NOT_NULL:
                found["null_value"].append(key)
            continue
        if key in ("id", "room"):
            ok = as_int32(value) is not None
        elif key in ("name", "sex"):
            ok = isinstance(value, str)
        else:
            ok = as_date(value) is not None
        if not ok:
            found["bad_type"].append(key)
    name = record.get("name")
    if isinstance(name, str) and len(name.rstrip(" ")) > 100:
        found["too_long"].append("name")
    if "sex" in keys:
        sex = record.get("sex")
        if isinstance(sex, str) and sex.rstrip(" ") not in ("M", "F"):
            found["bad_sex"].append("sex")
    return [(key, rule) for rule in RULE_ORDER for key in found[rule]]


def typed(record: dict, kind: str) -> dict:
    row = {"id": as_int32(record["id"]), "name": record["name"][:100]}
    if kind == "student":
        sex = record["sex"]
        row.update(
            birthday=as_date(record["birthday"]),
            sex=None if sex is None else sex.rstrip(" "),
            room_id=None if record["room"] is None else as_int32(record["room"]),
        )
    return row


def sequential_load(rooms, students, room_docs, student_docs):
    """Apply every run one record at a time.

    rooms and students are lists of dicts; the docs are lists of dicts with file, pos, run_id
    and doc. Returns (rooms by id, students by id, outcomes by (kind, file, pos)) where an
    outcome is a dict with run_id, id, outcome, rule, rules and doc.
    """
    stored_rooms = {r["id"]: dict(r) for r in rooms}
    stored_students = {s["id"]: dict(s) for s in students}
    outcomes = {}
    runs = sorted({d["run_id"] for d in room_docs} | {d["run_id"] for d in student_docs})
    for run in runs:
        for kind, docs, table, keys in (
            ("room", room_docs, stored_rooms, ROOM_KEYS),
            ("student", student_docs, stored_students, STUDENT_KEYS),
        ):
            batch = sorted((d for d in docs if d["run_id"] == run), key=lambda d: (d["file"], d["pos"]))
            for d in batch:
                record = json.loads(d["doc"])
                broken = violations(record, keys)
                rec_id = as_int32(record.get("id")) if "id" in record else None
                id_ok = not any(col == "id" for col, _ in broken)
                result = {
                    "run_id": run,
                    "id": rec_id if id_ok else None,
                    "doc": d["doc"],
                    "rules": list(dict.fromkeys(rule for _, rule in broken)),
                }
                if broken:
                    result.update(outcome="rejected", rule=broken[0][1])
                else:
                    row = typed(record, kind)
                    if row["id"] in table:
                        result.update(outcome="skipped", rule=None, rules=[])
                    elif kind == "student" and row["room_id"] is not None and row["room_id"] not in stored_rooms:
                        result.update(outcome="rejected", rule="missing_room", rules=["missing_room"])
                    else:
                        table[row["id"]] = row
                        result.update(outcome="stored", rule=None)
                outcomes[(kind, d["file"], d["pos"])] = result
    return stored_rooms, stored_students, outcomes
