"""Loading submitted records into the stored rooms and students tables.

The load applies runs in ascending run_id; within a run all room records load before the
student records, each kind in (file, pos) order. A record is rejected when it breaks a rule, is
skipped when its id is already stored, and is stored otherwise; a student naming a room that is
not stored at that moment is rejected with rule missing_room.

Applying the records one by one is equivalent to the set-based plan used here, which needs no
ordering pass over the feed:

* Whether a room exists when a student of run r loads depends only on the room, not on other
  students: it exists if it was stored before the first run or some valid room record of run
  r or earlier names it. One partially aggregated group-by gives each room id its first run.
* A valid student record that is not a known id and passes that room test stores its id exactly
  when it is the first such record of its id in submission order, so the stored record per id is
  a min over a struct that starts with the submission position. The min is combined on the map
  side, so a heavily repeated id costs one row per task before the shuffle.
* A valid record that fails the room test is skipped when an earlier record already stored its
  id, and rejected otherwise; a rejected record never claims its id.

Outcomes are attached to records by joining on (kind, file, pos), which is unique per record, so
no join key is skewed even when one room or one id is named by a large share of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.joins import bounded_broadcast
from roomledger.operators.validation import checked_records

POSITION = ("run_id", "file", "pos")

ROOM_FIELDS = ("id", "name")
STUDENT_FIELDS = ("id", "name", "birthday", "sex", "room_id")


def first_by_position(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per id, the record first in submission order: id, the other fields, run_id, file, pos."""
    payload = [f for f in fields if f != "id"]
    first = F.min(F.struct(*POSITION, *payload)).alias("first")
    return records.groupBy("id").agg(first).select(
        "id", *[F.col(f"first.{name}").alias(name) for name in payload], *[F.col(f"first.{p}").alias(p) for p in POSITION]
    )


def new_rooms(rooms: DataFrame, room_docs: DataFrame) -> DataFrame:
    """Rooms the load adds: (id, name, run_id, file, pos) of each first valid record of a new id."""
    valid = checked_records(room_docs, "room").where("valid").select(*ROOM_FIELDS, *POSITION)
    first = first_by_position(valid, ROOM_FIELDS)
    return first.join(rooms.select("id"), "id", "left_anti")


def load_rooms(rooms: DataFrame, room_docs: DataFrame) -> DataFrame:
    """The final rooms table after every run: given rooms plus the new rooms, (id, name)."""
    added = new_rooms(rooms, room_docs).select(*ROOM_FIELDS)
    return rooms.select(*ROOM_FIELDS).unionByName(added)


def room_availability(rooms: DataFrame, added_rooms: DataFrame) -> DataFrame:
    """(room_id, from_run): the run whose room load stored each room, 0 for given rooms.

    added_rooms is the result of new_rooms for the same rooms. Rooms with a column from_run count from
    that run on.
    """
    from_run = F.col("from_run") if "from_run" in rooms.columns else F.lit(0)
    given = rooms.select(F.col("id").alias("room_id"), from_run.alias("from_run"))
    return given.unionByName(
        added_rooms.select(F.col("id").alias("room_id"), F.col("run_id").alias("from_run"))
    )


def student_candidates(students: DataFrame, student_docs: DataFrame, available: DataFrame) -> DataFrame:
    """Valid student records whose id isn't stored before the first run, with the flag room_ok."""
    checked = checked_records(student_docs, "student")
    valid = checked.where("valid").select(*STUDENT_FIELDS, *POSITION)
    unknown = valid.join(students.select("id"), "id", "left_anti")
    room_ok = F.col("room_id").isNull() | (F.col("from_run") <= F.col("run_id"))
    return unknown.join(bounded_broadcast(available), "room_id", "left").select(
        *STUDENT_FIELDS, *POSITION, F.coalesce(room_ok, F.lit(False)).alias("room_ok")
    )


def new_students(
    rooms: DataFrame,
    students: DataFrame,
    room_docs: DataFrame,
    student_docs: DataFrame,
) -> DataFrame:
    """Students the load adds: (id, name, birthday, sex, room_id, run_id, file, pos)."""
    available = room_availability(rooms, new_rooms(rooms, room_docs))
    return first_by_position(student_candidates(students, student_docs, available).where("room_ok"), STUDENT_FIELDS)


def load_students(
    rooms: DataFrame, students: DataFrame, room_docs: DataFrame, student_docs: DataFrame
) -> DataFrame:
    """The final students table after every run: given students plus the new students."""
    added = new_students(rooms, students, room_docs, student_docs).select(*STUDENT_FIELDS)
    return students.select(*STUDENT_FIELDS).unionByName(added)


def _outcomes(checked: DataFrame, stored: DataFrame, missing: DataFrame | None, once: bool) -> DataFrame:
    """One row per checked record: kind, file, pos, run_id, id, outcome, rule, rules.

    stored and missing name records by (file, pos): those that were stored and those that only lack
    their room. The record's text takes no part, so it is never read or shuffled here.
    """
    rules = F.array_distinct(F.col("violations.rule"))
    judged = checked.select("kind", "file", "pos", "run_id", "id", "valid", rules.alias("rules")).join(
        stored.select("file", "pos", F.lit(True).alias("is_stored")), ["file", "pos"], "left"
    )
    if missing is not None:
        lacking = missing.select("file", "pos", F.array(F.lit("missing_room")).alias("room_rules"))
        judged = judged.join(lacking, ["file", "pos"], "left").withColumn(
            "rules", F.coalesce("room_rules", "rules")
        )
    outcome = F.when(F.col("is_stored"), "stored").when(F.size("rules") > 0, "rejected").otherwise("skipped")
    if once:  # the joins have brought equal (file, pos) together, so this moves no rows
        judged = judged.dropDuplicates(["file", "pos"])
    return judged.select(
        "kind", "file", "pos", "run_id", "id", outcome.alias("outcome"), F.get("rules", F.lit(0)).alias("rule"), "rules"
    )


def record_outcomes(
    rooms: DataFrame,
    students: DataFrame,
    room_docs: DataFrame,
    student_docs: DataFrame,
    added_rooms: DataFrame | None = None,
    added_students: DataFrame | None = None,
    candidates: DataFrame | None = None,
    once: bool = False,
) -> DataFrame:
    """Outcome of every submitted record of both kinds, with its first and all its broken rules.

    added_rooms, added_students and candidates may pass the results of new_rooms, new_students and
    student_candidates. With `once`, a record delivered more than once gets one row.
    """
    added_rooms = new_rooms(rooms, room_docs) if added_rooms is None else added_rooms
    if candidates is None:
        candidates = student_candidates(students, student_docs, room_availability(rooms, added_rooms))
    if added_students is None:
        added_students = first_by_position(candidates.where("room_ok"), STUDENT_FIELDS)
    # A valid new record with an unknown room is skipped only if its id was stored earlier.
    homeless = candidates.where("NOT room_ok").select("id", *POSITION)
    first_of_id = added_students.select("id", F.struct(*POSITION).alias("first_at"))
    missing = homeless.join(first_of_id, "id", "left").where(
        F.col("first_at").isNull() | (F.col("first_at") > F.struct(*POSITION))
    )
    return _outcomes(checked_records(room_docs, "room"), added_rooms, None, once).unionByName(
        _outcomes(checked_records(student_docs, "student"), added_students, missing, once)
    )


def load_outcomes(rooms, students, room_docs, student_docs) -> DataFrame:
    """(kind, file, pos, run_id, id, outcome, rule) for every submitted record."""
    return record_outcomes(rooms, students, room_docs, student_docs).drop("rules")


def rejected_records(
    outcomes: DataFrame, room_docs: DataFrame, student_docs: DataFrame, texts: DataFrame | None = None
) -> DataFrame:
    """Rejected records with their submitted text and every rule they break, in rule order.

    outcomes is the result of record_outcomes for the same records. Records that break a rule of their
    own carry their text along; only those that lack their room are looked up by (file, pos), in `texts` if
    the checked student records have no text.
    """
    columns = ["kind", "file", "pos", "run_id", "doc", "rules"]
    rules = F.array_distinct(F.col("violations.rule")).alias("rules")
    broken = [
        checked_records(docs, kind).where(~F.col("valid")).select(*columns[:-1], rules)
        for kind, docs in (("room", room_docs), ("student", student_docs))
    ]
    lacking = outcomes.where(F.col("rule") == "missing_room").select("file", "pos", "rules")
    waiting = (student_docs if texts is None else texts).withColumn("kind", F.lit("student"))
    return broken[0].unionByName(broken[1]).unionByName(
        waiting.select(*columns[:-1]).join(lacking, ["file", "pos"]).select(*columns)
    )


def load_counts(rooms, students, room_docs, student_docs) -> DataFrame:
    """Per (kind, file): run_id and counts of records submitted, stored, skipped and rejected."""
    outcomes = load_outcomes(rooms, students, room_docs, student_docs)
    return outcomes.groupBy("kind", "file").agg(
        F.min("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("submitted"),
        F.count(F.when(F.col("outcome") == "stored", 1)).alias("stored"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
    )


def rejects_by_rule(rooms, students, room_docs, student_docs) -> DataFrame:
    """Rejected records per (kind, run_id, first broken rule)."""
    outcomes = load_outcomes(rooms, students, room_docs, student_docs)
    return (
        outcomes.where(F.col("outcome") == "rejected")
        .groupBy("kind", "run_id", "rule")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
