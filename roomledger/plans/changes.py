"""What the load leaves undone: changes to stored students, and rejects whose room came later.

The load never updates a student, so a record that moves a stored student to another room is skipped. These
plans pick such records out, give each student the last of them, and tell which rooms a student has lived in.
They also judge the records again that only lacked their room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.joins import bounded_broadcast
from roomledger.operators.validation import checked_records
from roomledger.plans.checks import typed_student_docs
from roomledger.plans.load import POSITION, STUDENT_FIELDS, first_by_position
from roomledger.plans.runs import resent_files_of

CHANGED_FIELDS = tuple(f for f in STUDENT_FIELDS if f != "id")


def ignored_changes(
    rooms: DataFrame, outcomes: DataFrame, student_docs: DataFrame, checked: DataFrame | None = None
) -> DataFrame:
    """Typed student records that the load skipped though they may change a stored student.

    Records in files that repeat an earlier file are left out, because an old file sent again must not
    undo newer changes, and so are those that name a room which isn't stored. `checked` may pass the checked
    records of student_docs, so that they aren't parsed again.
    """
    skipped = outcomes.where((F.col("kind") == "student") & (F.col("outcome") == "skipped"))
    # A few file names, kept because the broadcast counts them first and would compare the files twice.
    resent = bounded_broadcast(resent_files_of(student_docs, "student").select("file").checkpoint())
    stored = rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("room_stored"))
    return (
        typed_student_docs(student_docs if checked is None else checked)
        .join(resent, "file", "left_anti")
        .join(skipped.select("file", "pos"), ["file", "pos"], "left_semi")
        .join(bounded_broadcast(stored), "room_id", "left")
        .where(F.col("room_id").isNull() | F.col("room_stored"))
        .select(*POSITION, *STUDENT_FIELDS)
    )


def _differs(prefix: str) -> Column:
    same = F.lit(True)
    for field in CHANGED_FIELDS:
        same = same & F.col(field).eqNullSafe(F.col(f"{prefix}{field}"))
    return ~same


def changed_students(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Every stored student with the values of its last change beside its own.

    Columns: those of `students`, new_<field> for each field a change replaces, changed_by (the run of that
    change) and changed, which is false where there is no change or it says what is stored already.
    Changes are combined before the shuffle, so a student with very many costs one row per task.
    """
    last = changes.groupBy("id").agg(F.max(F.struct(*POSITION, *CHANGED_FIELDS)).alias("last"))
    last = last.select(
        "id", F.col("last.run_id").alias("changed_by"), *[F.col(f"last.{f}").alias(f"new_{f}") for f in CHANGED_FIELDS]
    )
    joined = students.join(last, "id", "left")
    return joined.withColumn("changed", F.col("changed_by").isNotNull() & _differs("new_"))


def residence_history(students: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, stay_no, room_id, from_run, to_run): the rooms of every student, one after another.

    `students` are the rows as the load stored them, with load_run, the run that did. Each change then sets
    the room; neighbouring equal rooms, or no rooms, form one stay. to_run is null for the last stay.
    """
    no_change = F.lit(None).cast("struct<run_id:int,file:string,pos:bigint>")
    first = students.select("id", "room_id", F.col("load_run").alias("from_run"), no_change.alias("at"))
    moves = changes.select("id", "room_id", F.col("run_id").alias("from_run"), F.struct(*POSITION).alias("at"))
    in_order = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first())
    before = F.lag(F.struct("room_id")).over(in_order)
    stays = (
        first.unionByName(moves)
        .withColumn("before", before)
        .where(F.col("before").isNull() | ~F.col("before.room_id").eqNullSafe(F.col("room_id")))
    )
    return stays.select(
        "id",
        F.row_number().over(in_order).alias("stay_no"),
        "room_id",
        "from_run",
        F.lead("from_run").over(in_order).alias("to_run"),
    )


def replayed_rejects(rooms: DataFrame, students: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Quarantined students that only lacked their room, judged again in submission order.

    Columns: file, pos, run_id, the student's fields, and outcome: 'skipped' if the id is stored by now or
    by an earlier record of this replay, else 'stored' if the room is stored, else 'rejected'.
    """
    waiting = quarantine.where((F.col("kind") == "student") & (F.get("rules", F.lit(0)) == "missing_room"))
    typed = checked_records(waiting, "student").select(*POSITION, *STUDENT_FIELDS)
    known = students.select("id", F.lit(True).alias("known"))
    stored = rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("room_stored"))
    # The few rejects lead the joins, so the stored tables are never broadcast or copied.
    judged = typed.join(known, "id", "left").join(stored, "room_id", "left")
    winners = first_by_position(judged.where("known IS NULL AND room_stored"), STUDENT_FIELDS)
    first = winners.select("id", F.struct(*POSITION).alias("first"))
    at = F.struct(*POSITION)
    outcome = (
        F.when(F.col("known") | (F.col("first") < at), "skipped")
        .when(F.col("first") == at, "stored")
        .otherwise("rejected")
    )
    return judged.join(first, "id", "left").select(*POSITION, *STUDENT_FIELDS, outcome.alias("outcome"))
