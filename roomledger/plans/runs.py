"""How the feeds and the load behave run by run: repeats, re-deliveries, late rooms, growth.

The load is prefix-consistent: the record that stores an id in the full load is the one that
stores it in a load of runs 1..r whenever its run is at most r, because whether a record may be
stored depends only on records and rooms of its own run or earlier. So the state after any run is
the final load restricted by the run that stored each row, and no run has to be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.json_values import json_type
from roomledger.operators.joins import bounded_broadcast
from roomledger.plans.checks import typed_student_docs
from roomledger.plans.load import (
    STUDENT_FIELDS,
    load_outcomes,
    load_students,
    new_rooms,
    new_students,
)

# Stored student columns that a resubmitted record can change, in reporting order.
CONTENT_FIELDS = ("name", "birthday", "sex", "room_id")


def duplicate_submissions(student_docs: DataFrame) -> DataFrame:
    """(id, submissions, versions) for ids of two or more valid records.

    versions counts distinct (name, birthday, sex, room_id) contents, nulls equal. Two partial
    group-bys, first by (id, content) and then by id, keep a hot id to one row per task.
    """
    typed = typed_student_docs(student_docs)
    per_version = typed.groupBy("id", *CONTENT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("n").alias("submissions"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("submissions") >= 2)
    )


def _changed(prefix: str) -> Column:
    names = [
        F.when(~F.col(c).eqNullSafe(F.col(f"{prefix}{c}")), F.array(F.lit(c))).otherwise(
            F.array().cast("array<string>")
        )
        for c in CONTENT_FIELDS
    ]
    return F.flatten(F.array(*names))


def conflicting_resubmissions(rooms, students, room_docs, student_docs) -> DataFrame:
    """(file, pos, id, changed) for skipped student records differing from the stored row."""
    skipped = (
        load_outcomes(rooms, students, room_docs, student_docs)
        .where((F.col("kind") == "student") & (F.col("outcome") == "skipped"))
        .select("file", "pos")
    )
    typed = typed_student_docs(student_docs).join(skipped, ["file", "pos"], "left_semi")
    final = load_students(rooms, students, room_docs, student_docs).select(
        "id", *[F.col(c).alias(f"s_{c}") for c in CONTENT_FIELDS]
    )
    return (
        typed.join(final, "id", "inner")
        .select("file", "pos", "id", _changed("s_").alias("changed"))
        .where(F.size("changed") > 0)
    )


def _file_fingerprints(docs: DataFrame, kind: str) -> DataFrame:
    """Per file: run_id, record count and two independent 64-bit sums over (pos, doc)."""
    return docs.groupBy("file").agg(
        F.min("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.xxhash64("pos", "doc").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64("doc", "pos", F.lit(kind)).cast("decimal(38,0)")).alias("h2"),
    )


def resent_files_of(docs: DataFrame, kind: str) -> DataFrame:
    """(kind, file, same_as) for the files of one feed that repeat an earlier one, record for record."""
    # One row per file, kept because each step below would read all texts again to get it.
    prints = _file_fingerprints(docs, kind).checkpoint()
    # The earliest file in (run_id, file) order of each fingerprint is the candidate original.
    first = prints.groupBy("records", "h1", "h2").agg(
        F.min(F.struct("run_id", "file")).alias("first")
    )
    candidates = (
        prints.join(first, ["records", "h1", "h2"], "inner")
        .where(F.col("first.file") != F.col("file"))
        .select("file", "records", F.col("first.file").alias("same_as"))
    )
    # Confirm record for record: every pos of the file must carry the original's exact text.
    pairs = bounded_broadcast(candidates.select("file", "same_as", "records"))
    mine = docs.select("file", "pos", "doc").join(pairs, "file", "inner")
    # Only the originals' text is compared; file names are few next to records.
    theirs = docs.select(F.col("file").alias("same_as"), "pos", F.col("doc").alias("their_doc")).join(
        bounded_broadcast(candidates.select("same_as").distinct()), "same_as", "left_semi"
    )
    matched = (
        mine.join(theirs, ["same_as", "pos"], "inner")
        .where(F.col("doc") == F.col("their_doc"))
        .groupBy("file", "same_as", "records")
        .agg(F.count(F.lit(1)).alias("matching"))
        .where(F.col("matching") == F.col("records"))
    )
    return matched.select(F.lit(kind).alias("kind"), "file", "same_as")


def resent_files(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(kind, file, same_as) for files equal, record for record, to an earlier file."""
    return resent_files_of(room_docs, "room").unionByName(resent_files_of(student_docs, "student"))


def late_room_students(rooms, students, room_docs, student_docs) -> DataFrame:
    """(file, pos, id, room_id, room_run, stored_later) for missing_room rejects whose room came later."""
    rejected = (
        load_outcomes(rooms, students, room_docs, student_docs)
        .where((F.col("kind") == "student") & (F.col("rule") == "missing_room"))
        .select("file", "pos")
    )
    typed = typed_student_docs(student_docs).join(rejected, ["file", "pos"], "left_semi")
    arrivals = new_rooms(rooms, room_docs).select(
        F.col("id").alias("room_id"), F.col("run_id").alias("room_run")
    )
    final = load_students(rooms, students, room_docs, student_docs).select(
        "id", F.col("room_id").alias("final_room")
    )
    return (
        typed.join(bounded_broadcast(arrivals), "room_id", "inner")
        .where(F.col("room_run") > F.col("run_id"))
        .join(final, "id", "left")
        .select(
            "file",
            "pos",
            "id",
            "room_id",
            "room_run",
            F.coalesce(F.col("final_room") == F.col("room_id"), F.lit(False)).alias("stored_later"),
        )
    )


def new_residents_by_run(rooms, students, room_docs, student_docs) -> DataFrame:
    """(run_id, room_id, stored): students each run stored into each room; null room in its own row."""
    return (
        new_students(rooms, students, room_docs, student_docs)
        .groupBy("run_id", "room_id")
        .agg(F.count(F.lit(1)).alias("stored"))
    )


def head_counts_by_run(rooms, students, room_docs, student_docs) -> DataFrame:
    """(run_id, id, student_count) for every room stored after each run.

    Rooms carry the run that stored them (0 for given rooms) and students add to their room's
    count from the run that stored them on. Both sides are grouped per (room, run) before they
    meet, so the grid of rooms by runs is joined with at most one increment row per run.
    """
    runs = (
        room_docs.select("run_id").unionByName(student_docs.select("run_id")).distinct()
    )
    stored_rooms = rooms.select("id", F.lit(0).alias("from_run")).unionByName(
        new_rooms(rooms, room_docs).select("id", F.col("run_id").alias("from_run"))
    )
    grid = stored_rooms.join(
        bounded_broadcast(runs), F.col("run_id") >= F.col("from_run"), "inner"
    ).select("run_id", "id")
    given = students.where(F.col("room_id").isNotNull()).select(
        "room_id", F.lit(0).alias("added_in")
    )
    added = new_students(rooms, students, room_docs, student_docs).where(
        F.col("room_id").isNotNull()
    ).select("room_id", F.col("run_id").alias("added_in"))
    increments = (
        given.unionByName(added)
        .groupBy(F.col("room_id").alias("id"), "added_in")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        grid.join(increments, (grid.id == increments.id) & (increments.added_in <= grid.run_id), "left")
        .groupBy(grid.run_id, grid.id)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("student_count"))
        .select(F.col("run_id").cast("int").alias("run_id"), "id", "student_count")
    )


def _keys_of(docs: DataFrame, kind: str) -> DataFrame:
    """(kind, run_id, field, json_type) for every top-level key of every record, a repeated key once."""
    parsed = F.from_json("doc", "map<string,variant>", {"mode": "FAILFAST"})
    # The parser keeps repeated keys in order, and the last value counts, as in other readers.
    last = "filter(entries, (e, i) -> array_position(slice(keys, i + 2, size(keys)), e.key) = 0)"
    entries = docs.select("run_id", F.map_entries(parsed).alias("entries")).withColumn("keys", F.col("entries.key"))
    unique = F.size(F.array_distinct("keys")) == F.size("keys")
    return entries.select(
        F.lit(kind).alias("kind"), "run_id", F.explode(F.when(unique, F.col("entries")).otherwise(F.expr(last))).alias("e")
    ).select("kind", "run_id", F.col("e.key").alias("field"), json_type(F.col("e.value")).alias("json_type"))


def feed_key_drift(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(kind, run_id, field, json_type, records, is_new): which keys each run's records carry, with which types.

    is_new marks a key and type that no record of an earlier run had. Records are counted first, so the
    comparison across runs sees a few rows per run.
    """
    counted = (
        _keys_of(room_docs, "room")
        .unionByName(_keys_of(student_docs, "student"))
        .groupBy("kind", "run_id", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    first = F.min("run_id").over(Window.partitionBy("kind", "field", "json_type"))
    return counted.withColumn("is_new", F.col("run_id") == first)
