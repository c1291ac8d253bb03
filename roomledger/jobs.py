"""Jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame.

The folder holds the stored tables `rooms` and `students`, the submitted records `room_docs` and
`student_docs`, and the removal requests `room_removals`, one `<name>.parquet` each. Jobs read
only the tables they need, so the scans stay pruned to the columns they use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.numbering import number_rows
from roomledger.operators.validation import checked_records, violation_rows
from roomledger.plans import approx, audits, changes, checks, layout, load, removals, repairs, reports, runs
from roomledger.schema import DEFAULT_K, DOCS, ROOMS, STUDENTS
from roomledger.session import scratch_path
from roomledger.sinks import export, feed_files, store
from roomledger.sources import read_json_array_records, read_table, read_tables
from roomledger.sources.dumps import read_dump
from roomledger.sources.tables import empty_table
from roomledger.streaming import feed_load


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def _read_checked(spark: SparkSession, folder: str) -> list[DataFrame]:
    """rooms, students and the checked room and student records, parsed once.

    The outcome plans use the checked records in several branches (winners per id, the join back to every
    record, room availability), and each branch of a lazy plan would parse the JSON text again. So the
    checked values, which are short, are written once below the shared folder; the text stays behind.
    """
    rooms, students, *feeds = _read(spark, folder, "rooms", "students", "room_docs", "student_docs")
    staging = scratch_path(spark, "checked")
    for kind, docs in zip(("room", "student"), feeds):
        checked_records(docs, kind).drop("doc").write.parquet(f"{staging}/{kind}.parquet")
    return [rooms, students, *_read(spark, staging, "room", "student")]


def load_into_store(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    with_students: bool = True,
    checked_students: DataFrame | None = None,
) -> str:
    """Load every run of `folder` into the store `out`, started from the given tables; returns `out`.

    A store that is there already resumes: its tables are kept and applied runs are not applied again.
    Without `out` a new store is made below the shared folder. `checked_students` may pass the checked
    records of the student feed, so that they aren't parsed again.
    """
    kept = out or scratch_path(spark, "store")
    rooms, room_docs = _read(spark, folder, "rooms", "room_docs")
    if with_students:
        students, student_docs = _read(spark, folder, "students", "student_docs")
    else:
        students, student_docs = (empty_table(spark, schema) for schema in (STUDENTS, DOCS))
    records = student_docs if checked_students is None else checked_students
    store.apply_runs(spark, kept, room_docs, records, given=(rooms, students), student_texts=student_docs)
    return kept


# Room reports on the stored tables.


def rooms_with_students(spark: SparkSession, folder: str) -> DataFrame:
    """Head count of every stored room, empty rooms included, ordered by id."""
    return reports.rooms_with_students(*_read(spark, folder, "rooms", "students"))


def rooms_smallest_avg_age(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """The k occupied rooms with the lowest mean student age on as_of."""
    return reports.rooms_smallest_avg_age(*_read(spark, folder, "rooms", "students"), as_of, k)


def rooms_max_age_diff(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """The k rooms of two or more students with the widest age spread on as_of."""
    return reports.rooms_max_age_diff(*_read(spark, folder, "rooms", "students"), as_of, k)


def rooms_mixed_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms with at least one M and at least one F student."""
    return reports.rooms_mixed_gender(*_read(spark, folder, "rooms", "students"))


def student_ages(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Whole-year age of every stored student on as_of."""
    return reports.student_ages(*_read(spark, folder, "students"), as_of)


def room_profile(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per stored room: head count, youngest and oldest age, mean age, spread, mixed flag."""
    return reports.room_profile(*_read(spark, folder, "rooms", "students"), as_of)


def report_bundle(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """The four room reports as one frame tagged by section, in export order."""
    return reports.report_bundle(*_read(spark, folder, "rooms", "students"), as_of, k)


# Loading submitted records.


def load_rooms(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every run's room records into a store; its rooms table afterwards. See load_into_store."""
    return store.read_stored(spark, load_into_store(spark, folder, out, with_students=False), "rooms")


def load_students(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every run's rooms, then its students, into a store; its students table afterwards."""
    return store.read_stored(spark, load_into_store(spark, folder, out), "students")


def load_outcomes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What loading into a store did with each submitted record: stored, skipped or rejected, and why."""
    return store.read_stored(spark, load_into_store(spark, folder, out), "outcomes")


def quarantine_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The quarantine of a store after loading: rejected records with their text and all broken rules."""
    return store.read_stored(spark, load_into_store(spark, folder, out), "quarantine")


def store_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run loaded into a store and kind of record, when it was committed and what became of it."""
    return store.run_history(spark, load_into_store(spark, folder, out))


def apply_student_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load into a store, then carry in the student changes that the load ignores; the students afterwards.

    The last change of a student replaces all its values, and the replaced row goes to the store's
    history. Without a row to replace nothing is written, so a second call changes nothing.
    """
    (student_docs,) = _read(spark, folder, "student_docs")
    # The load and the search for changes both need the typed records, so the text is parsed once for both.
    path = scratch_path(spark, "checked")
    store.without_valid_texts(checked_records(student_docs, "student")).write.parquet(path, compression=store.CODEC)
    checked = spark.read.parquet(path)
    kept = load_into_store(spark, folder, out, checked_students=checked)
    rooms, outcomes = (store.read_stored(spark, kept, name) for name in ("rooms", "outcomes"))
    students = store.read_stored(spark, kept, "students", with_run=True)
    found = changes.ignored_changes(rooms, outcomes, student_docs, checked)
    path = scratch_path(spark, "changes")
    changes.changed_students(students, found).write.parquet(path, compression=store.CODEC)
    compared = spark.read.parquet(path)
    replaced = compared.where("changed")
    if not replaced.isEmpty():
        updated = [
            F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in changes.CHANGED_FIELDS
        ]
        history = replaced.withColumn("reason", F.concat(F.lit("changed by run "), "changed_by"))
        store.change_tables(
            spark, kept, {"students": compared.select("id", "load_run", *updated)}, {"history": history}
        )
    return store.read_stored(spark, kept, "students")


def residence_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The rooms each student has lived in, run by run, moves that the load ignores included.

    `out` may name a store that holds the loaded runs, without changes carried into it.
    """
    kept = load_into_store(spark, folder, out)
    rooms, outcomes = (store.read_stored(spark, kept, name) for name in ("rooms", "outcomes"))
    moves = changes.ignored_changes(rooms, outcomes, *_read(spark, folder, "student_docs"))
    return changes.residence_history(store.read_stored(spark, kept, "students", with_run=True), moves)


def quarantine_replay(
    spark: SparkSession, folder: str, out: str | None = None, append: bool = False
) -> DataFrame:
    """Load into a store, then judge again the quarantined students that only lacked their room.

    (file, pos, run_id, id, room_id, outcome), where 'stored' means the student loads by now. With append
    those students are added to the store; asked again, they are 'skipped', so none is added twice.
    """
    kept = load_into_store(spark, folder, out)
    judged = changes.replayed_rejects(
        *[store.read_stored(spark, kept, name) for name in ("rooms", "students", "quarantine")]
    )
    if append:
        path = scratch_path(spark, "replay")
        judged.write.parquet(path)  # what was found must not change with the students table
        judged = spark.read.parquet(path)
        loading = judged.where(F.col("outcome") == "stored").withColumnRenamed("run_id", "load_run")
        if not loading.isEmpty():
            store.change_tables(spark, kept, {}, {"students": loading})
    return judged.select("file", "pos", "run_id", "id", "room_id", "outcome")


def undo_run(spark: SparkSession, folder: str, run: int = 2, out: str | None = None) -> DataFrame:
    """Load into a store, then take one run back out of it; the students afterwards."""
    kept = load_into_store(spark, folder, out)
    store.undo_run(spark, kept, run, *_read(spark, folder, "room_docs", "student_docs"))
    return store.read_stored(spark, kept, "students")


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per submitted file: records submitted, stored, skipped and rejected."""
    return load.load_counts(*_read_checked(spark, folder))


def rejects_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per run, kind and first broken rule."""
    return load.rejects_by_rule(*_read_checked(spark, folder))


# Inspection of submitted records before loading.


def validate_student_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule each submitted student record breaks."""
    return violation_rows(*_read(spark, folder, "student_docs"), "student")


def validate_room_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule each submitted room record breaks."""
    return violation_rows(*_read(spark, folder, "room_docs"), "room")


def check_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records lacking an expected key."""
    return checks.check_required_keys(*_read(spark, folder, "room_docs", "student_docs"))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Values that do not fit their stored type."""
    return checks.check_types(*_read(spark, folder, "room_docs", "student_docs"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose id, name or birthday is JSON null."""
    return checks.check_not_null(*_read(spark, folder, "room_docs", "student_docs"))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Names too long once trailing spaces are removed."""
    return checks.check_length(*_read(spark, folder, "room_docs", "student_docs"))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Student sexes other than M, F or null."""
    return checks.check_domain(*_read(spark, folder, "student_docs"))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Valid student records naming a room not stored when their run loads."""
    return checks.check_foreign_key(*_read(spark, folder, "rooms", "room_docs", "student_docs"))


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Per submitted student id, the first valid record and the number of later copies."""
    return checks.dedup_first_wins(*_read(spark, folder, "student_docs"))


def skip_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose id is already a stored student, and whether they match it."""
    return checks.skip_existing_keys(*_read(spark, folder, "students", "student_docs"))


def typed_room_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid room records as typed rows."""
    return checks.typed_room_docs(*_read(spark, folder, "room_docs"))


def typed_student_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid student records as typed rows."""
    return checks.typed_student_docs(*_read(spark, folder, "student_docs"))


def birthday_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar date each submitted birthday denotes."""
    return checks.birthday_dates(*_read(spark, folder, "student_docs"))


def scan_submitted_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected key of every submitted record with its JSON type and value."""
    return checks.scan_submitted_docs(*_read(spark, folder, "room_docs", "student_docs"))


# Audits and distributions of the stored tables.


def empty_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rooms that house no student."""
    return audits.empty_rooms(*_read(spark, folder, "rooms", "students"))


def students_without_room(spark: SparkSession, folder: str) -> DataFrame:
    """Stored students assigned to no room."""
    return audits.students_without_room(*_read(spark, folder, "students"))


def rooms_sharing_name(spark: SparkSession, folder: str) -> DataFrame:
    """Room names held by more than one stored room."""
    return audits.rooms_sharing_name(*_read(spark, folder, "rooms"))


def room_sex_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per occupied room, students recorded as M, as F and with no sex."""
    return audits.room_sex_mix(*_read(spark, folder, "rooms", "students"))


def head_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many rooms hold each number of students, empty rooms included."""
    return audits.head_count_distribution(*_read(spark, folder, "rooms", "students"))


def room_age_histogram(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Students per room and whole-year age."""
    return audits.room_age_histogram(*_read(spark, folder, "students"), as_of)


def room_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Residents of every stored room, ordered by student id."""
    return audits.room_rosters(*_read(spark, folder, "rooms", "students"))


def orphan_students(spark: SparkSession, folder: str) -> DataFrame:
    """Stored students whose room id names no stored room."""
    return audits.orphan_students(*_read(spark, folder, "rooms", "students"))


def duplicate_stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by more than one row of the stored rooms or students."""
    return audits.duplicate_stored_ids(*_read(spark, folder, "rooms", "students"))


def future_birthdays(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Stored students born after the report day."""
    return audits.future_birthdays(*_read(spark, folder, "students"), as_of)


def same_person_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students stored again under a higher id, with the person's lowest id."""
    return audits.same_person_students(*_read(spark, folder, "students"))


def room_occupancy_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Residents of each room by year of birth."""
    return audits.room_occupancy_by_birth_year(*_read(spark, folder, "students"))


def student_age_distribution(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Students of each whole-year age, with and without a room."""
    return audits.student_age_distribution(*_read(spark, folder, "students"), as_of)


# Room removal requests.


def unmatched_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Removal requests that would delete nothing."""
    return removals.unmatched_removals(*_read(spark, folder, "rooms", "room_removals"))


def removal_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Per removal request, whether its room is stored and how many students it would delete."""
    return removals.removal_preview(*_read(spark, folder, "rooms", "students", "room_removals"))


def cascade_remove_rooms(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write `rooms` and `students` to `out` without what the removal requests delete, and list that."""
    out = out or scratch_path(spark, "removals")
    return removals.write_after_removals(
        *_read(spark, folder, "rooms", "students", "room_removals"),
        f"{out}/rooms.parquet",
        f"{out}/students.parquet",
    )


def reports_after_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Head counts of the rooms left after the removals and their cascade."""
    return removals.reports_after_removals(
        *_read(spark, folder, "rooms", "students", "room_removals")
    )


# The feeds and the load run by run.


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Student ids submitted more than once, with the number of differing contents."""
    return runs.duplicate_submissions(*_read(spark, folder, "student_docs"))


def conflicting_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Skipped student records whose content differs from the stored student."""
    return runs.conflicting_resubmissions(
        *_read_checked(spark, folder)
    )


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted files that repeat an earlier file record for record."""
    return runs.resent_files(*_read(spark, folder, "room_docs", "student_docs"))


def feed_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and JSON types that each run's records carry, and which of them are new."""
    return runs.feed_key_drift(*_read(spark, folder, "room_docs", "student_docs"))


def late_room_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students rejected because their room arrived only in a later run."""
    return runs.late_room_students(
        *_read_checked(spark, folder)
    )


def head_counts_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Head count of every stored room after each load run."""
    return runs.head_counts_by_run(
        *_read_checked(spark, folder)
    )


def new_residents_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Students each load run stored into each room."""
    return runs.new_residents_by_run(
        *_read(spark, folder, "rooms", "students", "room_docs", "student_docs")
    )


# Rebuilding a store.


def repair_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair tables that hold repeated ids or students whose room isn't stored; the students left.

    The tables in `folder` have a column `position` with the order of their rows. `rooms`, `students` and
    `removed`, every row taken out with the reason, are written to `out`; the damaged tables stay as they are.
    """
    out = out or scratch_path(spark, "repair")
    tables = repairs.repaired_tables(*_read(spark, folder, "rooms", "students"))
    for name, table in zip(("rooms", "students", "removed"), tables):
        table.write.parquet(f"{out}/{name}.parquet")
    return read_table(spark, out, "students").select(*load.STUDENT_FIELDS)


def import_store_dump(
    spark: SparkSession, rooms_path: str, students_path: str, out: str | None = None
) -> DataFrame:
    """Start a new store from the text dump of a database; all its rows, (kind, id, name, ...).

    Every line of both tables is checked first: if one doesn't fit, nothing is stored.
    """
    kept = out or scratch_path(spark, "import")
    tables = [read_dump(spark, path, schema) for path, schema in ((rooms_path, ROOMS), (students_path, STUDENTS))]
    store.seed_store(spark, kept, *tables)
    rooms, students = (
        store.read_stored(spark, kept, f"{kind}s").select(F.lit(kind).alias("kind"), "*") for kind in ("room", "student")
    )
    return students.unionByName(rooms, allowMissingColumns=True)


def erase_students(
    spark: SparkSession, folder: str, out: str | None = None, kept: str | None = None
) -> DataFrame:
    """Erase the students that the room removals delete from the submitted records too.

    Writes `students` without them and `student_docs` without their records to `out`, so that no file sent
    again brings them back. `kept` may name a store: they then leave its students, quarantine and history.
    Returns the erased records: (file, pos, run_id, id).
    """
    out = out or scratch_path(spark, "erased")
    rooms, students, requests, docs = _read(spark, folder, "rooms", "students", "room_removals", "student_docs")
    _, left, deleted = removals.apply_removals(rooms, students, requests)
    deleted.where(F.col("kind") == "student").select("id").write.parquet(f"{out}/erased_ids.parquet")
    gone = read_table(spark, out, "erased_ids")
    left.write.parquet(f"{out}/students.parquet")
    # Records whose id can't be read belong to nobody; an anti join keeps them.
    ids = checked_records(docs, "student").select("file", "pos", "run_id", "doc", "id")
    ids.join(gone, "id", "left_anti").drop("id").write.parquet(f"{out}/student_docs.parquet")
    if kept:
        names = ("students", "quarantine", "history")
        stored = {name: store.read_stored(spark, kept, name, with_run=True) for name in names}
        rejected = checked_records(stored["quarantine"].where(F.col("kind") == "student"), "student")
        theirs = rejected.join(gone, "id", "left_semi").select("kind", "file", "pos")
        rewritten = {name: stored[name].join(gone, "id", "left_anti") for name in ("students", "history")}
        rewritten["quarantine"] = stored["quarantine"].join(theirs, ["kind", "file", "pos"], "left_anti")
        store.change_tables(spark, kept, rewritten, {})
    return ids.join(gone, "id", "left_semi").select("file", "pos", "run_id", "id")


# Estimates.


def approx_room_median_age(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Approximate median age of every occupied room."""
    return approx.approx_room_median_age(*_read(spark, folder, "students"), as_of)


def approx_distinct_submitted_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct submitted student ids per run and overall."""
    return approx.approx_distinct_submitted_students(*_read(spark, folder, "student_docs"))


def approx_largest_rooms(
    spark: SparkSession, folder: str, k: int = approx.DEFAULT_LARGEST_K
) -> DataFrame:
    """The k stored rooms with the most students."""
    return approx.approx_largest_rooms(*_read(spark, folder, "rooms", "students"), k)


# Stored tables, their layout and the report documents.


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Make sure `folder` holds the rooms and students tables; (table_name, rows) afterwards.

    Existing tables are only read; a missing one is created empty with its fixed schema.
    """
    return store.create_tables(spark, folder)


def _clustered_paths(spark: SparkSession, tables: dict[str, DataFrame], out: str | None) -> dict[str, str]:
    target = out or scratch_path(spark, "layout")
    return layout.write_clustered(tables, target)


def clustered_layout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite rooms and students clustered for the reports into `out`; the students read back."""
    tables = dict(zip(("rooms", "students"), _read(spark, folder, "rooms", "students")))
    paths = _clustered_paths(spark, tables, out)
    return spark.read.parquet(paths["students"]).select(*load.STUDENT_FIELDS)


def layout_section(spark: SparkSession, folder: str) -> DataFrame:
    """The report's text on how clustered_layout lays out the stored tables: one row, value."""
    return layout.layout_section(read_tables(spark, folder, ("rooms", "students")))


def export_report(
    spark: SparkSession,
    folder: str,
    fmt: str,
    as_of=None,
    k: int = DEFAULT_K,
    out: str | None = None,
    line_ends: bool = True,
) -> str:
    """Save the four reports and the layout text as one document, results/results.<fmt>; returns its path.

    line_ends=False writes carriage returns in XML as Python's ElementTree does, which parsers lose.
    """
    bundle = reports.report_bundle(*_read(spark, folder, "rooms", "students"), as_of, k)
    return export.save_document(
        spark, bundle, layout.layout_text(), out or scratch_path(spark, "export"), fmt, line_ends
    )


def _saved_document(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("document"))


def export_json(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K, out: str | None = None
) -> DataFrame:
    """The report as one JSON document, saved as results/results.json and read back as one row."""
    return _saved_document(spark, export_report(spark, folder, "json", as_of, k, out))


def export_xml(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K, out: str | None = None
) -> DataFrame:
    """The report as one XML document, saved as results/results.xml and read back as one row."""
    return _saved_document(spark, export_report(spark, folder, "xml", as_of, k, out))


def export_identical_bytes(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K
) -> DataFrame:
    """Both documents, byte for byte as Python's json and ElementTree write them: (format, document)."""
    out = scratch_path(spark, "export")
    parts = [
        _saved_document(spark, export_report(spark, folder, fmt, as_of, k, out, line_ends=False)).select(
            F.lit(fmt).alias("format"), "document"
        )
        for fmt in ("json", "xml")
    ]
    return parts[0].unionByName(parts[1])


def save_report(
    spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K, out: str | None = None
) -> DataFrame:
    """Save the report in both formats, at any size, and read every entry back from the two files.

    (format, section, row_no, id, name, value); both formats give the same entries.
    """
    out = out or scratch_path(spark, "report")
    bundle_path = scratch_path(spark, "bundle")
    reports.report_bundle(*_read(spark, folder, "rooms", "students"), as_of, k).write.parquet(bundle_path)
    parts = []
    for fmt in ("json", "xml"):
        path = export.save_document(spark, spark.read.parquet(bundle_path), layout.layout_text(), out, fmt)
        entries = number_rows(export.read_document(spark, path), [F.col("position")], "place")
        before = F.broadcast(entries.groupBy("section").agg(F.min("place").alias("first")))  # four rows
        parts.append(
            entries.join(before, "section").select(
                F.lit(fmt).alias("format"),
                "section",
                (F.col("place") - F.col("first") + 1).cast("int").alias("row_no"),
                "id",
                "name",
                "value",
            )
        )
    return parts[0].unionByName(parts[1])


def compare_saved_reports(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """What changed between two saved report documents, given their paths; either may be JSON or XML."""
    return reports.compare_entries(*[export.read_document(spark, path) for path in (earlier, later)])


def write_feed_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stored tables as JSON record files that a load accepts, and read the records back."""
    tables = read_tables(spark, folder, ("rooms", "students"))
    return feed_files.read_feed_files(
        spark, feed_files.write_feed_files(tables, out or scratch_path(spark, "feed"))
    )


def report_from_store(
    spark: SparkSession,
    kept: str,
    out: str,
    fmt: str = "json",
    as_of=None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Lay out the store's visible tables, report on them and write out/results/results.<fmt>.

    The clustered tables go to `out/layout-<id>`, the bundle to `out/bundle-<id>.parquet`.
    Returns the report bundle as saved.
    """
    tables = {name: store.read_stored(spark, kept, name) for name in ("rooms", "students")}
    paths = layout.write_clustered(tables, f"{out}/layout-{uuid.uuid4().hex}")
    clustered_rooms, clustered_students = (spark.read.parquet(paths[n]) for n in ("rooms", "students"))
    bundle_path = f"{out}/bundle-{uuid.uuid4().hex}.parquet"
    reports.report_bundle(clustered_rooms, clustered_students, as_of, k).write.parquet(bundle_path)
    bundle = spark.read.parquet(bundle_path)
    export.save_document(spark, bundle, layout.layout_text(), out, fmt)
    return bundle


def report_run(
    spark: SparkSession,
    folder: str,
    fmt: str = "json",
    as_of=None,
    k: int = DEFAULT_K,
    out: str | None = None,
) -> DataFrame:
    """The whole program: load every run into a store, lay it out, report and write one document.

    `out` holds the store (`out/store`), the clustered tables, the report bundle and
    `out/results/results.<fmt>`. Given the same `out` again, the load resumes: runs in the
    store's ledger are not applied twice. A record that is not JSON stops the run before any
    table or document is written. Returns the report bundle as saved.
    """
    out = (out or scratch_path(spark, f"run-{fmt}")).rstrip("/")
    rooms, students, room_docs, student_docs = _read(
        spark, folder, "rooms", "students", "room_docs", "student_docs"
    )
    kept = f"{out}/store"
    store.apply_runs(spark, kept, room_docs, student_docs, given=(rooms, students))
    return report_from_store(spark, kept, out, fmt, as_of, k)


def load_files_and_report(
    spark: SparkSession,
    rooms_path: str,
    students_path: str,
    out: str,
    fmt: str = "json",
    as_of=None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Load a rooms file and a students file as the next run of the store in `out`, then report.

    The files hold JSON arrays of records. The store's tables are created where absent and keep
    every row of earlier calls, so each call adds to what earlier calls stored. The report day
    defaults to today. The document is written to out/results/results.<fmt>.
    """
    out = out.rstrip("/")
    kept = f"{out}/store"
    store.create_tables(spark, kept)
    applied = store.ledger(spark, kept).agg(F.max("run_id").alias("m")).first()["m"]
    run = (applied or 0) + 1
    store.apply_runs(
        spark,
        kept,
        read_json_array_records(spark, rooms_path, run),
        read_json_array_records(spark, students_path, run),
    )
    return report_from_store(spark, kept, out, fmt, as_of, k)


def report_run_json(spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K) -> DataFrame:
    """Load all runs, report on the loaded tables and write results/results.json."""
    return report_run(spark, folder, "json", as_of, k)


def report_run_xml(spark: SparkSession, folder: str, as_of=None, k: int = DEFAULT_K) -> DataFrame:
    """Load all runs, report on the loaded tables and write results/results.xml."""
    return report_run(spark, folder, "xml", as_of, k)


def resume_after_stop(spark: SparkSession, folder: str, stopped_after: int = 2) -> DataFrame:
    """Restart a load that stopped inside the run after `stopped_after`; the final students.

    Runs up to stopped_after are applied and committed; the next run is written but its commit
    never happens, as when the load stops inside it. Applying the runs again skips the committed
    runs and applies the rest in full, so the result equals one uninterrupted load.
    """
    rooms, students, room_docs, student_docs = _read(
        spark, folder, "rooms", "students", "room_docs", "student_docs"
    )
    kept = scratch_path(spark, "resume")
    store.seed_store(spark, kept, rooms, students)
    store.apply_runs(spark, kept, room_docs, student_docs, upto=stopped_after)
    store.apply_runs(spark, kept, room_docs, student_docs, upto=stopped_after + 1, commit=False)
    store.apply_runs(spark, kept, room_docs, student_docs)
    return store.read_stored(spark, kept, "students")


# Continuous loads: the submitted records are read as file streams.


def _streamed_store(spark: SparkSession, folder: str, with_students: bool = True) -> str:
    rooms, students = _read(spark, folder, "rooms", "students")
    kept = scratch_path(spark, "stream")
    store.seed_store(spark, kept, rooms, students)
    # The glob takes a table of one file as well as a folder of part files.
    stream = lambda name: feed_load.read_doc_stream(spark, f"{folder.rstrip('/')}/{name}.parquet*")
    room_stream = stream("room_docs")
    student_stream = stream("student_docs") if with_students else None
    feed_load.run_to_completion(spark, kept, room_stream, student_stream, f"{kept}/_checkpoint")
    return kept


def stream_load_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms after streaming every room record into the store."""
    return store.read_stored(spark, _streamed_store(spark, folder, with_students=False), "rooms")


def stream_load_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students after streaming every room and student record into the store."""
    return store.read_stored(spark, _streamed_store(spark, folder), "students")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records the streaming load quarantined, with their text and rules."""
    return store.read_stored(spark, _streamed_store(spark, folder), "quarantine")


def stream_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per submitted file, the streaming load's submitted, stored, skipped and rejected counts."""
    return feed_load.load_counts(spark, _streamed_store(spark, folder))


def stream_room_head_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Head count of every room in the store the streaming load keeps."""
    return feed_load.room_head_counts(spark, _streamed_store(spark, folder))
