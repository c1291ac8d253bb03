"""A run-by-run store of the rooms and students tables, with quarantine, history and a ledger.

Layout of a store folder:

* `rooms.parquet`, `students.parquet`: the stored tables, partitioned by `load_run` and
  `attempt`. Given rows sit in load_run=0.
* `quarantine.parquet`: rejected records with their text and rules, partitioned the same way.
* `outcomes.parquet`: stored, skipped or rejected (with the first broken rule) for every applied
  record, partitioned the same way.
* `run_counts.parquet`: per applied run and kind, how many records had each outcome.
* `history.parquet`: student rows that a change replaced or a removal took out.
* `applied_runs.parquet`: the ledger, one row per applied run and one per rewrite of a table.

Nothing becomes visible before its ledger rows are written, after every table it touches, and
readers see only the attempts the ledger names. A load that stops part way therefore leaves
nothing of its runs visible; applying the runs again writes a new attempt and commits that one.
Loads only append. A change to stored rows writes the whole table anew under its own attempt, and
its ledger row says that earlier attempts of that table no longer count. No file is ever
rewritten or deleted, and re-applying applied records does nothing. A store has one writer at a
time and any number of readers.

A folder of plain Parquet tables (`rooms.parquet`, `students.parquet` without partitions) can be
read as a store whose rows are all given, but runs are applied only to a store seeded from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.operators.validation import checked_records
from roomledger.plans import load
from roomledger.schema import ROOMS, STUDENTS
from roomledger.sources.tables import empty_table

# Partition columns of every stored table.
RUN_COLUMNS = "load_run int, attempt string"

TABLE_SCHEMAS = {
    "rooms": "id bigint, name string",
    "students": "id bigint, name string, birthday date, sex string, room_id bigint",
    "quarantine": "kind string, file string, pos bigint, run_id int, doc string, rules array<string>",
    "outcomes": "kind string, file string, pos bigint, run_id int, id bigint, outcome string, rule string",
    "run_counts": "run_id int, kind string, stored bigint, skipped bigint, rejected bigint, missing_room bigint",
    "history": "id bigint, name string, birthday date, sex string, room_id bigint, reason string",
}

LEDGER_SCHEMA = (
    "run_id int, attempt string, applied_at timestamp_ntz, version bigint, rewrites array<string>"
)

# Attempt label of the rows a store starts with.
GIVEN = "given"

# Stored rows are written several times before a load is done, so small files matter more than fast packing.
CODEC = "zstd"


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def _columns(name: str) -> list[str]:
    return [c.split(" ")[0] for c in TABLE_SCHEMAS[name].split(", ")]


def _entries(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the files and folders at `path`, or None where nothing is there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else None


def _is_plain(entries: list[str] | None) -> bool:
    """Whether a table's folder holds files instead of one partition per run."""
    return any(name.endswith(".parquet") for name in entries or ())


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """What was committed: (run_id, attempt, applied_at, version, rewrites); empty for a new store.

    version counts the commits. run_id is null, and rewrites lists the tables written anew, where a
    commit changed stored rows instead of applying a run.
    """
    path = table_path(store, "applied_runs")
    if _entries(spark, path) is None:
        return empty_table(spark, StructType.fromDDL(LEDGER_SCHEMA))
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _visible_attempts(spark: SparkSession, store: str, name: str) -> list[str]:
    """Attempts whose rows of table `name` count: its last rewrite and everything committed since."""
    # One short row per applied run and rewrite, however many records they cover.
    commits = ledger(spark, store).select("version", "attempt", "rewrites").collect()
    since = max((c["version"] for c in commits if name in (c["rewrites"] or ())), default=0)
    return sorted({c["attempt"] for c in commits if c["version"] >= since})


def read_stored(
    spark: SparkSession, store: str, name: str, runs: list[int] | None = None, with_run: bool = False
) -> DataFrame:
    """The visible rows of a stored table.

    runs keeps only rows that those runs wrote; with_run adds the column load_run. Both filters are
    on partition columns with plain values, so Spark opens no other file.
    """
    path = table_path(store, name)
    entries = _entries(spark, path)
    columns = _columns(name) + (["load_run"] if with_run else [])
    if entries is None:
        return empty_table(spark, StructType.fromDDL(f"{TABLE_SCHEMAS[name]}, load_run int")).select(*columns)
    if _is_plain(entries):
        return spark.read.parquet(path).withColumn("load_run", F.lit(0)).select(*columns)
    table = spark.read.schema(f"{TABLE_SCHEMAS[name]}, {RUN_COLUMNS}").parquet(path)
    rows = table.where(F.col("attempt").isin(_visible_attempts(spark, store, name)))
    if runs is not None:
        rows = rows.where(F.col("load_run").isin(runs))
    return rows.select(*columns)


def create_tables(spark: SparkSession, store: str) -> DataFrame:
    """Create rooms and students where absent, keeping existing tables untouched.

    A missing table is created as one empty file with the fixed schema in the partition of the
    given rows (load_run=0, attempt=given), so it reads back with its schema like any other
    stored table. Returns (table_name, rows) with each table's row count afterwards.
    """
    for name in ("rooms", "students"):
        path = table_path(store, name)
        if _entries(spark, path) is None:
            empty = spark.createDataFrame([], ROOMS if name == "rooms" else STUDENTS)
            empty.write.mode("ignore").parquet(f"{path}/load_run=0/attempt={GIVEN}")
    counts = [
        read_stored(spark, store, name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in ("rooms", "students")
    ]
    return counts[0].unionByName(counts[1])


def _at_once(*writes: Callable[[], None]) -> None:
    """Run writes that don't depend on each other as concurrent Spark jobs; small ones then cost one wait."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def _append(frame: DataFrame, store: str, name: str, run: int | F.Column, attempt: str) -> None:
    """Append `frame` to a stored table in partition (load_run=run, attempt), table columns only."""
    run_col = run if isinstance(run, F.Column) else F.lit(run)
    frame.select(
        *_columns(name), run_col.cast("int").alias("load_run"), F.lit(attempt).alias("attempt")
    ).write.mode("append").partitionBy("load_run", "attempt").parquet(table_path(store, name), compression=CODEC)


def _new_attempt(label: str = "a") -> str:
    return f"{label}-{uuid.uuid4().hex}"  # a letter first: never read back as a number


def _commit(
    spark: SparkSession, store: str, runs: list[int | None], attempt: str, rewrites: tuple[str, ...] = ()
) -> None:
    """Make everything written under `attempt` visible, for all of `runs` or none."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = (ledger(spark, store).agg(F.max("version")).first()[0] or 0) + 1
    # Built from one row without Python workers; a single file makes it visible as a whole.
    spark.range(0, 1, 1, 1).select(
        F.explode(F.array(*[F.lit(run).cast("int") for run in runs])).alias("run_id")
        if None not in runs
        else F.lit(None).cast("int").alias("run_id"),
        F.lit(attempt).alias("attempt"),
        F.lit(now).cast("timestamp_ntz").alias("applied_at"),
        F.lit(version).cast("long").alias("version"),
        F.array(*[F.lit(name) for name in rewrites]).cast("array<string>").alias("rewrites"),
    ).write.mode("append").parquet(
        table_path(store, "applied_runs")
    )


def seed_store(spark: SparkSession, store: str, rooms: DataFrame, students: DataFrame) -> None:
    """Start a store from given tables: they become its load_run 0 rows. No-op once seeded."""
    if ledger(spark, store).where(F.col("run_id") == 0).limit(1).count() > 0:
        return
    attempt = _new_attempt(GIVEN)  # rows of a seeding that stopped halfway stay unseen
    _at_once(
        lambda: _append(rooms, store, "rooms", 0, attempt), lambda: _append(students, store, "students", 0, attempt)
    )
    _commit(spark, store, [0], attempt)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call (a staging folder)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def _refuse_plain_tables(spark: SparkSession, store: str) -> None:
    for name in ("rooms", "students"):
        if _is_plain(_entries(spark, table_path(store, name))):
            # Partitions beside plain files would hide the plain files' rows from every reader.
            raise ValueError(f"{table_path(store, name)} is a plain table: seed a new store from it")


def without_valid_texts(checked: DataFrame) -> DataFrame:
    """Checked records of which only those that break a rule keep their text."""
    return checked.withColumn("doc", F.when(~F.col("valid"), F.col("doc")))


def _stage(spark: SparkSession, staging: str, room_docs: DataFrame, student_docs: DataFrame) -> list[DataFrame]:
    """Both feeds parsed and checked once, written to `staging` and read back.

    A record that is not a JSON object fails here, before any stored table is written. Only records that
    break a rule keep their text.
    """

    def staged(docs: DataFrame, kind: str) -> Callable[[], None]:
        checked = without_valid_texts(checked_records(docs, kind))
        return lambda: checked.write.parquet(f"{staging}/{kind}.parquet", compression=CODEC)

    feeds = {"room": room_docs, "student": student_docs}
    new = [kind for kind, docs in feeds.items() if "violations" not in docs.columns]  # others are checked already
    if new:
        _at_once(*[staged(feeds[kind], kind) for kind in new])
    return [spark.read.parquet(f"{staging}/{kind}.parquet") if kind in new else docs for kind, docs in feeds.items()]


def _without_done_runs(spark: SparkSession, store: str, docs: DataFrame, kind: str) -> DataFrame:
    """`docs` without the runs whose records all have an outcome, so that these are not parsed again."""
    counts = read_stored(spark, store, "run_counts").where(F.col("kind") == kind)
    judged = {r["run_id"] for r in counts.select("run_id").distinct().collect()}  # one short row per run
    if not judged:
        return docs
    outcomes = read_stored(spark, store, "outcomes", sorted(judged)).where(F.col("kind") == kind)
    late = docs.where(F.col("run_id").isin(judged)).select("run_id", "file", "pos").join(
        outcomes.select("file", "pos"), ["file", "pos"], "left_anti"
    )
    done = judged - {r["run_id"] for r in late.select("run_id").distinct().collect()}
    return docs.where(~F.coalesce(F.col("run_id").isin(done), F.lit(False))) if done else docs


def apply_runs(
    spark: SparkSession,
    store: str,
    room_docs: DataFrame,
    student_docs: DataFrame,
    upto: int | None = None,
    commit: bool = True,
    given: tuple[DataFrame, DataFrame] | None = None,
    settled_run: int | None = None,
    student_texts: DataFrame | None = None,
    unjudged: bool = False,
) -> list[int]:
    """Apply every submitted record without an outcome (of runs up to `upto`) to the store.

    Records of an applied run that arrive late are judged against the tables as they are then, and
    join their run as another attempt. A record delivered more than once (same file and pos) counts
    once. Plain tables are refused: seed a new store from them.

    The pending runs are applied together with the set-based load against the visible tables, which
    gives the same rows as applying them one at a time. Only rejected records are read with their text,
    for the quarantine.

    settled_run serves loads that store rooms ahead of their run's students: a room stored by a run above
    it counts only for students of that run and later ones. By default every stored room counts.

    The feeds may be checked records already. `student_texts` then has the students' text if student_docs
    has none for valid records. With `unjudged` the caller knows that no record has an outcome yet, so none is
    looked up.

    `given` are the rooms and students a store starts with: they are seeded once both feeds have
    proved readable, so a malformed record leaves no trace of the load. Returns the runs applied.
    commit=False writes the tables but not the ledger, leaving the store exactly as a stop before the
    commit would.
    """
    _refuse_plain_tables(spark, store)
    attempt = _new_attempt()
    staging = f"{store.rstrip('/')}/staging-{attempt}"
    try:
        if upto is not None:
            room_docs, student_docs = (d.where(F.col("run_id") <= upto) for d in (room_docs, student_docs))
        if settled_run is None:  # a continuous load brings few records that it brought before
            room_docs = _without_done_runs(spark, store, room_docs, "room")
            student_docs = _without_done_runs(spark, store, student_docs, "student")
        rooms, students = _stage(spark, staging, room_docs, student_docs)
        if given:
            seed_store(spark, store, *given)
        now = [read_stored(spark, store, name, with_run=True) for name in ("rooms", "students")]
        if settled_run is not None:
            ahead = F.when(F.col("load_run") > settled_run, F.col("load_run")).otherwise(0)
            now[0] = now[0].withColumn("from_run", ahead)
        texts = student_docs if student_texts is None else student_texts
        run_ids = _write_runs(spark, store, staging, now, rooms, students, texts, attempt, judge_again=unjudged)
        if run_ids and commit:
            _commit(spark, store, run_ids, attempt)
    finally:
        _delete_own(spark, staging)
    return run_ids


def _write_runs(
    spark: SparkSession,
    store: str,
    staging: str,
    now: list[DataFrame],
    room_checked: DataFrame,
    student_checked: DataFrame,
    student_texts: DataFrame,
    attempt: str,
    judge_again: bool = False,
) -> list[int]:
    """Judge checked records against the rooms and students in `now`; write what follows under `attempt`.

    Records that have an outcome are left out, unless they are to be judged again. `student_texts` holds the
    text of the students.
    """
    runs_of = lambda frames: sorted(  # run numbers: one small row each, never the records
        r["run_id"] for r in frames[0].select("run_id").unionByName(frames[1].select("run_id")).distinct().collect()
    )

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{staging}/{name}.parquet", compression=CODEC)
        return spark.read.parquet(f"{staging}/{name}.parquet")

    checked = (room_checked, student_checked)
    run_ids = runs_of(checked)
    judged = read_stored(spark, store, "outcomes", run_ids).select("kind", "file", "pos")
    if run_ids and not judge_again and not judged.isEmpty():
        # Every later step reads these records, so they are told from the judged ones once.
        checked = tuple(
            written(without_valid_texts(frame).join(judged, ["kind", "file", "pos"], "left_anti"), name)
            for frame, name in zip(checked, ("open_rooms", "open_students"))
        )
        run_ids = runs_of(checked)
    if not run_ids:
        return []
    student_texts = student_texts.where(F.col("run_id").isin(run_ids))

    rooms_now, students_now = now
    added_rooms = written(load.new_rooms(rooms_now, checked[0]), "new_rooms")
    available = load.room_availability(rooms_now, added_rooms)
    candidates = written(load.student_candidates(students_now, checked[1], available), "candidates")
    added_students = written(
        load.first_by_position(candidates.where("room_ok"), load.STUDENT_FIELDS), "new_students"
    )
    outcomes = written(
        load.record_outcomes(rooms_now, students_now, *checked, added_rooms, added_students, candidates, once=True),
        "outcomes",
    )
    quarantined = load.rejected_records(outcomes, *checked, student_texts).dropDuplicates(["kind", "file", "pos"])
    kinds = spark.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, run_ids))).alias("run_id")).select(
        "run_id", F.explode(F.array(F.lit("room"), F.lit("student"))).alias("kind")
    )
    number = lambda column, value: F.count(F.when(F.col(column) == value, 1)).alias(value)
    counts = outcomes.groupBy("run_id", "kind").agg(
        *[number("outcome", value) for value in ("stored", "skipped", "rejected")], number("rule", "missing_room")
    )
    counts = kinds.join(counts, ["run_id", "kind"], "left").na.fill(0)
    # Every row goes to the partition of the run that stored, skipped or rejected it.
    _at_once(
        lambda: _append(added_rooms, store, "rooms", F.col("run_id"), attempt),
        lambda: _append(added_students, store, "students", F.col("run_id"), attempt),
        lambda: _append(quarantined, store, "quarantine", F.col("run_id"), attempt),
        lambda: _append(outcomes, store, "outcomes", F.col("run_id"), attempt),
        lambda: _append(counts.coalesce(1), store, "run_counts", F.col("run_id"), attempt),
    )
    return run_ids


def change_tables(
    spark: SparkSession, store: str, rewritten: dict[str, DataFrame], added: dict[str, DataFrame]
) -> None:
    """Replace the rows of some stored tables and append rows to others, all at once.

    A frame in `rewritten` holds everything its table is to hold. Each row keeps its load_run (see
    read_stored); rows without that column count as given. Readers see the old rows until the end.
    """
    _refuse_plain_tables(spark, store)
    attempt = _new_attempt()
    for name, frame in (*rewritten.items(), *added.items()):
        run = F.col("load_run") if "load_run" in frame.columns else F.lit(0)
        _append(frame, store, name, run, attempt)
    _commit(spark, store, [None], attempt, tuple(rewritten))


def undo_run(spark: SparkSession, store: str, run: int, room_docs: DataFrame, student_docs: DataFrame) -> None:
    """Take an applied run back out, as if its files had never been submitted.

    What earlier runs left stays. The records of later runs are judged anew, in order: one of them may now
    store an id that the undone run had taken, or lack a room that only the undone run had brought. The
    feeds must therefore still hold those records. Rooms, students, quarantine and outcomes change
    together. Changes carried into students of later runs are lost with the rows they were made to.
    A run that isn't applied changes nothing.
    """
    _refuse_plain_tables(spark, store)
    if read_stored(spark, store, "outcomes", [run]).isEmpty():
        return
    attempt = _new_attempt()
    staging = f"{store.rstrip('/')}/staging-{attempt}"
    tables = ("rooms", "students", "quarantine", "outcomes", "run_counts")
    before = {
        name: read_stored(spark, store, name, with_run=True).where(F.col("load_run") < run) for name in tables
    }
    try:
        later = [docs.where(F.col("run_id") > run) for docs in (room_docs, student_docs)]
        checked = _stage(spark, staging, *later)
        now = [before[name].drop("load_run") for name in ("rooms", "students")]
        _write_runs(spark, store, staging, now, *checked, later[1], attempt, judge_again=True)
        for name, rows in before.items():
            _append(rows, store, name, F.col("load_run"), attempt)
        _commit(spark, store, [None], attempt, tables)
    finally:
        _delete_own(spark, staging)


def run_history(spark: SparkSession, store: str) -> DataFrame:
    """Per applied run and kind: run_id, kind, committed_at, stored, skipped, quarantined.

    Read from the ledger and the counts kept with each commit, never from the records. Late records
    of a run add to its counts; its time stays that of the first commit.
    """
    times = (
        ledger(spark, store).where(F.col("run_id").isNotNull()).groupBy("run_id")
        .agg(F.min("applied_at").cast("timestamp").alias("committed_at"))
    )
    counts = read_stored(spark, store, "run_counts").groupBy("run_id", "kind").agg(
        F.sum("stored").alias("stored"), F.sum("skipped").alias("skipped"), F.sum("rejected").alias("quarantined")
    )
    return counts.join(times, "run_id").select(
        "run_id", "kind", "committed_at", "stored", "skipped", "quarantined"
    )
