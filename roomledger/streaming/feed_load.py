"""Continuous load: submitted room and student records arrive as file streams and are stored.

Each feed arrives in submission order. Every micro-batch is judged at once, as far as its records can be:

* Room records are stored, skipped or quarantined in the micro-batch that brings them.
* Student records that break a rule of their own are quarantined in theirs.
* The other student records of a run wait until the run's rooms are complete, which is when a room record
  of a later run arrives or the streams end. Then they are judged against the rooms of their own run and
  earlier ones, exactly as the batch load does it.
* A student record that arrives after later runs were loaded is late. It is judged on arrival against the
  tables as they stand, and nothing decided earlier is revised.

Restarts and repeated deliveries are safe at every step: the stream's checkpoint replays an unfinished
micro-batch under the same batch id, whose folder is overwritten; a record that has an outcome is never
judged again; and what a micro-batch writes becomes visible all at once. How far the feeds have come is read
from the store's run counts, so no micro-batch looks at records of runs that are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.operators.validation import checked_records
from roomledger.schema import DOCS
from roomledger.sinks import store as store_mod
from roomledger.sources.tables import empty_table

ARRIVED = "arrived"
ARRIVED_ROOMS = "arrived_rooms"


def read_doc_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of submitted records (file, pos, run_id, doc) from Parquet files in `folder`.

    file_pattern keeps only files whose names match a glob (for example "student_docs*"), so
    room and student records can share one landing folder.
    """
    reader = spark.readStream.schema(DOCS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _progress(spark: SparkSession, store: str) -> tuple[int, int]:
    """The last run with room records judged so far, and the last whose students met their rooms."""
    judged = F.col("stored") + F.col("skipped") + F.col("missing_room")
    counts = store_mod.read_stored(spark, store, "run_counts")
    rooms = F.when((F.col("kind") == "room") & (judged + F.col("rejected") > 0), F.col("run_id"))
    students = F.when((F.col("kind") == "student") & (judged > 0), F.col("run_id"))
    return tuple(run or 0 for run in counts.agg(F.max(rooms), F.max(students)).first())


def _arrived(spark: SparkSession, store: str) -> DataFrame:
    """Checked student records of every micro-batch, with batch_id, partitioned by run."""
    columns = checked_records(empty_table(spark, DOCS), "student").drop("run_id").schema
    return (
        spark.read.schema(columns.add("batch_id", "long").add("run_id", "integer"))
        .parquet(f"{store.rstrip('/')}/{ARRIVED}.parquet")
    )


def _no_rooms(spark: SparkSession) -> DataFrame:
    """Checked room records without a row: Spark then plans no step for them and reads no outcomes to judge them."""
    return checked_records(empty_table(spark, DOCS), "room")


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> list[int]:
    """Judge what can be judged once this micro-batch of (kind, file, pos, run_id, doc) is here.

    Returns the runs that got new outcomes.
    """
    rooms_before, settled = _progress(spark, store)
    room_docs, student_docs = (
        batch.where(F.col("kind") == kind).select("file", "pos", "run_id", "doc") for kind in ("room", "student")
    )
    checked_records(student_docs, "student").write.mode("overwrite").partitionBy("run_id").parquet(
        f"{store.rstrip('/')}/{ARRIVED}.parquet/batch_id={batch_id}"
    )
    # Each use of the micro-batch reads all its files of both feeds, so the rooms are checked and kept at once.
    checked_rooms = checked_records(room_docs, "room")
    rooms_path = f"{store.rstrip('/')}/{ARRIVED_ROOMS}.parquet/batch_id={batch_id}"
    checked_rooms.write.mode("overwrite").parquet(rooms_path, compression=store_mod.CODEC)
    rooms = spark.read.schema(checked_rooms.schema).parquet(rooms_path)
    newest, arrived_rooms = rooms.agg(F.max("run_id"), F.count(F.lit(1))).first()
    rooms = rooms if arrived_rooms else _no_rooms(spark)
    rooms_now = max(rooms_before, newest or 0)
    own = F.col("batch_id") == batch_id
    released = (F.col("run_id") >= rooms_before) & (F.col("run_id") < rooms_now)
    students = _arrived(spark, store).where(
        (own & ((F.col("run_id") < rooms_now) | ~F.col("valid"))) | (~own & released & F.col("valid"))
    )
    return store_mod.apply_runs(spark, store, rooms, students, settled_run=settled)


def start_load(
    spark: SparkSession,
    store: str,
    room_stream: DataFrame,
    student_stream: DataFrame | None,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the continuous load of two record streams into `store`.

    With available_now=True the query processes everything delivered so far and stops; call
    finish_load afterwards to release the students of the last run. Otherwise it runs until stopped,
    triggering every processing_time (for example "1 minute"). With student_stream None only rooms load.
    """
    records = room_stream.select(F.lit("room").alias("kind"), "*")
    if student_stream is not None:
        records = records.unionByName(student_stream.select(F.lit("student").alias("kind"), "*"))
    writer = records.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, store, df, bid)).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time or "1 minute")
    )
    return writer.start()


def finish_load(spark: SparkSession, store: str) -> list[int]:
    """Judge the students that still wait, once the feeds have delivered everything for now."""
    rooms_so_far, settled = _progress(spark, store)
    waiting = _arrived(spark, store).where((F.col("run_id") >= rooms_so_far) & F.col("valid"))
    # Where no student of these runs has met the rooms yet, none of those that wait has an outcome.
    unjudged = settled < rooms_so_far
    return store_mod.apply_runs(spark, store, _no_rooms(spark), waiting, settled_run=settled, unjudged=unjudged)


def run_to_completion(
    spark: SparkSession,
    store: str,
    room_stream: DataFrame,
    student_stream: DataFrame | None,
    checkpoint: str,
) -> None:
    """Load everything the streams hold now, then finish. Restartable at any point."""
    query = start_load(spark, store, room_stream, student_stream, checkpoint, available_now=True)
    query.awaitTermination()
    finish_load(spark, store)


def room_head_counts(spark: SparkSession, store: str) -> DataFrame:
    """Head count of every room the store holds now: (id, name, student_count)."""
    from roomledger.plans.reports import rooms_with_students

    return rooms_with_students(
        store_mod.read_stored(spark, store, "rooms"), store_mod.read_stored(spark, store, "students")
    )


def load_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per (kind, file) of the applied runs: run_id and records submitted, stored, skipped, rejected."""
    outcomes = store_mod.read_stored(spark, store, "outcomes")
    return outcomes.groupBy("kind", "file").agg(
        F.min("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("submitted"),
        F.count(F.when(F.col("outcome") == "stored", 1)).alias("stored"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
    )
