"""The continuous load against the batch load: many micro-batches, restarts, repeated files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomledger import jobs
from roomledger.sinks import store
from roomledger.streaming import feed_load
from tests.helpers import as_dicts, folder, table_rows
from tests.sequential_load import sequential_load

DOC_TYPES = pa.schema(
    [("file", pa.string()), ("pos", pa.int64()), ("run_id", pa.int32()), ("doc", pa.string())]
)


class Landing:
    """Delivers a feed's records as Parquet files, one run at a time, in submission order."""

    def __init__(self, root: str):
        self.root = root
        self.clock = 1_700_000_000
        for kind in ("rooms", "students"):
            os.makedirs(os.path.join(root, kind), exist_ok=True)

    def deliver(self, kind: str, rows: list[dict], name: str, pieces: int = 1) -> None:
        rows = sorted(rows, key=lambda r: (r["run_id"], r["file"], r["pos"]))
        size = max(1, -(-len(rows) // pieces))
        for i in range(0, max(len(rows), 1), size):
            path = os.path.join(self.root, kind, f"{name}-{i // size:03d}.parquet")
            pq.write_table(pa.Table.from_pylist(rows[i : i + size], schema=DOC_TYPES), path)
            # File streams take files oldest first: later deliveries get later times.
            self.clock += 10
            os.utime(path, (self.clock, self.clock))


def _deliver_runs(landing: Landing, tables: dict, runs: list[int]) -> None:
    for run in runs:
        for kind, name in (("rooms", "room_docs"), ("students", "student_docs")):
            rows = [r for r in tables[name] if r["run_id"] == run]
            if rows:
                landing.deliver(kind, rows, f"run{run:02d}", pieces=3 if kind == "students" else 1)


def _streams(spark, landing: Landing):
    rooms = feed_load.read_doc_stream(spark, os.path.join(landing.root, "rooms"), max_files_per_trigger=1)
    students = feed_load.read_doc_stream(
        spark, os.path.join(landing.root, "students"), max_files_per_trigger=1
    )
    return rooms, students


def _seeded(spark, path: str, base: str) -> None:
    store.seed_store(
        spark, path, spark.read.parquet(f"{base}/rooms.parquet"), spark.read.parquet(f"{base}/students.parquet")
    )


def _sorted(df) -> list:
    return sorted(map(repr, as_dicts(df)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_equals_batch_across_restarts_and_repeats(spark, data_dir, tmp_path, scale):
    base = folder(data_dir, scale)
    tables = {n: table_rows(data_dir, scale, n) for n in ("room_docs", "student_docs")}
    runs = sorted({r["run_id"] for r in tables["room_docs"] + tables["student_docs"]})
    landing = Landing(str(tmp_path / "landing"))
    kept = str(tmp_path / "store")
    checkpoint = str(tmp_path / "checkpoint")
    _seeded(spark, kept, base)

    # First session: the first half of the runs arrives, the query stops without finishing.
    _deliver_runs(landing, tables, runs[: len(runs) // 2])
    query = feed_load.start_load(spark, kept, *_streams(spark, landing), checkpoint)
    query.awaitTermination()

    # Second session: the rest arrives, one earlier file is delivered again, the query restarts.
    _deliver_runs(landing, tables, runs[len(runs) // 2 :])
    first_run = [r for r in tables["student_docs"] if r["run_id"] == runs[0]]
    landing.deliver("students", first_run, "repeat")
    feed_load.run_to_completion(spark, kept, *_streams(spark, landing), checkpoint)

    batch = jobs.load_into_store(spark, base, str(tmp_path / "batch"))
    for name in ("students", "rooms", "quarantine", "outcomes"):
        assert _sorted(store.read_stored(spark, kept, name)) == _sorted(store.read_stored(spark, batch, name))
    assert _sorted(feed_load.load_counts(spark, kept)) == _sorted(jobs.load_counts(spark, base))
    assert _sorted(feed_load.room_head_counts(spark, kept)) == _sorted(
        jobs.rooms_with_students(spark, tables_of(spark, batch, str(tmp_path / "after")))
    )

    # A third session with nothing new changes nothing.
    before = _sorted(store.read_stored(spark, kept, "students"))
    feed_load.run_to_completion(spark, kept, *_streams(spark, landing), checkpoint)
    assert _sorted(store.read_stored(spark, kept, "students")) == before


def tables_of(spark, kept: str, out: str) -> str:
    """A folder with the rooms and students of a store as plain tables."""
    for name in ("rooms", "students"):
        store.read_stored(spark, kept, name).write.parquet(f"{out}/{name}.parquet")
    return out


def test_students_wait_for_their_rooms_and_late_ones_do_not(spark, data_dir, tmp_path):
    """Each record is judged as soon as it can be, and late ones against the tables as they stand."""
    base = folder(data_dir, "sf0.001")
    tables = {n: table_rows(data_dir, "sf0.001", n) for n in ("rooms", "students", "room_docs", "student_docs")}
    landing = Landing(str(tmp_path / "landing"))
    kept = str(tmp_path / "store")
    _seeded(spark, kept, base)
    load = lambda step: step(spark, kept, *_streams(spark, landing), str(tmp_path / "ck"))
    of = lambda name, *runs: [r for r in tables[name] if r["run_id"] in runs]
    judged = lambda: {
        (r["kind"], r["file"], r["pos"]): (r["outcome"], r["rule"]) for r in store.read_stored(spark, kept, "outcomes").collect()
    }
    # Rooms up to run 2 and students of run 2 arrive. More rooms of run 2 could still come, so its students
    # wait, all but those that break a rule of their own.
    landing.deliver("rooms", of("room_docs", 1, 2), "rooms-2")
    landing.deliver("students", of("student_docs", 1), "students-1")
    landing.deliver("students", of("student_docs", 3), "students-3")
    load(feed_load.start_load).awaitTermination()
    _, _, want = sequential_load(tables["rooms"], tables["students"], of("room_docs", 1, 2), of("student_docs", 1, 3))
    own_rules = {k for k, o in want.items() if o["rule"] not in (None, "missing_room")}
    assert set(judged()) == {k for k, o in want.items() if k[0] == "room" or o["run_id"] == 1 or k in own_rules}

    # Run 3 ends, then the students of run 2 arrive late: they meet the rooms and students of run 3.
    landing.deliver("rooms", of("room_docs", 3), "rooms-3")
    load(feed_load.run_to_completion)
    landing.deliver("students", of("student_docs", 2), "students-2")
    load(feed_load.run_to_completion)
    late = [dict(r, run_id=4) for r in of("student_docs", 2)]
    _, _, want = sequential_load(
        tables["rooms"], tables["students"], of("room_docs", 1, 2, 3), of("student_docs", 1, 3) + late
    )
    assert judged() == {k: (o["outcome"], o["rule"]) for k, o in want.items()}


def test_streamed_tables_of_several_files(spark, data_dir, tmp_path):
    """A table written as part files streams as completely as the batch load reads it."""
    for name in ("rooms", "students", "room_docs", "student_docs"):
        source = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        source.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.stream_load_rooms(spark, str(tmp_path)).collect()
    want = jobs.load_rooms(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_micro_batch_is_read_once_per_feed(spark, tmp_path):
    """Checking one feed reads the files of both, so no other step may go back to the micro-batch."""
    room = '{"id": 900, "name": "Attic"}'
    student = '{"id": 1, "name": "Ann", "birthday": "2001-02-03T00:00:00", "sex": "F", "room": 900}'
    rows = [
        ("room", "r1", 0, 1, room),
        ("room", "r1", 1, 1, '{"id": null, "name": "No id"}'),
        ("room", "r2", 0, 2, room),  # sent again by a later run, which releases the students of run 1
        ("student", "s1", 0, 1, student),
        ("student", "s1", 0, 1, student),  # delivered twice
    ]
    read = spark.sparkContext.accumulator(0)
    schema = "kind string, file string, pos bigint, run_id int, doc string"
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(lambda r: read.add(1) or r), schema)
    kept = str(tmp_path / "store")
    store.create_tables(spark, kept)
    for batch_id in (0, 1):  # a micro-batch delivered again changes nothing
        assert feed_load.apply_batch(spark, kept, batch, batch_id) == ([] if batch_id else [1, 2])
        assert read.value == 2 * len(rows) * (batch_id + 1)
        outcomes = store.read_stored(spark, kept, "outcomes").select("file", "pos", "outcome").collect()
        assert sorted(map(tuple, outcomes)) == [
            ("r1", 0, "stored"), ("r1", 1, "rejected"), ("r2", 0, "skipped"), ("s1", 0, "stored")
        ]
    assert [r["id"] for r in store.read_stored(spark, kept, "students").collect()] == [1]
    # A micro-batch without records is fine, too.
    assert feed_load.apply_batch(spark, kept, batch.where("false"), 2) == []


def test_waiting_students_are_looked_up_only_where_some_are_judged(spark, tmp_path, monkeypatch):
    """Finishing a load reads no outcomes of students that can't have any, and never those of rooms."""
    student = lambda i: f'{{"id": {i}, "name": "Ann", "birthday": "2001-02-03T00:00:00", "sex": "F", "room": null}}'
    schema = "kind string, file string, pos bigint, run_id int, doc string"
    batches = [
        [("room", "r1", 0, 1, '{"id": 900, "name": "Attic"}'), ("student", "s1", 0, 1, student(1)), ("student", "s1", 1, 1, "{}")],
        [("student", "s1", 0, 1, student(1)), ("student", "s2", 0, 1, student(2))],  # one again, one new, no rooms
    ]
    looked_up, write_runs = [], store._write_runs

    def watched(*args, judge_again=False):
        rooms = args[4]._jdf.queryExecution().optimizedPlan().toString()
        looked_up.append((not judge_again, "Relation [" in rooms))
        return write_runs(*args, judge_again=judge_again)

    monkeypatch.setattr(store, "_write_runs", watched)
    kept = str(tmp_path / "store")
    store.create_tables(spark, kept)
    for batch_id, rows in enumerate(batches):
        feed_load.apply_batch(spark, kept, spark.createDataFrame(rows, schema), batch_id)
        assert feed_load.finish_load(spark, kept) == [1]
    assert looked_up == [(True, True), (False, False), (True, False), (True, False)]
    outcomes = store.read_stored(spark, kept, "outcomes").select("file", "pos", "outcome").collect()
    assert sorted(map(tuple, outcomes)) == [
        ("r1", 0, "stored"), ("s1", 0, "stored"), ("s1", 1, "rejected"), ("s2", 0, "stored")
    ]
    assert feed_load.finish_load(spark, kept) == []
