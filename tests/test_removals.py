"""The removal job writes both tables without the removed rooms and their students."""

from roomledger import jobs


def test_removed_rooms_leave_both_tables(spark, tmp_path):
    tables = {
        "rooms": ([(1, "A"), (2, "B")], "id long, name string"),
        "students": (
            [(10, "Ann", 1), (11, "Bob", 2), (12, "Cy", None), (13, "Di", 1)],
            "id long, name string, room_id long",
        ),
        "room_removals": ([(1, 1), (2, 1), (3, 9)], "removal_id long, room_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    gone = jobs.cascade_remove_rooms(spark, str(tmp_path), f"{tmp_path}/left")
    assert {tuple(r) for r in gone.collect()} == {("room", 1), ("student", 10), ("student", 13)}
    rooms = spark.read.parquet(f"{tmp_path}/left/rooms.parquet")
    students = spark.read.parquet(f"{tmp_path}/left/students.parquet")
    assert [tuple(r) for r in rooms.collect()] == [(2, "B")]
    assert sorted(tuple(r) for r in students.collect()) == [(11, "Bob", 2), (12, "Cy", None)]
