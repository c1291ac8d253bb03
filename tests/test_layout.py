"""The clustered layout keeps every row, reports on it are unchanged, and its text matches it."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomledger import jobs
from roomledger.plans.layout import TABLE_LAYOUT
from tests.helpers import as_dicts, folder, table_rows


def _sorted(rows) -> list:
    return sorted(map(repr, rows))


def test_clustered_tables_keep_rows_and_reports(spark, data_dir, tmp_path):
    base = folder(data_dir, "odd")
    out = str(tmp_path / "layout")
    students = jobs.clustered_layout(spark, base, out)
    assert _sorted(as_dicts(students)) == _sorted(table_rows(data_dir, "odd", "students"))
    assert _sorted(as_dicts(spark.read.parquet(f"{out}/rooms.parquet"))) == _sorted(
        table_rows(data_dir, "odd", "rooms")
    )
    for job in (jobs.rooms_with_students, jobs.rooms_smallest_avg_age, jobs.rooms_max_age_diff, jobs.rooms_mixed_gender):
        assert as_dicts(job(spark, out)) == as_dicts(job(spark, base))
    # Within each written file the students are ordered by room_id, then birthday.
    files = spark.read.parquet(f"{out}/students.parquet").withColumn("f", F.input_file_name())
    for (file,) in files.select("f").distinct().collect():
        rows = [(r["room_id"], r["birthday"]) for r in files.where(F.col("f") == file).collect()]
        keyed = [(r is not None, r or 0, b) for r, b in rows]
        assert keyed == sorted(keyed)


def test_layout_section_names_the_written_keys(spark, data_dir):
    text = jobs.layout_section(spark, folder(data_dir, "sf0.001")).first()["value"]
    for table, keys in TABLE_LAYOUT.items():
        line = next(line for line in text.splitlines() if f" {table}:" in line)
        for key in keys:
            assert key in line
    assert "sex" not in text
