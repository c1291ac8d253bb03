"""Each query with SQL stating its result, against that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from roomledger import jobs
from roomledger.plans import audits, removals, reports
from tests.helpers import folder

TABLES = ("rooms", "students", "room_docs", "student_docs", "room_removals")

CASES = {
    "rooms_smallest_avg_age": (jobs.rooms_smallest_avg_age, reports.ROOMS_SMALLEST_AVG_AGE_SQL),
    "student_ages": (jobs.student_ages, reports.STUDENT_AGES_SQL),
    "empty_rooms": (jobs.empty_rooms, audits.EMPTY_ROOMS_SQL),
    "students_without_room": (jobs.students_without_room, audits.STUDENTS_WITHOUT_ROOM_SQL),
    "rooms_sharing_name": (jobs.rooms_sharing_name, audits.ROOMS_SHARING_NAME_SQL),
    "room_sex_mix": (jobs.room_sex_mix, audits.ROOM_SEX_MIX_SQL),
    "room_age_histogram": (jobs.room_age_histogram, audits.ROOM_AGE_HISTOGRAM_SQL),
    "orphan_students": (jobs.orphan_students, audits.ORPHAN_STUDENTS_SQL),
    "duplicate_stored_ids": (jobs.duplicate_stored_ids, audits.DUPLICATE_STORED_IDS_SQL),
    "future_birthdays": (jobs.future_birthdays, audits.FUTURE_BIRTHDAYS_SQL),
    "student_age_distribution": (jobs.student_age_distribution, audits.STUDENT_AGE_DISTRIBUTION_SQL),
    "unmatched_removals": (jobs.unmatched_removals, removals.UNMATCHED_REMOVALS_SQL),
    "removal_preview": (jobs.removal_preview, removals.REMOVAL_PREVIEW_SQL),
    "cascade_remove_rooms": (jobs.cascade_remove_rooms, removals.CASCADE_REMOVE_ROOMS_SQL),
}

# Jobs that measure ages, on the day that their SQL names.
DATED = {
    "rooms_smallest_avg_age", "student_ages", "room_age_histogram", "future_birthdays", "student_age_distribution"
}
ORDERED = {"rooms_smallest_avg_age"}


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def _duck(path: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        table = os.path.join(path, f"{name}.parquet")
        if os.path.exists(table):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    path = folder(data_dir, scale)
    dated = {"as_of": "2023-02-28"} if name in DATED else {}
    got = [tuple(_norm(v) for v in row) for row in job(spark, path, **dated).collect()]
    want = _duck(path, sql)
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
