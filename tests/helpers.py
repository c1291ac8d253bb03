"""Small helpers shared by the tests: reading test tables into Python and comparing rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from roomledger.plans import load


def table_rows(data_dir: str, scale: str, name: str) -> list[dict]:
    """All rows of one test table as dicts, read without Spark."""
    return pq.read_table(os.path.join(data_dir, scale, f"{name}.parquet")).to_pylist()


def folder(data_dir: str, scale: str) -> str:
    return os.path.join(data_dir, scale)


def planned_students(spark, path: str):
    """The students after all runs, as one plan over the tables of `path`, without a store."""
    names = ("rooms", "students", "room_docs", "student_docs")
    return load.load_students(*[spark.read.parquet(f"{path}/{name}.parquet") for name in names])


def as_dicts(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]
