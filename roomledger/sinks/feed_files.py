"""Stored tables as JSON record files, to back up a store or to fill another one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.plans.load import STUDENT_FIELDS
from roomledger.sources.json_files import read_json_array_records

# Records in a file, on average: a few megabytes, which one task writes and later reads whole.
FILE_RECORDS = 50_000

RECORDS = {
    "rooms": "struct(id, name)",
    "students": "struct(id, name, birthday, sex, room_id AS room)",
}


def write_feed_files(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write `rooms` and `students` as files that each hold one JSON array; returns a glob for each.

    `folder` must not hold such files yet. Files are written in parallel; a row's file follows from its
    id. Nulls are written as null, never left out, so the files load as they are.
    """
    globs = {}
    for name, table in tables.items():
        files = max(1, math.ceil(table.count() / FILE_RECORDS))
        record = F.expr(f"to_json({RECORDS[name]}, map('ignoreNullFields', 'false'))")
        path = f"{folder.rstrip('/')}/{name}"
        arrays = (
            table.select(F.pmod(F.xxhash64("id"), F.lit(files)).alias("file_no"), record.alias("record"))
            .groupBy("file_no")
            .agg(F.concat(F.lit("[\n"), F.array_join(F.collect_list("record"), ",\n"), F.lit("\n]")).alias("value"))
        )
        # A folder per file keeps two arrays from ending up in one file.
        arrays.write.partitionBy("file_no").mode("errorifexists").text(path)
        globs[name] = f"{path}/*/part-*"
    return globs


def read_feed_files(spark: SparkSession, globs: dict[str, str]) -> DataFrame:
    """The records of written files as stored rows: (kind, id, name, birthday, sex, room_id)."""
    parts = []
    for kind, name in (("room", "rooms"), ("student", "students")):
        records = read_json_array_records(spark, globs[name], 0).select(
            F.from_json("doc", "id bigint, name string, birthday date, sex string, room bigint", {"mode": "FAILFAST"})
            .alias("r")
        )
        parts.append(
            records.select(F.lit(kind).alias("kind"), "r.*").withColumnRenamed("room", "room_id")
            .select("kind", *STUDENT_FIELDS)
        )
    return parts[0].unionByName(parts[1])
