"""Submitted record files: UTF-8 files each holding one JSON array of objects.

A file is one JSON array, so it cannot be split: each file is read whole by one task and many
files are read in parallel. Each element becomes one record (file, pos, run_id, doc) in the
layout of the submitted-record tables, so the same checks and loads apply. `doc` is the element's text
as it stands in the file: 40.0 stays 40.0 and is then refused as an id, as it would be in a table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\r\n]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def array_elements(text: str) -> list[str]:
    """The text of every element of a JSON array; anything else raises a ValueError."""
    decode = json.JSONDecoder(parse_constant=_refuse).raw_decode
    after_space = lambda at: _SPACE.match(text, at).end()
    found, at = [], after_space(0)
    if text[at : at + 1] != "[":
        raise ValueError("a record file must hold one JSON array")
    at = after_space(at + 1)
    while found or text[at : at + 1] != "]":
        _, end = decode(text, at)
        found.append(text[at:end])
        at = after_space(end)
        if text[at : at + 1] != ",":
            break
        at = after_space(at + 1)
    if text[at : at + 1] != "]" or after_space(at + 1) != len(text):
        raise ValueError(f"the JSON array does not end at character {at}")
    return found


def read_json_array_records(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """(file, pos, run_id, doc) for every element of the JSON array files at `path`.

    `path` may name a file, a folder or a glob. A file that is not one valid JSON array stops the job,
    before anything reads its records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                elements = array_elements(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(elements), pa.string()), pa.array(range(len(elements)), pa.int64()),
                     pa.array([run_id] * len(elements), pa.int32()), pa.array(elements, pa.string())],
                    ["file", "pos", "run_id", "doc"],
                )

    return (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file"), "value")
        .mapInArrow(run, "file string, pos long, run_id int, doc string")
    )
