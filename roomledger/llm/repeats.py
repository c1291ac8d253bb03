"""Remove every byte that a repeated 200-byte string covers, within and across documents.

The strings of a document are grouped into runs: neighbouring strings with the same anchor, the place of
the smallest hash among their first bytes. Equal strings have equal anchors, so all copies of a string
lie in runs with the same core, the bytes that every string of such a run holds. That settles most strings
without looking at them singly:

1. A run whose core stands nowhere else has no repeated string.
2. A run that stands elsewhere as a whole is repeated as a whole.
3. What remains are the edges of repeated passages. Their strings are hashed one by one and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.exchange import ASKED, answer, ask, by_unit, joined_answers
from roomledger.llm.textbytes import (
    distinct,
    hash_spans,
    running_sums,
    spread,
    squeeze,
    text_blocks,
    unsqueeze,
)
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

LENGTH = 200
_LOAD = 8  # bytes that each hashed number covers
_ODD, _MORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_UNIT_BYTES = 1 << 20
_RUN = np.dtype([("first", "<i8"), ("last", "<i8"), ("whole", "<i8"), ("asks", "<i8")])


def byte_values(data: np.ndarray) -> np.ndarray:
    """One 64-bit number per position, from the eight bytes that start there."""
    padded = np.concatenate([data, np.zeros(_LOAD, dtype=np.uint8)])
    values = np.ndarray((len(data),), dtype="<u8", buffer=padded, strides=(1,)) * _ODD
    values ^= values >> np.uint64(32)
    values *= _MORE
    return values


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of a block's strings: document, first and last start, hash of the core and of the whole."""
    long = np.flatnonzero(np.diff(offsets) >= length)
    if len(long) == 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    begin, end = offsets[long], offsets[long + 1] - length
    span = length * 4 // 5
    values = byte_values(data)
    least = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    reach = 1
    while reach < span:  # smallest hash among the next `span` places, the leftmost if equal
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(data), dtype=bool)
    change[1 : len(anchor)] = anchor[1:] != anchor[:-1]
    change[begin] = True
    first = np.flatnonzero(change)
    document = np.searchsorted(begin, first, side="right") - 1
    inside = (document >= 0) & (first <= end[document])
    last = np.append(first[1:], len(data))[inside] - 1
    first, document = first[inside], document[inside]
    last = np.minimum(last, end[document])
    sums = running_sums(values)
    core = hash_spans(sums, anchor[first], anchor[first] + length - span + 2 - _LOAD)
    whole = hash_spans(sums, first, last + length + 1 - _LOAD)
    return long[document], first, last, core, whole


def _run_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per run: document key, first and last string, hash of the core and of the whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for start, _, data, offsets in text_blocks(batch.column(1)):
                document, first, last, core, whole = find_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[start + document]),
                        pa.array(first - offsets[document]),
                        pa.array(last - offsets[document]),
                        pa.array(core.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["key", "first", "last", "core", "whole"],
                )

    return docs.select("key", "text").mapInArrow(
        run, "key long, first long, last long, core long, whole long"
    )


def _marked_runs(docs: DataFrame, scratch: str, length: int) -> DataFrame:
    """Runs with a repeated core, per document: `whole` (1: repeated as a whole) and `asks`.

    Where the runs around one core differ, one run of each kind asks for its single strings.
    """
    runs = _run_rows(docs, length)
    cores = runs.groupBy("core").agg(
        F.count("core").alias("rows"), (F.min("whole") != F.max("whole")).alias("differ")
    )
    # Written first, so that the join has plain sides and can split the runs of a very common core.
    cores.where("rows > 1").select("core", "differ").write.parquet(f"{scratch}/cores")
    cores = docs.sparkSession.read.parquet(f"{scratch}/cores")
    runs.join(cores, "core").drop("core").write.option("compression", "zstd").parquet(f"{scratch}/shared")
    shared = docs.sparkSession.read.parquet(f"{scratch}/shared")
    mixed = shared.where("differ")
    kinds = mixed.groupBy("whole").agg(
        F.count("whole").alias("rows"), F.min(F.struct("key", "first")).alias("one")
    )
    mixed = mixed.join(kinds, "whole").selectExpr(
        "key", "first", "last", "int(rows > 1) AS whole", "int(one = struct(key, first)) AS asks"
    )
    alike = shared.where("NOT differ").selectExpr("key", "first", "last", "1 AS whole", "0 AS asks")
    return (
        alike.unionByName(mixed.where("whole = 1 OR asks = 1"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last", "whole", "asks")).alias("runs"))
    )


def _pack(rows: DataFrame) -> DataFrame:
    """Gather (key, text, runs) rows into units of a few megabytes, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), _UNIT_BYTES):
                runs = batch.column(2).slice(first, last - first)
                flat, sizes = runs.flatten(), runs.value_lengths().to_numpy()
                table = np.zeros(len(flat), dtype=_RUN)
                for name in _RUN.names:
                    table[name] = flat.field(name).to_numpy()
                for name in ("first", "last"):
                    table[name] += np.repeat(offsets[:-1], sizes)
                keys = batch.column(0).slice(first, last - first).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(keys[0])])]
                    + [pa.array([squeeze(x)], pa.binary()) for x in (keys, data, offsets, table.view("<i8"))],
                    ["unit", "keys", "data", "offsets", "runs"],
                )

    return rows.select("key", "text", "runs").mapInArrow(
        run, "unit long, keys binary, data binary, offsets binary, runs binary"
    )


def _asked_strings(data: np.ndarray, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each string in the runs that ask."""
    asking = runs[runs["asks"] == 1]
    starts = spread(asking["first"], asking["last"] - asking["first"] + 1)
    return starts, hash_spans(running_sums(byte_values(data)), starts, starts + length + 1 - _LOAD)


def remove_repeats(docs: DataFrame, scratch: str, length: int = LENGTH) -> DataFrame:
    """Documents with a repeated string: key, n_removed, n_spans and `kept`, the remaining bytes.

    `docs` has text and `key`, which identifies equal rows. A string counts as repeated if it also starts
    anywhere else, in the same document or another; strings are judged on the given texts. Documents that
    lose nothing may be missing. `scratch` is a new folder.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    _pack(docs.select("key", "text").join(_marked_runs(docs, scratch, length), "key")).write.parquet(
        f"{scratch}/units"
    )
    units = spark.read.parquet(f"{scratch}/units")

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, data, runs in zip(*(c.to_pylist() for c in batch.columns)):
                _, hashes = _asked_strings(unsqueeze(data), unsqueeze(runs, _RUN), length)
                keys, counts = np.unique(hashes, return_counts=True)
                if len(keys):
                    yield ask(unit, keys, counts, buckets)

    requests = units.select("unit", "data", "runs").mapInArrow(request, ASKED)
    replies = by_unit(answer(requests, lambda keys, totals: (totals > 1).astype(np.uint8)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, data, offsets, runs, answers in zip(*(c.to_pylist() for c in batch.columns)):
                data, runs, offsets = unsqueeze(data), unsqueeze(runs, _RUN), unsqueeze(offsets, np.int64)
                starts, hashes = _asked_strings(data, runs, length)
                repeated = joined_answers(answers, np.uint8)
                single = starts[repeated[np.searchsorted(distinct(hashes), hashes)] == 1] if len(starts) else starts
                whole = runs[runs["whole"] == 1]
                change = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(change, np.concatenate([whole["first"], single]), 1)
                np.add.at(change, np.concatenate([whole["last"], single]) + length, -1)
                covered = np.cumsum(change[:-1]) > 0
                opens = covered.copy()
                opens[1:] &= ~covered[:-1]
                inner = offsets[:-1][np.diff(offsets) > 0]
                opens[inner] = covered[inner]
                removed = np.concatenate([[0], np.cumsum(covered)])[offsets]
                spans = np.concatenate([[0], np.cumsum(opens)])[offsets]
                kept = [data[a:b][~covered[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(unsqueeze(keys, np.int64)), pa.array(np.diff(removed)),
                        pa.array(np.diff(spans)), pa.array(kept, pa.binary()),
                    ],
                    ["key", "n_removed", "n_spans", "kept"],
                )

    return (
        units.join(replies, "unit", "left")
        .select("keys", "data", "offsets", "runs", "answers")
        .mapInArrow(cut, "key long, n_removed long, n_spans long, kept binary")
    )


def with_keys(docs: DataFrame) -> DataFrame:
    """Add `key`, a hash of id and text; repeated rows share it."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def trimmed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of all `documents`."""
    docs = with_keys(read_table(spark, folder, "documents").select("doc_id", "text"))
    cut = remove_repeats(docs, scratch_path(spark, "repeats")).select(
        "key", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256")
    )
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(
        "key", "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256")
    )
    return whole.join(cut.dropDuplicates(["key"]), "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )
