"""Count 64-bit keys over all tasks and tell each asker the counts of its own.

A unit (a few megabytes of documents) asks for its distinct keys once, so a key that stands in a third of
all documents is sent once per unit. Keys travel as packed arrays, split by value into buckets, and the
answers come back in the order of the asked keys. Arrays are packed in layers, which compress better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.textbytes import squeeze, unsqueeze

ASKED = "bucket int, unit long, keys binary, counts binary"


def layers(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed: the first byte of each, then the second, as neighbours share some of them."""
    return squeeze(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).ravel())


def from_layers(data: bytes) -> np.ndarray:
    """Inverse of layers."""
    return np.ascontiguousarray(unsqueeze(data).reshape(8, -1).T).view("<u8").ravel()


def ask(unit: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Request rows for ascending distinct `keys`, each with how often the unit adds it."""
    edges = np.searchsorted(keys, bucket_starts(buckets))
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(keys)))) if b > a]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([i for i, _, _ in spans], pa.int32()),
            pa.array([unit] * len(spans), pa.int64()),
            pa.array([layers(keys[a:b]) for _, a, b in spans], pa.binary()),
            pa.array([layers(counts[a:b]) for _, a, b in spans], pa.binary()),
        ],
        ["bucket", "unit", "keys", "counts"],
    )


def bucket_starts(buckets: int) -> np.ndarray:
    """Lowest key of each bucket."""
    return np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)


def answer(
    requests: DataFrame, reply: Callable, summary: Callable | None = None, mark_first: bool = False
) -> DataFrame:
    """Rows (unit, bucket, answer): for each unit, the packed values of the keys it asked for.

    For each bucket, `reply(keys, totals)` gets its distinct keys with their totals over all units and
    returns an array with one value per key. With `summary(keys, totals)`, each bucket adds a row without
    a unit that holds the bytes this returns. With mark_first, each value is doubled, and one of the units
    that asked for a key gets it plus 1, so that units can add something up once per key. 64-bit values are
    packed in layers.
    """

    def match(table: pa.Table) -> pa.Table:
        asked = [from_layers(k) for k in table.column("keys").to_pylist()]
        added = [from_layers(c) for c in table.column("counts").to_pylist()]
        every = np.concatenate(asked)
        order = np.argsort(every)
        ranked = every[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        totals = np.add.reduceat(np.concatenate(added)[order].astype(np.int64), first)
        values = reply(ranked[first], totals)
        spread = np.empty(len(every), dtype=values.dtype)
        spread[order] = np.repeat(values, np.diff(np.append(first, len(every))))
        if mark_first:
            spread *= 2
            spread[order[first]] += 1
        pack = layers if spread.dtype.itemsize == 8 else np.ndarray.tobytes
        cuts = np.cumsum([len(k) for k in asked])[:-1]
        units, parts = table.column("unit").to_pylist(), [pack(part) for part in np.split(spread, cuts)]
        if summary:
            units, parts = [*units, None], [*parts, summary(ranked[first], totals)]
        return pa.table({
            "unit": pa.array(units, pa.int64()),
            "bucket": pa.array([table.column("bucket")[0].as_py()] * len(units), pa.int32()),
            "answer": pa.array(parts, pa.binary()),
        })

    return requests.groupBy("bucket").applyInArrow(match, "unit long, bucket int, answer binary")


def by_unit(answers: DataFrame) -> DataFrame:
    """One row per unit: `answers`, its (bucket, answer) pairs in order."""
    return (
        answers.where("unit IS NOT NULL")
        .groupBy("unit")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias("answers"))
    )


def joined_answers(answers: list | None, dtype) -> np.ndarray:
    """A unit's answers as one array, in the order of its ascending keys."""
    parts = [np.frombuffer(a["answer"], dtype=dtype) for a in answers or []]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)
