"""Keep the first copy of each repeated passage: cut words that an earlier document holds in the same order.

A passage is a window of 50 words. Seeds, short word sequences picked by winnowing, find the places that may
share one: of the seeds inside a window the one with the smallest hash counts, so equal windows have equal
seeds at equal places. Neighbouring windows with one seed form a stretch, the farthest that this seed can
reach to both sides.

Seeds are not joined pair by pair, which a passage in a third of all documents would not allow. All places of
a seed are extended at once instead, by the earliest document that holds the same words:

1. A stretch that stands in an earlier document as a whole is repeated as a whole.
2. Where the stretches around one seed differ, the earliest of each kind is extended window by window.

Overlapping repeated windows add up to the longest repeated passages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.exchange import bucket_starts, by_unit, joined_answers
from roomledger.llm.textbytes import hash_spans, running_sums, spread, squeeze, text_blocks, unsqueeze
from roomledger.llm.wordcuts import Words, covered_words, join_words, read_words
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

WINDOW_WORDS = 50
SEED_WORDS = 10

_UNIT_BYTES = 2 << 20
_BUCKET_BYTES = 32 << 20  # text whose hashes meet in one group: a few megabytes of them
_LAST = np.iinfo(np.int64).max  # documents without an id come after all others
_STRETCH = np.dtype([("first", "<i4"), ("last", "<i4"), ("order", "<i8"), ("seed", "<u8"), ("whole", "<u8")])
_ASKED = "bucket int, unit long, keys binary, values binary"


def write_units(docs: DataFrame, path: str) -> DataFrame:
    """Write (doc_id, text) rows as units of a few megabytes of text, one row each, and read them back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), _UNIT_BYTES):
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([unit]),
                        pa.array([len(data)]),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.array([squeeze(data)], pa.binary()),
                        pa.array([squeeze(offsets)], pa.binary()),
                    ],
                    ["unit", "size", "ids", "data", "offsets"],
                )
                unit += 1

    docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        run, "unit long, size long, ids array<long>, data binary, offsets binary"
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_stretches(words: Words, order: np.ndarray, window: int, seed: int) -> np.ndarray:
    """Stretches of a block's windows: first and last window (by first word), and hashes of seed and whole.

    `order` has one number per document, which goes into each of its stretches.
    """
    count = len(words.hashes) - window + 1
    if count <= 0:
        return np.zeros(0, dtype=_STRETCH)
    sums = running_sums(words.hashes)
    starts = np.arange(len(words.hashes) - seed + 1)
    seeds = hash_spans(sums, starts, starts + seed)
    best = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1).argmin(axis=1)
    best += np.arange(count)
    sizes = np.diff(words.bounds)
    document = np.repeat(np.arange(len(sizes)), sizes)[:count]
    inside = np.arange(count) + window <= words.bounds[document + 1]
    change = np.ones(count, dtype=bool)
    change[1:] = (best[1:] != best[:-1]) | (document[1:] != document[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], count) - 1
    first, last = first[inside[first]], last[inside[first]]
    found = np.zeros(len(first), dtype=_STRETCH)
    found["first"], found["last"], found["order"] = first, last, order[document[first]]
    found["seed"] = seeds[best[first]]
    found["whole"] = hash_spans(sums, first, last + window)
    return found


def _ask(unit: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with the unit's keys, ascending, and a value under each."""
    edges = np.append(np.searchsorted(keys, bucket_starts(buckets)), len(keys)).tolist()
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    packed = lambda column: pa.array([column[a:b].tobytes() for _, a, b in spans], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _, _ in spans], pa.int32()), pa.array([unit] * len(spans), pa.int64()),
         packed(keys), packed(values)],
        ["bucket", "unit", "keys", "values"],
    )


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the smallest value under each."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], values[new]


def _answer(requests: DataFrame, reply: Callable) -> DataFrame:
    """Rows (unit, answers): for the keys of each unit, reply(smallest, largest value under the key anywhere)."""

    def match(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, "<u8") for k in table.column("keys").to_pylist()]
        values = np.concatenate([np.frombuffer(v, "<i8") for v in table.column("values").to_pylist()])
        every = np.concatenate(keys)
        order = np.argsort(every)
        ranked, values = every[order], values[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        answers = reply(np.minimum.reduceat(values, first), np.maximum.reduceat(values, first))
        back = np.empty(len(every), dtype=answers.dtype)
        back[order] = np.repeat(answers, np.diff(np.append(first, len(every))))
        parts = np.split(back, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({
            "unit": table.column("unit"),
            "bucket": table.column("bucket"),
            "answer": pa.array([part.tobytes() for part in parts], pa.binary()),
        })

    return by_unit(requests.groupBy("bucket").applyInArrow(match, "unit long, bucket int, answer binary"))


def _repeated_stretches(units: DataFrame, scratch: str, buckets: int, window: int, seed: int) -> DataFrame:
    """Per unit, packed: `repeated` stretches, and those to be `extended` window by window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, ids, data, offsets in zip(*(c.to_pylist() for c in batch.columns)):
                order = np.array([_LAST if i is None else i for i in ids], dtype=np.int64)
                words = read_words(unsqueeze(data), unsqueeze(offsets, np.int64))
                found = find_stretches(words, order, window, seed)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([unit]), pa.array([found.tobytes()], pa.binary())], ["unit", "found"]
                    )

    units.select("unit", "ids", "data", "offsets").mapInArrow(find, "unit long, found binary").write.parquet(
        f"{scratch}/stretches"
    )
    stretches = units.sparkSession.read.parquet(f"{scratch}/stretches")

    def kinds_of_seed(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values that tell whether the stretches around a seed differ: two values are enough."""
        whole = found["whole"].view(np.int64)
        low, high = _least(found["seed"], whole), _least(found["seed"], ~whole)
        more = low[1] != ~high[1]
        keys, values = np.append(low[0], high[0][more]), np.append(low[1], ~high[1][more])
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]

    def request(entries: Callable) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for unit, found in zip(*(c.to_pylist() for c in batch.columns)):
                    yield _ask(unit, *entries(np.frombuffer(found, _STRETCH)), buckets)

        return stretches.mapInArrow(run, _ASKED)

    earliest_of_whole = lambda found: _least(found["whole"], found["order"])
    differ = _answer(request(kinds_of_seed), lambda low, high: (low != high).astype(np.uint8))
    earliest = _answer(request(earliest_of_whole), lambda low, high: low)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, found, kinds, orders in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(found, _STRETCH)
                kinds, orders = joined_answers(kinds, np.uint8), joined_answers(orders, np.int64)
                later = orders[np.searchsorted(earliest_of_whole(found)[0], found["whole"])] < found["order"]
                mixed = kinds[np.searchsorted(kinds_of_seed(found)[0], found["seed"])] == 1
                repeated, extended = found[later], found[mixed & ~later]
                if len(repeated) or len(extended):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([unit])] + [pa.array([x.tobytes()], pa.binary()) for x in (repeated, extended)],
                        ["unit", "repeated", "extended"],
                    )

    stretches.join(differ.withColumnRenamed("answers", "kinds"), "unit").join(earliest, "unit").select(
        "unit", "found", "kinds", "answers"
    ).mapInArrow(settle, "unit long, repeated binary, extended binary").write.parquet(f"{scratch}/settled")
    return units.sparkSession.read.parquet(f"{scratch}/settled")


def _windows(words: Words, extended: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and document order of each window in the stretches to be extended."""
    found = np.frombuffer(extended or b"", _STRETCH)
    sizes = (found["last"] - found["first"] + 1).astype(np.int64)
    starts = spread(found["first"].astype(np.int64), sizes)
    return starts, hash_spans(running_sums(words.hashes), starts, starts + window), np.repeat(found["order"], sizes)


def keep_first_passages(
    docs: DataFrame, scratch: str, window: int = WINDOW_WORDS, seed: int = SEED_WORDS
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and `kept`, the words left, joined by one space.

    `docs` has doc_id and text; other columns are left out. Words are separated by ASCII white space and
    compared as they stand. A word goes if it lies in a window of `window` words that also starts in a
    document with a smaller doc_id; windows are judged on the given texts, so copies of copies go too.
    Documents without an id come last and, like rows that share an id, take nothing from each other. A null
    text has no words. `scratch` is a new folder. One task needs about 150 bytes of memory per byte of its
    longest text.
    """
    units = write_units(docs, f"{scratch}/units")
    size = units.agg(F.sum("size")).first()[0] or 0
    buckets = max(8, math.ceil(size / _BUCKET_BYTES))
    settled = _repeated_stretches(units, scratch, buckets, window, seed)
    marked = units.select("unit", "ids", "data", "offsets").join(settled, "unit", "left")

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, _, data, offsets, _, extended in zip(*(c.to_pylist() for c in batch.columns)):
                if extended:
                    words = read_words(unsqueeze(data), unsqueeze(offsets, np.int64))
                    yield _ask(unit, *_least(*_windows(words, extended, window)[1:]), buckets)

    earliest = _answer(marked.mapInArrow(request, _ASKED), lambda low, high: low)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets, repeated, extended, answers in zip(*(c.to_pylist() for c in batch.columns)):
                data, offsets = unsqueeze(data), unsqueeze(offsets, np.int64)
                words = read_words(data, offsets)
                starts, hashes, order = _windows(words, extended, window)
                orders = joined_answers(answers, np.int64)
                if len(starts):
                    starts = starts[orders[np.searchsorted(_least(hashes, order)[0], hashes)] < order]
                whole = np.frombuffer(repeated or b"", _STRETCH)
                gone = covered_words(
                    words,
                    np.concatenate([whole["first"], starts]),
                    np.concatenate([whole["last"], starts]) + window,
                )
                removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(np.diff(words.bounds)),
                        pa.array(np.diff(removed)),
                        pa.array(join_words(data, offsets, words, ~gone), pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return (
        marked.join(earliest, "unit", "left")
        .select("ids", "data", "offsets", "repeated", "extended", "answers")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all `documents` when each passage of 50 words stays in its first document only."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return keep_first_passages(docs, scratch_path(spark, "passages")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
