"""Pack documents into fixed token windows by solving for repeated length combinations.

A document longer than the window fills whole windows first; its tail, shorter than a window, has
to share one. Combinations of tails that fill a window exactly are counted by non-negative least
squares against the histogram of tail lengths. What rounding leaves over is cut at powers of two
and packed greedily from the largest piece down, which leaves no gap. The plan depends on the
histogram alone (at most `window` numbers), so each task places its documents by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.textbytes import spread
from roomledger.llm.tokens import Encoder, read_vocabulary
from roomledger.operators.numbering import number_rows
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

WINDOW = 1024
END_ID = 0
_RANK_BITS = 40

_MEASURED = (
    "doc_id long, tokens long, tail int, key long, window_crcs array<long>, tail_crc long,"
    " cut_crcs array<long>"
)
_PLACED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
    " offset long"
)


def combinations(window: int) -> np.ndarray:
    """Rows (a, m, b): m pieces of length a, and one of b (0: none), fill the window exactly."""
    rows = []
    for a in range(1, window):
        for m in range(1, window // a + 1):
            b = window - m * a
            if b != a and (m > 1 or b < a):
                rows.append((a, m, b))
    return np.array(rows, dtype=np.int64)


def solve_counts(table: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative counts x of the combinations that minimise |A x - histogram|^2.

    Accelerated projected gradient; A has at most two entries per column, so both products are
    sums over the table.
    """
    a, m, b = table.T
    filler = b > 0
    column = m.astype(float) ** 2 + filler
    x = ahead = np.zeros(len(table))
    weight = 1.0
    # Scaled by column, the step is bounded by the most columns that share a length.
    share = np.bincount(a, minlength=len(histogram)) + np.bincount(b, minlength=len(histogram))
    scale = 1.0 / (column * share[1:].max())
    for _ in range(steps):
        made = np.bincount(a, m * ahead, len(histogram)) + np.bincount(b, ahead * filler, len(histogram))
        gap = made - histogram
        nearer = np.maximum(0.0, ahead - scale * (m * gap[a] + filler * gap[b]))
        following = (1 + (1 + 4 * weight * weight) ** 0.5) / 2
        ahead = nearer + (weight - 1) / following * (nearer - x)
        x, weight = nearer, following
    return x


@dataclass
class Plan:
    """Where the r-th tail of each length goes."""

    window: int
    lot_keys: np.ndarray  # length << _RANK_BITS | first rank of a lot, ascending
    lots: np.ndarray  # per lot: first sequence, pieces per sequence, offset of the first piece
    used: np.ndarray  # tails of each length that stand in combinations
    cut_starts: np.ndarray  # [bit, length]: token position of the first cut piece of that kind
    first_cut: int  # sequence where cut pieces begin
    cut_tokens: int
    sequences: int


def plan_tails(histogram: np.ndarray, window: int = WINDOW) -> Plan:
    """Turn the histogram of tail lengths (index 1..window-1) into places for all tails."""
    table = combinations(window)
    solved = solve_counts(table, histogram.astype(float))
    left, used = histogram.copy(), np.zeros(window, dtype=np.int64)
    keys, lots, sequence = [], [], 0
    for rounded in (True, False):  # the rounded solution, then what still fits, best first
        for j in np.argsort(-solved, kind="stable").tolist():
            a, m, b = table[j].tolist()
            most = min(left[a] // m, left[b]) if b else left[a] // m
            count = int(min(most, int(solved[j])) if rounded else most)
            if count <= 0:
                continue
            for length, pieces, offset in ((a, m, 0), (b, 1, m * a)):
                if length:
                    keys.append(length << _RANK_BITS | int(used[length]))
                    lots.append((sequence, pieces, offset))
                    used[length] += pieces * count
                    left[length] -= pieces * count
            sequence += count
    order = np.argsort(np.array(keys, dtype=np.int64))
    bits = window.bit_length() - 1
    cut_starts, position = np.zeros((bits, window), dtype=np.int64), 0
    lengths = np.arange(window)
    for bit in reversed(range(bits)):
        pieces = np.where(lengths >> bit & 1, left, 0)
        cut_starts[bit] = position + ((np.cumsum(pieces) - pieces) << bit)
        position += int(pieces.sum()) << bit
    return Plan(
        window=window,
        lot_keys=np.array(keys, dtype=np.int64)[order],
        lots=np.array(lots, dtype=np.int64).reshape(-1, 3)[order],
        used=used,
        cut_starts=cut_starts,
        first_cut=sequence,
        cut_tokens=position,
        sequences=sequence + position // window + int(position % window).bit_count(),
    )


def place_cut(plan: Plan, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of cut pieces by token position; the rest splits at powers of two."""
    sequence, offset = plan.first_cut + position // plan.window, position % plan.window
    last = plan.first_cut + plan.cut_tokens // plan.window
    rest, begin, step = plan.cut_tokens % plan.window, 0, 0
    ending = sequence == last
    inside = offset.copy()
    for bit in reversed(range(plan.window.bit_length())):
        if rest >> bit & 1:
            here = ending & (inside >= begin) & (inside < begin + (1 << bit))
            sequence[here] += step
            offset[here] = inside[here] - begin
            begin, step = begin + (1 << bit), step + 1
    return sequence, offset


def measure(docs: DataFrame, vocabulary: bytes, window: int = WINDOW) -> DataFrame:
    """Token count of each document with its end id, and checksums of all pieces it may fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for first, last, ids, offsets in encoder.encode(batch.column(1)):
                rows = []
                for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.append(ids[begin:end], np.uint32(END_ID)).astype("<u4")
                    full, tail = divmod(len(own), window)
                    crc = lambda a, b: zlib.crc32(own[a:b])
                    cuts, at = [], full * window
                    for bit in reversed(range(window.bit_length() - 1)):
                        if tail >> bit & 1:
                            cuts.append(crc(at, at + (1 << bit)))
                            at += 1 << bit
                    rows.append((
                        len(own), tail, [crc(i * window, (i + 1) * window) for i in range(full)],
                        crc(full * window, len(own)) if tail else None, cuts,
                    ))
                tokens, tails, windows, tail_crcs, cuts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first), pa.array(tokens, pa.int64()),
                        pa.array(tails, pa.int32()), batch.column(2).slice(first, last - first),
                        pa.array(windows, pa.list_(pa.int64())), pa.array(tail_crcs, pa.int64()),
                        pa.array(cuts, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "tokens", "tail", "key", "window_crcs", "tail_crc", "cut_crcs"],
                )

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(
        run, _MEASURED
    )


def place_documents(batch: pa.RecordBatch, plan: Plan, bases: np.ndarray, most_full: int) -> pa.RecordBatch:
    """Pieces of the numbered documents of one batch."""
    column = lambda name: batch.column(batch.schema.get_field_index(name))
    numbers = lambda name: column(name).to_numpy(zero_copy_only=False)
    tokens, tail, number = numbers("tokens"), numbers("tail").astype(np.int64), numbers("number") - 1
    window, full = plan.window, tokens // plan.window
    found = []  # row, start, length, crc, sequence, offset

    rows = np.repeat(np.arange(len(tokens)), full)
    nth = spread(np.zeros(len(full), dtype=np.int64), full)
    found.append((
        rows, nth * window, np.full(len(rows), window), column("window_crcs").flatten().to_numpy(),
        plan.sequences + number[rows] * most_full + nth, np.zeros(len(rows), dtype=np.int64),
    ))
    rank = number - bases[tail]
    whole = np.flatnonzero((tail > 0) & (rank < plan.used[tail]))
    if len(whole):
        keys = tail[whole] << _RANK_BITS | rank[whole]
        lot = np.searchsorted(plan.lot_keys, keys, side="right") - 1
        sequence, pieces, offset = plan.lots[lot].T
        along = keys - plan.lot_keys[lot]
        found.append((
            whole, full[whole] * window, tail[whole],
            column("tail_crc").take(pa.array(whole)).to_numpy(zero_copy_only=False).astype(np.int64),
            sequence + along // pieces, offset + along % pieces * tail[whole],
        ))
    cut = (tail > 0) & (rank >= plan.used[tail])
    crcs, begins = column("cut_crcs").flatten().to_numpy(), np.cumsum([0, *map(int.bit_count, tail.tolist())])
    for bit in range(window.bit_length() - 1):
        at = np.flatnonzero(cut & (tail >> bit & 1 == 1))
        above = tail[at] >> (bit + 1)
        position = plan.cut_starts[bit][tail[at]] + ((rank - plan.used[tail])[at] << bit)
        sequence, offset = place_cut(plan, position)
        nth = np.fromiter(map(int.bit_count, above.tolist()), dtype=np.int64, count=len(above))
        found.append((
            at, full[at] * window + (above << (bit + 1)), np.full(len(at), 1 << bit),
            crcs[begins[at] + nth], sequence, offset,
        ))
    rows, start, length, crc, sequence, offset = map(np.concatenate, zip(*found))
    return pa.RecordBatch.from_arrays(
        [column("doc_id").take(pa.array(rows))]
        + [pa.array(x.astype(np.int64)) for x in (start, length, crc, tokens[rows], sequence, offset)],
        [part.split()[0] for part in _PLACED.split(", ")],
    )


def pack_documents(docs: DataFrame, scratch: str, vocabulary: bytes, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most `window` tokens.

    `docs` needs doc_id (long) and text; a null text is empty and holds the end id alone. `window`
    is a power of two. Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. Sequences hold `window` tokens, but for a few of a smaller power of two. Rows with
    equal ids are packed as documents of their own. An empty table gives no pieces. `scratch` is a
    new folder for the token counts, which are made once.
    """
    spark = docs.sparkSession
    measure(docs, vocabulary, window).write.parquet(f"{scratch}/measured")
    measured = spark.read.parquet(f"{scratch}/measured")
    counts = measured.groupBy("tail").agg(
        F.count(F.lit(1)).alias("documents"), F.max(F.expr(f"tokens div {window}")).alias("full")
    ).collect()  # at most `window` rows
    histogram = np.zeros(window, dtype=np.int64)
    for row in counts:
        histogram[row["tail"]] = row["documents"]
    bases = np.cumsum(histogram) - histogram
    most_full = max([1, *(row["full"] for row in counts)])
    histogram[0] = 0
    plan = plan_tails(histogram, window)
    numbered = number_rows(measured, [F.col("tail"), F.col("key")], "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield place_documents(batch, plan, bases, most_full)

    return numbered.mapInArrow(place, _PLACED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` packed into sequences of 1,024 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, scratch_path(spark, "packing"), read_vocabulary())
