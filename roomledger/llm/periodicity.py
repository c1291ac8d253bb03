"""Find stretches of words that repeat with a short period, and cut them down to one turn.

Scraped and generated text often falls into loops: "buy now buy now buy now ...". A run is such a loop of
at least four turns and six words, as long as it goes.

Nearly all text is ruled out by counting. Every word of a run occurs at least four times in it, so a word
that is rarer than that within a stretch splits the stretch in two, and the counts are taken again inside the
parts until nothing changes. Only stretches that survive are searched for periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomledger.llm.textbytes import hash_spans, mix, running_sums, text_blocks
from roomledger.llm.wordcuts import covered_words, join_words, read_words

LEAST_WORDS = 6
LEAST_TURNS = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def frequent_stretches(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int]]:
    """Longest stretches (start, end) in which each word occurs LEAST_TURNS times or more.

    `words` are numbers from 0; no stretch crosses from one document into the next.
    """
    places, stretch = np.arange(len(words)), document
    width = int(words.max(initial=0)) + 1
    while len(places):
        before = len(places)
        _, kind, counts = np.unique(stretch * width + words[places], return_inverse=True, return_counts=True)
        often = counts[kind] >= LEAST_TURNS
        places, stretch = places[often], stretch[often]
        starts = np.ones(len(places), dtype=bool)
        starts[1:] = (places[1:] != places[:-1] + 1) | (stretch[1:] != stretch[:-1])
        stretch = np.cumsum(starts) - 1
        long = np.bincount(stretch)[stretch] >= LEAST_WORDS if len(places) else np.zeros(0, dtype=bool)
        places, stretch = places[long], stretch[long]
        if len(places) == before:
            edges = np.flatnonzero(np.diff(stretch)) + 1
            first, last = np.concatenate([[0], edges]), np.append(edges, before) - 1
            return list(zip(places[first].tolist(), (places[last] + 1).tolist()))
    return []


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items of two arrays are equal, up to the end of the shorter."""
    size, done, step = min(len(left), len(right)), 0, 64
    while done < size:
        after = min(size, done + step)
        differ = left[done:after] != right[done:after]
        if differ.any():
            return done + int(differ.argmax())
        done, step = after, step * 2
    return size


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a stretch of words, by start, then period.

    Lags are scanned by powers of two. For lags from `size` up to twice that, each run holds a block of
    2 * size words that starts at a multiple of `size` and comes again, for the first time, one period later.
    """
    count, found, size = len(words), {}, 1
    sums = running_sums(mix(words.astype(np.uint64) + np.uint64(1)))
    while LEAST_TURNS * size <= count:
        starts = np.arange(count - 2 * size + 1)
        blocks = hash_spans(sums, starts, starts + 2 * size)
        own = (starts[size:] // size - 1) * size
        again = np.flatnonzero(blocks[size:] == blocks[own])
        block, first = np.unique(own[again], return_index=True)
        lag = again[first] + size - block
        fresh = np.ones(len(block), dtype=bool)  # a neighbouring block with the same lag lies in the same run
        fresh[1:] = (block[1:] != block[:-1] + size) | (lag[1:] != lag[:-1])
        for start, period in zip(block[fresh].tolist(), lag[fresh].tolist()):
            end = start + period + _agreeing(words[start:], words[start + period :])
            start -= _agreeing(words[:start][::-1], words[: start + period][::-1])
            if end - start >= max(LEAST_WORDS, LEAST_TURNS * period):
                found.setdefault((start, end), period)  # a multiple of the period gives the same span later
        size *= 2
    runs = [(start, end - start, period) for (start, end), period in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, `runs` and `collapsed`, the text with one turn of each run.

    Words are separated by ASCII white space and compared as they stand. `runs` lists start (word number from
    0), length and period in words, by start, then period; runs may overlap. A word goes if it lies behind the
    first turn of any run; the others are joined by one space. A null text has no words. Other columns are
    left out. Each document is handled alone, so repeated rows and ids do no harm; one task needs about 100
    bytes of memory per byte of its longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                words = read_words(data, offsets)
                sizes = np.diff(words.bounds)
                _, numbers = np.unique(words.hashes, return_inverse=True)
                rows = [
                    (begin + start, length, period)
                    for begin, end in frequent_stretches(numbers, np.repeat(np.arange(len(sizes)), sizes))
                    for start, length, period in runs_of(numbers[begin:end])
                ]
                start, length, period = np.array(rows, dtype=np.int64).reshape(-1, 3).T
                kept = ~covered_words(words, start + period, start + length)
                at = np.searchsorted(start, words.bounds)
                owner = np.searchsorted(words.bounds, start, side="right") - 1
                runs = pa.ListArray.from_arrays(
                    pa.array(at, pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(start - words.bounds[owner]), pa.array(length), pa.array(period)],
                        ["start", "length", "period"],
                    ),
                )
                collapsed = pa.array(join_words(data, offsets, words, kept), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), runs, collapsed],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS}, collapsed string"
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter period; without runs its columns are
    null. Columns: doc_id, n_runs, start, length, period, exponent_milli (turns of the longest run in
    thousandths), runs_sha256 (over one line `start,length,period` per run) and collapsed_sha256.
    """
    longest = "array_min(transform(runs, r -> struct(-r.length AS negative, r.start, r.period)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return (
        collapse_runs(docs)
        .selectExpr("*", f"{longest} AS best")
        .selectExpr(
            "doc_id",
            "cast(size(runs) AS bigint) AS n_runs",
            "best.start",
            "-best.negative AS length",
            "best.period",
            "-best.negative * 1000 div best.period AS exponent_milli",
            f"sha2({lines}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
